import pytest

SENTENCE = "one plain sentence about rivers and the towns beside them that grew when trade came up from the coast"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, empty and long texts, ties, repeated rows, and columns
    whose names the operators might use themselves."""
    texts = [None, "", " \n\t ", "Short", "short", SENTENCE, SENTENCE, SENTENCE.upper(), SENTENCE.replace("rivers", "lakes"),
             " ".join(f"word{i % 977}" for i in range(9000)), " ".join(f"word{i % 977}" for i in range(9000)),
             "Ünïcödé  text with 漢字 and 🙂 " * 9, "a" * 20_000]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"src{i % 3}") for i, t in enumerate(texts)]
    rows += [rows[5], (None, SENTENCE, "en", "src0"), (None, None, None, None)]
    return spark.createDataFrame([(*r, "x", 1, "y", 7, {"k": 1}) for r in rows],
                                 "doc_id long, text string, lang string, source string, "
                                 "name string, bucket int, anchor string, n int, places map<string,int>").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

"""Tokens, secrets and toxic passages."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe, secrets, token_counts, toxicity


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_and_decoding_match_the_library(odd_docs, no_docs, spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    library.no_padding()
    extra = ["It's we'll I'D", "<|endoftext|>x<|ENDOFTEXT|> ΑΣ ſ K İ é", "tab\x1cand\x85line", "''s 's's ½² 12a"]
    docs = odd_docs.select("doc_id", "text", "n").union(spark.createDataFrame([(100 + i, t, 0) for i, t in enumerate(extra)], "a long, b string, c int"))
    for row in bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want and row.n_tokens == len(want)
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encoding_digests(no_docs, vocabulary).count() == 0


def test_limit_table_against_brute_force(spark):
    lengths = [0, 0, None, 3, 5, 5, 1023, 1024, 1025, 9000, 2, 5]
    counted = token_counts.limit_table(token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens int"))).collect()
    all_lengths = [n or 0 for n in lengths]
    assert sorted(r.n_tokens for r in counted) == sorted(set(all_lengths))
    for r in counted:
        limit = r.n_tokens
        assert r.documents == all_lengths.count(limit) and r.longer_documents == sum(n > limit for n in all_lengths)
        assert r.tokens_up_to == sum(n for n in all_lengths if n <= limit) and r.total_tokens == sum(all_lengths)
        assert r.truncated_tokens == sum(min(n, limit) for n in all_lengths)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in all_lengths) / len(lengths))


def test_queries_follow_from_the_expressions():
    query = lambda pattern: secrets.trigram_query(secrets.Rule("k", pattern))
    assert query("abcd[0-9]+") == ("and", (b"abc", b"bcd")) and query("[0-9a-f]{16}") is True
    assert query("(?:left|right)x?") == secrets.trigram_query(secrets.Rule("k", "(left|right)x?"))
    assert query("ab(cd)*ef") is True and query("a(?:bc)?de") == ("or", (("and", (b"abc", b"bcd", b"cde")), b"ade"))


def test_secrets_are_found_in_every_form(spark, odd_docs, no_docs):
    # All credentials here are made up for the test.
    texts = {1: "é password: short PASSWORD = 'abcdefghijkl' token=\"0123456789abcdef0123\"", 2: "AKIA" + "Z" * 14 + " AKIAZZZ",
             3: "-----BEGIN RSA PRIVATE KEY-----", 4: "api-key=abcdefghijklmnop apikey:abcdefghijklmnop", 5: None}
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.secrets]
           for r in secrets.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()}
    assert got == {
        1: [("assign", "PASSWORD = 'abcdefghijkl"), ("assign", 'token="0123456789abcdef0123'), ("hex", "0123456789abcdef0123")],
        2: [("access", "AKIA" + "Z" * 14)], 3: [("private_key", texts[3])], 4: [("assign", "apikey:abcdefghijklmnop")], 5: []}
    report = secrets.secret_report(odd_docs)
    assert report.count() == odd_docs.count() and report.where("n_hex > 0").count() == 1 and secrets.secret_report(no_docs).count() == 0


def test_segments_are_all_maximal_ones():
    # Worked out by hand: 4 and 3 join over a gap of 2, the last 1 stays alone behind a gap of 5.
    assert toxicity.maximal_segments([(0, 4.0), (3, 3.0), (9, 1.0)], -1.0) == [(0, 4, 5.0), (9, 10, 1.0)]
    assert toxicity.maximal_segments([(0, 1.0), (3, 3.0)], -1.0) == [(0, 1, 1.0), (3, 4, 3.0)]
    assert toxicity.chance_probability([], 0.1, 50) == 1.0


def test_toxic_documents_are_told_apart(spark, odd_docs, no_docs):
    # Insults and prose are made up for the test; the second half is scored but never learned from.
    insults, prose = ["grobian", "nitwitted", "dunderhead"], [f"plain{i}" for i in range(50)]
    words = lambda i: [f"number{i}"] + [prose[(i * 7 + k * k) % 50] for k in range(59)]
    docs = [(i, " ".join(words(i)[:30] + ([insults[i % 3], insults[(i + 1) % 3], "Dunderheads!"] if i % 5 == 0 else []) + words(i)[30:]))
            for i in range(600)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(frame, labels)
    for row in toxicity.score_documents(frame, model).where("doc_id >= 300").collect():
        assert (row.toxicity >= 0.7) == (row.doc_id % 5 == 0)
        assert [(p.start, p.end) for p in row.toxic_passages] == ([(30, 33)] if row.doc_id % 5 == 0 else [])
    assert toxicity.score_documents(odd_docs, model).where("toxicity between 0 and 0.69").count() == odd_docs.count()
    unlabelled = toxicity.fit(no_docs, labels)
    assert unlabelled.words == {} and toxicity.score_documents(no_docs, unlabelled).count() == 0


def test_a_rare_language_has_toxic_words_of_its_own(spark):
    # Insults and prose are made up for the test: 24 of 2,691 toxic texts are in the rare language.
    text = lambda i, insult, prose: " ".join([insult] * (insult != "") + [prose + chr(97 + (i * 7 + k * k) % 26) for k in range(20)] + [f"number{i}"])
    docs = [(i, text(i, "dunderhead" if i % 3 == 0 else "", "plain"), int(i % 3 == 0)) for i in range(8000)]
    docs += [(i, text(i, "sukkelaar" if i % 10 == 0 else "", "gewoon"), int(i % 10 == 0)) for i in range(8000, 8240)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    assert {b"dunderhead", b"sukkelaar"} <= set(toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic")).words)

"""Collocations, common lines and whitening against plain versions over small tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tests.llm.conftest import SENTENCE

from tidemark.llm import collocations, line_dedup, whitening


def plain_collocations(rows, min_count, same_share=100):
    counts, totals = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= same_share * own[p[i:j]]}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.add((lang, " ".join(p), a, own[p[:k]], own[p[k:]], totals[lang], score))
    return found


@pytest.mark.parametrize("same_share", [100, 60])
def test_collocations_equal_a_plain_count(spark, same_share):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "État", "漢字", "a b", "x-y"]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(
        rng.choice(words[:1 + min(rng.randrange(10), rng.randrange(10))]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " new york city "])
        for _ in range(rng.randrange(200)))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("en", " .\n "), ("de", "once only"), rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(3)
    found = collocations.collocations(docs, min_count=9, same_share=same_share)
    assert found.columns == ["lang", "phrase", "a", "l", "r", "n", "score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == plain_collocations(rows, 9, same_share)


def test_collocations_of_odd_and_no_documents(spark, odd_docs, no_docs):
    rows = [(r["lang"], r["text"]) for r in odd_docs.collect()]
    assert {tuple(r) for r in collocations.collocations(odd_docs, min_count=4).collect()} == plain_collocations(rows, 4)
    assert collocations.collocations(no_docs).count() == 0
    assert collocations.collocations(odd_docs, min_count=10**6).count() == 0
    with pytest.raises(ValueError, match="raise min_count"):
        collocations.collocations(odd_docs, min_count=1, max_phrases=5)


def test_scores_stay_exact_beyond_64_bits(spark):
    cuts = spark.createDataFrame([("en", "x y", 10**12 + 7, 10**13 + 9, 1, 3 * 10**12, 2 * 10**12 + 1)],
                                 "lang string, phrase string, a long, n long, cut int, l long, r long")
    found = collocations.lowest_scores(cuts).first()
    assert found["score"] == 1000 * (10**12 + 7) * (10**13 + 9) // (3 * 10**12 * (2 * 10**12 + 1))
    assert (found["l"], found["r"]) == (3 * 10**12, 2 * 10**12 + 1)


def test_the_driver_gets_bitmaps_of_one_size_whatever_the_number_of_phrases(spark, monkeypatch):
    frame = type(spark.range(1))
    fetched, whole = [], frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: fetched.append(whole(df)) or fetched[-1])
    docs = spark.createDataFrame([("en", " ".join(f"a{i} b{i} c{i}." for i in range(3000)))] * 2, "lang string, text string")
    assert collocations.collocations(docs, min_count=2).count() == 3000
    assert fetched and all(set(table.column_names) == {"block", "bits"} for table in fetched)


def plain_line_dedup(texts, min_documents, min_chars=1):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(lower) for line in (t or "").split("\n")] for t in texts]
    held = Counter(k for own in keys for k in set(own) if len(k) >= min_chars)
    kept = [[line for line, k in zip((t or "").split("\n"), own) if held[k] < min_documents] for t, own in zip(texts, keys)]
    return [(len(own), len(own) - len(left), "\n".join(left)) for own, left in zip(keys, kept)]


@pytest.mark.parametrize("batches", [1, 6])
def test_common_lines_go_from_every_document(spark, batches):
    rng = random.Random(3)
    lines = ["Home | About", " home | about\t", "", "  ", "é", "É", "rare", "漢", "footer", "\x0cfooter\r", "a "]
    texts = ["\n".join(rng.choice(lines[:1 + rng.randrange(11)]) for _ in range(rng.randrange(6))) for _ in range(80)]
    texts += [None, "", "\n", "footer\n" * 3000]
    docs = spark.createDataFrame([(i // 2 if i % 7 else None, t, i, 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, places int, n_lines int").repartition(7)
    for min_documents, min_chars in ((10, 1), (25, 2)):
        got = line_dedup.without_common_lines(docs, min_documents, min_chars, batches)
        assert sorted(got.columns) == ["doc_id", "n_dropped", "n_lines", "places", "text"]
        got = {r["places"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in got.collect()}
        assert got == dict(enumerate(plain_line_dedup(texts, min_documents, min_chars)))


def test_runs_are_compacted_and_known_lines_not_counted_again(spark):
    runs = line_dedup.LineRuns(spark, min_documents=3)
    for batch in range(6):
        lines = [(1, 1, 3), (2, 2, 1 if batch < 2 else 0), (3, batch, 1)]
        runs.add(spark.createDataFrame([r for r in lines if r[2]], "high long, low long, documents long"))
    assert [len(level) for level in runs.levels] == [2, 1]
    assert {r["documents"] for r in runs.levels[1][0].where("high = 1").collect()} == {3}
    assert runs.levels[0][0].where("high = 1").count() == 0
    assert [tuple(r) for r in runs.common().collect()] == [(1, 1)]


def test_line_report_of_odd_and_no_documents(spark, odd_docs, no_docs):
    texts = {(r["doc_id"], r["text"]) for r in odd_docs.collect()}
    got = line_dedup.line_report(odd_docs, min_documents=3).collect()
    assert len(got) == odd_docs.count()
    dropped = {r["doc_id"] for r in got if r["n_dropped"]}
    assert dropped == {i for i, t in texts if (t or "").lower() == SENTENCE}
    assert {r["kept_sha256"] for r in got if r["doc_id"] in (0, 1)} == {hashlib.sha256(b"").hexdigest()}
    assert line_dedup.line_report(no_docs).count() == 0


def made_up_vectors():
    rng = np.random.default_rng(7)
    points = (rng.standard_normal((300, 12)) * np.linspace(0.3, 0.05, 12)).astype(np.float32)
    points[50:90] = points[0]
    return points


def test_whitening_equals_a_dense_solution(spark):
    points = made_up_vectors()
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], [1.0]]
    rows = [(i, v, 3) for i, v in enumerate([*points.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4)
    found = whitening.whiten(vectors).toPandas().sort_values(["component", "vec_id"])

    x = np.floor(256 * points.astype(np.float64)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * len(points) and set(found["n"]) == {n}
    for component in range(1, 5):
        own = found[found["component"] == component]
        expected = (x - total / n) @ axes[:, -component] / np.sqrt(values[-component])
        got = own["whitened"].to_numpy()
        assert np.abs(got - expected * np.sign(got @ expected)).max() < 1e-9
        assert (own["deviation"].to_numpy() == ((n * x - total) ** 2).sum(axis=1)).all()
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-12


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<double>"
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (2, [2.0, 4.0])], schema)
    assert whitening.whiten(flat).count() == whitening.whiten(flat.where("false")).count() == 0
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in whitening.whiten(line).collect()) == [
        (1, 1, 1.0), (2, 1, 1.0), (2, 1, 1.0)]
    huge = spark.createDataFrame([(i, [float(i), float(i * i)]) for i in range(5)], schema)
    assert whitening.whiten(huge).schema == whitening.whiten(flat).schema


def test_eigenvectors_of_close_and_equal_values():
    for size, values in ((40, np.r_[np.full(3, 5.0), np.linspace(4.99, 0, 37)]), (64, np.ones(64)), (2, np.array([2.0, 1.0]))):
        turn = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
        whole = (turn * values) @ turn.T
        found, vectors = whitening.leading_eigenvectors(lambda w: whole @ w, size, 4)
        assert np.allclose(found, values[:4], rtol=1e-13)
        assert np.abs(whole @ vectors - vectors * found).max() < 1e-13
        assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13

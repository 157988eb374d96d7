"""Mixtures, neighbours, preference pairs and the whole pipeline."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import bpe, jobs, mixing, preferences, vectors

LEVELS = {"lang": "lang", "source": "source"}


def test_shortages_go_to_siblings_before_others(spark):
    # Of 900 tokens each language should get half. Source "a" lacks 175 of its 225, which its sibling
    # "b" takes over; "fr" as a whole supplies only 100, so "en" takes the rest.
    leaves = spark.createDataFrame([("en", "a", 50), ("en", "b", 2000), ("fr", "c", 40), ("fr", "d", 60)], "lang string, source string, tokens long")
    given = lambda total: {r.source: r.budget for r in mixing.leaf_budgets(leaves, ["lang", "source"], {}, total, 1).collect()}
    assert given(900.0) == pytest.approx({"a": 50, "b": 750, "c": 40, "d": 60})
    assert given(150.0) == pytest.approx({"a": 37.5, "b": 37.5, "c": 37.5, "d": 37.5})
    assert given(9000.0) == pytest.approx({"a": 50, "b": 2000, "c": 40, "d": 60})


def plain_budgets(leaves, weight, total, epochs):
    """Share ``total`` out over {(domain, source): tokens}, one unit of weight at a time."""

    def share(nodes, total):  # nodes: {name: (weight, supply)}
        given = dict.fromkeys(nodes, 0.0)
        while total > 1e-9 and (open_ := [n for n, (w, supply) in nodes.items() if w > 0 and supply - given[n] > 1e-9]):
            weights = sum(nodes[n][0] for n in open_)
            step = min(total / weights, *((nodes[n][1] - given[n]) / nodes[n][0] for n in open_))
            for n in open_:
                given[n] += step * nodes[n][0]
            total -= step * weights
        return given

    children = defaultdict(dict)
    for (domain, source), tokens in leaves.items():
        children[domain][source] = (weight(source), tokens * epochs)
    parents = {d: (weight(d), sum(supply for w, supply in own.values() if w > 0)) for d, own in children.items()}
    return {(d, s): b for d, given in share(parents, total).items() for s, b in share(children[d], given).items() if weight(d) * weight(s) > 0}


@pytest.mark.parametrize("total", [200, 1500, 90_000])
def test_leaves_without_weight_supply_nothing(spark, total):
    leaves = {("en", "a"): 10, ("en", "z0"): 5000, ("fr", "b"): 700, ("fr", "c"): 300, ("de0", "d"): 900, ("es", "z0"): 50}
    weight = lambda name: 0 if name.endswith("0") else ord(name[0]) - 95
    table = spark.createDataFrame([(*names, tokens) for names, tokens in leaves.items()], "domain string, source string, tokens long")
    weights = {name: f"if({name} LIKE '%0', 0, ascii({name}) - 95)" for name in ("domain", "source")}
    got = {(r.domain, r.source): r.budget for r in mixing.leaf_budgets(table, ["domain", "source"], weights, total, 2).collect()}
    assert got == pytest.approx(plain_budgets(leaves, weight, total, 2))


def test_a_mixture_draws_whole_epochs_and_a_prefix(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w w w w w").alias("text"), F.lit("en").alias("lang"),
                                    F.when(F.col("id") < 500, "small").otherwise("large").alias("source"))
    weights = {"source": "if(mix_source = 'small', 3, 5)"}
    drawn = mixing.mix(docs, LEVELS, weights, total_tokens=10_000)
    counts = {r.source: (r.n, r.docs, r.last) for r in drawn.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs"), F.max("epoch").alias("last")).collect()}
    assert counts == {"small": (750, 500, 2), "large": (1250, 1250, 1)}
    again = mixing.mix(docs.repartition(7), LEVELS, weights, total_tokens=10_000)
    assert drawn.exceptAll(again).count() == 0
    assert drawn.exceptAll(mixing.mix(docs, LEVELS, weights, total_tokens=10_000, seed=1)).count() > 0


def test_mixtures_of_odd_documents(odd_docs, no_docs):
    drawn = mixing.mix(odd_docs, LEVELS, {}, max_epochs=1)
    assert drawn.columns == [*odd_docs.columns, "epoch"] and 0 < drawn.count() <= odd_docs.count()
    assert mixing.mix(no_docs, LEVELS, {}).count() == 0


def test_training_mixtures_are_budgeted_in_tokens(spark, small_tables):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    encoded = bpe.encode_documents(docs, jobs.vocabulary_path()).select("doc_id", "lang", "source", "n_tokens")
    want = mixing.mix(encoded, jobs.LEVELS, jobs.WEIGHTS, tokens=F.col("n_tokens")).select("doc_id", "epoch", "n_tokens")
    drawn = jobs.source_mixture(spark, small_tables).select("doc_id", "epoch", "tokens")
    assert sorted(drawn.collect()) == sorted(want.collect())
    assert sorted(corpus_pipeline.mix_sources(spark, docs, small_tables).select("doc_id").collect()) == sorted(want.select("doc_id").collect())


def test_neighbours_reach_their_recall(spark):
    random = np.random.default_rng(3)
    data = random.normal(size=(3000, 24)).astype(np.float32)
    data[40:60] = data[7]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [1.0]), (3004, [None] * 24), (3005, [float("inf")] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    got = defaultdict(list)
    for r in sorted(vectors.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10, sample_size=1000, part_size=100).collect()):
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    exact, hits = data.astype(np.float64), 0
    assert set(got) == set(range(0, 3000, 20))
    for query, found in got.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:10]
        assert [r for r, *_ in found] == list(range(1, 11)) and all(s == pytest.approx(scores[v]) for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(got) and [v for _, v, _ in got[40]][:8] == [7, 41, 42, 43, 44, 45, 46, 47]


def test_larger_tables_are_searched_in_smaller_shares():
    random = np.random.default_rng(5)
    shares = []
    for rows in (2_000, 20_000):
        table = np.repeat(random.normal(size=(rows // 50, 16)), 50, axis=0) + random.normal(size=(rows, 16)) / 20
        table /= np.linalg.norm(table, axis=1, keepdims=True)
        tree = vectors.fitted_tree(table[random.permutation(rows)[:5_000]], rows, leaf_rows=100)
        leaf = tree.assign(table)
        found = scanned = 0
        for query in table[::rows // 100]:
            visited = np.isin(leaf, tree.visits(query, 6))
            found += visited[np.argsort(-(table @ query))[:10]].sum()
            scanned += visited.mean()
        assert found >= 0.9 * 1000
        shares.append(scanned / 100)
    assert shares[1] < shares[0] / 3


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, [2.0, 0.0])], "vec_id long, embedding array<float>")
    found = vectors.nearest_neighbours(one, one.where("vec_id % 20 = 0")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 3, 2.0), (0, 2, 20, 0.5), (20, 1, 3, 1.0), (20, 2, 0, 0.5)]
    assert vectors.nearest_neighbours(one.where("false"), one).count() == 0


def test_preferences_share_their_prompt(spark):
    # Conversations made up for the test.
    ask, good, bad, more = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No idea."), ("user", "And?")
    pairs = [(1, [ask, good, more, bad], [ask, good, more, good]), (2, [ask, good], [ask, bad, more, good]),
             (3, [ask], [ask]), (4, None, [(None, None)]), (5, [("user", None)], [("user", "")])]
    frame = spark.createDataFrame(pairs, "pair int, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    write = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)
    got = {r.pair: r for r in preferences.format_preferences(frame).collect()}
    for number, shared in {1: 3, 2: 1, 3: 1, 4: 0, 5: 0}.items():
        row, chosen, rejected = got[number], pairs[number - 1][1] or [], pairs[number - 1][2]
        assert (row.prompt_turns, row.prompt) == (shared, write(chosen[:shared]))
        assert (row.chosen, row.rejected) == (write(chosen[shared:]), write(rejected[shared:]))
        assert [row.rejected[s.start:s.end] for s in row.rejected_mask] == [t + "<|end|>" for r, t in rejected[shared:] if r == "assistant"]
    assert preferences.format_preferences(frame.where("false")).count() == 0


def test_the_pipeline_keeps_its_promises(spark, tables):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables).cache()
        assert result.count() > 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        if "dedup" in name:
            assert result.select("doc_id").distinct().count() == result.count() <= docs.count()
        docs = result
    assert docs.where("octet_length(token_ids) <> 4 * n_tokens").count() == 0


def test_stages_keep_odd_documents_and_clashing_columns(spark, small_tables, odd_docs, no_docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    names = ("toxicity", "kept_id", "text_key", "epoch", "n_tokens", "mix_tokens")
    for docs in (odd_docs, no_docs):
        docs = docs.select("*", *(F.lit(f"given {name}").alias(name) for name in names))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, small_tables)
            assert result.columns == docs.columns, name
            rows = result.collect()
            assert bool(rows) == (docs.columns == result.columns and not docs.isEmpty()), name
            assert all(r[c] == f"given {c}" for r in rows for c in names), name

"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, repeats, simhash
from tidemark.llm.components import components


def raw(text):
    return (text or "").encode()


def test_copy_groups_are_the_equal_texts(odd_docs):
    rows = [(r.doc_id, raw(r.text).lower()) for r in odd_docs.select("doc_id", "text").collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    want = Counter((i, max((x for x in groups[t] if x is not None), default=None), len(groups[t]), hashlib.sha256(t).hexdigest())
                   for i, t in rows)
    for block_bytes in (16_384, 700):  # the small blocks need several levels of pairs
        got = exact_dedup.copy_groups(odd_docs, block_bytes).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t).hexdigest() for t in groups)


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = exact_dedup.without_copies(odd_docs)
    texts = [raw(r.text).lower() for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({raw(r.text).lower() for r in odd_docs.collect()})
    assert kept.columns == odd_docs.columns and exact_dedup.without_copies(no_docs).count() == 0


def brute_fingerprint(text):
    words = raw(text).lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_of_odd_texts(odd_docs, no_docs):
    got = simhash.near_copies(odd_docs).collect()
    texts = Counter((r.doc_id, f"{brute_fingerprint(r.text):016x}") for r in odd_docs.collect())
    assert Counter((r.doc_id, r.fingerprint) for r in got) == texts
    zero = {r.component_id for r in got if r.fingerprint == "0" * 16}
    assert zero == {0} and simhash.near_copies(no_docs).count() == 0


def test_links_connect_just_what_all_pairs_connect(spark):
    random = np.random.default_rng(8)
    prints = set()
    for centre in random.integers(0, 2**64, 12, dtype=np.uint64).tolist():
        for _ in range(40):  # chains and dense groups around each centre
            prints.add(centre)
            for bit in random.choice(64, random.integers(1, 5), replace=False).tolist():
                centre ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    values = np.array(sorted(signed))
    root = {v: v for v in values.tolist()}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for v in values.tolist():
        for near in values[np.bitwise_count((values ^ v).view(np.uint64)) <= 3].tolist():
            a, b = sorted((find(v), find(near)))
            root[b] = a
    frame = spark.createDataFrame([(v,) for v in signed], "simhash long")
    for limit in (20_000, 3):  # the second deals crowded anchors out again
        found = {r.node: r.root for r in components(simhash.near_links(frame, limit=limit)).collect()}
        assert {v: found.get(v, v) for v in root} == {v: find(v) for v in root}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1000, 1500).select(F.lit(999).cast("long").alias("a"), F.col("id").alias("b"))
    got = {r.node: r.root for r in components(chain.union(star)).collect()}
    assert got == {**{i: 1 for i in range(1, 301)}, **{i: 999 for i in range(999, 1500)}}


def test_repeated_windows_go_and_nothing_else(spark, odd_docs, no_docs):
    texts = [(r.doc_id, raw(r.text).split()) for r in odd_docs.collect()]
    count = Counter(tuple(words[i:i + 12]) for _, words in texts for i in range(len(words) - 11))
    want = Counter()
    for doc_id, words in texts:
        covered = {k for i in range(len(words) - 11) if count[tuple(words[i:i + 12])] > 1 for k in range(i, i + 12)}
        want[doc_id, len(words), len(covered), b" ".join(w for i, w in enumerate(words) if i not in covered).decode()] += 1
    got = repeats.remove_repeats(odd_docs, window=12).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == want
    assert repeats.remove_repeats(no_docs).count() == 0


def test_crowded_anchors_are_counted_window_by_window(spark):
    # One passage made up for the test, within many different surroundings.
    passage = [f"p{i}" for i in range(20)]
    rows = [(i, " ".join([f"a{i}_{k}" for k in range(9)] + passage[i % 7:20 - i % 5] + [f"b{i}_{k}" for k in range(9)])) for i in range(60)]
    keyed = spark.createDataFrame(rows, "row_key long, text string")
    spans = lambda rows, **bounds: {r.row_key: {k for s in r.ranges for k in range(s.start, s.end)}
                                    for r in repeats.repeated_ranges(rows, window=10, seed=4, **bounds).collect()}
    assert spans(keyed, limit=10) == spans(keyed) == {i: set(range(9, 9 + 20 - i % 5 - i % 7)) for i in range(60) if 20 - i % 5 - i % 7 >= 10}

    # A third of all rows hold one text, and one more row a part of it: too many places for one task.
    copies = [(100 + i, " ".join(passage)) for i in range(40)] + [(200, " ".join(["before", *passage[3:15], "after"]))]
    crowded = keyed.union(spark.createDataFrame(copies, "row_key long, text string")).repartition(3)
    want = spans(crowded)
    assert want[200] == set(range(1, 13)) and all(want[100 + i] == set(range(20)) for i in range(40))
    assert spans(crowded, max_bytes=200) == spans(crowded, limit=1) == want


def test_windows_around_a_common_phrase_are_told_apart(spark):
    # Texts made up for the test: 34 common words and a last one, chosen so that the windows' hashes agree in their low 40 bits.
    pairs = [(550719, 3402338), (93086, 1496233), (397714, 3975519), (181816, 653291), (2720880, 3881558)]
    common = " ".join(f"common{i}" for i in range(34))
    keyed = spark.createDataFrame([(n, f"{common} other{n}") for pair in pairs for n in pair], "row_key long, text string")
    assert [repeats.repeated_ranges(keyed, limit=limit).count() for limit in (100_000, 1)] == [0, 0]


def test_one_row_of_each_near_group_stays_whatever_the_ids(spark, no_docs):
    # Texts made up for the test; spaces make near copies of them that aren't equal.
    river, market, tower = (" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "market", "tower"))
    rows = [(1, river), (1, river + " "), (2, river + "  "), (1, market), (None, market + " "), (None, tower), (None, tower + " "), (None, tower)]
    kept = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text.strip(), r.doc_id) for r in kept) == [(market, 1), (river, 1), (tower, None)]
    assert simhash.without_near_copies(no_docs).count() == 0

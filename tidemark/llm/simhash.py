"""Near duplicates by SimHash fingerprints and anchor-point covering.

A text's 64-bit fingerprint takes, bit by bit, the majority of its shingles' hashes. Two fingerprints
that differ in at most three bits differ in at most one bit of their left or right half. Over each
half lies a covering code: the perfect [31, 26] Hamming code and a free bit, so every half has exactly
one anchor within one bit. A fingerprint goes to every anchor within two bits (covering radius plus
threshold) of either half; linked fingerprints thus meet at an anchor and are compared there.

Equal fingerprints travel as one row. An anchor passes on links to one member of each linked group
rather than all pairs. Anchors with very many fingerprints are dealt out again by the bytes of the
other half, of which linked fingerprints share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import byte_texts, pieces
from tidemark.llm.components import components
from tidemark.session import materialized

MAX_DISTANCE = 3
SEED = 42


def fingerprint(text: bytes, words: int = 3) -> int:
    """The fingerprint of one text: A to Z lower-cased, shingles of ``words`` words with repeats."""
    found = text.lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        joined = b" ".join(found)
        ends = np.cumsum([len(w) + 1 for w in found])
        starts = [0, *ends[:-words].tolist()]
        shingles = [joined[start:end - 1] for start, end in zip(starts, ends[words - 1:].tolist())]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """Replace ``text`` by ``simhash``, its fingerprint as a signed 64-bit integer."""
    rest = docs.drop("simhash")
    kept = [c for c in rest.columns if c != text]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            prints = np.array([fingerprint(t, words) for t in byte_texts(batch.column(text))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(prints.view(np.int64))],
                                             names=[*kept, "simhash"])

    return rest.mapInArrow(hashed, T.StructType([*(rest.schema[c] for c in kept), T.StructField("simhash", T.LongType())]))


def anchors(halves: np.ndarray) -> np.ndarray:
    """The 17 anchors within two bits that a half-fingerprint may share with one a bit away: a row for
    each half, with repeats of the nearest where there are fewer."""
    low = halves & np.uint32(0x7FFFFFFF)
    syndrome = np.zeros(len(halves), dtype=np.uint32)
    for bit in range(31):
        syndrome ^= np.where(low >> np.uint32(bit) & np.uint32(1), np.uint32(bit + 1), np.uint32(0))
    flip = lambda places: np.where(places > 0, np.uint32(1) << (np.maximum(places, 1) - 1).astype(np.uint32), np.uint32(0))
    nearest = halves ^ flip(syndrome)
    found = [nearest, nearest ^ np.uint32(1 << 31)]
    for place in range(1, 32):  # two flips whose places add up to the syndrome lead to a code word
        other = syndrome ^ np.uint32(place)
        pair = (syndrome > 0) & (other > place)
        found.append(np.where(pair, halves ^ flip(np.full_like(syndrome, place)) ^ flip(other), nearest))
    return np.stack(found, axis=1)


def _at_anchors(distinct: DataFrame) -> DataFrame:
    """Each distinct fingerprint at all its anchors, as (anchor, simhash)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("simhash").to_numpy().view(np.uint64)
            for side in (0, 1):
                near = anchors((prints >> np.uint64(32 * side)).astype(np.uint32)).astype(np.int64) | side << 32
                near.sort(axis=1)
                first = np.diff(near, axis=1, prepend=-1) != 0
                rows = np.broadcast_to(np.arange(len(prints))[:, None], near.shape)[first]
                yield pa.RecordBatch.from_arrays([pa.array(near[first]), pa.array(prints.view(np.int64)[rows])],
                                                 names=["anchor", "simhash"])

    return distinct.mapInArrow(spread, "anchor long, simhash long")


def linked_groups(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join the fingerprints of one anchor just as all pairs within ``distance`` would.

    A fingerprint takes all that are near it out of the rest, then those do the same, so a dense group
    is soon used up.
    """
    left, right, rest = [], [], prints
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                taken, rest = rest[near], rest[~near]
                left.append(np.full(len(taken), one))
                right.append(taken)
                waiting.extend(taken)
    empty = np.zeros(0, dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _compare(at: DataFrame, keys: list[str], distance: int, limit: int | None) -> DataFrame:
    """Compare the fingerprints of each anchor: links (a, b); fingerprints of anchors with over
    ``limit`` come back unlinked, with their anchor, to be dealt out again."""
    at = at.repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a, b, anchor):
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), anchor], names=["a", "b", "anchor"])

        held: list[np.ndarray] = []
        held_size, current, over = 0, None, False

        def close():
            if not over and held_size > 1:
                a, b = linked_groups(np.concatenate(held), distance)
                if len(a):
                    yield rows(a, b, pa.nulls(len(a), pa.int64()))

        for batch in batches:
            prints = batch.column("simhash").to_numpy().view(np.uint64)
            columns = [batch.column(k).to_numpy() for k in keys]
            new = np.any([np.diff(c, prepend=c[0]) != 0 for c in columns], axis=0)
            new[0] = current != tuple(c[0] for c in columns)
            starts = np.flatnonzero(new)
            sizes = np.diff([*starts, len(prints)])
            alone = np.zeros(len(starts), dtype=bool)
            alone[:-1] = sizes[:-1] == 1  # the last group may go on in the next batch
            bounds = [(0, starts[0] if len(starts) else len(prints), False)]
            bounds += [(s, s + n, True) for s, n in zip(starts[~alone], sizes[~alone])]
            for start, end, begins in bounds:
                if begins:
                    yield from close()
                    held, held_size, over = [], 0, False
                if end == start:
                    continue
                held.append(prints[start:end])
                held_size += end - start
                if limit and held_size > limit:  # pass the group on instead of holding it
                    over = True
                if over:
                    passed = np.concatenate(held)
                    held = []
                    yield rows(passed, passed, pa.array(np.full(len(passed), batch.column("anchor")[int(start)].as_py())))
            current = tuple(c[-1] for c in columns)
        yield from close()

    return at.mapInArrow(compare, "a long, b long, anchor long")


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, limit: int = 20_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints of ``prints`` (simhash) such that two are connected
    exactly if a chain of steps of at most ``distance`` (3 or fewer) bits joins them."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"anchors cover distances up to {MAX_DISTANCE}")
    found = materialized(_compare(_at_anchors(prints.distinct()), ["anchor"], distance, limit), "simhash", "links")
    again = found.where("anchor IS NOT NULL").select("anchor", F.col("a").alias("simhash"))
    links = found.where("anchor IS NULL").select("a", "b")
    if again.isEmpty():
        return links
    # the other half of linked fingerprints differs in three bits at most, so one of its four bytes is equal
    other = F.when(F.shiftrightunsigned("anchor", 32) == 0, F.shiftrightunsigned("simhash", 32)).otherwise(F.col("simhash"))
    part = F.explode(F.array(*[F.shiftrightunsigned(other, 8 * i).bitwiseAND(F.lit(255)) + 256 * i for i in range(4)]))
    return links.union(_compare(again.withColumn("part", part), ["anchor", "part"], distance, None).select("a", "b"))


def _rooted(rows: DataFrame, first: Column, distance: int) -> DataFrame:
    """Each distinct fingerprint of ``rows`` with the least ``first`` of its rows and the ``root`` of its group."""
    prints = rows.groupBy("simhash").agg(F.min(first).alias("first"))
    roots = components(near_links(prints.select("simhash"), distance))
    return prints.join(roots, prints.simhash == roots.node, "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root"))


def near_copies(docs: DataFrame, words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id that a chain of links reaches. Null, empty and wordless texts have fingerprint zero and are
    linked like any other. Null ids count only where a group has no other.
    """
    rows = materialized(add_fingerprints(docs.select("doc_id", "text"), words=words), "simhash", "fingerprints")
    joined = _rooted(rows, F.col("doc_id"), distance)
    lowest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(lowest, "root").select("simhash", "component_id")
    return rows.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` (doc_id, text, any others) of each near-duplicate group: that with the smallest
    doc_id. The text's hash tells rows that repeat an id apart; null ids come after all others."""
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = materialized(add_fingerprints(hashed, words=words), "simhash", "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = (_rooted(rows, first, distance).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")))
    joined = docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(docs.text) == kept.kept_key))
    copy = F.row_number().over(Window.partitionBy(kept.kept_id, kept.kept_key).orderBy(kept.kept_id))
    ranked = joined.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), copy.alias("copy"))
    return ranked.where("copy = 1").select("doc.*")

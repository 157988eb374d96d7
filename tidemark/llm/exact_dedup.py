"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the blocks gives each distinct one an integer
name; then adjacent names are paired and the pairs are named the same way, until one name is left of
each text. Names come from comparing contents, never from a hash alone, so two texts have the same
name exactly if they are equal.

Only the distinct blocks of each batch are sorted, without their places: a text held by a third of all
rows is one row per batch there. Names go back to the places by batch and slot, never by content. A hash
only deals the blocks out to sort buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import byte_texts, pieces
from tidemark.session import materialized

#: Sort buckets, and room in a name for the rank within its bucket.
BUCKETS, RANKS = 1 << 24, 1 << 38


def _named(distinct: DataFrame, columns: list[str]) -> DataFrame:
    """Give rows an integer ``name`` that is the same exactly for equal ``columns``."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*columns))
    return distinct.withColumn("bucket", bucket).withColumn("name", F.col("bucket") * RANKS + rank).drop("bucket")


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Each distinct block of a batch, by ``batch`` and ``slot``, with its places: row, document, place in
    the text, number of blocks of the text, and (once for each text) the digest of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 64 << 20):
            slots: dict[bytes, int] = {}
            slot, owner, place, count, digests = [], [], [], [], []
            for row, text in enumerate(byte_texts(batch.column("text"))):
                text = text.lower()  # of bytes: A to Z only
                blocks = max(1, -(-len(text) // block_bytes))
                for at in range(blocks):
                    slot.append(slots.setdefault(text[at * block_bytes:(at + 1) * block_bytes], len(slots)))
                    owner.append(row)
                    place.append(at)
                    count.append(blocks)
                    digests.append(None if at else hashlib.sha256(text).digest())
            order = np.argsort(slot, kind="stable")
            ends = np.cumsum(np.bincount(slot, minlength=len(slots)))
            owners = pa.array(np.array(owner)[order])
            places = pa.StructArray.from_arrays(
                [*(batch.column(c).take(owners) for c in ("row_id", "text_key", "doc_id")),
                 pa.array(np.array(place, dtype=np.int32)[order]), pa.array(np.array(count, dtype=np.int32)[order]),
                 pa.array(digests, pa.binary()).take(pa.array(order))], names=["row_id", "text_key", "doc_id", "place", "blocks", "digest"])
            first = batch.column("row_id")[0].as_py()  # no other batch has this row
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slots), first)), pa.array(np.arange(len(slots), dtype=np.int32)), pa.array(list(slots), pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), places)], names=["batch", "slot", "block", "places"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = f"struct<row_id: bigint, text_key: bigint, doc_id: {id_type}, place: int, blocks: int, digest: binary>"
    return docs.mapInArrow(cut, f"batch long, slot int, block binary, places array<{place}>")


def _paired(names: DataFrame) -> DataFrame:
    """One level up: the names of adjacent pairs, with half as many places."""
    at = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
    pairs = (names.groupBy("row_id", F.floor(F.col("place") / 2).cast("int").alias("place"))
             .agg(at(0).alias("first"), F.coalesce(at(1), F.lit(-1)).alias("second"),
                  F.max("text_key").alias("text_key"), F.max("doc_id").alias("doc_id"), F.max("digest").alias("digest"),
                  F.ceil(F.max("blocks") / 2).cast("int").alias("blocks")))
    distinct = _named(pairs.select("first", "second").distinct(), ["first", "second"])
    return pairs.join(distinct, ["first", "second"]).select(names.columns)


def copy_groups(docs: DataFrame, block_bytes: int = 16_384) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal but for the case of A to Z.

    One row for each input row: ``doc_id``; ``keep_id``, the group's largest doc_id; ``group_size``;
    ``kept``, true for one row of each group (of repeated rows with that id, any one);
    ``text_sha256`` of the lower-cased text. Null texts count as empty; null ids are below all others.
    ``text_key``, the 64-bit hash of the text as it stands, tells rows that repeat an id apart.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.xxhash64("text").alias("text_key"), "doc_id", "text")
    blocks = materialized(_blocks(rows, block_bytes), "exact_dedup", "distinct_blocks")
    named = _named(blocks.select("batch", "slot", "block"), ["block"]).select("batch", "slot", "name")
    named = blocks.select("batch", "slot", "places").join(named, ["batch", "slot"]).select("name", F.inline("places"))
    names = materialized(named.select("row_id", "text_key", "doc_id", "place", "blocks", "digest", "name"), "exact_dedup", "blocks")
    most = names.agg(F.max("blocks")).first()[0] or 1
    levels, done = names, [names.where("blocks = 1").withColumn("level", F.lit(0))]
    for level in range(1, (most - 1).bit_length() + 1):
        levels = materialized(_paired(levels.where("blocks > 1")), "exact_dedup", f"pairs_{level}")
        done.append(levels.where("blocks = 1").withColumn("level", F.lit(level)))
    texts = reduce(DataFrame.unionByName, done)
    groups = texts.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", F.negate("row_id").alias("row"))).alias("keep"), F.count("*").alias("group_size"))
    return texts.join(groups, ["level", "name"]).select(
        "text_key", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == -F.col("keep.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others) that ``copy_groups`` keeps: one of each group."""
    kept = (copy_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")))
    joined = docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id) & (F.xxhash64(docs.text) == kept.kept_key))
    copy = F.row_number().over(Window.partitionBy(kept.kept_id, kept.kept_key).orderBy(kept.kept_id))
    ranked = joined.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), copy.alias("copy"))
    return ranked.where("copy = 1").select("doc.*")

"""Lines that many documents share, such as menus, footers and licences, found and removed.

Line hashes are kept in sorted runs on levels, as in a log-structured merge tree. A batch of documents adds one
run of its own; once ``FAN_IN`` runs stand on a level they are compacted into one on the next, so each hash is
rewritten only a few times however many batches come. Lines that a run already knows to be common need no
further counting: the new batch is merge-anti-joined with the runs first. Runs are bucketed and sorted by hash,
so these joins shuffle the batch alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import byte_texts, pieces
from tidemark.session import work_dir

SPACE = b" \t\n\x0b\x0c\r"
#: The two halves of a line's 128-bit hash.
LINE = ["high", "low"]
FAN_IN = 4


class LineRuns:
    """How many documents hold each line, over all batches added so far."""

    def __init__(self, spark: SparkSession, min_documents: int):
        self.spark, self.min_documents = spark, min_documents
        self.folder = work_dir(spark, "line_runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def _sorted_run(self, lines: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, *LINE).write.bucketBy(self.buckets, *LINE).sortBy(*LINE)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return self.spark.table(name)

    def _summed(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*LINE).agg(F.sum("documents").alias("documents"))

    def add(self, lines: DataFrame) -> None:
        """Count the lines (high, low, documents) of a batch of new documents."""
        lines = self._summed([lines])
        for run in (run for level in self.levels for run in level):
            lines = lines.join(run.where(F.col("documents") >= self.min_documents), LINE, "left_anti")
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(self._sorted_run(lines))
            if len(self.levels[level]) < FAN_IN:
                return
            lines, self.levels[level] = self._summed(self.levels[level]), []

    def common(self) -> DataFrame:
        """The lines (high, low) that at least ``min_documents`` documents hold."""
        runs = [run for level in self.levels for run in level]
        return self._summed(runs).where(F.col("documents") >= self.min_documents).select(*LINE)


def line_places(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """Each distinct line of a piece of ``docs`` (doc_id, text) with the number of documents there that hold it and
    all its places, so a line of very many documents stays a few rows. ``batch`` deals the pieces out."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, piece in enumerate(pieces(rows, "text")):
            slots: dict[bytes, int] = {}
            slot, owner, at = [], [], []
            for row, text in enumerate(byte_texts(piece.column("text"))):
                for place, line in enumerate(text.split(b"\n")):
                    key = line.strip(SPACE).lower()  # of bytes: A to Z only
                    if len(key) >= min_chars and (min_chars < 2 or len(key.decode("utf-8", "replace")) >= min_chars):
                        slot.append(slots.setdefault(key, len(slots)))
                        owner.append(row)
                        at.append(place)
            if not slot:
                continue
            slot, owner = np.array(slot), np.array(owner)
            order = np.argsort(slot, kind="stable")
            slot, owner = slot[order], owner[order]
            new = np.diff(slot, prepend=-1) != 0
            starts = np.flatnonzero(new)
            documents = np.add.reduceat((new | (np.diff(owner, prepend=-1) != 0)).astype(np.int64), starts)
            hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, slots)), dtype="<i8").reshape(-1, 2)
            owners = pa.array(owner)
            places = pa.StructArray.from_arrays(
                [piece.column("doc_id").take(owners), piece.column("text_key").take(owners), pa.array(np.array(at, dtype=np.int32)[order])],
                names=["doc_id", "text_key", "line"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(documents),
                 pa.ListArray.from_arrays(pa.array(np.append(starts, len(slot)).astype(np.int32)), places),
                 pa.repeat((task + number) % batches, len(starts)).cast(pa.int32())], names=[*LINE, "documents", "places", "batch"])

    place = f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, text_key: bigint, line: int>"
    return docs.mapInArrow(cut, f"high bigint, low bigint, documents bigint, places array<{place}>, batch int")


def _without_lines(docs: DataFrame) -> DataFrame:
    """Remove the lines listed in the last column from each text."""
    kept = docs.columns[:-1]
    at_text = kept.index("text")

    def clean(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(rows, "text"):
            texts, before, dropped = [], [], []
            for text, gone in zip(byte_texts(piece.column(at_text)), piece.column(len(kept)).to_pylist()):
                lines = text.split(b"\n")
                before.append(len(lines))
                dropped.append(len(gone or ()))
                if gone:
                    gone = set(gone)
                    text = b"\n".join([line for place, line in enumerate(lines) if place not in gone])
                texts.append(text)
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == at_text else piece.column(c) for c in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                                             names=[*kept, "n_lines", "n_dropped"])

    return docs.mapInArrow(clean, T.StructType([*docs.schema.fields[:-1], T.StructField("n_lines", T.LongType()),
                                                T.StructField("n_dropped", T.LongType())]))


def without_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 6) -> DataFrame:
    """Drop every line of ``docs`` (doc_id, text, any others) that ``min_documents`` rows or more hold.

    Lines are equal if they are once white space at both ends is gone and A to Z are lower-cased; those of fewer
    than ``min_chars`` characters then always stay. Returns all rows and columns, with what is left of ``text`` and
    with ``n_lines`` (before) and ``n_dropped`` added; columns of those names are replaced. A null or empty text
    is one empty line and comes back empty. Repeated rows count as documents of their own. The rows are counted
    in ``batches`` parts, one after the other; the result doesn't depend on their number.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    path = f"{work_dir(spark, 'line_dedup')}/places"
    places = line_places(keyed, min_chars, batches)
    places.write.partitionBy("batch").parquet(path)
    places = spark.read.schema(places.schema).parquet(path)
    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        runs.add(places.where(F.col("batch") == batch).select(*LINE, "documents"))
    gone = (places.join(runs.common(), LINE, "left_semi").select(F.inline("places"))
            .groupBy(F.col("doc_id").alias("line_doc"), F.col("text_key").alias("line_text")).agg(F.collect_set("line").alias("line_gone")))
    docs = docs.drop("n_lines", "n_dropped")
    same = docs["doc_id"].eqNullSafe(gone["line_doc"]) & (F.xxhash64(docs["text"]) == gone["line_text"])
    return _without_lines(docs.join(gone, same, "left").select(*(docs[c] for c in docs.columns), gone["line_gone"]))


def line_report(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """How many lines each document had and lost, and a digest of what is left of it."""
    cleaned = without_common_lines(docs.select("doc_id", "text"), min_documents)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

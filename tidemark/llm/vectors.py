"""Nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its leaf. A query goes through
the tree best bin first: a priority queue holds the branches seen so far by the inner product of query
and centre, and the next leaf is always under the most promising one. How many leaves to visit is
calibrated: for some queries the exact neighbours are found among all vectors, and visits are widened
until enough of those neighbours lie in the visited leaves.

The number of leaves grows with the table. Large leaves are dealt out in parts, and a task holds the vectors of one part while queries stream past,
so neither a crowded leaf nor a large query set has to fit in memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialized


@dataclass
class Node:
    """A leaf with its number, or the centres of the branches below."""

    leaf: int = -1
    centres: np.ndarray | None = None
    below: list[Node] = field(default_factory=list)


class KMeansTree:
    """Hierarchical k-means over a sample of vectors."""

    def __init__(self, sample: np.ndarray, branches: int = 8, leaf_size: int = 64, seed: int = 42, rounds: int = 8):
        self.leaves = 0
        self.random = np.random.default_rng(seed)
        self.branches, self.leaf_size, self.rounds = branches, leaf_size, rounds
        self.root = self._grown(sample)

    def _grown(self, vectors: np.ndarray) -> Node:
        if len(vectors) > self.leaf_size:
            centres = vectors[self.random.choice(len(vectors), self.branches, replace=False)]
            for _ in range(self.rounds):
                nearest = _nearest(vectors, centres)
                used = np.unique(nearest)
                centres = np.stack([vectors[nearest == c].mean(axis=0) for c in used])
            nearest = _nearest(vectors, centres)
            used = np.unique(nearest)
            if len(used) > 1:
                return Node(centres=centres[used], below=[self._grown(vectors[nearest == c]) for c in used])
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre's branch, level by level."""
        leaves = np.zeros(len(vectors), dtype=np.int32)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if node.centres is None:
                leaves[rows] = node.leaf
            elif len(rows):
                nearest = _nearest(vectors[rows], node.centres)
                waiting.extend((child, rows[nearest == i]) for i, child in enumerate(node.below))
        return leaves

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, best bin first."""
        found, order, queue = [], 0, [(0.0, 0, self.root)]
        while queue and len(found) < most:
            _, _, node = heapq.heappop(queue)
            if node.centres is None:
                found.append(node.leaf)
                continue
            for score, child in zip((node.centres @ query).tolist(), node.below):
                order += 1
                heapq.heappush(queue, (-score, order, child))
        return found


def fitted_tree(sample: np.ndarray, rows: int, leaf_rows: int) -> KMeansTree:
    """A tree for a table of ``rows`` vectors, with leaves of about ``leaf_rows`` or fewer: 64 leaves at least,
    if the sample has enough vectors, and at most one for every 16 of its vectors."""
    few = max(64, len(sample) // 64)
    return KMeansTree(sample, leaf_size=max(16, min(few, len(sample) * leaf_rows // max(rows, 1))))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, summed in the same order for every pair, so that equal
    vectors have equal scores."""
    scores = np.zeros((len(queries), len(vectors)))
    for q, v in zip(queries.T, np.ascontiguousarray(vectors.T)):
        scores += np.multiply.outer(q, v)
    return scores


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """The rows whose ``embedding`` is neither null nor zero and has only finite components (and is of
    length ``size``), with an id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return kept if size is None else kept.where(F.size("embedding") == size)


def _best(filed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best pairs (query_id, vec_id, score, leaf) of each query: ``filed`` has vectors by leaf
    and part, ``visits`` the queries (vec_id, embedding) at each leaf and part that they visit."""
    keys = ["leaf", "part"]
    both = (filed.select(*keys, F.lit(False).alias("asks"), "vec_id", "embedding")
            .union(visits.select(*keys, F.lit(True).alias("asks"), "vec_id", "embedding"))
            .repartition(*keys).sortWithinPartitions(*keys, "asks", "vec_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, vectors = None, [], []
        for batch in batches:
            leaf, part, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            numbers, matrix = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
            new = (np.diff(leaf, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0) | (np.diff(asks.astype(int), prepend=-1) != 0)
            starts = np.flatnonzero(new)
            for start, end in zip(starts, [*starts[1:], len(leaf)]):
                if place != (leaf[start], part[start]):
                    place, ids, vectors = (leaf[start], part[start]), [], []
                if not asks[start]:
                    ids.append(numbers[start:end])
                    vectors.append(matrix[start:end])
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for at in range(start, end, 128):
                        asking = numbers[at:min(at + 128, end)]
                        scores = _products(matrix[at:at + len(asking)], vectors[0])
                        scores[asking[:, None] == ids[0]] = -np.inf
                        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ties: ids are in order
                        score = np.take_along_axis(scores, best, axis=1).ravel()
                        kept = score > -np.inf
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(asking, best.shape[1])[kept]), pa.array(ids[0][best.ravel()][kept]),
                             pa.array(score[kept]), pa.array(np.full(int(kept.sum()), place[0], dtype=np.int32))],
                            names=["query_id", "vec_id", "score", "leaf"])

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (both.mapInArrow(search, "query_id long, vec_id long, score double, leaf int")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
                       sample_size: int = 20_000, calibration_queries: int = 200, part_size: int = 8_192) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``vectors`` other than itself (both: vec_id
    long, embedding), as query_id, rank (from 1), vec_id, score.

    Nearest is the largest inner product; ties go to the smaller id. The tree is fitted on at most
    ``sample_size`` vectors (a larger sample allows more leaves), and visits are widened until the mean recall of ``calibration_queries``
    queries reaches ``recall``. Null, zero and non-finite vectors, and those of another length than the
    sample's usual one, take no part. Ids should be unique.
    """
    spark, vectors = vectors.sparkSession, vectors.select("vec_id", "embedding")
    sampled = usable(vectors).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toArrow()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sampled.num_rows:
        return empty
    rows = sampled.column(0).combine_chunks()
    lengths = np.array(rows.value_lengths())
    size = int(np.bincount(lengths).argmax())
    sample = _matrix(rows.filter(pa.array(lengths == size)))
    tree = spark.sparkContext.broadcast(fitted_tree(sample, vectors.count(), part_size))
    leaves = tree.value.leaves

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.value.assign(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "embedding", "leaf"])

    filed = materialized(usable(vectors, size).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                         .mapInArrow(file, "vec_id long, embedding array<double>, leaf int"), "neighbours", "filed")
    sizes = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf of the tree
    parts = F.expr(f"array({', '.join(str(-(-sizes.get(leaf, 0) // part_size)) for leaf in range(leaves))})")[F.col("leaf")]
    filed = filed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    asked = usable(queries, size).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    def visiting(some: DataFrame, most: int) -> DataFrame:
        """Queries with the leaves they visit in order, from 0."""
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = [tree.value.visits(q, most) for q in _matrix(batch.column("embedding"))]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                                     names=["vec_id", "embedding", "leaves"])
        return (some.mapInArrow(visit, "vec_id long, embedding array<double>, leaves array<int>")
                .select("vec_id", "embedding", F.posexplode("leaves").alias("visit", "leaf")))

    def at_parts(visits: DataFrame) -> DataFrame:
        return visits.where(parts > 0).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    trial = visiting(asked.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(calibration_queries), leaves)
    trial = materialized(trial, "neighbours", "trial")
    exact = _best(filed, at_parts(trial), k).select("query_id", "leaf")
    found = exact.join(trial.select(F.col("vec_id").alias("query_id"), "leaf", "visit"), ["query_id", "leaf"])
    within = np.zeros(leaves)
    for row in found.groupBy("visit").count().collect():
        within[row.visit] = row["count"]
    if not within.any():
        return empty
    most = int(np.searchsorted(np.cumsum(within) / within.sum(), recall)) + 1
    return _best(filed, at_parts(visiting(asked, most)), k).select("query_id", "rank", "vec_id", "score")

"""Whitening of embeddings along their first principal components.

The covariance is never built. Each step multiplies a few directions by it in one pass over the vectors: a task
centres its rows and returns one small sum. A Jacobi-Davidson iteration finds the leading eigenvectors from such
products. Its subspace grows by solutions of the projected correction equation, which a few steps of MINRES
solve; Rayleigh-Ritz picks the best directions in the subspace, and those whose residual is down to rounding
error are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import materialized

STEPS = 256
EPSILON = float(np.finfo(np.float64).eps)


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists are all equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(points: DataFrame, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``value(rows)`` over all batches of ``x``: added up in each task, then by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + value(matrix(batch.column("x")).astype(np.float64)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = points.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def _minres(product: Callable[[np.ndarray], np.ndarray], target: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Minimise the residuals of ``product(x) = target``, a symmetric system for each column, all in step."""
    dot = lambda a, b: np.einsum("ij,ij->j", a, b)
    ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    x, residual, p = np.zeros_like(target), target.copy(), target.copy()
    s = product(p)
    older, goal = [], tolerance * np.sqrt(dot(target, target))
    for _ in range(steps):
        older = [(p, s), *older[:1]]
        size = dot(s, s)
        alpha = ratio(dot(residual, s), size)
        x, residual = x + alpha * p, residual - alpha * s
        if (np.sqrt(dot(residual, residual)) <= goal).all():
            break
        p, s = s, product(s)
        for old_p, old_s in older:
            beta = ratio(dot(s, old_s), dot(old_s, old_s))
            p, s = p - beta * old_p, s - beta * old_s
    return x


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The directions that ``new`` adds to an orthonormal ``basis``."""
    kept = basis
    for column in new.T:
        start = np.linalg.norm(column)
        for _ in range(3):
            column = column - kept @ (kept.T @ column)
        if (size := np.linalg.norm(column)) > 1e-10 * start > 0:
            column = column / size
            column = column - kept @ (kept.T @ column)
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, basis.shape[1]:]


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, inner_steps: int = 6,
                         guards: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive matrix of ``size``
    rows, known only by its ``product`` with a few columns. Ends when all residuals are down to rounding error.

    ``guards`` more directions are improved along with the wanted ones: a product with more columns costs hardly
    more, and close eigenvalues then need far fewer products."""
    count = min(count, size)
    block = min(count + guards, size)
    basis = _orthonormal(np.random.default_rng(42).standard_normal((size, block)), np.zeros((size, 0)))
    images = product(basis)
    for step in range(STEPS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        ritz, ritz_images = basis @ turns[:, :block], images @ turns[:, :block]
        residuals = ritz_images - ritz * values[:block]
        open_ = np.linalg.norm(residuals, axis=0) > max(size, 32) * EPSILON * max(values[0], 0.0)
        if not open_[:count].any():
            return values[:count], ritz[:, :count]
        if basis.shape[1] >= size:  # nothing can be added: compute all images anew, free of added-up errors
            basis = np.linalg.qr(basis @ turns)[0]
            images = product(basis)
            continue
        if basis.shape[1] > 6 * block:
            basis, images = basis @ turns[:, :2 * block], images @ turns[:, :2 * block]
        shift, locked, wanted = values[:block][open_], ritz[:, ~open_], ritz[:, open_]

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - wanted * np.einsum("ij,ij->j", wanted, columns)

        corrections = _minres(lambda c: projected(product(projected(c)) - projected(c) * shift), projected(-residuals[:, open_]),
                              inner_steps, 0.5 ** (step + 1))
        new = _orthonormal(np.column_stack([corrections, residuals[:, open_]]), basis)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(step).standard_normal((size, 1)), basis)
        basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
    raise RuntimeError(f"no eigenvectors to double precision after {STEPS} steps")


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Project ``vectors`` on their leading principal components, each with variance 1.

    Components are taken to whole steps of 1 / ``scale``; each distinct vector then counts once towards mean and
    covariance. Returns, for each row and component, the other columns of ``vectors`` with ``component`` (from 1,
    by falling variance), ``n`` (distinct vectors), ``deviation`` (the exact squared distance from the mean, times
    n squared), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far
    the covariance of ``whitened`` is from the identity); columns of those names are replaced.

    Vectors that are null, hold null or non-finite entries, or have another length than most (ties: the longest)
    take no part. Components without variance are left out, so equal vectors alone give no rows.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    added = T.StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    rest = [c for c in vectors.columns if c != vector and c not in added.names]
    schema = T.StructType([*(vectors.schema[c] for c in rest), *added])
    common = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = common["size"]
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint"))
    usable = usable.where(F.size(vector) == size).select(*rest, steps.alias("x"))

    points = materialized(usable.select("x").distinct(), "whitening", "points")
    sums = (points.select(F.posexplode("x").alias("place", "c")).groupBy("place")
            .agg(F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(38,0)")).alias("sum")).orderBy("place").collect())
    n, total = sums[0]["n"], [int(s["sum"]) for s in sums]
    mean = np.array([s / n for s in total])
    product = lambda w: _summed(points, lambda x: (x - mean).T @ ((x - mean) @ w)).reshape(w.shape) / n
    values, axes = leading_eigenvectors(product, size, components)
    found = int((values > size * EPSILON * max(values[0], 0.0)).sum())
    values, axes = values[:found], axes[:, :found] / np.sqrt(values[:found])
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ axes
        return np.concatenate([[((x - mean) ** 2).sum()], y.sum(axis=0), (y.T @ y).ravel()])

    spread, *others = _summed(points, moments) / n
    centre, square = np.array(others[:found]), np.array(others[found:]).reshape(found, found)
    explained = values / spread
    error = float(np.abs(square - np.outer(centre, centre) - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, total))
            whole = np.int64 if size * largest ** 2 < 1 << 63 else object  # Python's integers where 64 bits may not do
            deviation = ((n * x.astype(whole) - np.array(total, dtype=whole)) ** 2).sum(axis=1)
            rows = pa.array(np.repeat(np.arange(len(x)), found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in rest), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 pa.repeat(n, len(rows)).cast(pa.int64()), pa.array(deviation.tolist(), pa.int64()).take(rows),
                 pa.array(((x - mean) @ axes).ravel()), pa.array(np.tile(explained, len(x))), pa.repeat(error, len(rows))],
                names=schema.names)

    return usable.mapInArrow(project, schema)

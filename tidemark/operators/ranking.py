"""Global ranks and running sums without a single-partition window.

A window with no ``partitionBy`` (or one partitioned by a low-cardinality column such as a
binary label or a model version) runs in one task per partition value. These helpers
range-partition the rows into slices instead, compute the local rank or sum inside each
slice, and add the totals of the preceding slices, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialized


def slice_count(df: DataFrame, slices: int | None) -> int:
    """As many slices as the session has shuffle partitions; results don't depend on the number."""
    return slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slices(df: DataFrame, order_cols, slices: int | None) -> DataFrame:
    """The rows with the number of their slice, written and read back: a range shuffle samples its
    boundaries anew each time it runs, so the ranks and the totals must come from one run of it."""
    sliced = df.repartitionByRange(slice_count(df, slices), *order_cols).withColumn("_slice", F.spark_partition_id())
    return materialized(sliced, "ranking", "slices")


def global_rank(df: DataFrame, order_col: str, slices: int | None = None) -> DataFrame:
    """Add ``_rank``: the 1-based ascending rank by ``order_col`` (ties in any order)."""
    sliced = _slices(df, [F.col(order_col)], slices)
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_slice").orderBy(F.col(order_col))
    return (sliced.withColumn("_local", F.row_number().over(local))
            .join(F.broadcast(offsets), "_slice")
            .withColumn("_rank", F.col("_local") + F.col("_offset"))
            .drop("_slice", "_local", "_offset"))


def running_sums(df: DataFrame, group_cols, order_col: str, value_cols, slices: int | None = None) -> DataFrame:
    """Add ``cum_<v>`` for each value column: the sum over rows of the same group with
    ``order_col`` at or below this row's (rows must be unique per group and order value)."""
    group_cols, value_cols = list(group_cols), list(value_cols)
    sliced = _slices(df, [F.col(c) for c in group_cols] + [F.col(order_col)], slices)
    local_w = (Window.partitionBy("_slice", *group_cols).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced
    for v in value_cols:
        local = local.withColumn(f"_l_{v}", F.sum(v).over(local_w))
    totals = sliced.groupBy("_slice", *group_cols).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *group_cols,
                            *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                              for v in value_cols])
    out = local.join(F.broadcast(offsets), ["_slice", *group_cols])
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.col(f"_l_{v}") + F.col(f"_o_{v}"))
    return out.drop("_slice", *[f"_l_{v}" for v in value_cols], *[f"_o_{v}" for v in value_cols])

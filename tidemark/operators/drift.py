"""How far two samples of numbers lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import running_sums


def feature_values(rows: DataFrame, by: list[str], features) -> DataFrame:
    """One row for each row and feature (``by``, feature, value) in single precision; NaN counts as missing."""
    value = lambda name: F.nanvl(F.col(name).cast("float"), F.lit(None).cast("float"))
    entries = F.array(*[F.struct(F.lit(name).alias("feature"), value(name).alias("value")) for name in features])
    return rows.select(*by, F.inline(entries))


def largest_distance(reference: DataFrame, samples: DataFrame, by: str) -> DataFrame:
    """The two-sample Kolmogorov-Smirnov distance of each group of ``samples`` (``by``, feature, value) from
    ``reference`` (feature, value): the largest gap between the shares of values up to any number.

    Equal values are counted first, so ties cost one row, and running totals come from range-partitioned slices,
    so no feature is sorted in one task. The groups, such as weeks, are few: their names pass through the driver
    and the reference's counts are repeated for each. A group without values, or without a reference, is left out.
    """
    count = F.count("*")
    groups = [r[0] for r in samples.where("value IS NOT NULL").select(by).distinct().collect()]
    if not groups:
        return samples.select(by, "feature", F.col("value").cast("double").alias("distance")).where("false")
    ours = (reference.where("value IS NOT NULL").groupBy("feature", "value").agg(count.alias("expected"), F.lit(0).cast("bigint").alias("found"))
            .withColumn(by, F.explode(F.array(*map(F.lit, groups)))))
    theirs = samples.where("value IS NOT NULL").groupBy(by, "feature", "value").agg(F.lit(0).cast("bigint").alias("expected"), count.alias("found"))
    counts = ours.unionByName(theirs).groupBy(by, "feature", "value").agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    summed = running_sums(counts, [by, "feature"], "value", ["expected", "found"])
    totals = counts.groupBy(by, "feature").agg(F.sum("expected").alias("all_expected"), F.sum("found").alias("all_found"))
    gap = F.abs(F.col("cum_expected") / F.col("all_expected") - F.col("cum_found") / F.col("all_found"))
    return (summed.join(totals.where("all_expected > 0 AND all_found > 0"), [by, "feature"])
            .groupBy(by, "feature").agg(F.max(gap).alias("distance")))

"""Row-level quality rules, quarantine and the run's quality gate.

Every rule is evaluated for every row (none stops early); a row's violations are the sorted
list of (column, check) pairs it fails. Row failures never raise; an empty batch is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import spec

MIN_TIME = "2000-01-01 00:00:00"
FEATURE_BOUND = 50.0
DEFAULT_NOW = "2026-04-01 00:00:00"

VIOLATION = "struct<column:string,check:string>"


def _v(cond: str, column: str, check: str) -> str:
    return f"CASE WHEN {cond} THEN named_struct('column', '{column}', 'check', '{check}') END"


def with_copies(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the rows sharing this row's key in the batch (0 for a null key).

    The counts are an aggregate, combined map-side, joined back on the key; a key held by a
    large share of the rows is one count row, and adaptive execution can split its rows on the
    batch side of the join (a window partitioned by the key would sort them all in one task).
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_copy_key"))
              .agg(F.count(F.lit(1)).alias(name)))
    joined = df.join(counts, F.col(key) == F.col("_copy_key"), "left")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce(F.col(name), F.lit(0)).alias(name))


def flag_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Mark every copy of a key that repeats within the batch, not all but the first."""
    return with_copies(df, key, "copies").withColumn("duplicated", F.col("copies") > 1)


def _ts_sql(value) -> str:
    return f"TIMESTAMP '{str(value).replace('T', ' ')}'"


def _time_rules(col: str, now) -> list[str]:
    return [
        _v(f"{col} IS NULL", col, "not_null"),
        _v(f"{col} < TIMESTAMP '{MIN_TIME}'", col, "min"),
        _v(f"{col} > {_ts_sql(now)} + INTERVAL 1 DAY", col, "max"),
    ]


def _id_rules() -> list[str]:
    return [
        _v("event_id IS NULL", "event_id", "not_null"),
        _v("_copies > 1", "event_id", "unique"),
        _v("entity_id IS NULL", "entity_id", "not_null"),
    ]


def _collect(rules: list[str]) -> Column:
    return F.expr("array_sort(array_compact(array(" + ", ".join(rules) + ")))")


def feature_rules(flat: DataFrame, now=DEFAULT_NOW, features=spec.FEATURES,
                  ts_col: str = "event_timestamp") -> DataFrame:
    """Add ``violations`` and ``valid`` to a flat feature batch.

    Rules: event_id not_null and unique (every copy fails); entity_id not_null; the timestamp
    not_null, min (before 2000-01-01) and max (after now + 1 day); each feature not_null (null,
    absent or NaN) and in_range (outside [-50, 50], both ends valid; NaN fails only not_null).
    The rule list is one SQL expression, evaluated for every row without stopping early.
    """
    rules = _id_rules() + _time_rules(ts_col, now)
    b = FEATURE_BOUND
    for f in features:
        rules.append(_v(f"({f} IS NULL OR isnan({f}))", f, "not_null"))
        rules.append(_v(f"(NOT isnan({f}) AND ({f} < -{b} OR {f} > {b}))", f, "in_range"))
    return (with_copies(flat, "event_id", "_copies")
            .withColumn("violations", _collect(rules))
            .withColumn("valid", F.size("violations") == 0)
            .drop("_copies"))


def label_rules(labels: DataFrame, now=DEFAULT_NOW, ts_col: str = "label_timestamp") -> DataFrame:
    """Add ``violations`` and ``valid`` to a label batch: the id and time rules plus target
    not_null and in_set (0 or 1)."""
    rules = _id_rules() + _time_rules(ts_col, now) + [
        _v("target IS NULL", "target", "not_null"),
        _v("target IS NOT NULL AND target NOT IN (0, 1)", "target", "in_set"),
    ]
    return (with_copies(labels, "event_id", "_copies")
            .withColumn("violations", _collect(rules))
            .withColumn("valid", F.size("violations") == 0)
            .drop("_copies"))


def quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a checked batch into (kept rows, quarantined rows with their violations)."""
    kept = checked.where(F.col("valid")).drop("violations", "valid")
    held = checked.where(~F.col("valid")).drop("valid")
    return kept, held


def validation_summary(checked: DataFrame) -> DataFrame:
    """One row: total, valid and invalid rows (a row counts once however many rules it fails)
    and the invalid fraction rounded half-even to 6 places (0 when empty), plus the
    unrounded fraction the gate uses."""
    agg = checked.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_if(F.col("valid")).alias("valid_rows"))
    frac = F.coalesce(F.try_divide(F.col("invalid_rows"), F.col("total_rows")), F.lit(0.0)).cast("double")
    return (agg.withColumn("invalid_rows", F.col("total_rows") - F.col("valid_rows"))
            .withColumn("invalid_fraction_exact", frac)
            .withColumn("invalid_fraction", F.bround(frac, 6)))


def validation_failures(checked: DataFrame) -> DataFrame:
    """Failure count per (column, check): a row counts once per rule it fails."""
    return (checked.select(F.explode("violations").alias("v"))
            .groupBy(F.col("v.column").alias("column"), F.col("v.check").alias("check"))
            .agg(F.count(F.lit(1)).alias("failure_count")))


def gate_passed(features_fraction: Column, labels_fraction: Column, max_invalid: float = 0.05) -> Column:
    """The run may proceed unless either unrounded invalid fraction is strictly above the limit."""
    return ~((features_fraction > F.lit(max_invalid)) | (labels_fraction > F.lit(max_invalid)))

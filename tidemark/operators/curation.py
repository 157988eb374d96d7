"""Incremental curation: arrival-time extracts, lake zones, typed silver rows, idempotent
curated inserts with lineage, training records, watermarks and the run ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.columns import ts_lit
from tidemark.operators.ingest import insert_if_absent

EPOCH = "1970-01-01 00:00:00"


def incremental_extract(landing: DataFrame, lo, hi, ts: str = "ingested_at") -> DataFrame:
    """Rows with ``lo < ts <= hi``: exclusive below and inclusive above, so consecutive windows
    neither overlap nor leave a gap. Both bounds are literals, so the filter reaches the scan."""
    return landing.where((F.col(ts) > ts_lit(lo)) & (F.col(ts) <= ts_lit(hi)))


def safe_run_id(run_id: str) -> str:
    """Run ids become path segments: ':' and '+' are replaced by '_'."""
    return run_id.replace(":", "_").replace("+", "_")


def run_date(hi) -> str:
    """The partition date of a run is the UTC date of its upper bound, not of any event."""
    if isinstance(hi, dt.datetime):
        if hi.tzinfo is not None:
            hi = hi.astimezone(dt.timezone.utc)
        return hi.date().isoformat()
    return str(hi).replace("T", " ")[:10]


def zone_path(root: str, zone: str, dataset: str, hi, run_id: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{dataset}/dt={run_date(hi)}/run_id={safe_run_id(run_id)}"


def write_zone(df: DataFrame, root: str, zone: str, dataset: str, hi, run_id: str) -> str:
    """Write one run's dataset under ``zone/dataset/dt=<date of hi>/run_id=<run id>``. A rerun
    overwrites only its own directory."""
    path = zone_path(root, zone, dataset, hi, run_id)
    df.write.mode("overwrite").parquet(path)
    return path


def read_zone(spark: SparkSession, root: str, zone: str, dataset: str) -> DataFrame:
    """Read every run of a zone dataset; ``dt`` and ``run_id`` come from the path."""
    base = f"{root.rstrip('/')}/{zone}/{dataset}"
    return spark.read.option("basePath", base).parquet(base)


def gold_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/gold/training/run_id={safe_run_id(run_id)}"


def write_gold(records: DataFrame, root: str, run_id: str) -> str | None:
    """Write this run's new training records (features nested) with no date partition;
    nothing at all when there are none."""
    if records.isEmpty():
        return None
    path = gold_path(root, run_id)
    records.write.mode("overwrite").parquet(path)
    return path


def strict_cast(c: str, type_: str) -> Column:
    """Cast text or numbers to ``type_``; text that does not convert fails the job."""
    return F.expr(f"CASE WHEN `{c}` IS NOT NULL AND try_cast(`{c}` AS {type_}) IS NULL "
                  f"THEN raise_error(concat('cannot convert {c} value ', cast(`{c}` AS string), ' to {type_}')) "
                  f"ELSE try_cast(`{c}` AS {type_}) END")


def to_silver(df: DataFrame, features=spec.FEATURES, time_cols=("event_timestamp", "label_timestamp"),
              order_by: str = "event_id") -> DataFrame:
    """Silver types: features double, target integer, times timestamp (UTC); numeric text is
    accepted, other text fails. Rows are ordered by ``order_by`` for the written file."""
    out = []
    for c in df.columns:
        if c in features:
            out.append(strict_cast(c, "double").alias(c))
        elif c == "target":
            out.append(strict_cast(c, "int").alias(c))
        elif c in time_cols:
            out.append(strict_cast(c, "timestamp").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out).orderBy(order_by)


def curate_with_lineage(rows: DataFrame, curated_keys: DataFrame, run_id: str, loaded_at=None,
                        key: str = "event_id") -> DataFrame:
    """The rows whose key is not yet curated, stamped with ``source_run_id`` and ``loaded_at``.
    A row keeps the id of the first run that loaded it; a rerun adds nothing."""
    loaded_at = F.current_timestamp() if loaded_at is None else loaded_at
    marked = insert_if_absent(rows, curated_keys, [key], [F.col(key)])
    return (marked.where("inserted").drop("inserted")
            .withColumn("source_run_id", F.lit(run_id))
            .withColumn("loaded_at", loaded_at))


def join_features_labels(features: DataFrame, labels: DataFrame, key: str = "entity_id") -> DataFrame:
    """Every (feature, label) pair of the same entity, with no time condition."""
    f = features.select(F.col(key), F.col("event_id").alias("feature_event_id"), "event_timestamp",
                        "schema_version")
    lab = labels.select(F.col(key), F.col("event_id").alias("label_event_id"), "target")
    return f.join(lab, key, "inner").select(key, "feature_event_id", "label_event_id", "event_timestamp",
                                            "target", "schema_version")


def earliest_pairs(features: DataFrame, labels: DataFrame, key: str = "entity_id",
                   feature_cols=("schema_version",)) -> DataFrame:
    """One pair per entity that has both: its earliest feature (event_timestamp, then event_id)
    with its earliest label (label_timestamp, then event_id).

    Equal to choosing from all pairs of the inner join, but computed as two aggregates and an
    equi-join of one row per entity, so an entity with a long history never multiplies out.
    """
    fcols = [c for c in feature_cols if c in features.columns]
    first_f = features.groupBy(key).agg(F.min_by(
        F.struct(F.col("event_id").alias("feature_event_id"), "event_timestamp", *fcols),
        F.struct("event_timestamp", "event_id")).alias("_f"))
    first_l = labels.groupBy(key).agg(F.min_by(
        F.struct(F.col("event_id").alias("label_event_id"), "target"),
        F.struct("label_timestamp", "event_id")).alias("_l"))
    return first_f.join(first_l, key, "inner").select(key, "_f.*", "_l.*")


def new_training_records(features: DataFrame, labels: DataFrame, existing_entities: DataFrame | None,
                         key: str = "entity_id", candidates: DataFrame | None = None,
                         feature_cols=("schema_version",)) -> DataFrame:
    """One new record per entity that has a feature and a label and no record yet.

    ``candidates`` (entities touched by this run) restricts the work to entities that can
    have changed; the accumulated tables are semi-joined to them before aggregating.
    """
    if candidates is not None:
        cand = candidates.select(key).distinct()
        if existing_entities is not None:
            cand = cand.join(existing_entities.select(key), key, "left_anti")
        features = features.join(cand, key, "left_semi")
        labels = labels.join(cand, key, "left_semi")
    pairs = earliest_pairs(features, labels, key, feature_cols)
    if existing_entities is not None:
        pairs = pairs.join(existing_entities.select(key), key, "left_anti")
    return pairs.select(key, "feature_event_id", "label_event_id", "event_timestamp", "target",
                        *[c for c in feature_cols if c in features.columns])


def advance_watermark(stored: DataFrame, proposals: DataFrame) -> DataFrame:
    """Per pipeline: the greater of the stored value (1970-01-01 if absent) and the proposed one
    (the stored one if none). Never moves backward; applying the same proposals twice changes
    nothing."""
    s = stored.select("pipeline_name", F.col("watermark").alias("_stored"))
    p = proposals.groupBy("pipeline_name").agg(F.max("watermark").alias("_proposed"))
    j = s.join(p, "pipeline_name", "full")
    stored_or_epoch = F.coalesce(F.col("_stored"), F.lit(EPOCH).cast("timestamp"))
    return j.select("pipeline_name",
                    F.greatest(stored_or_epoch, F.coalesce(F.col("_proposed"), stored_or_epoch)).alias("watermark"))


def watermark_of(watermarks: DataFrame, name: str) -> Column:
    """A stored watermark as a scalar subquery (1970-01-01 when absent)."""
    v = watermarks.where(F.col("pipeline_name") == name).agg(F.max("watermark")).scalar()
    return F.coalesce(v, F.lit(EPOCH).cast("timestamp"))


def fold_ledger(records: DataFrame, columns: list[str], error_limit: int = 2000) -> DataFrame:
    """One current row per run from partial write records.

    Each column takes the value of the latest record (by ``written_at``) that supplies it;
    ``status`` comes from the latest record. A run whose latest status is ``success`` has no
    error; otherwise the latest supplied error is cut to ``error_limit`` characters.
    """
    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("written_at"))).alias(c)

    value_cols = [c for c in columns if c not in ("run_id", "status", "error_message")]
    folded = records.groupBy("run_id").agg(
        F.max_by("status", "written_at").alias("status"),
        latest("error_message"),
        *[latest(c) for c in value_cols])
    err = F.when(F.col("status") == "success", F.lit(None).cast("string")) \
        .otherwise(F.substring(F.col("error_message"), 1, error_limit))
    return folded.withColumn("error_message", err)


def duration_seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)

"""Bulk import of labelled rows as events: each row becomes one feature event and one label
event with sequential ids that continue after the largest index already imported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.columns import any_missing, ts_lit
from tidemark.operators.ranking import global_rank

IMPORT_SOURCE = "csv_import"


def next_start_index(existing_entity_ids: DataFrame, prefix: str, col: str = "entity_id"):
    """The largest index among ids ``<prefix>-<digits>`` plus one (0 for none), as a Column
    (a scalar subquery)."""
    pattern = f"^{prefix}-([0-9]+)$"
    top = existing_entity_ids.select(F.regexp_extract(F.col(col), pattern, 1).alias("_d")).where(
        F.col("_d") != "").agg(F.max(F.col("_d").cast("bigint"))).scalar()
    return F.coalesce(top + 1, F.lit(0).cast("bigint"))


def records_to_events(rows: DataFrame, order_by: str, prefix: str = "imp", start_index=0,
                      start_time="2026-02-02 00:00:00", features=spec.FEATURES, label_col: str = "target") -> DataFrame:
    """Complete rows (no missing feature), ordered by ``order_by``, get index = start + rank - 1
    and give two events each: kind 'feature' (``feat-<entity>``) and kind 'label'
    (``label-<entity>``, the truncated label as target), both at start_time + index seconds.
    The entity id is ``<prefix>-<index>`` zero-padded to 9 digits, never cut."""
    complete = rows.where(~any_missing(features))
    ranked = global_rank(complete, order_by)
    start = start_index if hasattr(start_index, "alias") else F.lit(int(start_index)).cast("bigint")
    idx = (start + F.col("_rank") - 1).cast("bigint")
    based = (ranked.withColumn("index", idx)
             .withColumn("entity_id", F.concat(F.lit(f"{prefix}-"), F.format_string("%09d", F.col("index"))))
             .withColumn("event_time", ts_lit(start_time) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                                                F.col("index"))))
    feats = based.select(F.lit("feature").alias("kind"), F.concat(F.lit("feat-"), "entity_id").alias("event_id"),
                         "entity_id", "event_time", F.lit(None).cast("int").alias("target"), "index",
                         F.create_map(*[x for f in features for x in (F.lit(f), F.col(f).cast("double"))])
                         .alias("features"))
    labels = based.select(F.lit("label").alias("kind"), F.concat(F.lit("label-"), "entity_id").alias("event_id"),
                          "entity_id", "event_time", F.col(label_col).cast("int").alias("target"), "index",
                          F.lit(None).cast("map<string,double>").alias("features"))
    return feats.unionByName(labels)


def landing_feature_rows(events: DataFrame, ingested_at=None) -> DataFrame:
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    return events.where(F.col("kind") == "feature").select(
        "event_id", "entity_id", F.col("event_time").alias("event_timestamp"),
        F.lit(spec.DEFAULT_SCHEMA_VERSION).alias("schema_version"), F.lit(IMPORT_SOURCE).alias("source"),
        "features", F.md5("event_id").alias("trace_id"), F.lit(None).cast("int").alias("kafka_partition"),
        F.col("index").alias("kafka_offset"), ingested_at.alias("ingested_at"))


def landing_label_rows(events: DataFrame, ingested_at=None) -> DataFrame:
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    return events.where(F.col("kind") == "label").select(
        "event_id", "entity_id", "target", F.col("event_time").alias("label_timestamp"),
        F.lit(spec.DEFAULT_SCHEMA_VERSION).alias("schema_version"), F.lit(None).cast("int").alias("kafka_partition"),
        F.col("index").alias("kafka_offset"), ingested_at.alias("ingested_at"))


def import_events(events: DataFrame, feature_landing: DataFrame, label_landing: DataFrame):
    """(new feature rows, new label rows): events whose id is not yet landed."""
    f = landing_feature_rows(events).join(feature_landing.select("event_id"), "event_id", "left_anti")
    lab = landing_label_rows(events).join(label_landing.select("event_id"), "event_id", "left_anti")
    return f, lab

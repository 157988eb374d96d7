"""Importing the labelled collider dataset as events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import imports as im
from tidemark.session import work_dir
from tidemark.sources.tables import read_or_empty, read_table

LANDING_FEATURES = ("event_id string, entity_id string, event_timestamp timestamp, schema_version string, "
                    "source string, features map<string,double>, trace_id string, kafka_partition int, "
                    "kafka_offset bigint, ingested_at timestamp")
LANDING_LABELS = ("event_id string, entity_id string, target int, label_timestamp timestamp, schema_version string, "
                  "kafka_partition int, kafka_offset bigint, ingested_at timestamp")


def collider_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "collider_rows")
    label = F.col("label")
    return rows.withColumn("target", F.when(label >= 0, F.floor(label)).otherwise(F.ceil(label)).cast("int"))


def records_to_events(spark: SparkSession, tables_dir: str, prefix: str = "imp") -> DataFrame:
    """Every complete collider row as a feature event and a label event, numbered from 0."""
    events = im.records_to_events(collider_records(spark, tables_dir), "line_no", prefix, 0)
    return events.select("kind", "event_id", "entity_id", "event_time", "target")


def import_into_landing(spark: SparkSession, scanned: DataFrame, landing_root: str, order_by: str,
                        prefix: str = "imp", start_index=None) -> DataFrame:
    """Convert scanned labelled rows to events and append the ones not yet landed to the
    feature and label landing tables under ``landing_root``; returns this import's events."""
    fl = read_or_empty(spark, f"{landing_root}/feature_landing", LANDING_FEATURES)
    ll = read_or_empty(spark, f"{landing_root}/label_landing", LANDING_LABELS)
    start = im.next_start_index(fl, prefix) if start_index is None else start_index
    events = im.records_to_events(scanned, order_by, prefix, start)
    path = f"{work_dir(spark, 'import_events')}/events"
    events.write.mode("overwrite").parquet(path)
    events = spark.read.parquet(path)
    new_f, new_l = im.import_events(events, fl, ll)
    new_f.write.mode("append").parquet(f"{landing_root}/feature_landing")
    new_l.write.mode("append").parquet(f"{landing_root}/label_landing")
    return events


def landed_events(spark: SparkSession, landing_root: str) -> DataFrame:
    f = spark.read.parquet(f"{landing_root}/feature_landing").select(
        F.lit("feature").alias("kind"), "event_id", "entity_id", F.lit(None).cast("int").alias("target"))
    lab = spark.read.parquet(f"{landing_root}/label_landing").select(
        F.lit("label").alias("kind"), "event_id", "entity_id", "target")
    return f.unionByName(lab)

"""Streaming jobs over a tables folder: each table is read as a stream (explicit schema) and
processed to the end of the available input; results are read from the state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.features import online_snapshot
from tidemark.plans.lake import Lake
from tidemark.plans.scoring import champion
from tidemark.session import work_dir
from tidemark.streaming import curation as sc
from tidemark.streaming import ingest as si
from tidemark.streaming import rates as sr
from tidemark.streaming import scoring as ss
from tidemark.streaming.sources import MESSAGE_SCHEMA, table_file_stream

REQUEST_SCHEMA = ("request_id string, entity_id string, features map<string,double>, trace_id string, "
                  "requested_at timestamp")


def run_ingest(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str | None = None,
               stop_after_batches: int | None = None, arrival: str | None = None) -> str:
    si.start_ingest(stream, f"{root}/state", checkpoint or f"{root}/checkpoint", stop_after_batches, arrival)
    return f"{root}/state"


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the message log as a stream; one row per distinct message with its outcome."""
    root = work_dir(spark, "ingest_stream")
    state = run_ingest(spark, table_file_stream(spark, tables_dir, "stream_messages", MESSAGE_SCHEMA), root)
    return si.ingest_log(spark, state).select("topic", "kafka_partition", "kafka_offset", "event_id", "outcome",
                                              "reason")


def event_rates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic per minute of broker time, counted on the stream with a 10-minute
    lateness bound."""
    root = work_dir(spark, "event_rates_stream")
    sr.start_rates(table_file_stream(spark, tables_dir, "stream_messages", MESSAGE_SCHEMA), f"{root}/state",
                   f"{root}/checkpoint")
    return sr.current_counts(spark, f"{root}/state")


def stream_late_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training records kept current on the streams of landed features and labels."""
    root = work_dir(spark, "stream_late_labels")
    events = sc.landed_events(table_file_stream(spark, tables_dir, "feature_landing", sc.FEATURE_LANDING_SCHEMA),
                              table_file_stream(spark, tables_dir, "label_landing", sc.LABEL_LANDING_SCHEMA))
    sc.start_late_labels(events, f"{root}/state", f"{root}/checkpoint")
    return sc.late_label_records(spark, f"{root}/state")


def stream_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-value snapshot kept current on the stream of landed features."""
    root = work_dir(spark, "stream_materialize")
    sc.start_materialize(table_file_stream(spark, tables_dir, "feature_landing", sc.FEATURE_LANDING_SCHEMA),
                         f"{root}/state", f"{root}/checkpoint")
    return Lake(spark, f"{root}/state").snapshot(sc.SNAPSHOT).select("entity_id", "event_id", "event_timestamp")


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests scored as a stream with the champion, logged and published."""
    root = work_dir(spark, "stream_score")
    champion(spark, tables_dir, registry_root=f"{root}/registry")
    snap_path = f"{root}/snapshot"
    online_snapshot(spark, tables_dir).write.mode("overwrite").parquet(snap_path)
    requests = table_file_stream(spark, tables_dir, "score_requests", REQUEST_SCHEMA)
    ss.start_scoring(requests, f"{root}/state", f"{root}/registry", snap_path, f"{root}/checkpoint")
    return Lake(spark, f"{root}/state").read_or_empty("outcomes", ss.OUTCOMES).select(
        "request_id", "source", "outcome", "model_version", "prediction_id")

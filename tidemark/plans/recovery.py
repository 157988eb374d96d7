"""Working from the message log alone: replaying dead letters, rebuilding every table, timing the ingest."""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import ingest as io
from tidemark.plans import curation
from tidemark.plans.lake import Lake
from tidemark.plans.streams import run_ingest
from tidemark.session import materialized, work_dir
from tidemark.streaming import ingest as si
from tidemark.streaming.sources import MESSAGE_SCHEMA, table_file_stream

log = logging.getLogger(__name__)

RECORD_SCHEMA = ("entity_id string, feature_event_id string, label_event_id string, event_timestamp timestamp, target int, "
                 "run_bound timestamp")


def stored_payloads(letters: DataFrame) -> DataFrame:
    """The messages that dead letters were made from. A letter stores a null payload as empty text; its reason
    tells the two apart."""
    payload = F.when(F.col("reason") != spec.EMPTY_MESSAGE, F.unbase64("raw_value_base64"))
    return letters.select(F.col("original_topic").alias("topic"), F.col("original_partition").alias("kafka_partition"),
                          F.col("original_offset").alias("kafka_offset"), payload.alias("payload"))


def reprocess_dead_letters(spark: SparkSession, state_root: str, run: str) -> DataFrame:
    """Check the dead letters of an ingest again, ignoring undeclared fields, and land what is now valid.

    One row for each dead letter with its ``outcome``: ``landed``; ``duplicate_skipped`` if its event id has landed
    before or a dead letter at a lower position has it too; else ``rejected``, with the ``reason``. Outcomes are
    written under ``reprocessed/<run>`` before anything lands, so a run that was stopped goes on with them.
    Landed rows are never changed; what is still rejected stays a dead letter, as do the letters of landed events,
    which a further run skips.
    """
    lake, rel = Lake(spark, state_root), f"reprocessed/{run}"
    if not lake.exists(rel):
        decoded = materialized(io.decode_messages(stored_payloads(si.dead_letters(spark, state_root)), tolerant=True).drop("payload"),
                               "reprocess", "decoded")
        landed = [si.landing(spark, state_root, topic).select(F.lit(topic).alias("topic"), "event_id", F.lit(True).alias("known")) for topic in si.LANDING]
        first = decoded.where("reason IS NULL").groupBy("topic", "event_id").agg(F.min(F.struct(*si.POSITION)).alias("first"))
        judged = (decoded.join(landed[0].union(landed[1]), ["topic", "event_id"], "left").join(first, ["topic", "event_id"], "left"))
        outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("known") | (F.struct(*si.POSITION) != F.col("first")), spec.DUPLICATE_SKIPPED)
                   .otherwise("landed"))
        judged.select(*decoded.columns, outcome.alias("outcome")).write.mode("overwrite").parquet(lake.path(rel))
    outcomes = spark.read.parquet(lake.path(rel))
    for topic in si.LANDING:
        table = si.landing_state(lake, topic)
        rows = io.landing_rows(outcomes.where("outcome = 'landed'"), topic)
        table.append(rows.join(table.beside(rows).select("event_id"), "event_id", "left_anti"))
    return outcomes.select(*io.MESSAGE_KEY, "outcome", "reason", "event_id")


def dead_letter_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the message log, then give its dead letters a second chance under the tolerant contract."""
    state = run_ingest(spark, table_file_stream(spark, tables_dir, "stream_messages", MESSAGE_SCHEMA), work_dir(spark, "dead_letter_reprocess"))
    return reprocess_dead_letters(spark, state, "tolerant")


def weekly_bounds_of(tables: list[DataFrame], first="2026-02-09 00:00:00") -> list[dt.datetime]:
    """Weekly upper bounds from ``first`` until every arrival is covered; none without rows."""
    arrivals = [last for last in (t.agg(F.max("ingested_at").cast("string")).first()[0] for t in tables) if last]
    bound, bounds = curation._ts(first), []
    while arrivals and (not bounds or bounds[-1] < curation._ts(max(arrivals))):
        bounds.append(bound)
        bound += dt.timedelta(days=7)
    return bounds


def rebuild(spark: SparkSession, messages: DataFrame, root: str, stop_after_batches: int | None = None,
            stop_after_runs: int | None = None) -> DataFrame:
    """Rebuild landing tables, curated tables, training records and snapshot below ``root`` from a message stream.

    Events are stamped with the broker's time of arrival, so the weekly curation runs take the same rows as they
    did at first. A run that the quality gate refuses leaves its rows to the next. Called again with the same
    ``root`` after a stop, it goes on: the stream from its checkpoint, curation after the last successful run.
    """
    state = run_ingest(spark, messages, root, stop_after_batches=stop_after_batches, arrival="broker_time")
    lake_root = f"{root}/lake"
    if stop_after_batches is None:
        landed = [si.landing(spark, state, topic) for topic in (spec.FEATURES_TOPIC, spec.LABELS_TOPIC)]
        bounds = {curation.run_id_for(hi): hi for hi in weekly_bounds_of(landed)}
        ledger = {r["run_id"]: r["status"] for r in curation.current_ledger(spark, lake_root).select("run_id", "status").collect()}
        pending = [run for run in bounds if ledger.get(run) != "success"]
        later = [run for run in pending if run > max((r for r, status in ledger.items() if status == "success"), default="")]
        for run in later[:stop_after_runs]:
            try:
                curation.curation_run(spark, *landed, lake_root, run, bounds[run])
            except curation.QualityGateFailed as refused:
                log.warning("%s: %s; its rows are left to the next run", run, refused)
    records = curation.run_records(lake_root, spark)
    bound = F.to_timestamp(F.regexp_extract("source_run_id", r"__(.{19})", 1))
    return records.select("entity_id", "feature_event_id", "label_event_id", "event_timestamp", "target", bound.alias("run_bound"))


def rebuild_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All training records, rebuilt from the raw message log as after the loss of every other table."""
    return rebuild(spark, table_file_stream(spark, tables_dir, "stream_messages", MESSAGE_SCHEMA), work_dir(spark, "rebuild_from_log"))


def ingest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read, decoded, checked and landed per second, from the start of reading to the last write."""
    root, began = work_dir(spark, "ingest_throughput"), time.monotonic()
    state = run_ingest(spark, table_file_stream(spark, tables_dir, "stream_messages", MESSAGE_SCHEMA), root)
    seconds = time.monotonic() - began
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).alias(outcome)
    return si.ingest_log(spark, state).agg(
        F.count("*").alias("messages"), count(spec.PERSISTED), count(spec.DUPLICATE_SKIPPED), count(spec.DLQ),
        F.lit(seconds).alias("seconds"), (F.count("*") / F.lit(seconds)).alias("messages_per_second"))

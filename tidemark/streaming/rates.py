"""Windowed message rates on the message stream, with an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.lake import Lake
from tidemark.streaming.sources import run_to_end

COUNTS_SCHEMA = "window_start timestamp, topic string, messages bigint, batch_id bigint"


def windowed_counts(messages: DataFrame, size: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Messages per topic in tumbling windows of broker time; messages up to ``lateness``
    behind the newest seen still count, older windows are finalised and dropped from state."""
    return (messages.withWatermark("broker_time", lateness)
            .groupBy(F.window("broker_time", size).start.alias("window_start"), "topic")
            .agg(F.count(F.lit(1)).alias("messages")))


class UpsertCounts:
    """Append each batch's updated window counts with the batch id; the current value of a
    window is the one from its latest batch."""

    def __init__(self, state_root: str):
        self.state_root = state_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        Lake(batch.sparkSession, self.state_root).append(
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "window_counts")


def start_rates(messages: DataFrame, state_root: str, checkpoint: str, size: str = "1 minute",
                lateness: str = "10 minutes"):
    counts = windowed_counts(messages, size, lateness)
    return run_to_end(counts.writeStream.outputMode("update").foreachBatch(UpsertCounts(state_root)), checkpoint)


def current_counts(spark, state_root: str) -> DataFrame:
    rows = Lake(spark, state_root).read_or_empty("window_counts", COUNTS_SCHEMA)
    return rows.groupBy("window_start", "topic").agg(F.max_by("messages", "batch_id").alias("messages"))

"""Streaming ingest: decode each micro-batch, dead-letter the rejects, land the rest once per event id.

State lives in tables below ``state_root``: ``landing/features``, ``landing/labels``, ``dead_letters`` and
``ingest_log``, one row for each distinct message. Offsets advance only after a batch's writes, so a crash
replays the batch; the log is written last, and each write skips what is stored already.

Of the valid messages of a topic that share an event id, the one at the lowest (partition, offset) lands. When
such a message arrives after another has landed, it lands too, and the other is listed in ``replaced`` and no
longer read. So the final tables don't depend on the order in which messages, files or batches arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import ingest as io
from tidemark.plans.lake import Lake
from tidemark.streaming.sources import run_to_end
from tidemark.streaming.state import StateTable, bucket_of, offsets_of

LOG_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, event_id string, reason string, "
              "broker_time timestamp, batch_id bigint")
FEATURE_LANDING_SCHEMA = ("event_id string, entity_id string, event_timestamp timestamp, schema_version string, "
                          "source string, features map<string,double>, trace_id string, kafka_partition int, "
                          "kafka_offset bigint, ingested_at timestamp")
LABEL_LANDING_SCHEMA = ("event_id string, entity_id string, target int, label_timestamp timestamp, "
                        "schema_version string, kafka_partition int, kafka_offset bigint, ingested_at timestamp")
DLQ_SCHEMA = ("original_topic string, original_partition int, original_offset bigint, reason string, "
              "raw_value_base64 string, failed_at timestamp, dlq_topic string")
REPLACED_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint"
DLQ_KEY = ["original_topic", "original_partition", "original_offset"]
POSITION = ["kafka_partition", "kafka_offset"]
LANDING = {spec.FEATURES_TOPIC: ("landing/features", FEATURE_LANDING_SCHEMA),
           spec.LABELS_TOPIC: ("landing/labels", LABEL_LANDING_SCHEMA)}


def landing_state(lake: Lake, topic: str) -> StateTable:
    return StateTable(lake, *LANDING[topic], bucket_of("event_id"))


def dead_letter_state(lake: Lake) -> StateTable:
    return StateTable(lake, "dead_letters", DLQ_SCHEMA, offsets_of("original_offset"))


def log_state(lake: Lake) -> StateTable:
    return StateTable(lake, "ingest_log", LOG_SCHEMA, offsets_of("kafka_offset"))


def held(lake: Lake, rows: DataFrame, name: str) -> DataFrame:
    """Rows of a micro-batch that several steps read, as a table that the next batch replaces. A cached table would keep
    ``spark.sql.shuffle.partitions`` parts, so every step over a few messages would take as many tasks."""
    path = lake.path("batch", name)
    rows.write.mode("overwrite").parquet(path)
    return lake.spark.read.schema(rows.schema).parquet(path)


def land(lake: Lake, decoded: DataFrame, topic: str, arrival: str | None = None) -> None:
    """Land the valid messages of ``topic`` that are the lowest of their event id so far."""
    stored = landing_state(lake, topic)
    valid = decoded.where((F.col("topic") == topic) & F.col("reason").isNull())
    lowest = F.min(F.struct(*POSITION))
    before = stored.beside(valid).groupBy("event_id").agg(lowest.alias("before"))
    first = (valid.groupBy("event_id").agg(lowest.alias("first")).join(before, "event_id", "left")
             .where(F.col("before").isNull() | (F.col("first") < F.col("before"))))
    first = held(lake, first, "first")
    replaced = first.where(F.col("before").isNotNull()).select(F.lit(topic).alias("topic"), "before.*")
    if not replaced.isEmpty():
        lake.append(replaced, "replaced")
    winners = first.select("event_id", "first.*")
    stored.append(io.landing_rows(valid.join(winners, ["event_id", *POSITION], "left_semi"), topic,
                                  None if arrival is None else F.col(arrival)))


class IngestBatch:
    """The ``foreachBatch`` function of the ingest stream. Landed rows are stamped with the column
    ``arrival`` of their message, or with the time of writing."""

    def __init__(self, state_root: str, arrival: str | None = None):
        self.state_root, self.arrival = state_root, arrival

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lake = Lake(batch.sparkSession, self.state_root)
        log, dead = log_state(lake), dead_letter_state(lake)
        seen = log.beside(batch).select(*io.MESSAGE_KEY)
        decoded = io.decode_messages(io.distinct_messages(batch).join(seen, io.MESSAGE_KEY, "left_anti"))
        needed = F.when(F.col("reason").isNotNull(), F.col("payload"))  # only dead letters keep their payload
        decoded = held(lake, decoded.withColumn("payload", needed), "decoded")
        letters = io.dead_letter_envelopes(decoded)
        dead.append(letters.join(dead.beside(letters).select(*DLQ_KEY), DLQ_KEY, "left_anti"))
        for topic in LANDING:
            land(lake, decoded, topic, self.arrival)
        log.append(decoded.select(*io.MESSAGE_KEY, "event_id", "reason", "broker_time",
                                  F.lit(batch_id).cast("bigint").alias("batch_id")))


def start_ingest(stream: DataFrame, state_root: str, checkpoint: str, stop_after_batches: int | None = None,
                 arrival: str | None = None):
    """Run the ingest stream to the end of the available input (or for some batches)."""
    return run_to_end(stream.writeStream.foreachBatch(IngestBatch(state_root, arrival)), checkpoint, stop_after_batches)


def landing(spark: SparkSession, state_root: str, topic: str) -> DataFrame:
    """The landing table of a topic: one row for each event id."""
    lake = Lake(spark, state_root)
    replaced = lake.read_or_empty("replaced", REPLACED_SCHEMA).where(F.col("topic") == topic).select(*POSITION).distinct()
    return landing_state(lake, topic).rows().join(replaced, POSITION, "left_anti").select(*(c.split()[0] for c in LANDING[topic][1].split(", ")))


def dead_letters(spark: SparkSession, state_root: str) -> DataFrame:
    return dead_letter_state(Lake(spark, state_root)).rows()


def ingest_log(spark: SparkSession, state_root: str) -> DataFrame:
    """Every distinct message read so far with its outcome: ``persisted``, ``duplicate_skipped`` or ``dlq``."""
    landed = [landing(spark, state_root, topic).select(F.lit(topic).alias("topic"), *POSITION, F.lit(True).alias("landed")) for topic in LANDING]
    outcome = (F.when(F.col("reason").isNotNull(), spec.DLQ).when(F.col("landed"), spec.PERSISTED).otherwise(spec.DUPLICATE_SKIPPED))
    log = log_state(Lake(spark, state_root)).rows().join(landed[0].union(landed[1]), io.MESSAGE_KEY, "left")
    return log.select(*io.MESSAGE_KEY, "event_id", outcome.alias("outcome"), "reason", "broker_time", "batch_id")

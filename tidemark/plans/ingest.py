"""Batch jobs over the raw message log: decoding, contract reports, dead letters, idempotent
landing and ingest outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import ingest, payload_schema
from tidemark.plans.common import lit_ts
from tidemark.session import materialized, work_dir
from tidemark.sources.tables import read_table

DECODED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "reason", "event_id", "entity_id", "event_time",
                   "target"]


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message decoded (exact replays once)."""
    return ingest.decode_messages(ingest.distinct_messages(read_table(spark, tables_dir, "stream_messages")))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message classified as a typed event or a rejection reason."""
    return decoded(spark, tables_dir).select(*DECODED_COLUMNS)


def feature_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature contract verdict and missing/unexpected feature keys per feature message."""
    msgs = ingest.distinct_messages(read_table(spark, tables_dir, "stream_messages"))
    return ingest.feature_contract_report(msgs)


def label_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label contract verdict and coerced target per label message."""
    msgs = ingest.distinct_messages(read_table(spark, tables_dir, "stream_messages"))
    return ingest.label_contract_report(msgs)


def payload_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and value type seen in the payloads of each topic, since when and how often. Messages that
    fail their contract count too, as long as they are JSON."""
    parsed = ingest.parse_payloads(ingest.distinct_messages(read_table(spark, tables_dir, "stream_messages")))
    documents = parsed.where("_doc IS NOT NULL").select("topic", "broker_time", F.col("_doc").alias("value"))
    return payload_schema.value_types(documents, ["topic"], "broker_time")


def dead_letter_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One envelope per rejected message, written to a dead-letter table per source topic."""
    envelopes = ingest.dead_letter_envelopes(decoded(spark, tables_dir))
    path = f"{work_dir(spark, 'dead_letters')}/dead_letters"
    envelopes.write.mode("overwrite").partitionBy("dlq_topic").parquet(path)
    return spark.read.parquet(path).select("original_topic", "original_partition", "original_offset", "reason",
                                           "raw_value_base64", "failed_at", "dlq_topic")


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per source topic and reason, with the first offset seen."""
    env = ingest.dead_letter_envelopes(decoded(spark, tables_dir))
    return env.groupBy("original_topic", "reason").agg(
        F.count(F.lit(1)).alias("dead_letters"), F.min("original_offset").alias("first_offset_seen"))


def ingest_outcome_rows(spark: SparkSession, tables_dir: str, carry=()) -> DataFrame:
    """The outcome of every distinct message, as one uninterrupted ingest would decide it."""
    return ingest.ingest_outcomes(decoded(spark, tables_dir), carry=carry)


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and outcome (persisted, duplicate_skipped, dlq)."""
    return ingest_outcome_rows(spark, tables_dir).groupBy("topic", "outcome").agg(
        F.count(F.lit(1)).alias("messages"))


def landing_insert_if_absent(spark: SparkSession, tables_dir: str, cutoff="2026-02-16 00:00:00") -> DataFrame:
    """Land all valid feature messages into a feature landing table that already holds the
    events persisted from messages before ``cutoff``; existing ids are left alone. The batch
    is then written a second time, which must insert nothing. Payloads are decoded once for all of this."""
    messages = read_table(spark, tables_dir, "stream_messages").where(F.col("topic") == spec.FEATURES_TOPIC)
    decoded_once = ingest.decode_messages(ingest.distinct_messages(messages)).where(F.col("reason").isNull())
    batch = materialized(decoded_once.drop("msg_key", "payload"), "landing_insert_if_absent", "decoded")
    path = f"{work_dir(spark, 'landing_insert_if_absent')}/feature_landing"
    target = ingest.insert_if_absent(batch.where(F.col("broker_time") < lit_ts(cutoff)),
                                     spark.createDataFrame([], "event_id string"), ["event_id"],
                                     [F.col("kafka_partition"), F.col("kafka_offset")])
    ingest.landing_rows(target.where("inserted"), spec.FEATURES_TOPIC).write.mode("overwrite").parquet(path)

    marked = ingest.insert_if_absent(batch, spark.read.parquet(path), ["event_id"],
                                     [F.col("kafka_partition"), F.col("kafka_offset")])
    report_path = f"{path}_report"
    marked.select("kafka_partition", "kafka_offset", "event_id", "inserted").write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    fresh = batch.join(report.where("inserted").select("kafka_partition", "kafka_offset"),
                       ["kafka_partition", "kafka_offset"], "left_semi")
    ingest.landing_rows(fresh, spec.FEATURES_TOPIC).write.mode("append").parquet(path)
    again = ingest.insert_if_absent(batch, spark.read.parquet(path), ["event_id"],
                                    [F.col("kafka_partition"), F.col("kafka_offset")])
    if again.where("inserted").limit(1).count():
        raise AssertionError("writing the same batch twice inserted rows")
    return report


def uniqueness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count against distinct key count for each landing table and the message log."""
    def audit(name: str, keys) -> DataFrame:
        df = read_table(spark, tables_dir, name)
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys")) \
            .select(F.lit(name).alias("source"), "rows", "distinct_keys",
                    (F.col("rows") - F.col("distinct_keys")).alias("duplicates"))
    return (audit("feature_landing", ["event_id"]).unionByName(audit("label_landing", ["event_id"]))
            .unionByName(audit("stream_messages", ["topic", "kafka_partition", "kafka_offset"])))


UNIQUENESS_AUDIT_SQL = (
    "SELECT 'feature_landing' AS source, count(*) AS rows, count(DISTINCT event_id) AS distinct_keys, "
    "count(*) - count(DISTINCT event_id) AS duplicates FROM feature_landing UNION ALL "
    "SELECT 'label_landing', count(*), count(DISTINCT event_id), count(*) - count(DISTINCT event_id) FROM label_landing "
    "UNION ALL SELECT 'stream_messages', count(*), count(DISTINCT (topic, kafka_partition, kafka_offset)), "
    "count(*) - count(DISTINCT (topic, kafka_partition, kafka_offset)) FROM stream_messages")


def consumer_lag(spark: SparkSession, tables_dir: str, cutoff="2026-02-20 00:00:00") -> DataFrame:
    """Per topic, how far the position after the messages consumed by ``cutoff`` is behind
    the end of each partition."""
    msgs = read_table(spark, tables_dir, "stream_messages")
    consumed = F.col("broker_time") <= lit_ts(cutoff)
    per_part = msgs.groupBy("topic", "kafka_partition").agg(
        (F.max(F.when(consumed, F.col("kafka_offset"))) + 1).alias("next_offset"),
        (F.max("kafka_offset") + 1).alias("end_offset"),
        F.count_distinct("kafka_offset").alias("_messages"))
    lag = F.when(F.col("next_offset").isNull(), F.col("_messages")).otherwise(F.col("end_offset") - F.col("next_offset"))
    return per_part.groupBy("topic").agg(F.sum(lag).cast("bigint").alias("lag"),
                                         F.count(F.lit(1)).cast("int").alias("partitions"))


CONSUMER_LAG_SQL = (
    "WITH p AS (SELECT topic, kafka_partition, max(kafka_offset) FILTER (WHERE broker_time <= "
    "TIMESTAMPTZ '2026-02-20 00:00:00+00') + 1 AS next_offset, max(kafka_offset) + 1 AS end_offset, "
    "count(DISTINCT kafka_offset) AS n FROM stream_messages GROUP BY topic, kafka_partition) "
    "SELECT topic, CAST(sum(CASE WHEN next_offset IS NULL THEN n ELSE end_offset - next_offset END) AS BIGINT) AS lag, "
    "CAST(count(*) AS INTEGER) AS partitions FROM p GROUP BY topic")

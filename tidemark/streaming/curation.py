"""Streaming curation: training records and the latest-value snapshot kept current from
streams of landed events. Labels are never dropped for lateness: each batch joins against
all that landed before, not against a watermarked window of the other stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality
from tidemark.operators.features import flatten_features
from tidemark.plans.lake import Lake
from tidemark.streaming.sources import run_to_end
from tidemark.streaming.state import StateTable, bucket_of

FEATURE_LANDING_SCHEMA = ("event_id string, entity_id string, event_timestamp timestamp, schema_version string, "
                          "source string, features map<string,double>, trace_id string, kafka_partition int, "
                          "kafka_offset bigint, ingested_at timestamp")
LABEL_LANDING_SCHEMA = ("event_id string, entity_id string, target int, label_timestamp timestamp, "
                        "schema_version string, kafka_partition int, kafka_offset bigint, ingested_at timestamp")
FIRST_SCHEMA = "entity_id string, event_id string, target int, ingested_at timestamp"
RECORDS = ("entity_id string, feature_event_id string, label_event_id string, target int, feature_landed_at timestamp, "
           "label_landed_at timestamp, batch_id bigint")
SNAPSHOT = "entity_id string, event_id string, event_timestamp timestamp, features map<string,double>"


def landed_events(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Both landing streams as one stream of tagged events."""
    f = features.selectExpr("'feature' AS kind", "event_id", "entity_id", "event_timestamp",
                            "CAST(NULL AS timestamp) AS label_timestamp", "CAST(NULL AS int) AS target",
                            "schema_version", "features", "ingested_at")
    lab = labels.selectExpr("'label' AS kind", "event_id", "entity_id", "CAST(NULL AS timestamp) AS event_timestamp",
                            "label_timestamp", "target", "schema_version",
                            "CAST(NULL AS map<string,double>) AS features", "ingested_at")
    return f.unionByName(lab)


def _valid_features(batch: DataFrame, now, keep=("event_id", "entity_id", "event_timestamp", "features")) -> DataFrame:
    flat = flatten_features(batch.where(F.col("kind") == "feature"), keep=keep)
    return quality.feature_rules(flat, now).where("valid").select(*keep)


def _valid_labels(batch: DataFrame, now) -> DataFrame:
    rows = batch.where(F.col("kind") == "label").select("event_id", "entity_id", "label_timestamp", "target", "ingested_at")
    return quality.label_rules(rows, now).where("valid")


class LateLabelsBatch:
    """Per batch: note the first valid feature and label of each entity to land, then create one record for
    each entity that now has both.

    First means the smallest ``ingested_at``, then event id, whatever their event times. Rows that land in that
    order never change a record; should files come in another order, an earlier row adds a record that
    ``late_label_records`` prefers, so the result is the same. State is bucketed by entity.
    """

    def __init__(self, state_root: str, now=quality.DEFAULT_NOW):
        self.state_root, self.now = state_root, now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lake = Lake(batch.sparkSession, self.state_root)
        features = _valid_features(batch, self.now, ("event_id", "entity_id", "event_timestamp", "ingested_at"))
        firsts = {}
        for kind, rows in (("feature", features.withColumn("target", F.lit(None).cast("int"))), ("label", _valid_labels(batch, self.now))):
            stored = StateTable(lake, f"firsts/{kind}", FIRST_SCHEMA, bucket_of("entity_id"))
            new, before = first_to_land(rows), stored.beside(batch)
            known = before.select("entity_id", F.struct("ingested_at", "event_id").alias("known")).groupBy("entity_id").agg(F.min("known").alias("known"))
            stored.append(new.join(known, "entity_id", "left").where(
                F.col("known").isNull() | (F.struct("ingested_at", "event_id") < F.col("known"))).drop("known"))
            touched = batch.select("entity_id").distinct()
            firsts[kind] = first_to_land(stored.beside(batch).join(touched, "entity_id", "left_semi")).select(
                "entity_id", F.col("event_id").alias(f"{kind}_event_id"), F.col("ingested_at").alias(f"{kind}_landed_at"),
                *(["target"] if kind == "label" else []))
        records = StateTable(lake, "records", RECORDS, bucket_of("entity_id"))
        pairs = firsts["feature"].join(firsts["label"], "entity_id")
        keys = ["entity_id", "feature_event_id", "label_event_id"]
        new = pairs.join(records.beside(batch).select(*keys), keys, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        records.append(new.select(*(c.split()[0] for c in RECORDS.split(", "))))


def first_to_land(rows: DataFrame) -> DataFrame:
    """The row of each entity that landed first."""
    return rows.groupBy("entity_id").agg(F.min_by(F.struct("event_id", "target", "ingested_at"), F.struct("ingested_at", "event_id"))
                                         .alias("first")).select("entity_id", "first.*")


def late_label_records(spark: SparkSession, state_root: str) -> DataFrame:
    """One training record for each entity with a valid feature and a valid label."""
    records = StateTable(Lake(spark, state_root), "records", RECORDS, bucket_of("entity_id")).rows()
    order = F.struct("feature_landed_at", "feature_event_id", "label_landed_at", "label_event_id")
    return (records.groupBy("entity_id").agg(F.min_by(F.struct("feature_event_id", "label_event_id", "target"), order).alias("first"))
            .select("entity_id", "first.*"))


def start_late_labels(events: DataFrame, state_root: str, checkpoint: str, now=quality.DEFAULT_NOW,
                      stop_after_batches: int | None = None):
    return run_to_end(events.writeStream.foreachBatch(LateLabelsBatch(state_root, now)), checkpoint,
                      stop_after_batches)


class SnapshotBatch:
    """Per batch: fold the valid feature rows into the latest-value snapshot, rewriting only the buckets
    of their entities (a replayed batch folds to the same snapshot)."""

    def __init__(self, state_root: str, now=quality.DEFAULT_NOW):
        self.state_root, self.now = state_root, now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lake = Lake(batch.sparkSession, self.state_root)
        lake.fold_snapshot(_valid_features(batch.withColumn("kind", F.lit("feature")), self.now), f"batch-{batch_id}", SNAPSHOT)


def start_materialize(features: DataFrame, state_root: str, checkpoint: str, now=quality.DEFAULT_NOW,
                      stop_after_batches: int | None = None):
    stream = features.select("event_id", "entity_id", "event_timestamp", "schema_version", "features")
    return run_to_end(stream.writeStream.foreachBatch(SnapshotBatch(state_root, now)), checkpoint,
                      stop_after_batches)

"""What was known when: training sets of past dates, the online store at past moments, and everything as it
would be without one source's events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features as fo
from tidemark.operators import scoring as so
from tidemark.operators import training as to
from tidemark.operators.curation import earliest_pairs
from tidemark.plans.common import lit_ts, valid_features, valid_labels
from tidemark.session import materialized, work_dir
from tidemark.sources.tables import read_table

MONDAYS = ("2026-02-09 00:00:00", "2026-02-16 00:00:00", "2026-02-23 00:00:00", "2026-03-02 00:00:00")
REFRESH_MINUTES = 5


def matched_labels(labels: DataFrame, features: DataFrame, as_of=None) -> DataFrame:
    """The rows of a training set by their events: each label up to ``as_of`` with the feature event that the
    as-of join gives it. Features are valid, so complete; their values needn't be carried along."""
    spine = to.label_spine(labels, as_of, max_rows=0)
    return fo.point_in_time_join(spine, features, ()).where("feature_event_id IS NOT NULL")


def training_set_changes(spark: SparkSession, tables_dir: str, dates=MONDAYS) -> DataFrame:
    """For training sets pinned to past dates, every row that events landing later have added or changed.

    The size and fingerprint of each set, as it was and as it would be rebuilt now, are written beside the result.
    """
    folder = work_dir(spark, "training_set_changes")
    columns = ["event_id", "entity_id", "event_timestamp", "ingested_at"]
    features = materialized(valid_features(spark, tables_dir).select(columns), "training_set_changes", "features")
    labels = materialized(valid_labels(spark, tables_dir).select("event_id", "entity_id", "label_timestamp", "target", "ingested_at"),
                          "training_set_changes", "labels")
    changes = []
    for date in dates:
        landed = F.col("ingested_at") <= lit_ts(date)
        sets = {name: materialized(matched_labels(lab, f, date), "training_set_changes", name)
                for name, lab, f in (("old", labels.where(landed), features.where(landed)), ("new", labels, features))}
        for name, rows in sets.items():
            to.dataset_fingerprint(rows).select(lit_ts(date).alias("as_of"), F.lit(name).alias("training_set"), "n_rows", "fingerprint").write.mode(
                "append").parquet(f"{folder}/fingerprints")
        old = sets["old"].select("label_event_id", F.col("feature_event_id").alias("old_feature_event_id"))
        late = labels.where(~landed).select(F.col("event_id").alias("label_event_id"), F.lit("label").alias("late"))
        changed = sets["new"].join(old, "label_event_id", "left").where(~F.col("feature_event_id").eqNullSafe(F.col("old_feature_event_id")))
        changes.append(changed.join(late, "label_event_id", "left").select(
            lit_ts(date).alias("as_of"), "label_event_id", "entity_id", "old_feature_event_id",
            F.col("feature_event_id").alias("new_feature_event_id"), F.coalesce("late", F.lit("feature")).alias("late_event")))
    return reduce(DataFrame.unionByName, changes)


def withdraw_source(spark: SparkSession, tables_dir: str, source: str = "backfill-import") -> DataFrame:
    """Rebuild training records, training set and snapshot without one source's feature events, and list every row
    that had used one, with the event that takes its place (null: the row disappears).

    The three datasets are written without the withdrawn events; the landing tables stay as they are.
    """
    folder = work_dir(spark, "withdraw_source")
    columns = ["event_id", "entity_id", "event_timestamp"]
    features = materialized(valid_features(spark, tables_dir).select(*columns, F.col("source").eqNullSafe(F.lit(source)).alias("withdrawn")),
                            "withdraw_source", "features")
    labels = materialized(valid_labels(spark, tables_dir).select("event_id", "entity_id", "label_timestamp", "target"), "withdraw_source", "labels")

    def datasets(rows: DataFrame) -> dict[str, DataFrame]:
        newest = fo.latest_per_key(rows.select(columns))
        return {"records": earliest_pairs(rows, labels, feature_cols=()).select(F.col("entity_id").alias("row_id"), F.col("feature_event_id").alias("used")),
                "training_set": matched_labels(labels, rows).select(F.col("label_event_id").alias("row_id"), F.col("feature_event_id").alias("used")),
                "snapshot": newest.select(F.col("entity_id").alias("row_id"), F.col("event_id").alias("used"))}

    withdrawn = features.where("withdrawn").select(F.col("event_id").alias("old_event_id"))
    before, changed = datasets(features), []
    for name, rows in datasets(features.where("NOT withdrawn")).items():
        path = f"{folder}/{name}"
        rows.write.parquet(path)
        hit = before[name].withColumnRenamed("used", "old_event_id").join(withdrawn, "old_event_id", "left_semi")
        changed.append(hit.join(spark.read.parquet(path), "row_id", "left").select(
            F.lit(name).alias("dataset"), "row_id", "old_event_id", F.col("used").alias("new_event_id")))
    return reduce(DataFrame.unionByName, changed)


def feature_freshness(spark: SparkSession, tables_dir: str, refresh_minutes: int = REFRESH_MINUTES) -> DataFrame:
    """For each request by entity, the feature event that the online store held at that moment, its age, and a
    newer one that had happened but wasn't online yet.

    A feature event goes online with the first refresh at or after its arrival. Each entity's events are reduced to
    the newest of each refresh before they are put in order, so a hot entity costs one row a refresh.
    """
    step = refresh_minutes * 60_000_000
    online = F.timestamp_micros((F.ceil(F.unix_micros("ingested_at").cast("decimal(20,0)") / F.lit(step)) * step).cast("bigint"))
    features = materialized(valid_features(spark, tables_dir).select("entity_id", "event_id", "event_timestamp", online.alias("online_at")),
                            "feature_freshness", "features")
    requests = so.request_contract(read_table(spark, tables_dir, "score_requests")).where("valid AND kind = 'entity'")
    requests = requests.select("request_id", "entity_id", "requested_at")
    event = F.struct("event_timestamp", "event_id")
    refreshed = features.groupBy("entity_id", "online_at").agg(F.max(event).alias("newest"))
    so_far = F.max("newest").over(fo.Window.partitionBy("entity_id").orderBy("online_at"))
    held = fo.point_in_time_join(requests, refreshed.select("entity_id", "online_at", so_far.alias("held"), F.lit("").alias("event_id")), ["held"],
                                 spine_ts="requested_at", feature_ts="online_at", ttl_days=36_500).drop("feature_event_id", "feature_timestamp")
    happened = fo.point_in_time_join(held, features, ["online_at"], spine_ts="requested_at", ttl_days=36_500)
    newest = F.struct(F.col("feature_timestamp").alias("event_timestamp"), F.col("feature_event_id").alias("event_id"))
    missed = (F.col("online_at") > F.col("requested_at")) & (F.col("held").isNull() | (newest > F.col("held")))
    age = (F.unix_micros("requested_at") - F.unix_micros("held.event_timestamp")) / F.lit(1e6)
    return happened.select("request_id", "entity_id", F.col("held.event_id").alias("event_id"), age.alias("age_seconds"),
                           F.when(missed, F.col("feature_event_id")).alias("missed_event_id"))

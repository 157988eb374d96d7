"""What became of every landed event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit
from tidemark.plans.common import DEFAULT_NOW, checked_features, checked_labels
from tidemark.session import work_dir


def landing_audit(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, first_bound=audit.FIRST_BOUND) -> DataFrame:
    """One row for each landed event: the weekly run that took it, the rules it broke, and its ``fate``:
    ``rejected``, ``in_record`` if its entity's training record uses it, else ``curated``.

    All weeks are worked out in one pass over the landing tables instead of run by run. Rejected events are
    also written to a table of their own, with their run and violations.
    """
    folder = work_dir(spark, "landing_audit")
    for dataset, checked, time in (("features", checked_features(spark, tables_dir, now), "event_timestamp"),
                                   ("labels", checked_labels(spark, tables_dir, now), "label_timestamp")):
        (checked.select("event_id", "entity_id", F.col(time).alias("event_time"), audit.run_bound(F.col("ingested_at"), first_bound).alias("run_bound"),
                        "violations").write.parquet(f"{folder}/checked/dataset={dataset}"))
    checked = spark.read.parquet(f"{folder}/checked")
    rejected = F.size("violations") > 0
    checked.where(rejected).write.partitionBy("dataset").parquet(f"{folder}/rejected")
    valid = checked.where(~rejected)
    records = audit.events_in_records(valid.where("dataset = 'features'"), valid.where("dataset = 'labels'"))
    used = records.select(F.explode(F.array(
        F.struct(F.lit("features").alias("dataset"), F.col("feature_event_id").alias("event_id")),
        F.struct(F.lit("labels").alias("dataset"), F.col("label_event_id").alias("event_id")))).alias("event")).select("event.*", F.lit(True).alias("used"))
    fate = F.when(rejected, "rejected").when(F.col("used"), "in_record").otherwise("curated")
    return checked.join(used, ["dataset", "event_id"], "left").select("dataset", "event_id", "run_bound", fate.alias("fate"), "violations")

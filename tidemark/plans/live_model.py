"""How the served model does in practice: drift of its inputs, and its quality once labels arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import drift
from tidemark.operators import evaluation as ev
from tidemark.operators.features import flatten_features
from tidemark.plans.common import DEFAULT_NOW, valid_labels
from tidemark.plans.features import training_frame
from tidemark.session import materialized
from tidemark.sources.tables import read_table


def week_start() -> Column:
    """The Monday of a prediction."""
    return F.date_trunc("WEEK", F.col("created_at")).cast("date").alias("week_start")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and feature, how far the values that the model was asked to score lie from its training set."""
    training = drift.feature_values(training_frame(spark, tables_dir), [], spec.FEATURES)
    predictions = read_table(spark, tables_dir, "prediction_log").select("created_at", "features")
    served = materialized(drift.feature_values(flatten_features(predictions, keep=("created_at",)).select(week_start(), *spec.FEATURES),
                                               ["week_start"], spec.FEATURES), "feature_drift", "served")
    counts = served.groupBy("week_start", "feature").agg(F.count("value").alias("served"), F.count_if(F.col("value").isNull()).alias("missing"))
    return (counts.join(drift.largest_distance(training, served, "week_start"), ["week_start", "feature"], "left")
            .select("week_start", "feature", "served", "missing", "distance"))


def live_model_quality(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Per model version and week, how many predictions have got a label since, and how good those were.

    An entity's true class is that of its earliest valid label, so repeated labels add no predictions.
    """
    by = ["model_name", "model_version", "week_start"]
    truth = valid_labels(spark, tables_dir, now).groupBy("entity_id").agg(F.min_by("target", F.struct("label_timestamp", "event_id")).alias("target"))
    predictions = read_table(spark, tables_dir, "prediction_log").select(
        "model_name", "model_version", week_start(), "entity_id", "prediction", "probability")
    judged = materialized(predictions.join(truth, "entity_id", "left"), "live_model_quality", "judged")
    right = F.when(F.col("target").isNotNull(), F.coalesce(F.col("prediction") == F.col("target"), F.lit(False)).cast("int"))
    quality = judged.groupBy(*by).agg(F.count("*").alias("predictions"), F.count("target").alias("labelled"), F.avg(right).alias("accuracy"))
    return quality.join(ev.roc_auc(judged.where("target IS NOT NULL"), by), by, "left")

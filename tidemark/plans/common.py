"""Inputs shared by the jobs: landed rows flattened and checked by the quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import quality
from tidemark.operators.features import flatten_features
from tidemark.session import materialized
from tidemark.sources.tables import read_table

DEFAULT_NOW = quality.DEFAULT_NOW
FEATURE_KEEP = ("event_id", "entity_id", "event_timestamp", "schema_version", "source", "trace_id",
                "features", "kafka_partition", "kafka_offset", "ingested_at")


def checked_features(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                     landing: DataFrame | None = None) -> DataFrame:
    """feature_landing flattened (one double per feature, the map kept) with ``violations`` and
    ``valid`` from the feature quality rules."""
    landing = read_table(spark, tables_dir, "feature_landing") if landing is None else landing
    flat = flatten_features(landing, keep=[c for c in FEATURE_KEEP if c in landing.columns])
    return quality.feature_rules(flat, now)


def checked_labels(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                   landing: DataFrame | None = None) -> DataFrame:
    landing = read_table(spark, tables_dir, "label_landing") if landing is None else landing
    return quality.label_rules(landing, now)


def valid_features(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    return checked_features(spark, tables_dir, now).where("valid").drop("violations", "valid")


def valid_labels(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    return checked_labels(spark, tables_dir, now).where("valid").drop("violations", "valid")


def lit_ts(value) -> F.Column:
    return F.lit(str(value).replace("T", " ")).cast("timestamp")

"""Retraining replayed over history: what weekly releases would have brought, judged by the labels that followed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import evaluation as ev
from tidemark.operators import features as fo
from tidemark.operators import training as to
from tidemark.plans.common import lit_ts, valid_features, valid_labels
from tidemark.plans.features import training_frame_with_provenance
from tidemark.plans.history import MONDAYS
from tidemark.plans.registry import Registry
from tidemark.plans.release import release
from tidemark.session import materialized, work_dir
from tidemark.sources.tables import read_table, table_path

RESULT_SCHEMA = ("as_of timestamp, train_rows bigint, outcome string, champion_from timestamp, next_rows bigint, "
                 "accuracy double, roc_auc double")


def weekly_retraining(spark: SparkSession, tables_dir: str, dates=MONDAYS, min_rows: int = 1000) -> DataFrame:
    """For each date, train on what had landed by then, let the gate decide, and measure the resulting champion on
    the labels of the following week, whenever those landed.

    Candidates, promotions and the reasons of refusals are kept in one registry for all dates.
    """
    root = work_dir(spark, "weekly_retraining")
    registry, champions, results = Registry(spark, f"{root}/registry"), {}, []
    features = valid_features(spark, tables_dir).select("entity_id", "event_id", "event_timestamp", *spec.FEATURES)
    matched = materialized(fo.point_in_time_join(to.label_spine(valid_labels(spark, tables_dir), max_rows=0), features, spec.FEATURES)
                           .where("feature_event_id IS NOT NULL"), "weekly_retraining", "matched")
    for number, date in enumerate(dates):
        known = f"{root}/known_{number}"
        for name in ("feature_landing", "label_landing"):
            read_table(spark, tables_dir, name).where(F.col("ingested_at") <= lit_ts(date)).write.parquet(table_path(known, name))
        rows, refusal = 0, "refused: no labels yet"
        if not to.label_spine(valid_labels(spark, known), date, 0).isEmpty():
            prepared = training_frame_with_provenance(spark, known, as_of=date, max_rows=0)
            rows, refusal = prepared[0].count(), release(spark, known, registry, min_rows=min_rows, prepared=prepared)
        at = dt.datetime.fromisoformat(date).replace(tzinfo=dt.timezone.utc)
        loaded = registry.load(spec.MODEL_NAME, "champion")
        following = matched.where((F.col("event_timestamp") > lit_ts(date)) & (F.col("event_timestamp") <= lit_ts(date) + F.expr("INTERVAL 7 DAYS")))
        accuracy = auc = since = None
        if loaded is not None:
            model, meta = loaded
            since = champions.setdefault(meta["version"], at)
            scored = materialized(to.score_probability(model, following).select("target", "probability", F.lit(1).alias("one")), "weekly_retraining", "scored")
            right = (F.col("probability") > 0.5).cast("int") == F.col("target")
            accuracy = scored.agg(F.avg(right.cast("int"))).first()[0]
            auc = next((r["roc_auc"] for r in ev.roc_auc(scored, ("one",)).collect()), None)
        outcome = "promoted" if refusal is None else refusal.split(":")[0]
        results.append((at, rows, outcome, since, following.count(), accuracy, auc))
    return spark.createDataFrame(results, RESULT_SCHEMA)

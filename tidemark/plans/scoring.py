"""Bulk scoring jobs, the prediction log and prediction events."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.columns import any_missing
from tidemark.operators import features as fo
from tidemark.operators import scoring as so
from tidemark.operators import training as to
from tidemark.plans.features import online_snapshot, training_frame_with_provenance
from tidemark.plans.registry import Registry
from tidemark.plans.release import release
from tidemark.plans.training import fit_candidate
from tidemark.session import work_dir
from tidemark.sources.tables import read_or_empty, read_table

log = logging.getLogger(__name__)

LOG_SPLIT = "2026-02-16 00:00:00"


def champion(spark: SparkSession, tables_dir: str, registry_root: str | None = None):
    """The loaded (model, metadata) of the registry's champion.

    A registry without one gets its first by a release. If that is refused, the tree stands in as champion
    all the same, so that requests get an answer, and a warning says why it should not be trusted.
    """
    registry = Registry(spark, registry_root or work_dir(spark, "registry"))
    loaded = registry.load(spec.MODEL_NAME, "champion")
    if loaded is not None:
        return loaded
    prepared = training_frame_with_provenance(spark, tables_dir)
    refusal = release(spark, tables_dir, registry, prepared=prepared)
    if refusal:
        log.warning("an unchecked model stands in as champion: %s", refusal)
        candidate = registry.by_alias(spec.MODEL_NAME, "candidate")
        if candidate is None:
            fit = fit_candidate(spark, tables_dir, prepared=prepared)
            candidate = registry.register(fit["model"], spec.MODEL_NAME, fit["params"], fit["fingerprint"], {}, alias="candidate")
        registry.set_alias(spec.MODEL_NAME, candidate["version"], "champion")
    return registry.load(spec.MODEL_NAME, "champion")


def scoring_request_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoring request classified as raw, entity or invalid, and checked."""
    return so.request_contract(read_table(spark, tables_dir, "score_requests")).select(
        "request_id", "kind", "valid", "missing_keys", "unexpected_keys")


def raw_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = so.request_contract(read_table(spark, tables_dir, "score_requests"))
    return checked.where((F.col("kind") == "raw") & F.col("valid")).select(
        "request_id", "entity_id", "features", "trace_id", "requested_at")


def entity_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = so.request_contract(read_table(spark, tables_dir, "score_requests"))
    return checked.where((F.col("kind") == "entity") & F.col("valid")).select(
        "request_id", "entity_id", "trace_id", "requested_at")


def batch_score_rows(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Score every valid raw-feature request with the champion."""
    model, meta = champion(spark, tables_dir, registry_root)
    return so.score_rows(raw_requests(spark, tables_dir), model, meta).select(
        "request_id", "prediction_id", "entity_id", "source", "model_name", "model_version", "probability",
        "prediction")


def write_predictions(spark: SparkSession, scored: DataFrame, root: str, latency_ms: float | Column | None = None) -> DataFrame:
    """Log scored predictions idempotently, then emit one event per newly logged prediction
    (the events are written only after the log write succeeded). ``latency_ms`` is a column with the
    latency of each request, or how long the batch took to score, which every request in it waited for."""
    log_path, events_path = f"{root}/prediction_log", f"{root}/prediction_events"
    rows = so.log_rows(scored, F.col("requested_at"), (latency_ms if isinstance(latency_ms, Column) else F.lit(latency_ms)).cast("double"))
    new = so.new_log_rows(rows, read_or_empty(spark, log_path, rows.schema))
    new.write.mode("append").parquet(log_path)
    logged = spark.read.parquet(log_path)
    mine = logged.join(rows.select("prediction_id"), "prediction_id", "left_semi")
    published = read_or_empty(spark, events_path, "prediction_id string").select("prediction_id")
    so.prediction_events(mine.join(published, "prediction_id", "left_anti")).write.mode("append").parquet(events_path)
    return logged


def batch_score_entities(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Score requested entities from the latest online features; entities without complete
    features get ``no_features``. Scored predictions are logged, then published."""
    model, meta = champion(spark, tables_dir, registry_root)
    snap = online_snapshot(spark, tables_dir)
    scored = so.score_entities(entity_requests(spark, tables_dir), snap, model, meta)
    root = work_dir(spark, "batch_score_entities")
    path, began = f"{root}/scored", time.monotonic()
    scored.write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    write_predictions(spark, scored.where(F.col("outcome") == "scored"), root, 1000 * (time.monotonic() - began))
    return scored.select("request_id", "entity_id", "source", "outcome", "probability", "prediction", "model_version")


def answer_requests(spark: SparkSession, requests: DataFrame, snapshot: DataFrame, loaded, root: str) -> DataFrame:
    """Answer every valid request with the ``loaded`` champion (model, metadata), or with none.

    ``outcome`` is ``no_features`` if a feature is missing or NaN, as given or in the snapshot; else ``no_model``
    without a champion; else ``scored``. Each scored prediction is logged once, with the time from the start of
    the batch until it was scored, and then published.
    """
    began = int(time.time() * 1000)
    checked = so.request_contract(requests).where("valid")
    given = checked.where("kind = 'raw'").select("request_id", "entity_id", "trace_id", "requested_at", F.lit("raw").alias("source"),
                                                 *[F.try_element_at("features", F.lit(f)).alias(f) for f in spec.FEATURES])
    looked_up = fo.online_lookup(checked.where("kind = 'entity'").select("request_id", "entity_id", "trace_id", "requested_at",
                                                                         F.lit("entity").alias("source")), snapshot).drop("found")
    rows = given.unionByName(looked_up)
    missing = any_missing(spec.FEATURES)
    if loaded is None:
        model_columns = {"model_name": F.lit(None).cast("string"), "model_version": F.lit(None).cast("string"),
                         "model_run_id": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")}
    else:
        model, meta = loaded
        rows = to.score_probability(model, rows)
        model_columns = {"model_name": F.lit(meta["name"]), "model_version": F.lit(meta["version"]),
                         "model_run_id": F.lit(meta.get("run_id")), "probability": F.col("probability")}
    scored = F.col("outcome") == "scored"
    answers = (rows.withColumn("outcome", F.when(missing, "no_features").otherwise("no_model" if loaded is None else "scored"))
               .select("request_id", "entity_id", "trace_id", "requested_at", "source", "outcome",
                       F.create_map(*[x for f in spec.FEATURES for x in (F.lit(f), F.col(f).cast("double"))]).alias("features"),
                       *[F.when(scored, column).alias(name) for name, column in model_columns.items()],
                       F.when(scored, so.latency_since(began)).alias("latency_ms"))
               .withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
               .withColumn("prediction_id", so.prediction_id(F.col("request_id"), F.col("model_version"))))
    answers.write.mode("overwrite").parquet(f"{root}/answers")
    answers = spark.read.parquet(f"{root}/answers")
    if loaded is not None:
        write_predictions(spark, answers.where(scored), root, F.col("latency_ms"))
    return answers


def model_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release a first model end to end, then answer all scoring requests with it. A refused release leaves no
    champion, and requests with complete features get ``no_model``."""
    root = work_dir(spark, "model_release")
    registry = Registry(spark, f"{root}/registry")
    release(spark, tables_dir, registry)
    answers = answer_requests(spark, read_table(spark, tables_dir, "score_requests"), online_snapshot(spark, tables_dir),
                              registry.load(spec.MODEL_NAME, "champion"), root)
    return answers.select("request_id", "source", "outcome", "model_version", "probability", "prediction", "latency_ms")


def prediction_log_write(spark: SparkSession, tables_dir: str, split=LOG_SPLIT) -> DataFrame:
    """Append the whole prediction log onto the part created before ``split``, twice; ids
    already stored are skipped, so the second write changes nothing."""
    log = read_table(spark, tables_dir, "prediction_log")
    path = f"{work_dir(spark, 'prediction_log_write')}/prediction_log"
    log.where(F.col("created_at") < F.lit(split).cast("timestamp")).write.mode("overwrite").parquet(path)
    for _ in range(2):
        new = so.new_log_rows(log, spark.read.parquet(path))
        new.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("prediction_id", "entity_id", "source", "model_version", "prediction",
                                           "probability", "latency_ms", "trace_id", "created_at")


PREDICTION_LOG_WRITE_SQL = ("SELECT prediction_id, entity_id, source, model_version, prediction, probability, "
                            "latency_ms, trace_id, created_at FROM prediction_log")


def prediction_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON event per logged prediction, keyed by entity id or else prediction id."""
    return so.prediction_events(read_table(spark, tables_dir, "prediction_log"))

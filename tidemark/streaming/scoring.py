"""Streaming scoring: each micro-batch is scored with the champion loaded at its start, the
predictions are logged idempotently and then published. A new champion takes effect from
the next batch; a failed load keeps the previous model."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import scoring as so
from tidemark.plans.lake import Lake
from tidemark.plans.registry import Registry
from tidemark.streaming.sources import run_to_end

OUTCOMES = ("request_id string, source string, outcome string, model_version string, prediction_id string, "
            "batch_id bigint")


class ScoreBatch:
    def __init__(self, state_root: str, registry_root: str, snapshot_path: str):
        self.state_root, self.registry_root, self.snapshot_path = state_root, registry_root, snapshot_path
        self.loaded = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, began = batch.sparkSession, int(time.time() * 1000)
        self.loaded = Registry(spark, self.registry_root).load(spec.MODEL_NAME, "champion", self.loaded)
        if self.loaded is None:
            raise RuntimeError("no champion model to score with")
        model, meta = self.loaded
        lake = Lake(spark, self.state_root)
        checked = so.request_contract(batch).where("valid")
        raw = so.score_rows(checked.where(F.col("kind") == "raw").select(*batch.columns), model, meta) \
            .withColumn("outcome", F.lit("scored"))
        ent = so.score_entities(checked.where(F.col("kind") == "entity").select(*batch.columns).drop("features"),
                                spark.read.parquet(self.snapshot_path), model, meta)
        scored_path = lake.path("_batches", str(batch_id))
        cols = ["request_id", "entity_id", "features", "trace_id", "requested_at", "prediction_id", "source",
                "outcome", "model_name", "model_version", "model_run_id", "probability", "prediction"]
        raw_cols = raw.select(*cols)
        ent_cols = ent.withColumn("features", F.col("_entity_features")).select(*cols)
        (raw_cols.unionByName(ent_cols).withColumn("latency_ms", so.latency_since(began))
         .write.mode("overwrite").parquet(scored_path))
        scored = spark.read.parquet(scored_path)

        log = lake.read_or_empty("prediction_log", ",".join(
            ["prediction_id string", "entity_id string", "source string", "model_name string",
             "model_version string", "model_run_id string", "features map<string,double>", "prediction int",
             "probability double", "latency_ms double", "trace_id string", "created_at timestamp"]))
        rows = so.log_rows(scored.where(F.col("outcome") == "scored"), F.col("requested_at"), F.col("latency_ms"))
        lake.append(so.new_log_rows(rows, log), "prediction_log")
        logged = lake.read_or_empty("prediction_events", "prediction_id string").select("prediction_id")
        events = so.prediction_events(rows).join(logged, "prediction_id", "left_anti")
        lake.append(events, "prediction_events")
        done = lake.read_or_empty("outcomes", OUTCOMES).select("request_id")
        lake.append(scored.select("request_id", "source", "outcome", "model_version", "prediction_id")
                    .withColumn("batch_id", F.lit(batch_id).cast("bigint")).join(done, "request_id", "left_anti"),
                    "outcomes")


def start_scoring(requests: DataFrame, state_root: str, registry_root: str, snapshot_path: str, checkpoint: str,
                  stop_after_batches: int | None = None):
    return run_to_end(requests.writeStream.foreachBatch(ScoreBatch(state_root, registry_root, snapshot_path)),
                      checkpoint, stop_after_batches)

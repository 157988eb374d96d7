"""A file-based model registry: versioned MLlib models with aliases, parameters, the
training set's fingerprint and metrics, kept in the shared work folder."""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemark.plans.lake import Lake

REGISTRY_SCHEMA = ("model_name string, version string, run_id string, alias string, path string, fingerprint string, "
                   "params string, metrics map<string,double>, created_at timestamp")


log = logging.getLogger(__name__)


class Registry:
    def __init__(self, spark: SparkSession, root: str):
        self.lake = Lake(spark, root)
        self.spark = spark

    def entries(self):
        return self.lake.read_or_empty("registry", REGISTRY_SCHEMA)

    def register(self, model, name: str, params: dict, fingerprint: str, metrics: dict, alias: str = "candidate",
                 run_id: str | None = None) -> dict:
        """Save the model under a new version and record it with its alias."""
        versions = [int(r["version"]) for r in self.entries().where(F.col("model_name") == name)
                    .select("version").collect()]
        version = str(max(versions, default=0) + 1)
        run_id = run_id or uuid.uuid4().hex
        path = self.lake.path("models", name, version)
        model.write().overwrite().save(path)
        row = (name, version, run_id, alias, path, fingerprint, json.dumps(params, sort_keys=True),
               {k: float(v) for k, v in metrics.items() if v is not None}, dt.datetime.now(dt.timezone.utc))
        self.lake.append(self.spark.createDataFrame([row], REGISTRY_SCHEMA), "registry")
        return {"name": name, "version": version, "run_id": run_id, "path": path}

    def entry(self, name: str, version: str):
        """The latest record of a version, or None."""
        rows = (self.entries().where((F.col("model_name") == name) & (F.col("version") == version))
                .orderBy(F.col("created_at").desc()).limit(1).collect())
        return rows[0] if rows else None

    def set_alias(self, name: str, version: str, alias: str) -> None:
        """Point an alias at a version. A version whose model is kept elsewhere gets a record without a path."""
        entry = self.entry(name, version)
        known = entry.asDict() if entry else {"model_name": name, "version": version}
        known |= {"alias": alias, "created_at": dt.datetime.now(dt.timezone.utc)}
        row = tuple(known.get(column.split()[0]) for column in REGISTRY_SCHEMA.split(", "))
        self.lake.append(self.spark.createDataFrame([row], REGISTRY_SCHEMA), "registry")

    def by_alias(self, name: str, alias: str):
        rows = (self.entries().where((F.col("model_name") == name) & (F.col("alias") == alias))
                .orderBy(F.col("created_at").desc()).limit(1).collect())
        return rows[0] if rows else None

    def load(self, name: str, alias: str, previous=None):
        """Load the model behind an alias as (model, meta). If loading fails, log it and keep ``previous``
        (such a pair), so a bad registry entry never stops scoring; without one, the error is raised."""
        from pyspark.ml import PipelineModel
        entry = self.by_alias(name, alias)
        if entry is None:
            return previous
        try:
            model = PipelineModel.load(entry["path"])
        except Exception:
            if previous is None:
                raise
            log.warning("%s version %s failed to load; version %s stays", name, entry["version"], previous[1]["version"],
                        exc_info=True)
            return previous
        return model, {"name": name, "version": entry["version"], "run_id": entry["run_id"]}

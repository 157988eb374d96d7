"""The lake folder of the curation job and its small append-only control tables.

Layout under the lake root::

    bronze/<dataset>/dt=<date>/run_id=<run>/    unvalidated extract, one directory per run
    rejected/<dataset>/dt=<date>/run_id=<run>/  rows that broke a rule, with their violations
    silver/<dataset>/dt=<date>/run_id=<run>/    validated, typed, ordered by event_id
    reports/run_id=<run>/                       validation report (JSON)
    curated/features, curated/labels            append-only, first load wins, with lineage
    curated/training_records                    one record per entity, ever
    gold/training/run_id=<run>/                 this run's new records, features nested
    snapshot/slot=<0 or 1>/bucket=<n>/          latest-value snapshot; a fold rewrites the buckets it changes
    control/run_bounds                          each run's (lo, hi) bounds, fixed on its first attempt
    control/watermarks                          versioned arrival-time bookmarks
    control/snapshot_versions                   which slot of each bucket is current
    control/ledger                              partial write records of each run

Control tables hold one row per run or pipeline, so reading them to the driver is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.features import fold_into_snapshot
from tidemark.sources.tables import has_rows_written, read_or_empty

WATERMARKS_SCHEMA = "pipeline_name string, watermark timestamp, updated_at timestamp, version bigint"
BOUNDS_SCHEMA = "run_id string, features_lo timestamp, labels_lo timestamp, hi timestamp, fixed_at timestamp"
SNAPSHOT_VERSIONS = "version bigint, slots array<int>, run_id string, written_at timestamp"
SNAPSHOT_BUCKETS = 32


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def read_or_empty(self, rel: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, self.path(rel), schema)

    def exists(self, rel: str) -> bool:
        return has_rows_written(self.spark, self.path(rel))

    def append(self, df: DataFrame, rel: str) -> None:
        df.write.mode("append").parquet(self.path(rel))

    # Watermarks -----------------------------------------------------------------------------

    def seed_watermarks(self, stored: DataFrame) -> None:
        """Start the control table from a stored watermark table (version 0)."""
        if not self.exists("control/watermarks"):
            self.append(stored.select("pipeline_name", "watermark", "updated_at",
                                      F.lit(0).cast("bigint").alias("version")), "control/watermarks")

    def watermarks(self) -> DataFrame:
        """The current version of every pipeline's watermark."""
        wm = self.read_or_empty("control/watermarks", WATERMARKS_SCHEMA)
        top = wm.agg(F.max("version")).scalar()
        return wm.where(F.col("version") == top).select("pipeline_name", "watermark", "updated_at")

    def watermark_values(self) -> dict:
        return {r["pipeline_name"]: r["watermark"] for r in self.watermarks().collect()}

    def replace_watermarks(self, current: DataFrame) -> None:
        wm = self.read_or_empty("control/watermarks", WATERMARKS_SCHEMA)
        version = (wm.agg(F.max("version")).collect()[0][0] or 0) + 1
        self.append(current.select("pipeline_name", "watermark", F.current_timestamp().alias("updated_at"),
                                   F.lit(version).cast("bigint").alias("version")), "control/watermarks")

    def append_watermarks(self, updates: list[list[tuple]]) -> None:
        """Several updates at once: each holds (pipeline, watermark) for every pipeline and gets a version of its own."""
        version = self.read_or_empty("control/watermarks", WATERMARKS_SCHEMA).agg(F.max("version")).collect()[0][0] or 0
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(*mark, now, version + n) for n, marks in enumerate(updates, start=1) for mark in marks]
        self.append(self.spark.createDataFrame(rows, WATERMARKS_SCHEMA).coalesce(1), "control/watermarks")

    # Run bounds -----------------------------------------------------------------------------

    def fixed_bounds(self, run_id: str):
        rows = (self.read_or_empty("control/run_bounds", BOUNDS_SCHEMA)
                .where(F.col("run_id") == run_id).orderBy("fixed_at").limit(1).collect())
        return rows[0] if rows else None

    def fix_bounds(self, run_id: str, features_lo, labels_lo, hi) -> None:
        df = self.spark.createDataFrame([(run_id, features_lo, labels_lo, hi, dt.datetime.now(dt.timezone.utc))],
                                        BOUNDS_SCHEMA)
        self.append(df, "control/run_bounds")

    # Snapshot -------------------------------------------------------------------------------

    def _current_slots(self) -> tuple[int, list[int]]:
        """The version of the snapshot and the slot of each bucket (-1: nothing written yet)."""
        versions = self.read_or_empty("control/snapshot_versions", SNAPSHOT_VERSIONS)
        row = versions.orderBy(F.col("version").desc()).limit(1).collect()
        return (row[0]["version"], row[0]["slots"]) if row else (0, [-1] * SNAPSHOT_BUCKETS)

    def snapshot(self, schema: str, buckets: list[int] | None = None) -> DataFrame:
        """The latest-value snapshot, or only some of its buckets; both filters prune folders."""
        version, slots = self._current_slots()
        if not version:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, slot int, bucket int").parquet(self.path("snapshot"))
        current = F.array(*map(F.lit, slots))[F.col("bucket")] == F.col("slot")
        return rows.where(current if buckets is None else current & F.col("bucket").isin(buckets)).drop("slot", "bucket")

    def fold_snapshot(self, rows: DataFrame, run_id: str, schema: str, key: str = "entity_id") -> int | None:
        """Fold feature rows into the snapshot and return its new version, or None if there are no rows.

        Only the buckets of the rows' entities are read and rewritten. Each bucket has two slots: the fold
        overwrites the one not in use, then a new version points to it. Readers of the version before are not
        disturbed, a crash before the switch leaves it current, and no more than two copies are ever kept.
        """
        bucket = F.pmod(F.xxhash64(key), F.lit(SNAPSHOT_BUCKETS)).cast("int")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        if not touched:
            return None
        version, slots = self._current_slots()
        slots = [int(slot == 0) if b in touched else slot for b, slot in enumerate(slots)]
        folded = fold_into_snapshot(self.snapshot(schema, touched), rows.select(*(c.split()[0] for c in schema.split(", "))))
        (folded.withColumn("bucket", bucket).withColumn("slot", F.array(*map(F.lit, slots))[F.col("bucket")])
         .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "bucket").parquet(self.path("snapshot")))
        self.append(self.spark.createDataFrame([(version + 1, slots, run_id, dt.datetime.now(dt.timezone.utc))], SNAPSHOT_VERSIONS),
                    "control/snapshot_versions")
        return version + 1

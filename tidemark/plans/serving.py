"""Keeping the online latest-value snapshot current: per-run and backfill ranges, the
incremental fold, and a resumable backfill in equi-depth windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import features as fo
from tidemark.plans.common import DEFAULT_NOW, lit_ts, valid_features
from tidemark.plans.lake import Lake
from tidemark.session import materialized, work_dir
from tidemark.sources.tables import read_table

SNAPSHOT_COLS = ["entity_id", "event_id", "event_timestamp", "features"]
SNAPSHOT_SCHEMA = "entity_id string, event_id string, event_timestamp timestamp, features map<string,double>"
NOTHING = "nothing_to_materialize"
PROGRESS_SCHEMA = "window_no int, window_start timestamp, window_end timestamp, snapshot_version bigint, recorded_at timestamp"


def run_ranges(rows: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per daily run D (arrivals D 00:00 < ingested_at <= D+1 00:00): the event-time range its
    rows need, end padded by one microsecond; runs without rows give no row."""
    day = F.to_date(F.col("ingested_at") - F.expr("INTERVAL 1 MICROSECOND"))
    return (rows.withColumn("run_day", day)
            .where((F.col("run_day") >= F.lit(first_day).cast("date")) & (F.col("run_day") <= F.lit(last_day).cast("date")))
            .groupBy("run_day")
            .agg(F.min("event_timestamp").alias("range_start"),
                 (F.max("event_timestamp") + F.expr("INTERVAL 1 MICROSECOND")).alias("range_end"),
                 F.count(F.lit(1)).alias("rows")))


def backfill_range(rows: DataFrame, watermarks: DataFrame, requested_end) -> DataFrame:
    """From the recorded materialization watermark (or the earliest row) to the lesser of the
    requested end and the newest row; nothing when start >= end."""
    stored = watermarks.where(F.col("pipeline_name") == spec.MATERIALIZE_PIPELINE).agg(F.max("watermark")).scalar()
    start = F.coalesce(stored, rows.agg(F.min("event_timestamp")).scalar())
    end = F.least(lit_ts(requested_end), rows.agg(F.max("event_timestamp")).scalar())
    inside = rows.where((F.col("event_timestamp") >= start) & (F.col("event_timestamp") <= end))
    counted = inside.agg(F.count(F.lit(1)).alias("rows"))
    return (counted.select(F.lit(None).cast("date").alias("run_day"), start.alias("range_start"),
                           end.alias("range_end"), "rows")
            .where(F.col("range_start") < F.col("range_end")))


def materialization_range(spark: SparkSession, tables_dir: str, first_day="2026-02-01", last_day="2026-03-08",
                          requested_end="2026-03-02 00:00:00", now=DEFAULT_NOW) -> DataFrame:
    """The event-time range each daily run must materialize, plus the backfill range."""
    rows = materialized(valid_features(spark, tables_dir, now).select("event_timestamp", "ingested_at"),
                        "materialization_range", "rows")
    per_run = run_ranges(rows, first_day, last_day)
    backfill = backfill_range(rows, read_table(spark, tables_dir, "curation_watermarks"), requested_end)
    return per_run.unionByName(backfill)


def materialize_incremental(lake: Lake, run_rows: DataFrame, run_id: str) -> str:
    """Fold one run's rows into the lake's snapshot; an empty run reports ``nothing_to_materialize``
    and leaves the snapshot unchanged."""
    return NOTHING if lake.fold_snapshot(run_rows, run_id, SNAPSHOT_SCHEMA) is None else "materialized"


def materialize_incremental_job(spark: SparkSession, tables_dir: str, before="2026-02-16 00:00:00",
                                after="2026-02-23 00:00:00", now=DEFAULT_NOW) -> DataFrame:
    """The snapshot of rows landed up to ``before`` with the run (``before``, ``after``] folded
    in, written to a new folder (and folded twice, which changes nothing)."""
    lake = Lake(spark, work_dir(spark, "materialize_incremental"))
    rows = valid_features(spark, tables_dir, now).select(*SNAPSHOT_COLS, "ingested_at")
    materialize_incremental(lake, rows.where(F.col("ingested_at") <= lit_ts(before)), "initial")
    run = rows.where((F.col("ingested_at") > lit_ts(before)) & (F.col("ingested_at") <= lit_ts(after))) \
        .select(*SNAPSHOT_COLS)
    for attempt in ("run", "repeat"):
        materialize_incremental(lake, run, attempt)
    return lake.snapshot(SNAPSHOT_SCHEMA).select("entity_id", "event_id", "event_timestamp")


def online_backfill(spark: SparkSession, rows: DataFrame, windows: DataFrame, state_root: str,
                    stop_after: int | None = None) -> DataFrame:
    """Fold ``rows`` into the snapshot window by window, recording progress after each one.

    A step reads only the rows of its closed window of event times, so its size is bounded by the
    windows' rows; with more data, cut windows of more rows. A rerun with the same ``state_root`` resumes
    after the last recorded window, whatever the session's settings; rows on a shared boundary are
    folded twice, which changes nothing. A window without newer rows writes no snapshot.
    """
    lake = Lake(spark, state_root)
    progress = lake.read_or_empty("control/backfill_progress", PROGRESS_SCHEMA)
    done = progress.agg(F.max("window_no")).collect()[0][0] or 0
    pending = windows.where(F.col("window_no") > done)
    if stop_after is not None:
        pending = pending.where(F.col("window_no") <= done + stop_after)
    for window in pending.select("window_no", "window_start", "window_end").orderBy("window_no").collect():
        part = rows.where((F.col("event_timestamp") >= F.lit(window["window_start"]))
                          & (F.col("event_timestamp") <= F.lit(window["window_end"])))
        version = lake.fold_snapshot(part, f"window-{window['window_no']}", SNAPSHOT_SCHEMA)
        recorded = (*window, version, dt.datetime.now(dt.timezone.utc))
        lake.append(spark.createDataFrame([recorded], PROGRESS_SCHEMA), "control/backfill_progress")
    return lake.snapshot(SNAPSHOT_SCHEMA)


def online_backfill_job(spark: SparkSession, tables_dir: str, rows_per_window: int = 25000,
                        requested_end="2026-03-02 00:00:00", now=DEFAULT_NOW) -> DataFrame:
    """Backfill the snapshot over the backfill range in equi-depth windows, stopping after the
    first window and resuming from the recorded progress."""
    rows = materialized(valid_features(spark, tables_dir, now).select(*SNAPSHOT_COLS, "ingested_at"), "online_backfill", "rows")
    rng = backfill_range(rows, read_table(spark, tables_dir, "curation_watermarks"), requested_end).collect()
    schema = "entity_id string, event_id string, event_timestamp timestamp"
    if not rng:
        return spark.createDataFrame([], schema)
    start, end = rng[0]["range_start"], rng[0]["range_end"]
    times = read_table(spark, tables_dir, "feature_landing").select(F.col("event_timestamp").alias("ts"))
    windows = fo.equi_depth_windows(times, start, end, rows_per_window)
    root = work_dir(spark, "online_backfill")
    snap_rows = rows.select(*SNAPSHOT_COLS)
    online_backfill(spark, snap_rows, windows, root, stop_after=1)
    return online_backfill(spark, snap_rows, windows, root).select(
        "entity_id", "event_id", "event_timestamp")

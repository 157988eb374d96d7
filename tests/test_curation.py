"""The incremental curation run: reruns, failures and retries, backlog equals one shot."""

import datetime as dt
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from tidemark.operators import curation as co
from tidemark.plans import curation
from tidemark.plans.lake import Lake
from tidemark.sources.tables import read_table

HI = "2026-02-23 00:00:00"
RUN = "scheduled__2026-02-23T00:00:00+00:00"


def test_paths():
    assert co.safe_run_id("scheduled__2026-09-20T00:00:00+00:00") == "scheduled__2026-09-20T00_00_00_00_00"
    assert co.zone_path("/lake", "bronze", "features", "2026-02-16 00:00:00", "r:1+2") == \
        "/lake/bronze/features/dt=2026-02-16/run_id=r_1_2"


def test_advance_watermark_never_moves_back(spark):
    stored = spark.createDataFrame([("a", dt.datetime(2026, 2, 10)), ("b", dt.datetime(2026, 2, 10))],
                                   "pipeline_name string, watermark timestamp")
    prop = spark.createDataFrame([("a", dt.datetime(2026, 2, 1)), ("b", dt.datetime(2026, 2, 20)),
                                  ("c", dt.datetime(2026, 2, 5))], "pipeline_name string, watermark timestamp")
    got = {r[0]: r[1] for r in co.advance_watermark(stored, prop).collect()}
    assert got == {"a": dt.datetime(2026, 2, 10), "b": dt.datetime(2026, 2, 20), "c": dt.datetime(2026, 2, 5)}
    empty = spark.createDataFrame([], "pipeline_name string, watermark timestamp")
    assert co.advance_watermark(empty, prop.where("pipeline_name = 'c'")).collect()[0][1] == dt.datetime(2026, 2, 5)


def _inputs(spark, tables):
    return (read_table(spark, tables, "feature_landing"), read_table(spark, tables, "label_landing"),
            read_table(spark, tables, "curation_watermarks"))


def _records(spark, root):
    return sorted(tuple(r) for r in curation.run_records(root, spark).select(
        "entity_id", "feature_event_id", "label_event_id", "target").collect())


def test_rerun_adds_nothing_and_ledger_is_success(spark, small_tables):
    fl, ll, wm = _inputs(spark, small_tables)
    root = tempfile.mkdtemp(prefix="cur-")
    first = curation.curation_run(spark, fl, ll, root, RUN, HI, stored_watermarks=wm)
    recs = _records(spark, root)
    second = curation.curation_run(spark, fl, ll, root, RUN, HI)
    assert _records(spark, root) == recs and first["training_records_new"] == second["training_records_new"]
    led = curation.current_ledger(spark, root).where(F.col("run_id") == RUN).collect()[0]
    assert led["status"] == "success" and led["error_message"] is None
    marks = Lake(spark, root).watermark_values()
    assert marks["curated_features"] == dt.datetime(2026, 2, 23) and marks["curated_labels"] == dt.datetime(2026, 2, 23)
    assert all(r[1] != r[2] for r in recs)


def test_gate_failure_curates_nothing_then_a_retry_clears_the_error(spark, small_tables):
    fl, ll, wm = _inputs(spark, small_tables)
    # A made-up landed feature row with an out-of-range value, inside the run's window.
    bad = fl.limit(1).withColumn("event_id", F.lit("made-up-bad-row")).withColumn(
        "features", F.map_concat(F.col("features"), F.create_map(F.lit("lepton_pt"), F.lit(999.0)))) \
        .withColumn("ingested_at", F.lit("2026-02-20 00:00:00").cast("timestamp"))
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    fl = fl.unionByName(bad)
    root = tempfile.mkdtemp(prefix="cur-")
    with pytest.raises(curation.QualityGateFailed):
        curation.curation_run(spark, fl, ll, root, RUN, HI, max_invalid=0.0, stored_watermarks=wm)
    lake = Lake(spark, root)
    assert not lake.exists("curated/features")
    rejected = co.read_zone(spark, root, "rejected", "features")
    assert "made-up-bad-row" in {r["event_id"] for r in rejected.collect()} and rejected.where("size(violations) = 0").isEmpty()
    assert lake.watermark_values()["curated_features"] == dt.datetime(2026, 2, 16)
    led = curation.current_ledger(spark, root).collect()[0]
    assert led["status"] == "failed" and "quality gate" in led["error_message"]
    curation.curation_run(spark, fl, ll, root, RUN, HI, max_invalid=0.05)
    led = curation.current_ledger(spark, root).collect()[0]
    assert led["status"] == "success" and led["error_message"] is None


def test_the_job_shows_a_refused_run(spark, small_tables):
    with pytest.raises(curation.QualityGateFailed):
        curation.curation_run_job(spark, small_tables, max_invalid=-1.0)


def test_retry_after_each_write_equals_a_clean_run(spark, small_tables):
    df = curation.curation_retry_after_failure(spark, small_tables, steps=("silver", "curated_labels", "snapshot",
                                                                           "watermarks"))
    assert df.count() > 0


def test_retries_run_side_by_side(spark, small_tables, monkeypatch):
    both, run = threading.Barrier(2, timeout=60), curation.curation_run

    def meet(*args, fail_after=None, **options):
        if fail_after:
            both.wait()
        return run(*args, fail_after=fail_after, **options)

    monkeypatch.setattr(curation, "curation_run", meet)
    assert curation.curation_retry_after_failure(spark, small_tables, steps=("bronze", "report")).count() > 0


def test_backlog_equals_one_shot(spark, small_tables):
    backlog = curation.curation_backlog(spark, small_tables)
    got = sorted(tuple(r) for r in backlog.select("entity_id", "feature_event_id", "label_event_id", "target").collect())
    fl, ll, _ = _inputs(spark, small_tables)
    bounds = curation.weekly_bounds(spark, small_tables)
    root = tempfile.mkdtemp(prefix="cur-")
    curation.curation_run(spark, fl, ll, root, "one-shot", bounds[-1], max_invalid=1.0)
    assert got == _records(spark, root)
    assert backlog.select("entity_id").distinct().count() == backlog.count()
    assert backlog.select("source_run_id").distinct().count() > 1


def test_weeks_without_rows_are_recorded_together(spark, tmp_path):
    first = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
    bounds = [first + dt.timedelta(days=7 * n) for n in range(200)]
    landed = lambda times: spark.createDataFrame([(t,) for t in times], "ingested_at timestamp")
    late = bounds[150] + dt.timedelta(microseconds=1)
    assert curation.busy_bounds([landed([bounds[0], bounds[3]]), landed([late])], bounds) == {bounds[0], bounds[3], bounds[151]}
    curation.record_quiet_runs(spark, str(tmp_path), bounds)
    ledger = curation.current_ledger(spark, str(tmp_path)).orderBy("run_id").collect()
    assert len(ledger) == 200 and {(r["status"], r["extracted_labels"]) for r in ledger} == {("success", 0)}
    lake = Lake(spark, str(tmp_path))
    assert spark.read.parquet(lake.path("control/watermarks")).select("version").distinct().count() == 200
    assert {v.timestamp() for v in lake.watermark_values().values()} == {bounds[-1].timestamp()}
    assert len(list((tmp_path / "control" / "ledger").glob("*.parquet"))) == 1

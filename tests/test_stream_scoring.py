"""Requests scored as a stream equal the batch jobs, and a replay adds nothing."""

from tidemark.plans import scoring, streams
from tidemark.plans.lake import Lake
from tidemark.session import work_dir
from tidemark.streaming.scoring import ScoreBatch


def test_stream_scores_equal_the_batch_jobs(spark, small_tables, monkeypatch):
    root = work_dir(spark, "stream_score_test")
    monkeypatch.setattr(streams, "work_dir", lambda *_: root)
    got = {r["request_id"]: tuple(r)[1:] for r in streams.stream_score(spark, small_tables).collect()}
    registry = f"{root}/registry"
    raw = {r["request_id"]: ("raw", "scored", r["model_version"], r["prediction_id"]) for r in scoring.batch_score_rows(spark, small_tables, registry).collect()}
    entities = {r["request_id"]: (r["source"], r["outcome"], r["model_version"]) for r in scoring.batch_score_entities(spark, small_tables, registry).collect()}
    assert got.keys() == raw.keys() | entities.keys() and raw and entities
    assert all(got[k] == v for k, v in raw.items()) and all(got[k][:3] == v for k, v in entities.items())

    lake = Lake(spark, f"{root}/state")
    counts = lambda: [spark.read.parquet(lake.path(t)).count() for t in ("prediction_log", "prediction_events", "outcomes")]
    before = counts()
    ScoreBatch(lake.root, registry, f"{root}/snapshot")(spark.read.parquet(f"{small_tables}/score_requests.parquet"), 99)
    assert counts() == before and before[0] == before[1] == sum(v[1] == "scored" for v in got.values())
    assert spark.read.parquet(lake.path("prediction_log")).where("latency_ms > 0").count() == before[0]

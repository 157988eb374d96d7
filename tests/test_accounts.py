"""Landing audit, recovery from the log, dead letters given a second chance, drift and live quality:
each against a plain version over small tables, partly with events made up for the test."""

import bisect
import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tidemark.operators import audit, drift
from tidemark.plans import ingest, live_model, recovery
from tidemark.plans.audit import landing_audit
from tidemark.sources.tables import read_table

START = dt.datetime(2026, 2, 9)
WEEK = dt.timedelta(days=7)


def plain_records(features, labels):
    """Week by week: (entity, event_id, event_time, arrival) of both kinds -> {entity: (feature, label, bound)}."""
    records, bound = {}, START
    while bound < START + 8 * WEEK:
        taken = []
        for rows in (features, labels):
            own = {}
            for entity, event, time, arrived in sorted((r for r in rows if r[3] <= bound), key=lambda r: (r[2], r[1])):
                own.setdefault(entity, event)
            taken.append(own)
        for entity in taken[0].keys() & taken[1]:
            records.setdefault(entity, (taken[0][entity], taken[1][entity], bound))
        bound += WEEK
    return records


def test_records_are_frozen_in_the_first_run_that_has_both(spark):
    rng = random.Random(1)
    at = lambda: START + dt.timedelta(hours=rng.randrange(-300, 900))
    rows = [[(f"e{rng.randrange(25)}", f"{kind}{i}", at(), rng.choice([at(), START, START + WEEK])) for i in range(60)] for kind in "fl"]
    frames = [spark.createDataFrame(r, "entity_id string, event_id string, event_time timestamp, ingested_at timestamp")
              .withColumn("run_bound", audit.run_bound(F.col("ingested_at"))) for r in rows]
    got = {r["entity_id"]: tuple(r)[1:] for r in audit.events_in_records(*frames).collect()}
    assert got == plain_records(*rows) and len(got) > 10


def test_landing_audit_accounts_for_every_event(spark, small_tables):
    rows = landing_audit(spark, small_tables).collect()
    total = sum(read_table(spark, small_tables, t).count() for t in ("feature_landing", "label_landing"))
    assert len(rows) == len({(r["dataset"], r["event_id"]) for r in rows}) == total
    used = {d: sum(r["fate"] == "in_record" for r in rows if r["dataset"] == d) for d in ("features", "labels")}
    assert used["features"] == used["labels"] > 0
    assert all((r["fate"] == "rejected") == bool(r["violations"]) for r in rows)
    events = {}
    for dataset, time in (("features", "event_timestamp"), ("labels", "label_timestamp")):
        valid = {r["event_id"] for r in rows if r["dataset"] == dataset and not r["violations"]}
        landed = read_table(spark, small_tables, f"{dataset[:-1]}_landing").select("entity_id", "event_id", time, "ingested_at").collect()
        events[dataset] = [tuple(r) for r in landed if r["event_id"] in valid]
    records = plain_records(events["features"], events["labels"]).values()
    assert {r["event_id"] for r in rows if r["fate"] == "in_record"} == {e for pair in records for e in pair[:2]}


def test_throughput_counts_equal_the_batch(spark, small_tables):
    row = recovery.ingest_throughput(spark, small_tables).first()
    want = defaultdict(int)
    for r in ingest.ingest_outcomes(spark, small_tables).collect():
        want[r["outcome"]] += r["messages"]
    assert {k: row[k] for k in ("persisted", "duplicate_skipped", "dlq")} == dict(want) and row["messages"] == sum(want.values())
    assert row["seconds"] > 0 and row["messages_per_second"] == pytest.approx(row["messages"] / row["seconds"])


def test_largest_distance_equals_a_plain_one(spark):
    rng, nan = random.Random(4), float("nan")
    draw = lambda top: rng.choice([None, nan, 0.0, -0.0, 1.5, *(rng.randrange(top) / 4 for _ in range(9))])
    reference = [(draw(9), draw(3), None) for _ in range(70)]
    served = [(week, draw(12), None if week == "w2" else draw(3), 1.0) for week in ("w1", "w2", "w3") for _ in range(1 if week == "w3" else 40)]
    schema = "a double, b double, c double"
    values = drift.feature_values(spark.createDataFrame(served, f"week string, {schema}"), ["week"], ["a", "b", "c"])
    got = drift.largest_distance(drift.feature_values(spark.createDataFrame(reference, schema), [], ["a", "b", "c"]), values, "week")
    want = {}
    for week in ("w1", "w2", "w3"):
        for place, name in enumerate("abc"):
            ours, theirs = (sorted(v for v in column if v is not None and v == v) for column in (
                [r[place] for r in reference], [r[place + 1] for r in served if r[0] == week]))
            if ours and theirs:
                want[week, name] = max(abs(bisect.bisect(ours, v) / len(ours) - bisect.bisect(theirs, v) / len(theirs)) for v in ours + theirs)
    assert {(r["week"], r["feature"]): r["distance"] for r in got.collect()} == pytest.approx(want)


def test_feature_drift_counts_every_prediction(spark, small_tables):
    rows = live_model.feature_drift(spark, small_tables).collect()
    weeks = defaultdict(list)
    for r in rows:
        weeks[r["week_start"]].append(r["served"] + r["missing"])
        assert r["week_start"].weekday() == 0 and 0 <= r["distance"] <= 1
    assert all(len(n) == 28 and len(set(n)) == 1 for n in weeks.values())
    assert sum(n[0] for n in weeks.values()) == read_table(spark, small_tables, "prediction_log").count()

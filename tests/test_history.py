"""Past training sets, withdrawn sources, the online store's past and payload schemas, against plain versions."""

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators import payload_schema
from tidemark.operators.ingest import distinct_messages
from tidemark.plans import history, ingest
from tidemark.plans.common import valid_features, valid_labels
from tidemark.sources.tables import read_table


def events(spark, tables):
    f = valid_features(spark, tables).select("entity_id", "event_timestamp", "event_id", "ingested_at", "source").collect()
    lab = valid_labels(spark, tables).select("entity_id", "label_timestamp", "event_id", "ingested_at", "target").collect()
    own = defaultdict(list)
    for r in f:
        own[r["entity_id"]].append(r)
    return own, lab


def newest(rows, until=None):
    return max((r for r in rows if until is None or r["event_timestamp"] <= until), key=lambda r: (r["event_timestamp"], r["event_id"]), default=None)


def matched(features, labels, until, landed=None):
    found = {}
    for lab in labels:
        if lab["label_timestamp"] <= until and (landed is None or lab["ingested_at"] <= landed):
            best = newest([r for r in features[lab["entity_id"]] if landed is None or r["ingested_at"] <= landed], lab["label_timestamp"])
            if best:
                found[lab["event_id"]] = best["event_id"]
    return found


def test_training_set_changes_equal_two_plain_builds(spark, small_tables):
    features, labels = events(spark, small_tables)
    arrived, want = {lab["event_id"]: lab["ingested_at"] for lab in labels}, set()
    for date in map(dt.datetime.fromisoformat, history.MONDAYS):
        old, new = matched(features, labels, date, date), matched(features, labels, date)
        assert old.keys() <= new.keys()
        want |= {(date, lab, old.get(lab), f, "label" if arrived[lab] > date else "feature") for lab, f in new.items() if old.get(lab) != f}
    got = history.training_set_changes(spark, small_tables).drop("entity_id").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_withdrawn_events_are_replaced_everywhere(spark, small_tables):
    features, labels = events(spark, small_tables)
    gone = "backfill-import" if any(r["source"] == "backfill-import" for own in features.values() for r in own) else "source_simulator"
    left = defaultdict(list, {e: [r for r in own if r["source"] != gone] for e, own in features.items()})
    labelled, end = {lab["entity_id"] for lab in labels}, dt.datetime(9999, 1, 1)
    first = lambda rows: min(rows, key=lambda r: (r["event_timestamp"], r["event_id"]), default=None)
    name = lambda row: row and row["event_id"]
    sets = {"records": [{e: name(first(own[e])) for e in features if e in labelled} for own in (features, left)],
            "training_set": [matched(own, labels, end) for own in (features, left)],
            "snapshot": [{e: name(newest(own[e])) for e in features} for own in (features, left)]}
    withdrawn = {r["event_id"] for own in features.values() for r in own if r["source"] == gone}
    want = {(d, row, old, after.get(row)) for d, (before, after) in sets.items() for row, old in before.items() if old in withdrawn}
    got = [tuple(r) for r in history.withdraw_source(spark, small_tables, gone).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_freshness_equals_a_replay_of_the_online_store(spark, small_tables):
    features, _ = events(spark, small_tables)
    asked = {r["request_id"]: r["requested_at"] for r in read_table(spark, small_tables, "score_requests").collect()}
    epoch, step = dt.datetime(2000, 1, 1), dt.timedelta(minutes=5)
    online = lambda r: epoch + -((epoch - r["ingested_at"]) // step) * step
    rows = history.feature_freshness(spark, small_tables).collect()
    for r in rows:
        at, own = asked[r["request_id"]], features.get(r["entity_id"], [])
        held = newest([e for e in own if online(e) <= at])
        missed = newest([e for e in own if online(e) > at], at)
        if missed and held and (missed["event_timestamp"], missed["event_id"]) < (held["event_timestamp"], held["event_id"]):
            missed = None
        assert (r["event_id"], r["missed_event_id"]) == (held and held["event_id"], missed and missed["event_id"])
        assert r["age_seconds"] == (held and (at - held["event_timestamp"]).total_seconds())
    assert any(r["event_id"] for r in rows) and len(rows) == len({r["request_id"] for r in rows})


def plain_types(value, path=""):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    if kind == "object":
        for name, inner in value.items():
            yield from plain_types(inner, f"{path}/{name.replace('~', '~0').replace('/', '~1')}")


def test_payload_schemas_equal_a_plain_walk(spark, small_tables):
    texts = ['{"a/b": {"~": [1, {"x": 1}], "": null, "A": {}}, "a": 1e400}', "3", "null", '{"a": true, "é": {"d": {"e": "x"}}}', "[]", '{"a": 12345678901234567890}']
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, at int")
    got = payload_schema.value_types(rows.select(F.lit("t").alias("topic"), "at", F.expr("try_parse_json(text)").alias("value")).where("value IS NOT NULL"), ["topic"], "at")
    want = defaultdict(list)
    parsed = {r["at"] for r in rows.where("try_parse_json(text) IS NOT NULL").collect()}
    for i in parsed:
        for found in plain_types(json.loads(texts[i])):
            want[found].append(i)
    assert {(r["path"], r["type"]): (r["messages"], r["first_seen"], r["last_seen"]) for r in got.collect()} == {
        k: (len(v), min(v), max(v)) for k, v in want.items()}

    whole = ingest.payload_schema_history(spark, small_tables).where("path = ''").groupBy("topic").agg(F.sum("messages").alias("n")).collect()
    json_messages = ingest.decode_messages(spark, small_tables).where("coalesce(reason, '') NOT IN ('empty_message_value', 'invalid_json')").count()
    assert sum(r["n"] for r in whole) == json_messages <= distinct_messages(read_table(spark, small_tables, "stream_messages")).count()

"""Row-level quality rules, summaries and the gate."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import quality

TS = dt.datetime(2026, 2, 2)
FLAT = ("event_id string, entity_id string, event_timestamp timestamp, schema_version string, "
        + ", ".join(f"{f} double" for f in spec.FEATURES))
LABELS = "event_id string, entity_id string, target int, label_timestamp timestamp, schema_version string"


def flat_rows(spark, values):
    """Made-up flat feature rows: values is a list of (event_id, {feature: value})."""
    rows = []
    for eid, over in values:
        feats = [over.get(f, 0.5) for f in spec.FEATURES]
        rows.append((eid, over.get("entity_id", "ent-1"), over.get("ts", TS), "1.0.0", *feats))
    return spark.createDataFrame(rows, FLAT)


def summary(checked):
    return quality.validation_summary(checked).collect()[0]


def test_summary_counts_rows_and_failures_counts_rules(spark):
    # Of seven rows three fail: one breaks two rules, and two share an id.
    checked = quality.feature_rules(flat_rows(spark, [
        ("a", {}), ("b", {"jet3_phi": -50.5, "m_wwbb": None}), ("c", {}), ("d", {}), ("twin", {"m_lv": 3.0}), ("twin", {}), ("f", {})]))
    s = summary(checked)
    assert (s["total_rows"], s["valid_rows"], s["invalid_rows"]) == (7, 4, 3)
    fails = {(r["column"], r["check"]): r["failure_count"] for r in quality.validation_failures(checked).collect()}
    assert fails.pop(("jet3_phi", "in_range")) == 1 and fails.pop(("m_wwbb", "not_null")) == 1
    assert list(fails.values()) == [2] and next(iter(fails))[0] == "event_id"


def test_quarantine_parts_the_rows(spark):
    checked = quality.feature_rules(flat_rows(spark, [("ok", {}), ("late", {"ts": dt.datetime(2031, 1, 1)})]))
    good, bad = quality.quarantine(checked)
    assert [r["event_id"] for r in good.collect()] == ["ok"] and [r["event_id"] for r in bad.collect()] == ["late"]


def test_bounds_are_inclusive_and_nan_fails_not_null_only(spark):
    checked = quality.feature_rules(flat_rows(spark, [
        ("e1", {"m_bb": 50.0}), ("e2", {"m_bb": -50.0}), ("e3", {"m_bb": float("nan")}), ("e4", {"m_bb": None}),
        ("e5", {"ts": dt.datetime(1999, 12, 31)}), ("e6", {"ts": dt.datetime(2026, 4, 2, 0, 0, 1)}),
        ("e7", {"entity_id": None})]))
    got = {r["event_id"]: [tuple(v) for v in r["violations"]] for r in checked.collect()}
    assert got["e1"] == [] and got["e2"] == []
    assert got["e3"] == [("m_bb", "not_null")] and got["e4"] == [("m_bb", "not_null")]
    assert got["e5"] == [("event_timestamp", "min")] and got["e6"] == [("event_timestamp", "max")]
    assert got["e7"] == [("entity_id", "not_null")]


def test_label_rules_name_the_broken_rule(spark):
    rows = [("x", "ent-8", 0, TS, "1.0.0"), ("y", "ent-9", -1, TS, "1.0.0"), ("z", None, 1, TS, "1.0.0"),
            ("w", "ent-9", 1, dt.datetime(1999, 1, 1), "1.0.0")]
    got = {r["event_id"]: [v[0] for v in r["violations"]] for r in quality.label_rules(spark.createDataFrame(rows, LABELS)).collect()}
    assert got == {"x": [], "y": ["target"], "z": ["entity_id"], "w": ["label_timestamp"]}


def test_gate_passes_at_exactly_the_limit(spark):
    df = spark.range(1).select(F.lit(0.05).alias("f"), F.lit(0.0).alias("l"), F.lit(0.0500001).alias("g"))
    r = df.select(quality.gate_passed(F.col("f"), F.col("l")).alias("a"),
                  quality.gate_passed(F.col("g"), F.col("l")).alias("b")).collect()[0]
    assert r["a"] is True and r["b"] is False


def test_flag_duplicate_keys_marks_all_copies_and_ignores_nulls(spark):
    rows = [("a", "k"), ("b", "k"), ("c", "K"), ("d", None), ("e", None), ("f", "k ")]
    out = {r["event_id"]: (r["copies"], r["duplicated"]) for r in
           quality.flag_duplicate_keys(spark.createDataFrame(rows, "event_id string, entity_id string"),
                                       "entity_id").collect()}
    assert out == {"a": (2, True), "b": (2, True), "c": (1, False), "d": (0, False), "e": (0, False),
                   "f": (1, False)}


def test_copies_with_a_hot_key_keep_every_row(spark):
    # One key holds a third of the rows; every row is kept, with its key's count.
    rows = [(f"h{i}", "hot") for i in range(60)] + [(f"u{i}", f"k{i}") for i in range(117)] + [("n1", None), ("n2", None), ("n3", None)]
    df = spark.createDataFrame(rows, "event_id string, entity_id string").repartition(6)
    out = quality.with_copies(df, "entity_id", "copies")
    assert out.columns == ["event_id", "entity_id", "copies"] and out.count() == len(rows)
    counts = {r["event_id"]: r["copies"] for r in out.collect()}
    assert all(counts[f"h{i}"] == 60 for i in range(60)) and all(counts[f"u{i}"] == 1 for i in range(117))
    assert counts["n1"] == counts["n2"] == counts["n3"] == 0

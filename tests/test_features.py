"""Feature serving: the point-in-time join, latest-value snapshots and equi-depth windows."""

import datetime as dt
import random


from tidemark.operators import features as fo

from helpers import rows_of

T = dt.datetime(2026, 2, 10, 12, 0, 0)
FEATS = "entity_id string, event_timestamp timestamp, event_id string, x float"
SPINE = "label_event_id string, entity_id string, event_timestamp timestamp, target int"


def brute_force(spine, feats, ttl_days):
    out = []
    for sid, ent, ts, target in spine:
        best = None
        for fe, fts, fid, x in feats:
            if fe == ent and ts - dt.timedelta(days=ttl_days) <= fts <= ts:
                if best is None or (fts, fid) > (best[1], best[2]):
                    best = (fe, fts, fid, x)
        out.append((sid, ent, ts, target, best[2] if best else None, best[1] if best else None,
                    round(best[3], 6) if best else None))
    return sorted(out, key=repr)


def test_bounds_are_inclusive(spark):
    feats = [("e1", T, "f-at-t", 1.0), ("e2", T - dt.timedelta(days=1), "f-at-ttl", 2.0),
             ("e3", T + dt.timedelta(microseconds=1), "f-after", 3.0),
             ("e4", T - dt.timedelta(days=1, microseconds=1), "f-too-old", 4.0)]
    spine = [(f"s{i}", f"e{i}", T, 1) for i in range(1, 5)]
    out = fo.point_in_time_join(spark.createDataFrame(spine, SPINE), spark.createDataFrame(feats, FEATS), ["x"],
                                ttl_days=1)
    got = {r["label_event_id"]: r["feature_event_id"] for r in out.collect()}
    assert got == {"s1": "f-at-t", "s2": "f-at-ttl", "s3": None, "s4": None}


def test_matches_brute_force_with_a_hot_entity_and_ties(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 2, 1)
    feats, spine = [], []
    for i in range(1500):
        ent = "hot" if i % 3 == 0 else f"e{rng.randrange(60)}"
        ts = base + dt.timedelta(minutes=rng.randrange(0, 40000))
        feats.append((ent, ts, f"f{i:05d}", float(i)))
    feats.append(("hot", feats[0][1], "f99999", -1.0))  # a tie on time: the larger id wins
    feats.append((None, base, "f-null", 0.0))
    for i in range(400):
        ent = "hot" if i % 4 == 0 else f"e{rng.randrange(70)}"
        spine.append((f"s{i}", ent, base + dt.timedelta(minutes=rng.randrange(0, 40000)), i % 2))
    spine.append(("s-null", None, base, 0))
    out = fo.point_in_time_join(spark.createDataFrame(spine, SPINE), spark.createDataFrame(feats, FEATS), ["x"],
                                ttl_days=3, bucket_seconds=3600)
    got = rows_of(out, ["label_event_id", "entity_id", "event_timestamp", "target", "feature_event_id",
                        "feature_timestamp", "x"])
    want = brute_force(spine, [f for f in feats if f[0] is not None], 3)
    assert got == [tuple(x) for x in want]


def test_result_does_not_depend_on_bucket_width(spark):
    feats = [("e", T - dt.timedelta(hours=h), f"f{h}", float(h)) for h in range(0, 200, 7)]
    spine = [(f"s{h}", "e", T - dt.timedelta(hours=h, minutes=3), 0) for h in range(0, 200, 5)]
    a = fo.point_in_time_join(spark.createDataFrame(spine, SPINE), spark.createDataFrame(feats, FEATS), ["x"],
                              bucket_seconds=60)
    b = fo.point_in_time_join(spark.createDataFrame(spine, SPINE), spark.createDataFrame(feats, FEATS), ["x"],
                              bucket_seconds=86400 * 30)
    assert rows_of(a) == rows_of(b)


def test_latest_and_fold_never_go_back(spark):
    schema = "entity_id string, event_id string, event_timestamp timestamp"
    snap = fo.latest_per_key(spark.createDataFrame([("e", "b", T), ("e", "a", T), ("f", "c", T)], schema))
    assert rows_of(snap) == [("e", "b", T), ("f", "c", T)]
    late = spark.createDataFrame([("e", "z", T - dt.timedelta(days=1)), ("g", "d", T)], schema)
    once = fo.fold_into_snapshot(snap, late)
    assert rows_of(once) == [("e", "b", T), ("f", "c", T), ("g", "d", T)]
    assert rows_of(fo.fold_into_snapshot(once, late)) == rows_of(once)


def _windows(spark, minutes, start, end, n):
    base = dt.datetime(2026, 2, 2)
    times = spark.createDataFrame([(base + dt.timedelta(minutes=m),) for m in minutes], "ts timestamp")
    out = fo.equi_depth_windows(times, base + dt.timedelta(minutes=start), base + dt.timedelta(minutes=end), n)
    return [((r["window_start"] - base).seconds // 60, (r["window_end"] - base).seconds // 60)
            for r in out.orderBy("window_no").collect()]


def test_equi_depth_windows(spark):
    # Rank 1 at minute 0, ranks 2..3 at 3, 4..5 at 7, 6..7 at 10: cuts every 2nd rank fall at 3, 7, 10.
    assert _windows(spark, [0, 3, 3, 7, 7, 10, 10], 0, 10, 2) == [(0, 3), (3, 7), (7, 10)]
    assert _windows(spark, [1, 2], 0, 10, 25000) == [(0, 10)]
    assert _windows(spark, [5], 5, 5, 1) == []
    assert _windows(spark, [5], 6, 5, 1) == []


def test_equi_depth_windows_with_a_hot_timestamp(spark):
    # A third of the rows share minute 20; cuts equal a brute-force sort of every row.
    minutes = [m % 60 for m in range(0, 900, 7)] + [20] * 65 + [59, 59, 0]
    n = 9
    ordered = sorted(m for m in minutes if 0 <= m <= 59)
    cuts = sorted({ordered[k - 1] for k in range(n, len(ordered) + 1, n)} - {0, 59})
    bounds = [0, *cuts, 59]
    assert _windows(spark, minutes, 0, 59, n) == list(zip(bounds, bounds[1:]))


def test_online_lookup_needs_every_feature(spark):
    snap = spark.createDataFrame([("a", 1.0, 2.0), ("b", None, 1.0), ("c", float("nan"), 1.0)],
                                 "entity_id string, x double, y double")
    req = spark.createDataFrame([("r1", "a"), ("r2", "b"), ("r3", "c"), ("r4", "A"), ("r5", "zz")],
                                "request_id string, entity_id string")
    out = {r["request_id"]: r["found"] for r in fo.online_lookup(req, snap, ["x", "y"]).collect()}
    assert out == {"r1": True, "r2": False, "r3": False, "r4": False, "r5": False}


def test_parity_reports_missing_and_different_values(spark):
    off = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "entity_id string, x double")
    on = spark.createDataFrame([("a", 1.0000001), ("b", 2.1)], "entity_id string, x double")
    out = rows_of(fo.online_offline_parity(on, off, ["x"]))
    assert out == [("b", "x", 2.1, 2.0), ("c", "x", None, 3.0)]


def test_flatten_and_nest_round_trip(spark):
    from tidemark import spec
    m = {f: float(i) for i, f in enumerate(spec.FEATURES)}
    df = spark.createDataFrame([("e1", m)], "event_id string, features map<string,double>")
    back = fo.nest_features(fo.flatten_features(df)).collect()[0]["features"]
    assert back == m
    partial = spark.createDataFrame([("e2", {"lepton_pt": 1.0, "junk": 2.0})], "event_id string, features map<string,double>")
    row = fo.flatten_features(partial).collect()[0]
    assert row["lepton_pt"] == 1.0 and row["m_bb"] is None and "junk" not in row.asDict()

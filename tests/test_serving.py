"""The resumable backfill gives the snapshot of a single newest-per-entity pass."""

import datetime as dt
import tempfile

from tidemark.operators import features as fo
from tidemark.plans import serving

T0 = dt.datetime(2026, 2, 2)


def _rows(spark):
    # Made-up feature rows: one hot entity with many rows, a tie on time broken by event id,
    # a row exactly on a window boundary and an entity seen once.
    data = [("hot", f"e{i:03d}", T0 + dt.timedelta(hours=i), {"x": float(i)}) for i in range(40)]
    data += [("tie", "a", T0 + dt.timedelta(hours=5), {"x": 1.0}),
             ("tie", "b", T0 + dt.timedelta(hours=5), {"x": 2.0}),
             ("edge", "z1", T0 + dt.timedelta(hours=10), {"x": 3.0}),
             ("edge", "z0", T0 + dt.timedelta(hours=3), {"x": 4.0}),
             ("once", "o", T0 + dt.timedelta(hours=39), {"x": 5.0})]
    return spark.createDataFrame(data, serving.SNAPSHOT_SCHEMA)


def _windows(spark):
    cuts = [T0 + dt.timedelta(hours=h) for h in (0, 10, 20, 30, 39)]
    return spark.createDataFrame([(i + 1, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))],
                                 "window_no int, window_start timestamp, window_end timestamp")


def test_backfill_resumes_to_the_one_pass_snapshot(spark):
    rows, windows = _rows(spark), _windows(spark)
    root = tempfile.mkdtemp(prefix="backfill-")
    first = serving.online_backfill(spark, rows, windows, root, stop_after=1)
    assert first.where("entity_id = 'hot'").collect()[0]["event_id"] == "e010"
    done = serving.online_backfill(spark, rows, windows, root)
    want = fo.latest_per_key(rows)
    key = lambda r: (r["entity_id"], r["event_id"], r["event_timestamp"], r["features"]["x"])
    assert sorted(map(key, done.collect())) == sorted(map(key, want.collect()))
    progress = spark.read.parquet(f"{root}/control/backfill_progress")
    assert sorted(r[0] for r in progress.select("window_no").collect()) == [1, 2, 3, 4]
    again = serving.online_backfill(spark, rows, windows, root)
    assert sorted(map(key, again.collect())) == sorted(map(key, want.collect()))

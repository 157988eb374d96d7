"""Streaming jobs equal their batch counterparts, whatever the micro-batch boundaries, and
restarts or replays add nothing."""

import datetime as dt
import os
import re
import tempfile

import pytest
from tidemark.plans.lake import Lake
from tidemark.sources.tables import read_table
from tidemark.streaming.state import StateTable, bucket_of


def segments(df, order, rows):
    folder = tempfile.mkdtemp(prefix="seg-") + "/data"
    df.orderBy(*order).write.option("maxRecordsPerFile", rows).parquet(folder)
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]

    def key(name):
        m = re.match(r"part-(\d+)-.*?(?:\.c(\d+))?\.", name)
        return int(m.group(1)), int(m.group(2) or 0)

    for i, name in enumerate(sorted(files, key=key)):
        os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def log_segments(spark, small_tables):
    msgs = read_table(spark, small_tables, "stream_messages")
    return segments(msgs, ["broker_time", "topic", "kafka_partition", "kafka_offset"], 120)


def first_landed(rows, valid):
    """The first valid row of each entity by arrival, then event id."""
    found = {}
    for r in sorted((r for r in rows if r["event_id"] in valid), key=lambda r: (r["ingested_at"], r["event_id"])):
        found.setdefault(r["entity_id"], r)
    return found


def test_a_batch_reads_only_the_parts_it_touches(spark, tmp_path):
    table = StateTable(Lake(spark, str(tmp_path)), "keys", "event_id string, n int", bucket_of("event_id"))
    rows = spark.createDataFrame([(f"e{i}", i) for i in range(40)], "event_id string, n int")
    table.append(rows)
    touched = rows.where("n = 3")
    own = touched.select(table.part).first()[0]
    for folder in (tmp_path / "keys").glob("part=*"):
        if folder.name != f"part={own}":
            for file in folder.glob("*.parquet"):
                file.write_text("made up for the test: reading this fails")
            for file in folder.glob(".*.crc"):
                file.unlink()
    assert "e3" in {r["event_id"] for r in table.beside(touched).collect()}
    with pytest.raises(Exception):
        table.rows().collect()


def test_a_fold_rewrites_only_changed_buckets_and_keeps_two_copies(spark, tmp_path):
    schema = "entity_id string, event_id string, event_timestamp timestamp"
    lake = Lake(spark, str(tmp_path))
    row = lambda i, version: (f"ent-{i}", f"{version}", dt.datetime(2026, 2, 2, 0, version))
    fold = lambda rows, name: lake.fold_snapshot(spark.createDataFrame(rows, schema), name, schema)
    files = lambda: {str(f): f.stat().st_mtime_ns for f in (tmp_path / "snapshot").rglob("*.parquet")}
    assert fold([row(i, 1) for i in range(200)], "all") == 1
    first = files()
    before = lake.snapshot(schema)
    for version in (2, 3, 4):
        assert fold([row(7, version), row(8, 0)], "two") == version
        assert first.items() - files().items() <= {(f, t) for f, t in first.items() if version > 2}
        if version == 2:
            assert {r["event_id"] for r in before.collect()} == {"1"}  # its readers aren't disturbed
    assert len(files()) <= len(first) + 2
    assert fold([], "none") is None
    got = {r["entity_id"]: r["event_id"] for r in lake.snapshot(schema).collect()}
    assert got == {f"ent-{i}": "4" if i == 7 else "1" for i in range(200)}

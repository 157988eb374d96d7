"""Labelled CSV files and archives, and the bulk import as events."""

import gzip
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import imports as im
from tidemark.plans import imports
from tidemark.sources import csv


def line(label, base, extra=""):
    return ",".join([str(label)] + [str(base + i / 100) for i in range(28)]) + extra


# Made-up CSV lines: labels, 28 values, extra columns on one line.
LINES = [line("1.0", 0.5), line("0.0", -1.0, ",x,y,z"), line("1.9", 2.0), line("-0.7", 0.0)]


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_scan_reads_in_file_order_and_ignores_extras(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write(folder, "rows.csv", "\n".join(LINES) + "\n")
    out = csv.labelled_csv_scan(spark, path).orderBy("row_no").collect()
    assert [r["row_no"] for r in out] == [1, 2, 3, 4]
    assert [r["target"] for r in out] == [1, 0, 1, 0]
    assert out[1]["lepton_pt"] == -1.0 and out[1]["m_wwbb"] == -1.0 + 27 / 100
    assert len(csv.labelled_csv_scan(spark, path, max_rows=2).collect()) == 2


def test_short_row_fails_the_scan(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write(folder, "rows.csv", "\n".join(LINES + ["1.0,2.0,3.0"]) + "\n")
    with pytest.raises(Exception, match="fewer than 29 fields"):
        csv.labelled_csv_scan(spark, path).collect()


def make_zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return path


def test_archives_use_the_first_csv_member(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    body = ("\n".join(LINES) + "\n").encode()
    a = make_zip(os.path.join(folder, "a.zip"), [("README.txt", "notes"), ("rows.csv", body), ("x.csv", "1,2\n")])
    b = make_zip(os.path.join(folder, "b.zip"), [("README.txt", "notes"), ("rows.csv.gz", gzip.compress(body)),
                                                 ("x.csv", "1,2\n")])
    out = csv.archive_csv_scan(spark, [a, b]).collect()
    assert len(out) == 8 and {r["archive"] for r in out} == {"a.zip", "b.zip"}
    assert sorted(r["row_no"] for r in out if r["archive"] == "b.zip") == [1, 2, 3, 4]
    c = make_zip(os.path.join(folder, "c.zip"), [("README.txt", "notes")])
    with pytest.raises(Exception, match="no .csv"):
        csv.archive_csv_scan(spark, [c]).collect()


def test_event_ids_pad_to_nine_digits_and_never_cut(spark):
    rows = spark.createDataFrame([(i, 1.0, *[0.1] * 28) for i in range(3)],
                                 "line_no long, target double, " + ", ".join(f"{f} double" for f in spec.FEATURES))
    ev = im.records_to_events(rows, "line_no", "imp", 999_999_999).where("kind = 'label'").orderBy("event_id").collect()
    assert [r["entity_id"] for r in ev] == ["imp-1000000000", "imp-1000000001", "imp-999999999"]
    first = im.records_to_events(rows, "line_no", "imp", 0).where("kind = 'feature'").orderBy("event_id").collect()
    assert first[0]["event_id"] == "feat-imp-000000000"
    assert first[1]["event_time"].second == 1


def test_import_twice_with_explicit_start_adds_nothing_and_default_continues(spark):
    rows = spark.createDataFrame([(i, float(i % 2), *[0.1] * 28) for i in range(5)],
                                 "line_no long, target double, " + ", ".join(f"{f} double" for f in spec.FEATURES))
    rows = rows.withColumn("target", F.col("target").cast("int"))
    landing = tempfile.mkdtemp(prefix="land-")
    imports.import_into_landing(spark, rows, landing, "line_no")
    n = imports.landed_events(spark, landing).count()
    imports.import_into_landing(spark, rows, landing, "line_no", start_index=0)
    assert imports.landed_events(spark, landing).count() == n == 10
    imports.import_into_landing(spark, rows, landing, "line_no")
    ids = [r["entity_id"] for r in imports.landed_events(spark, landing).collect()]
    assert len(ids) == 20 and len(set(ids)) == 10 and "imp-000000009" in ids

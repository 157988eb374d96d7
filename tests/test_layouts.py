"""Results don't depend on the number of rows or files: ranks, imports and table streams."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import imports
from tidemark.operators.ranking import global_rank
from tidemark.plans import monitoring, streams
from tidemark.sources.tables import read_or_empty


def test_ranks_of_many_rows_are_one_to_n(spark):
    n = 1_000_000
    ranked = global_rank(spark.range(n).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("y"), 60).alias("extra")), "key")
    got = ranked.agg(F.min("_rank"), F.max("_rank"), F.count_distinct("_rank")).first()
    assert tuple(got) == (1, n, n)


def test_imported_events_have_ids_of_their_own(spark):
    n = 500_000
    rows = spark.range(n).select("id", F.lit(1).alias("target"), *[F.lit(0.5).alias(f) for f in spec.FEATURES])
    events = imports.records_to_events(rows, "id")
    assert events.select("event_id").distinct().count() == 2 * n


@pytest.fixture(scope="module")
def folder_tables(spark, small_tables, tmp_path_factory):
    """The smallest tables with each one as a folder of three part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("stream_messages", "feature_landing", "label_landing", "score_requests"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [streams.ingest_stream, streams.event_rates_stream, streams.stream_materialize, streams.stream_late_labels])
def test_streams_read_a_folder_of_files_like_one_file(spark, small_tables, folder_tables, job):
    one, several = job(spark, small_tables), job(spark, folder_tables)
    steady = [c for c, t in one.dtypes if t not in ("timestamp",) and not t.startswith("map")]
    assert one.count() > 0 and sorted(map(str, one.select(steady).collect())) == sorted(map(str, several.select(steady).collect()))


def test_a_missing_table_is_an_error_for_a_stream(spark, tmp_path):
    with pytest.raises(AnalysisException):
        streams.ingest_stream(spark, str(tmp_path))


def test_only_a_missing_path_counts_as_empty(spark, tmp_path):
    assert read_or_empty(spark, f"{tmp_path}/none", "a int").count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        read_or_empty(spark, str(broken), "a int").count()


def test_latency_quantiles_are_doubles(spark, small_tables):
    assert dict(monitoring.latency_quantiles(spark, small_tables).dtypes)["p50_ms"] == "double"

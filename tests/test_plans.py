"""Plan shape: no Python in the hot paths, no nested-loop or cartesian joins, filters reach
the scan, and no single-partition window over the raw rows."""

import pytest

from tidemark.plans import curation_steps, features, ingest, monitoring


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [features.point_in_time_join, features.training_frame, features.materialize_latest,
                                 ingest.ingest_outcomes, curation_steps.new_training_records,
                                 monitoring.trace_correlation])
def test_no_python_or_nested_loop(spark, tables, job):
    plan = physical(job(spark, tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_extract_bounds_reach_the_scan(spark, tables):
    plan = physical(curation_steps.incremental_extract(spark, tables))
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in plan


def test_point_in_time_join_windows_are_partitioned(spark, tables):
    plan = physical(features.point_in_time_join(spark, tables))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(entity_id" in plan


def test_scan_reads_only_needed_columns(spark, tables):
    plan = physical(monitoring.trace_correlation(spark, tables))
    assert "ReadSchema: struct<trace_id:string>" in plan

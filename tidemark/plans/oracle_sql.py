"""SQL fragments that state the platform's quality rules in portable SQL.

The jobs' reference queries (module-level ``*_SQL`` constants beside each job) are written in
DuckDB's dialect over views named after the tables; these fragments are shared by them.
"""

from __future__ import annotations

from tidemark import spec

NOW_SQL = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"


def feature_value(name: str) -> str:
    return f"CAST(features['{name}'] AS DOUBLE)"


def flat_feature_columns() -> str:
    return ", ".join(f"{feature_value(f)} AS {f}" for f in spec.FEATURES)


def feature_valid_condition(now: str = NOW_SQL) -> str:
    """A feature row passes every quality rule (``_copies`` is its event_id's row count)."""
    vals = " AND ".join(f"({f} IS NOT NULL AND NOT isnan({f}) AND {f} BETWEEN -50 AND 50)"
                        for f in spec.FEATURES)
    return (f"event_id IS NOT NULL AND _copies = 1 AND entity_id IS NOT NULL AND event_timestamp IS NOT NULL "
            f"AND event_timestamp >= TIMESTAMPTZ '2000-01-01 00:00:00+00' "
            f"AND event_timestamp <= {now} + INTERVAL 1 DAY AND {vals}")


def label_valid_condition(now: str = NOW_SQL) -> str:
    return (f"event_id IS NOT NULL AND _copies = 1 AND entity_id IS NOT NULL AND label_timestamp IS NOT NULL "
            f"AND label_timestamp >= TIMESTAMPTZ '2000-01-01 00:00:00+00' "
            f"AND label_timestamp <= {now} + INTERVAL 1 DAY AND target IN (0, 1)")


def valid_features_cte(now: str = NOW_SQL, name: str = "vf") -> str:
    return (f"{name} AS (SELECT * FROM (SELECT f.*, {flat_feature_columns()}, "
            f"count(event_id) OVER (PARTITION BY event_id) AS _copies FROM feature_landing f) "
            f"WHERE {feature_valid_condition(now)})")


def valid_labels_cte(now: str = NOW_SQL, name: str = "vl") -> str:
    return (f"{name} AS (SELECT * FROM (SELECT l.*, count(event_id) OVER (PARTITION BY event_id) AS _copies "
            f"FROM label_landing l) WHERE {label_valid_condition(now)})")

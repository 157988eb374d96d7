"""Accounting for landed events: which weekly run took each one and which ones a training record uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit

FIRST_BOUND = "2026-02-09 00:00:00"


def run_bound(arrived: Column, first=FIRST_BOUND, days: int = 7) -> Column:
    """The upper bound of the run that takes a row: bounds follow ``first`` every ``days`` days, each including
    rows that arrive exactly then. The first run takes everything before."""
    step = days * 86_400_000_000
    start = F.unix_micros(ts_lit(first))
    runs = F.greatest(F.ceil((F.unix_micros(arrived) - start).cast("decimal(20,0)") / F.lit(step)), F.lit(0)).cast("bigint")
    return F.timestamp_micros(start + runs * step)


def events_in_records(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The training record of each entity, as run after run would have created them.

    ``features`` and ``labels`` hold the valid events (entity_id, event_id, event_time, run_bound). A record is
    made in the first run after which an entity has both, from the earliest of each taken by then, and never
    changes. Returns (entity_id, feature_event_id, label_event_id, run_bound). The events of each entity and run
    are reduced to one before any join, so a hot entity costs one row a run.
    """
    firsts = [events.groupBy("entity_id", "run_bound").agg(F.min(F.struct("event_time", "event_id")).alias("first"))
              for events in (features, labels)]
    since = [first.groupBy("entity_id").agg(F.min("run_bound").alias(f"since_{side}")) for side, first in enumerate(firsts)]
    made = since[0].join(since[1], "entity_id").select("entity_id", F.greatest("since_0", "since_1").alias("made"))
    chosen = [first.join(made, "entity_id").where("run_bound <= made").groupBy("entity_id")
              .agg(F.min("first").getField("event_id").alias(name), F.first("made").alias("run_bound"))
              for first, name in zip(firsts, ("feature_event_id", "label_event_id"))]
    return chosen[0].join(chosen[1].drop("run_bound"), "entity_id").select("entity_id", "feature_event_id", "label_event_id", "run_bound")

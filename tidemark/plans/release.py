"""One path from training data to a champion: train, check, judge, promote."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import SparkSession

from tidemark import spec
from tidemark.operators import evaluation as ev
from tidemark.operators.training import EmptySpineError, TrainingSetError
from tidemark.plans.evaluation import promote_registered
from tidemark.plans.registry import Registry
from tidemark.plans.training import training_run

log = logging.getLogger(__name__)

RELEASES_SCHEMA = "version string, outcome string, detail string, decided_at timestamp"


def release(spark: SparkSession, tables_dir: str, registry: Registry, min_rows: int = 1000, min_accuracy: float = 0.66,
            min_auc: float = 0.70, max_regression: float = 0.005, prepared=None) -> str | None:
    """Train a candidate, register it with its metrics and fingerprint, and make it champion if the gate approves.

    Returns None after a promotion, else why there was none: the checks refused the training set, so nothing was
    fitted, or the gate rejected the candidate. Every attempt is recorded in the registry's ``releases`` table.
    ``prepared`` is a training set that ``training_frame_with_provenance`` has built already.
    """
    version, outcome, detail = None, "refused", None
    try:
        training_run(spark, tables_dir, min_rows=min_rows, registry_root=registry.lake.root, prepared=prepared)
    except (TrainingSetError, EmptySpineError) as refused:
        detail = str(refused)
    else:
        held, candidate = (registry.by_alias(spec.MODEL_NAME, alias) for alias in ("champion", "candidate"))
        version, metrics = candidate["version"], candidate["metrics"]
        approved, reasons = ev.gate_decision(metrics.get("test_accuracy"), metrics.get("test_roc_auc"),
                                             held["metrics"].get("test_accuracy") if held else None, held is not None,
                                             min_accuracy, min_auc, max_regression)
        outcome, detail = "promoted" if approved else "rejected", "; ".join(reasons)
        promote_registered(spark, registry.lake.root, min_accuracy=min_accuracy, min_auc=min_auc, max_regression=max_regression)
    registry.lake.append(spark.createDataFrame([(version, outcome, detail, dt.datetime.now(dt.timezone.utc))], RELEASES_SCHEMA), "releases")
    log.info("release of version %s: %s (%s)", version, outcome, detail)
    return None if outcome == "promoted" else f"{outcome}: {detail}"

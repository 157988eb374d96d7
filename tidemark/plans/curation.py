"""The incremental curation run and the jobs built from its steps.

A run extracts the rows landed since each dataset's watermark, writes them to bronze,
validates them (report and rejected rows first, then the gate), writes silver, appends the new rows to the
curated tables with lineage, adds training records for entities that now have both a
feature and a label, writes gold, folds the run's features into the latest-value snapshot,
advances the watermarks and records the run. There is no multi-table transaction: every
data write is idempotent and the watermarks are written last, so a failed run is simply run
again with the same run id and bounds.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import curation as co
from tidemark.operators import quality
from tidemark.operators.features import flatten_features, nest_features
from tidemark.plans.lake import BOUNDS_SCHEMA, Lake
from tidemark.session import materialized, work_dir
from tidemark.sources.tables import read_table

DEFAULT_NOW = quality.DEFAULT_NOW
DAG_ID = "collider_curation"
WRITE_STEPS = ("bronze", "silver", "report", "curated_features", "curated_labels", "gold", "snapshot",
               "watermarks", "ledger")
#: Retries tested side by side: much of a run's time goes into small jobs that leave most cores idle.
RETRIES_AT_ONCE = 3
#: What a run writes besides its control tables, its report and the snapshot.
DATA_TABLES = ("bronze/features", "bronze/labels", "rejected/features", "rejected/labels", "silver/features", "silver/labels",
               "curated/features", "curated/labels", "curated/training_records", "gold/training")

LEDGER_SCHEMA = (
    "run_id string, dag_id string, status string, features_watermark_before timestamp, "
    "features_watermark_after timestamp, labels_watermark_before timestamp, labels_watermark_after timestamp, "
    "extracted_features bigint, extracted_labels bigint, invalid_features bigint, invalid_labels bigint, "
    "curated_features_upserted bigint, curated_labels_upserted bigint, training_records_new bigint, "
    "bronze_features_key string, silver_features_key string, gold_training_key string, error_message string, "
    "started_at timestamp, finished_at timestamp, written_at timestamp")
LEDGER_COLUMNS = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]

SNAPSHOT_SCHEMA = "entity_id string, event_id string, event_timestamp timestamp, features map<string,double>"
CURATED_FEATURES_SCHEMA = ("event_id string, entity_id string, event_timestamp timestamp, schema_version string, "
                           "features map<string,double>, source_run_id string, loaded_at timestamp")
CURATED_LABELS_SCHEMA = ("event_id string, entity_id string, target int, label_timestamp timestamp, "
                         "schema_version string, source_run_id string, loaded_at timestamp")
RECORDS_SCHEMA = ("entity_id string, feature_event_id string, label_event_id string, event_timestamp timestamp, "
                  "features map<string,double>, target int, schema_version string, source_run_id string, "
                  "loaded_at timestamp")
RECORD_COLUMNS = ["entity_id", "feature_event_id", "label_event_id", "event_timestamp", "target",
                  "schema_version", "source_run_id"]


class InjectedFailure(RuntimeError):
    """Raised after a chosen write, to exercise retries."""


class QualityGateFailed(RuntimeError):
    """A dataset's invalid fraction was above the limit."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value).replace(" ", "T")).replace(tzinfo=dt.timezone.utc)


def _ledger_record(lake: Lake, **values) -> None:
    values.setdefault("written_at", _now())
    row = tuple(values.get(c) for c in LEDGER_COLUMNS)
    lake.append(lake.spark.createDataFrame([row], LEDGER_SCHEMA), "control/ledger")


def validation_report(checked_features: DataFrame, checked_labels: DataFrame) -> DataFrame:
    """One row per dataset: the summary counts and the sorted failure list."""
    def one(checked: DataFrame, name: str) -> DataFrame:
        summary = quality.validation_summary(checked)
        fails = quality.validation_failures(checked).agg(
            F.array_sort(F.collect_list(F.struct("column", "check", "failure_count"))).alias("failures"))
        return (summary.withColumn("failures", F.coalesce(fails.select("failures").scalar(),
                                                          F.expr("array()").cast(
                                                              "array<struct<column:string,check:string,failure_count:bigint>>")))
                .select(F.lit(name).alias("dataset"), "total_rows", "valid_rows", "invalid_rows",
                        "invalid_fraction", "invalid_fraction_exact", "failures"))
    return one(checked_features, "features").unionByName(one(checked_labels, "labels"))


def curation_run(spark: SparkSession, feature_landing: DataFrame, label_landing: DataFrame, lake_root: str,
                 run_id: str, hi, now=DEFAULT_NOW, max_invalid: float = 0.05,
                 stored_watermarks: DataFrame | None = None, fail_after: str | None = None) -> dict:
    """Run one incremental curation; returns a summary dict. ``fail_after`` names a write
    step after which the run raises, to test that a retry converges to a clean run."""
    lake = Lake(spark, lake_root)
    if stored_watermarks is not None:
        lake.seed_watermarks(stored_watermarks)
    started = _now()

    def step_done(name: str) -> None:
        if fail_after == name:
            raise InjectedFailure(f"stopped after the {name} write")

    bounds = lake.fixed_bounds(run_id)
    wm = lake.watermark_values()
    epoch = _ts(co.EPOCH)
    if bounds is None:
        f_lo = wm.get(spec.FEATURES_PIPELINE) or epoch
        l_lo = wm.get(spec.LABELS_PIPELINE) or epoch
        lake.fix_bounds(run_id, f_lo, l_lo, _ts(hi))
        bounds = lake.fixed_bounds(run_id)
    f_lo, l_lo, hi = bounds["features_lo"], bounds["labels_lo"], bounds["hi"]
    _ledger_record(lake, run_id=run_id, dag_id=DAG_ID, status="running", started_at=started,
                   features_watermark_before=f_lo, labels_watermark_before=l_lo)
    try:
        summary = _run_steps(spark, lake, feature_landing, label_landing, run_id, f_lo, l_lo, hi, now,
                             max_invalid, step_done, started)
    except InjectedFailure:
        raise
    except Exception as exc:
        _ledger_record(lake, run_id=run_id, dag_id=DAG_ID, status="failed", error_message=str(exc),
                       finished_at=_now())
        raise
    return summary


def _run_steps(spark, lake: Lake, feature_landing, label_landing, run_id, f_lo, l_lo, hi, now, max_invalid,
               step_done, started) -> dict:
    f_raw = co.incremental_extract(feature_landing, f_lo, hi)
    l_raw = co.incremental_extract(label_landing, l_lo, hi)
    f_flat = flatten_features(f_raw, keep=("event_id", "entity_id", "event_timestamp", "schema_version"))
    l_flat = l_raw.select("event_id", "entity_id", "target", "label_timestamp", "schema_version")

    bronze_f = co.write_zone(f_flat, lake.root, "bronze", "features", hi, run_id)
    co.write_zone(l_flat, lake.root, "bronze", "labels", hi, run_id)
    step_done("bronze")
    # Downstream steps read the written bronze, not the landing tables again.
    f_flat = spark.read.parquet(bronze_f)
    l_flat = spark.read.parquet(co.zone_path(lake.root, "bronze", "labels", hi, run_id))

    f_checked = materialized(quality.feature_rules(f_flat, now), "curation", "checked_features")
    l_checked = materialized(quality.label_rules(l_flat, now), "curation", "checked_labels")
    report = validation_report(f_checked, l_checked)
    report_path = lake.path("reports", f"run_id={co.safe_run_id(run_id)}")
    report.write.mode("overwrite").json(report_path)
    report = spark.read.json(report_path)
    stats = {r["dataset"]: r for r in report.collect()}
    f_valid, f_rejected = quality.quarantine(f_checked)
    l_valid, l_rejected = quality.quarantine(l_checked)
    co.write_zone(f_rejected, lake.root, "rejected", "features", hi, run_id)
    co.write_zone(l_rejected, lake.root, "rejected", "labels", hi, run_id)
    step_done("report")
    fs, ls = stats["features"], stats["labels"]
    counts = dict(extracted_features=fs["total_rows"], extracted_labels=ls["total_rows"],
                  invalid_features=fs["invalid_rows"], invalid_labels=ls["invalid_rows"])
    if fs["invalid_fraction_exact"] > max_invalid or ls["invalid_fraction_exact"] > max_invalid:
        msg = (f"quality gate failed: features {fs['invalid_fraction_exact']:.6f}, "
               f"labels {ls['invalid_fraction_exact']:.6f} > {max_invalid}")
        _ledger_record(lake, run_id=run_id, dag_id=DAG_ID, status="failed", error_message=msg,
                       finished_at=_now(), **counts)
        raise QualityGateFailed(msg)

    silver_f = co.write_zone(co.to_silver(f_valid), lake.root, "silver", "features", hi, run_id)
    co.write_zone(co.to_silver(l_valid), lake.root, "silver", "labels", hi, run_id)
    step_done("silver")
    f_silver = spark.read.parquet(silver_f)
    l_silver = spark.read.parquet(co.zone_path(lake.root, "silver", "labels", hi, run_id))

    loaded_at = F.current_timestamp()
    cur_f = lake.read_or_empty("curated/features", CURATED_FEATURES_SCHEMA)
    nested = nest_features(f_silver, keep=("event_id", "entity_id", "event_timestamp", "schema_version"))
    lake.append(co.curate_with_lineage(nested, cur_f, run_id, loaded_at), "curated/features")
    step_done("curated_features")
    cur_l = lake.read_or_empty("curated/labels", CURATED_LABELS_SCHEMA)
    lake.append(co.curate_with_lineage(l_silver, cur_l, run_id, loaded_at), "curated/labels")
    step_done("curated_labels")

    cur_f = lake.read_or_empty("curated/features", CURATED_FEATURES_SCHEMA)
    cur_l = lake.read_or_empty("curated/labels", CURATED_LABELS_SCHEMA)
    mine_f = cur_f.where(F.col("source_run_id") == run_id)
    mine_l = cur_l.where(F.col("source_run_id") == run_id)
    touched = mine_f.select("entity_id").unionByName(mine_l.select("entity_id"))
    records = lake.read_or_empty("curated/training_records", RECORDS_SCHEMA)
    new = co.new_training_records(cur_f, cur_l, records.select("entity_id"), candidates=touched)
    new = (new.join(cur_f.select(F.col("event_id").alias("feature_event_id"), "features"), "feature_event_id")
           .withColumn("source_run_id", F.lit(run_id)).withColumn("loaded_at", loaded_at)
           .select(*[c.split()[0] for c in RECORDS_SCHEMA.split(", ")]))
    lake.append(new, "curated/training_records")
    records = lake.read_or_empty("curated/training_records", RECORDS_SCHEMA)
    mine_r = records.where(F.col("source_run_id") == run_id)
    gold = co.write_gold(mine_r.select("entity_id", "feature_event_id", "label_event_id", "event_timestamp",
                                       "features", "target"), lake.root, run_id)
    step_done("gold")

    lake.fold_snapshot(mine_f, run_id, SNAPSHOT_SCHEMA)
    step_done("snapshot")

    proposals = spark.createDataFrame([(p, hi) for p in (spec.FEATURES_PIPELINE, spec.LABELS_PIPELINE)],
                                      "pipeline_name string, watermark timestamp")
    current = co.advance_watermark(lake.watermarks(), proposals).collect()
    lake.replace_watermarks(spark.createDataFrame(current, "pipeline_name string, watermark timestamp"))
    step_done("watermarks")
    wm = lake.watermark_values()

    n_f, n_l, n_r = mine_f.count(), mine_l.count(), mine_r.count()
    _ledger_record(lake, run_id=run_id, dag_id=DAG_ID, status="success", started_at=started,
                   finished_at=_now(), features_watermark_after=wm.get(spec.FEATURES_PIPELINE),
                   labels_watermark_after=wm.get(spec.LABELS_PIPELINE), curated_features_upserted=n_f,
                   curated_labels_upserted=n_l, training_records_new=n_r, bronze_features_key=bronze_f,
                   silver_features_key=silver_f, gold_training_key=gold, **counts)
    step_done("ledger")
    return {"run_id": run_id, "status": "success", "training_records_new": n_r, **counts}


def run_records(lake_root: str, spark: SparkSession, run_id: str | None = None) -> DataFrame:
    records = Lake(spark, lake_root).read_or_empty("curated/training_records", RECORDS_SCHEMA)
    if run_id is not None:
        records = records.where(F.col("source_run_id") == run_id)
    return records.select(*RECORD_COLUMNS)


def current_ledger(spark: SparkSession, lake_root: str) -> DataFrame:
    records = Lake(spark, lake_root).read_or_empty("control/ledger", LEDGER_SCHEMA)
    return co.fold_ledger(records, LEDGER_COLUMNS)


# Jobs over the tables -------------------------------------------------------------------------

RUN_HI = "2026-02-23 00:00:00"
RUN_ID = "scheduled__2026-02-23T00:00:00+00:00"


def curation_run_job(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, hi=RUN_HI,
                     now=DEFAULT_NOW, max_invalid: float = 0.05) -> DataFrame:
    """One curation run from the stored watermarks up to ``hi`` into a new lake; the result is
    the run's new training records. A run refused by the quality gate raises ``QualityGateFailed``."""
    lake_root = work_dir(spark, "curation_run")
    curation_run(spark, read_table(spark, tables_dir, "feature_landing"),
                 read_table(spark, tables_dir, "label_landing"), lake_root, run_id, hi, now, max_invalid,
                 stored_watermarks=read_table(spark, tables_dir, "curation_watermarks"))
    return run_records(lake_root, spark, run_id)


def weekly_bounds(spark: SparkSession, tables_dir: str, first="2026-02-09 00:00:00") -> list[dt.datetime]:
    """Weekly upper bounds from ``first`` until every landed row is covered."""
    last = max(
        read_table(spark, tables_dir, "feature_landing").agg(F.max("ingested_at")).collect()[0][0],
        read_table(spark, tables_dir, "label_landing").agg(F.max("ingested_at")).collect()[0][0])
    bounds, b = [], _ts(first)
    last = _ts(last)
    while True:
        bounds.append(b)
        if b >= last:
            return bounds
        b += dt.timedelta(days=7)


def run_id_for(hi: dt.datetime) -> str:
    return f"scheduled__{hi.strftime('%Y-%m-%dT%H:%M:%S')}+00:00"


def busy_bounds(landings: list[DataFrame], bounds: list[dt.datetime]) -> set[dt.datetime]:
    """The upper bounds of the runs that find rows to extract, from one pass over the landing tables."""
    ends = F.array(*[F.unix_micros(F.lit(b)) for b in bounds])
    arrivals = reduce(DataFrame.union, [t.select(F.unix_micros("ingested_at").alias("at")) for t in landings])
    run = F.size(F.filter(ends, lambda end: end < F.col("at")))
    return {bounds[r[0]] for r in arrivals.select(run.alias("run")).distinct().collect() if r[0] < len(bounds)}


def record_quiet_runs(spark: SparkSession, lake_root: str, his: list[dt.datetime]) -> None:
    """Record successive runs that have no rows to extract. They change no data, so their bounds, watermarks and
    ledger records, one of each for each run, are written together."""
    if not his:
        return
    lake, started = Lake(spark, lake_root), _now()
    wm = lake.watermark_values()
    before = [(wm.get(spec.FEATURES_PIPELINE) or _ts(co.EPOCH), wm.get(spec.LABELS_PIPELINE) or _ts(co.EPOCH)), *((hi, hi) for hi in his[:-1])]
    lake.append(spark.createDataFrame([(run_id_for(hi), *lo, hi, started) for lo, hi in zip(before, his)], BOUNDS_SCHEMA).coalesce(1), "control/run_bounds")
    lake.append_watermarks([[(p, hi) for p in (spec.FEATURES_PIPELINE, spec.LABELS_PIPELINE)] for hi in his])
    none = dict.fromkeys(("extracted_features", "extracted_labels", "invalid_features", "invalid_labels", "curated_features_upserted",
                          "curated_labels_upserted", "training_records_new"), 0)
    records = [dict(none, run_id=run_id_for(hi), dag_id=DAG_ID, status="success", features_watermark_before=lo[0], labels_watermark_before=lo[1],
                    features_watermark_after=hi, labels_watermark_after=hi, started_at=started, finished_at=_now(), written_at=_now())
               for lo, hi in zip(before, his)]
    lake.append(spark.createDataFrame([tuple(r.get(c) for c in LEDGER_COLUMNS) for r in records], LEDGER_SCHEMA).coalesce(1), "control/ledger")


def curation_backlog(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Weekly runs over the whole landing backlog (watermarks start at 1970, no gate); the
    training records after all runs, each stamped with the run that created it. One late row can
    lie years after the others; the weeks between are only recorded."""
    lake_root = work_dir(spark, "curation_backlog")
    fl = read_table(spark, tables_dir, "feature_landing")
    ll = read_table(spark, tables_dir, "label_landing")
    bounds = weekly_bounds(spark, tables_dir)
    busy = busy_bounds([fl, ll], bounds)
    for has_rows, his in groupby(bounds, busy.__contains__):
        if not has_rows:
            record_quiet_runs(spark, lake_root, list(his))
            continue
        for hi in his:
            curation_run(spark, fl, ll, lake_root, run_id_for(hi), hi, now, max_invalid=1.0)
    return Lake(spark, lake_root).read_or_empty("curated/training_records", RECORDS_SCHEMA).select(
        "entity_id", "feature_event_id", "label_event_id", "event_timestamp", "target", "source_run_id")


def curation_retry_after_failure(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, hi=RUN_HI,
                                 now=DEFAULT_NOW, steps=WRITE_STEPS) -> DataFrame:
    """Stop a run after each write in turn, retry it with the same run id, and check that the rows of
    every zone and table, the watermarks and the ledger equal those of a clean run. Returns the
    records of the clean run; any difference raises."""
    fl = read_table(spark, tables_dir, "feature_landing")
    ll = read_table(spark, tables_dir, "label_landing")
    wm = read_table(spark, tables_dir, "curation_watermarks")

    def outcome(lake_root: str):
        lake = Lake(spark, lake_root)
        ledger = current_ledger(spark, lake_root).where(F.col("run_id") == run_id).collect()[0]
        marks = sorted(lake.watermark_values().items())
        return (ledger["status"], ledger["error_message"]), marks

    def written(lake_root: str, n: int) -> DataFrame:
        """A digest of each row in a lake, but for its load time, counted ``n`` times."""
        lake = Lake(spark, lake_root)
        tables = {rel: spark.read.parquet(lake.path(rel)).drop("loaded_at") for rel in DATA_TABLES if lake.exists(rel)}
        tables["snapshot"] = lake.snapshot(SNAPSHOT_SCHEMA)
        return reduce(DataFrame.union, [df.select(F.lit(rel).alias("rel"), F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("row"),
                                                  F.lit(n).alias("n")) for rel, df in tables.items()])

    def same_rows(root: str, other: str) -> bool:
        """Whether two lakes hold the same rows equally often, compared on the cluster."""
        both = written(root, 1).union(written(other, -1))
        return both.groupBy("rel", "row").agg(F.sum("n").alias("n")).where("n != 0").isEmpty()

    clean_root = work_dir(spark, "curation_clean")
    curation_run(spark, fl, ll, clean_root, run_id, hi, now, stored_watermarks=wm)
    curation_run(spark, fl, ll, clean_root, run_id, hi, now)
    clean = outcome(clean_root)

    def retry(step: str) -> None:
        root = work_dir(spark, f"curation_retry_{step}")
        try:
            curation_run(spark, fl, ll, root, run_id, hi, now, stored_watermarks=wm, fail_after=step)
        except InjectedFailure:
            pass
        curation_run(spark, fl, ll, root, run_id, hi, now)
        got = outcome(root)
        if got != clean or not same_rows(root, clean_root):
            raise AssertionError(f"retry after the {step} write differs from a clean run")

    with ThreadPoolExecutor(RETRIES_AT_ONCE) as pool:
        list(pool.map(retry, steps))
    return run_records(clean_root, spark, run_id).select(
        "entity_id", "feature_event_id", "label_event_id", "target", "source_run_id")

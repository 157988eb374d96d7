"""The curation run's steps as jobs of their own, over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import curation as co
from tidemark.operators.features import flatten_features
from tidemark.plans import oracle_sql as osql
from tidemark.plans.common import DEFAULT_NOW, checked_features, checked_labels, lit_ts, valid_features, valid_labels
from tidemark.plans.curation import LEDGER_COLUMNS, validation_report
from tidemark.session import work_dir
from tidemark.sources.tables import read_table

EXTRACT_HI = "2026-02-23 00:00:00"
SPLIT_TIME = "2026-02-16 00:00:00"


def _watermark(spark, tables_dir, name):
    return co.watermark_of(read_table(spark, tables_dir, "curation_watermarks"), name)


def incremental_extract(spark: SparkSession, tables_dir: str, hi=EXTRACT_HI) -> DataFrame:
    """The rows each dataset landed after its stored watermark and up to ``hi``."""
    f_lo = _watermark(spark, tables_dir, spec.FEATURES_PIPELINE)
    l_lo = _watermark(spark, tables_dir, spec.LABELS_PIPELINE)
    f = read_table(spark, tables_dir, "feature_landing")
    lab = read_table(spark, tables_dir, "label_landing")
    fx = f.where((F.col("ingested_at") > f_lo) & (F.col("ingested_at") <= lit_ts(hi)))
    lx = lab.where((F.col("ingested_at") > l_lo) & (F.col("ingested_at") <= lit_ts(hi)))
    return (fx.select(F.lit("features").alias("dataset"), "event_id", "entity_id",
                      F.col("event_timestamp").alias("event_time"), "ingested_at")
            .unionByName(lx.select(F.lit("labels").alias("dataset"), "event_id", "entity_id",
                                   F.col("label_timestamp").alias("event_time"), "ingested_at")))


_WM = ("(SELECT coalesce(max(watermark), TIMESTAMPTZ '1970-01-01 00:00:00+00') FROM curation_watermarks "
       "WHERE pipeline_name = '{}')")
INCREMENTAL_EXTRACT_SQL = (
    "SELECT 'features' AS dataset, event_id, entity_id, event_timestamp AS event_time, ingested_at "
    f"FROM feature_landing WHERE ingested_at > {_WM.format(spec.FEATURES_PIPELINE)} "
    "AND ingested_at <= TIMESTAMPTZ '2026-02-23 00:00:00+00' UNION ALL "
    "SELECT 'labels', event_id, entity_id, label_timestamp, ingested_at FROM label_landing "
    f"WHERE ingested_at > {_WM.format(spec.LABELS_PIPELINE)} AND ingested_at <= TIMESTAMPTZ '2026-02-23 00:00:00+00'")


def write_zone(spark: SparkSession, tables_dir: str, hi=EXTRACT_HI,
               run_id: str = "scheduled__2026-02-23T00:00:00+00:00") -> DataFrame:
    """Write one window's flat features to the bronze zone (twice: a rerun replaces its own
    directory) and read the zone back: rows per (dt, run id) taken from the path."""
    root = work_dir(spark, "write_zone")
    f_lo = _watermark(spark, tables_dir, spec.FEATURES_PIPELINE)
    rows = read_table(spark, tables_dir, "feature_landing").where(
        (F.col("ingested_at") > f_lo) & (F.col("ingested_at") <= lit_ts(hi)))
    flat = flatten_features(rows)
    co.write_zone(flat, root, "bronze", "features", hi, run_id)
    co.write_zone(flat, root, "bronze", "features", hi, run_id)
    back = co.read_zone(spark, root, "bronze", "features")
    return back.groupBy(F.col("dt").cast("date").alias("dt"), F.col("run_id").cast("string").alias("path_run_id")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed features and labels cast to silver types and ordered by event id."""
    flat = flatten_features(read_table(spark, tables_dir, "feature_landing"))
    labels = read_table(spark, tables_dir, "label_landing").select(
        "event_id", "entity_id", "target", "label_timestamp", "schema_version")
    f = co.to_silver(flat).select(F.lit("features").alias("dataset"), "event_id",
                                  F.col("event_timestamp").alias("event_time"),
                                  F.lit(None).cast("int").alias("target"), "lepton_pt")
    lab = co.to_silver(labels).select(F.lit("labels").alias("dataset"), "event_id",
                                      F.col("label_timestamp").alias("event_time"), "target",
                                      F.lit(None).cast("double").alias("lepton_pt"))
    return f.unionByName(lab)


TO_SILVER_SQL = ("SELECT 'features' AS dataset, event_id, event_timestamp AS event_time, CAST(NULL AS INTEGER) AS target, "
                 "CAST(features['lepton_pt'] AS DOUBLE) AS lepton_pt FROM feature_landing UNION ALL "
                 "SELECT 'labels', event_id, label_timestamp, target, NULL FROM label_landing")


def curate_with_lineage(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, split=SPLIT_TIME) -> DataFrame:
    """Two loads into empty curated tables: r1 with rows landed before ``split``, r2 with all;
    each row keeps the run that first loaded it."""
    root = work_dir(spark, "curate_with_lineage")
    vf = valid_features(spark, tables_dir, now).select("event_id", "entity_id", "event_timestamp",
                                                       "schema_version", "features", "ingested_at")
    vl = valid_labels(spark, tables_dir, now).select("event_id", "entity_id", "target", "label_timestamp",
                                                     "schema_version", "ingested_at")
    for name, rows in (("features", vf), ("labels", vl)):
        path = f"{root}/curated/{name}"
        empty = rows.limit(0).drop("ingested_at").withColumn("source_run_id", F.lit(None).cast("string")) \
            .withColumn("loaded_at", F.current_timestamp())
        empty.write.mode("append").parquet(path)
        for run_id, batch in (("r1", rows.where(F.col("ingested_at") < lit_ts(split))), ("r2", rows)):
            existing = spark.read.parquet(path)
            co.curate_with_lineage(batch.drop("ingested_at"), existing, run_id).write.mode("append").parquet(path)
    f = spark.read.parquet(f"{root}/curated/features").select(
        F.lit("features").alias("dataset"), "event_id", "entity_id", F.col("event_timestamp").alias("event_time"),
        "source_run_id", "loaded_at")
    lab = spark.read.parquet(f"{root}/curated/labels").select(
        F.lit("labels").alias("dataset"), "event_id", "entity_id", F.col("label_timestamp").alias("event_time"),
        "source_run_id", "loaded_at")
    return f.unionByName(lab)


def join_features_labels(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Every valid feature row paired with every valid label row of the same entity."""
    return co.join_features_labels(valid_features(spark, tables_dir, now), valid_labels(spark, tables_dir, now))


JOIN_FEATURES_LABELS_SQL = (
    f"WITH {osql.valid_features_cte()}, {osql.valid_labels_cte()} SELECT f.entity_id, f.event_id AS feature_event_id, "
    "l.event_id AS label_event_id, f.event_timestamp, l.target, f.schema_version FROM vf f JOIN vl l ON l.entity_id = f.entity_id")


def _records(spark, tables_dir, now, split):
    vf = valid_features(spark, tables_dir, now)
    vl = valid_labels(spark, tables_dir, now)
    cut = lit_ts(split)
    existing = co.earliest_pairs(vf.where(F.col("ingested_at") < cut), vl.where(F.col("ingested_at") < cut))
    return co.new_training_records(vf, vl, existing.select("entity_id")), vf


def new_training_records(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, split=SPLIT_TIME) -> DataFrame:
    """One record per entity with a valid feature and label that had no record before ``split``."""
    return _records(spark, tables_dir, now, split)[0].drop("schema_version")


NEW_TRAINING_RECORDS_SQL = (
    f"WITH {osql.valid_features_cte()}, {osql.valid_labels_cte()}, "
    "ff AS (SELECT entity_id, arg_min(event_id, (event_timestamp, event_id)) AS feature_event_id, "
    "arg_min(event_timestamp, (event_timestamp, event_id)) AS event_timestamp FROM vf GROUP BY entity_id), "
    "fl AS (SELECT entity_id, arg_min(event_id, (label_timestamp, event_id)) AS label_event_id, "
    "arg_min(target, (label_timestamp, event_id)) AS target FROM vl GROUP BY entity_id), "
    "old AS (SELECT DISTINCT f.entity_id FROM vf f JOIN vl l ON l.entity_id = f.entity_id "
    "WHERE f.ingested_at < TIMESTAMPTZ '2026-02-16 00:00:00+00' AND l.ingested_at < TIMESTAMPTZ '2026-02-16 00:00:00+00') "
    "SELECT ff.entity_id, feature_event_id, label_event_id, event_timestamp, target FROM ff JOIN fl USING (entity_id) "
    "WHERE entity_id NOT IN (SELECT entity_id FROM old)")


def write_gold(spark: SparkSession, tables_dir: str, run_id: str = "manual__2026-02-20", now=DEFAULT_NOW) -> DataFrame:
    """The new training records with their feature maps, written to the gold zone and read back."""
    records, vf = _records(spark, tables_dir, now, SPLIT_TIME)
    with_map = records.join(vf.select(F.col("event_id").alias("feature_event_id"), "features"), "feature_event_id")
    root = work_dir(spark, "write_gold")
    path = co.write_gold(with_map.select("entity_id", "feature_event_id", "label_event_id", "event_timestamp",
                                         "features", "target"), root, run_id)
    schema = "entity_id string, feature_event_id string, label_event_id string, event_timestamp timestamp, " \
             "features map<string,double>, target int"
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)


def write_report(spark: SparkSession, tables_dir: str, run_id: str = "manual__2026-02-20",
                 now=DEFAULT_NOW) -> DataFrame:
    """The validation report of both landed datasets, written as JSON under the run id and
    read back (it exists whether or not the gate then passes)."""
    root = work_dir(spark, "write_report")
    report = validation_report(checked_features(spark, tables_dir, now), checked_labels(spark, tables_dir, now))
    path = f"{root}/reports/run_id={co.safe_run_id(run_id)}"
    report.drop("invalid_fraction_exact").write.mode("overwrite").json(path)
    schema = ("dataset string, total_rows bigint, valid_rows bigint, invalid_rows bigint, invalid_fraction double, "
              "failures array<struct<column:string,check:string,failure_count:bigint>>")
    return spark.read.schema(schema).json(path)


def advance_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored watermarks moved forward to the newest landed arrival time of each dataset
    (applied twice, to show the second application changes nothing)."""
    stored = read_table(spark, tables_dir, "curation_watermarks")
    proposals = (read_table(spark, tables_dir, "feature_landing")
                 .agg(F.max("ingested_at").alias("watermark")).withColumn("pipeline_name", F.lit(spec.FEATURES_PIPELINE))
                 .unionByName(read_table(spark, tables_dir, "label_landing").agg(F.max("ingested_at").alias("watermark"))
                              .withColumn("pipeline_name", F.lit(spec.LABELS_PIPELINE))))
    once = co.advance_watermark(stored, proposals)
    path = f"{work_dir(spark, 'advance_watermark')}/watermarks"
    once.write.mode("overwrite").parquet(path)
    return co.advance_watermark(spark.read.parquet(path), proposals)


ADVANCE_WATERMARK_SQL = (
    "WITH p AS (SELECT 'curated_features' AS pipeline_name, max(ingested_at) AS w FROM feature_landing UNION ALL "
    "SELECT 'curated_labels', max(ingested_at) FROM label_landing), "
    "k AS (SELECT pipeline_name FROM curation_watermarks UNION SELECT pipeline_name FROM p) "
    "SELECT k.pipeline_name, greatest(coalesce(s.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00'), "
    "coalesce(p.w, s.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS watermark FROM k "
    "LEFT JOIN curation_watermarks s ON s.pipeline_name = k.pipeline_name LEFT JOIN p ON p.pipeline_name = k.pipeline_name")


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per curation run from its partial write records."""
    folded = co.fold_ledger(read_table(spark, tables_dir, "curation_runs"), LEDGER_COLUMNS)
    return folded.withColumn("duration_seconds", co.duration_seconds(F.col("started_at"), F.col("finished_at"))) \
        .select("run_id", "dag_id", "status", "features_watermark_after", "labels_watermark_after",
                "extracted_features", "invalid_features", "training_records_new", "gold_training_key",
                "error_message", "started_at", "finished_at", "duration_seconds")


def _latest_sql(c: str) -> str:
    return f"arg_max({c}, written_at) FILTER (WHERE {c} IS NOT NULL) AS {c}"


RUN_LEDGER_SQL = (
    "WITH f AS (SELECT run_id, arg_max(status, written_at) AS status, "
    + ", ".join(_latest_sql(c) for c in ("dag_id", "features_watermark_after", "labels_watermark_after",
                                         "extracted_features", "invalid_features", "training_records_new",
                                         "gold_training_key", "error_message", "started_at", "finished_at"))
    + " FROM curation_runs GROUP BY run_id) SELECT run_id, dag_id, status, features_watermark_after, "
    "labels_watermark_after, extracted_features, invalid_features, training_records_new, gold_training_key, "
    "CASE WHEN status = 'success' THEN NULL ELSE substr(error_message, 1, 2000) END AS error_message, started_at, "
    "finished_at, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds FROM f")


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The latest runs with status, counts and duration."""
    folded = co.fold_ledger(read_table(spark, tables_dir, "curation_runs"), LEDGER_COLUMNS)
    return (folded.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
            .select("run_id", "status", "started_at",
                    co.duration_seconds(F.col("started_at"), F.col("finished_at")).alias("duration_seconds"),
                    "extracted_features", "extracted_labels", "training_records_new"))


RECENT_RUNS_SQL = (
    "WITH f AS (SELECT run_id, arg_max(status, written_at) AS status, "
    + ", ".join(_latest_sql(c) for c in ("started_at", "finished_at", "extracted_features", "extracted_labels",
                                         "training_records_new"))
    + " FROM curation_runs GROUP BY run_id) SELECT run_id, status, started_at, "
    "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, extracted_features, extracted_labels, "
    "training_records_new FROM f ORDER BY started_at DESC, run_id DESC LIMIT 20")

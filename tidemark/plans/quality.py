"""Quality jobs: row rules, duplicate flags, quarantine, summaries and the daily gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import quality
from tidemark.operators.features import flatten_features
from tidemark.plans import oracle_sql as osql
from tidemark.plans.common import DEFAULT_NOW, checked_features, checked_labels
from tidemark.session import work_dir
from tidemark.sources.tables import read_table


def feature_quality_rules(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Every quality rule evaluated on every landed feature row."""
    return checked_features(spark, tables_dir, now).select("event_id", "violations", "valid")


def label_quality_rules(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Every quality rule evaluated on every landed label row."""
    return checked_labels(spark, tables_dir, now).select("event_id", "violations", "valid")


def flag_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every label row whose entity id repeats, all copies marked."""
    labels = read_table(spark, tables_dir, "label_landing").select("event_id", "entity_id")
    return quality.flag_duplicate_keys(labels, "entity_id")


FLAG_DUPLICATE_KEYS_SQL = ("SELECT event_id, entity_id, CASE WHEN entity_id IS NULL THEN 0 ELSE "
                           "count(entity_id) OVER (PARTITION BY entity_id) END AS copies, "
                           "CASE WHEN entity_id IS NULL THEN false ELSE count(entity_id) OVER "
                           "(PARTITION BY entity_id) > 1 END AS duplicated FROM label_landing")


def quarantine(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Split the feature batch into kept rows and a quarantine table with violations; returns
    one row per input row with its fate."""
    checked = checked_features(spark, tables_dir, now)
    folder = work_dir(spark, "quarantine")
    kept, held = quality.quarantine(checked)
    held.write.mode("overwrite").parquet(f"{folder}/quarantined")
    kept.write.mode("overwrite").parquet(f"{folder}/valid")
    return checked.select("event_id", F.col("valid").alias("kept"),
                          F.size("violations").cast("int").alias("violation_count"))


def _summaries(spark: SparkSession, tables_dir: str, now) -> DataFrame:
    f = quality.validation_summary(checked_features(spark, tables_dir, now)).withColumn("dataset", F.lit("features"))
    lab = quality.validation_summary(checked_labels(spark, tables_dir, now)).withColumn("dataset", F.lit("labels"))
    return f.unionByName(lab)


def validation_summary(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Total, valid and invalid rows and the invalid fraction per dataset."""
    return _summaries(spark, tables_dir, now).select("dataset", "total_rows", "valid_rows", "invalid_rows",
                                                     "invalid_fraction")


def _failure_rows_sql() -> str:
    now = osql.NOW_SQL
    fchecks = ["SELECT 'event_id' c, 'not_null' k, count(*) n FROM ff WHERE event_id IS NULL",
               "SELECT 'event_id', 'unique', count(*) FROM ff WHERE _copies > 1",
               "SELECT 'entity_id', 'not_null', count(*) FROM ff WHERE entity_id IS NULL",
               "SELECT 'event_timestamp', 'not_null', count(*) FROM ff WHERE event_timestamp IS NULL",
               "SELECT 'event_timestamp', 'min', count(*) FROM ff WHERE event_timestamp < TIMESTAMPTZ '2000-01-01 00:00:00+00'",
               f"SELECT 'event_timestamp', 'max', count(*) FROM ff WHERE event_timestamp > {now} + INTERVAL 1 DAY"]
    for f in spec.FEATURES:
        fchecks.append(f"SELECT '{f}', 'not_null', count(*) FROM ff WHERE {f} IS NULL OR isnan({f})")
        fchecks.append(f"SELECT '{f}', 'in_range', count(*) FROM ff WHERE NOT isnan({f}) AND ({f} < -50 OR {f} > 50)")
    lchecks = ["SELECT 'event_id' c, 'not_null' k, count(*) n FROM ll WHERE event_id IS NULL",
               "SELECT 'event_id', 'unique', count(*) FROM ll WHERE _copies > 1",
               "SELECT 'entity_id', 'not_null', count(*) FROM ll WHERE entity_id IS NULL",
               "SELECT 'label_timestamp', 'not_null', count(*) FROM ll WHERE label_timestamp IS NULL",
               "SELECT 'label_timestamp', 'min', count(*) FROM ll WHERE label_timestamp < TIMESTAMPTZ '2000-01-01 00:00:00+00'",
               f"SELECT 'label_timestamp', 'max', count(*) FROM ll WHERE label_timestamp > {now} + INTERVAL 1 DAY",
               "SELECT 'target', 'not_null', count(*) FROM ll WHERE target IS NULL",
               "SELECT 'target', 'in_set', count(*) FROM ll WHERE target NOT IN (0, 1)"]
    return (f"WITH ff AS (SELECT *, {osql.flat_feature_columns()}, count(event_id) OVER (PARTITION BY event_id) "
            f"AS _copies FROM feature_landing), ll AS (SELECT *, count(event_id) OVER (PARTITION BY event_id) "
            f"AS _copies FROM label_landing), fails AS (SELECT 'features' AS dataset, * FROM ("
            + " UNION ALL ".join(fchecks) + ") UNION ALL SELECT 'labels', * FROM (" + " UNION ALL ".join(lchecks)
            + ")) SELECT dataset, c AS \"column\", k AS \"check\", n AS failure_count FROM fails WHERE n > 0")


def validation_failures(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """How many rows fail each (column, check), per dataset."""
    f = quality.validation_failures(checked_features(spark, tables_dir, now)).withColumn("dataset", F.lit("features"))
    lab = quality.validation_failures(checked_labels(spark, tables_dir, now)).withColumn("dataset", F.lit("labels"))
    return f.unionByName(lab).select("dataset", "column", "check", "failure_count")


VALIDATION_FAILURES_SQL = _failure_rows_sql()

VALIDATION_SUMMARY_SQL = (
    f"WITH {osql.valid_features_cte()}, {osql.valid_labels_cte()}, "
    "t AS (SELECT 'features' AS dataset, (SELECT count(*) FROM feature_landing) AS total_rows, "
    "(SELECT count(*) FROM vf) AS valid_rows UNION ALL SELECT 'labels', (SELECT count(*) FROM label_landing), "
    "(SELECT count(*) FROM vl)) SELECT dataset, total_rows, valid_rows, total_rows - valid_rows AS invalid_rows, "
    "CASE WHEN total_rows = 0 THEN 0.0 ELSE round_even(CAST(total_rows - valid_rows AS DOUBLE) / total_rows, 6) END "
    "AS invalid_fraction FROM t")


def quality_gate(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, max_invalid: float = 0.05,
                 first="2026-02-03", last="2026-03-03") -> DataFrame:
    """The gate decision for each daily extract window: (previous bound, bound] on arrival
    time, the first from 1970. All windows are validated in one pass: each row is assigned to
    its window and the batch rules (such as uniqueness) are evaluated per window."""
    bounds = spark.sql(f"SELECT explode(sequence(TIMESTAMP '{first} 00:00:00', TIMESTAMP '{last} 00:00:00', "
                       f"INTERVAL 1 DAY)) AS hi")
    win = ("CASE WHEN ingested_at <= TIMESTAMP '{f} 00:00:00' THEN TIMESTAMP '{f} 00:00:00' "
           "WHEN ingested_at > TIMESTAMP '{l} 00:00:00' THEN NULL "
           "WHEN ingested_at = date_trunc('DAY', ingested_at) THEN date_trunc('DAY', ingested_at) "
           "ELSE date_trunc('DAY', ingested_at) + INTERVAL 1 DAY END").format(f=first, l=last)

    def fractions(landing: DataFrame, rules, name: str) -> DataFrame:
        rows = landing.withColumn("hi", F.expr(win)).where("hi IS NOT NULL")
        checked = rules(rows)
        return checked.groupBy("hi").agg(
            F.try_divide(F.count_if(~F.col("valid")), F.count(F.lit(1))).cast("double").alias(name))

    def feature_rules_per_window(rows: DataFrame) -> DataFrame:
        flat = flatten_features(rows, keep=("hi", "event_id", "entity_id", "event_timestamp"))
        return _rules_per_window(flat, lambda df: quality.feature_rules(df, now))

    def label_rules_per_window(rows: DataFrame) -> DataFrame:
        return _rules_per_window(rows, lambda df: quality.label_rules(df, now))

    f = fractions(read_table(spark, tables_dir, "feature_landing"), feature_rules_per_window,
                  "features_invalid_fraction")
    lab = fractions(read_table(spark, tables_dir, "label_landing"), label_rules_per_window,
                    "labels_invalid_fraction")
    out = (bounds.join(f, "hi", "left").join(lab, "hi", "left")
           .fillna(0.0, ["features_invalid_fraction", "labels_invalid_fraction"]))
    return out.withColumn("passed", quality.gate_passed(F.col("features_invalid_fraction"),
                                                        F.col("labels_invalid_fraction"), max_invalid))


def _rules_per_window(rows: DataFrame, rules) -> DataFrame:
    """Batch rules evaluated per window: the event id is made window-local for the
    uniqueness rule by pairing it with the window bound."""
    keyed = rows.withColumn("_eid", F.col("event_id")).withColumn(
        "event_id", F.when(F.col("event_id").isNotNull(), F.concat_ws("\u0000", F.col("hi").cast("string"),
                                                                       F.col("event_id"))))
    return rules(keyed).withColumn("event_id", F.col("_eid")).drop("_eid")


QUALITY_GATE_SQL = (
    "WITH b AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-03 00:00:00+00', "
    "TIMESTAMPTZ '2026-03-03 00:00:00+00', INTERVAL 1 DAY)) AS hi), "
    "bw AS (SELECT hi, coalesce(lag(hi) OVER (ORDER BY hi), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS lo FROM b), "
    f"ff AS (SELECT f.*, bw.hi, {osql.flat_feature_columns()}, count(event_id) OVER (PARTITION BY bw.hi, event_id) "
    "AS _copies FROM feature_landing f JOIN bw ON f.ingested_at > bw.lo AND f.ingested_at <= bw.hi), "
    "fv AS (SELECT hi, avg(CASE WHEN " + osql.feature_valid_condition() + " THEN 0.0 ELSE 1.0 END) AS fr FROM ff GROUP BY hi), "
    "ll AS (SELECT l.*, bw.hi, count(event_id) OVER (PARTITION BY bw.hi, event_id) AS _copies FROM label_landing l "
    "JOIN bw ON l.ingested_at > bw.lo AND l.ingested_at <= bw.hi), "
    "lv AS (SELECT hi, avg(CASE WHEN " + osql.label_valid_condition() + " THEN 0.0 ELSE 1.0 END) AS lr FROM ll GROUP BY hi) "
    "SELECT b.hi, coalesce(fv.fr, 0.0) AS features_invalid_fraction, coalesce(lv.lr, 0.0) AS labels_invalid_fraction, "
    "NOT (coalesce(fv.fr, 0.0) > 0.05 OR coalesce(lv.lr, 0.0) > 0.05) AS passed "
    "FROM b LEFT JOIN fv ON fv.hi = b.hi LEFT JOIN lv ON lv.hi = b.hi")

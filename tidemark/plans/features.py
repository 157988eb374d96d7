"""Feature jobs: flattening, feature views, the point-in-time training set, the latest-value
snapshot and its lookups and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.columns import any_missing
from tidemark.operators import features as fo
from tidemark.operators import training as to
from tidemark.plans import oracle_sql as osql
from tidemark.plans.common import DEFAULT_NOW, lit_ts, valid_features, valid_labels
from tidemark.session import materialized, work_dir
from tidemark.sources.tables import read_table

TRAINING_AS_OF = "2026-03-01 00:00:00"
SNAPSHOT_START = "2026-02-02 00:00:00"
SNAPSHOT_END = "2026-03-02 00:00:00"
FEATURE_LIST = ", ".join(spec.FEATURES)
FLOAT_FEATURES = ", ".join(f"CAST({f} AS FLOAT) AS {f}" for f in spec.FEATURES)


def flatten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feature event with one double column per declared feature."""
    return fo.flatten_features(read_table(spark, tables_dir, "feature_landing"))


FLATTEN_FEATURES_SQL = (f"SELECT event_id, entity_id, event_timestamp, schema_version, "
                        f"{osql.flat_feature_columns()} FROM feature_landing")


def nest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened feature events gathered back into one map per event."""
    flat = fo.flatten_features(read_table(spark, tables_dir, "feature_landing"))
    return fo.nest_features(flat)


def feature_view_select(spark: SparkSession, tables_dir: str,
                        refs=("detector_features:lepton_pt", "detector_features:m_bb")) -> DataFrame:
    """Feature references resolved to single-precision columns with the view's name and version."""
    return fo.feature_view_select(read_table(spark, tables_dir, "feature_landing"), spec.DETECTOR_VIEW, refs)


FEATURE_VIEW_SELECT_SQL = ("SELECT entity_id, event_timestamp, CAST(CAST(features['lepton_pt'] AS DOUBLE) AS FLOAT) "
                           "AS lepton_pt, CAST(CAST(features['m_bb'] AS DOUBLE) AS FLOAT) AS m_bb, "
                           "'detector_features' AS feature_view, 'unversioned' AS feature_view_version "
                           "FROM feature_landing")


def label_spine(spark: SparkSession, tables_dir: str, as_of=None, max_rows: int = 200000,
                now=DEFAULT_NOW) -> DataFrame:
    """The newest valid labels up to ``as_of``: the spine of a training set. Empty is an error."""
    return to.require_rows(to.label_spine(valid_labels(spark, tables_dir, now), as_of, max_rows))


LABEL_SPINE_SQL = (f"WITH {osql.valid_labels_cte()} SELECT event_id AS label_event_id, entity_id, "
                   f"label_timestamp AS event_timestamp, target FROM vl "
                   f"ORDER BY label_timestamp DESC, event_id DESC LIMIT 200000")


def _served_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_features(spark, tables_dir).select(
        "entity_id", "event_timestamp", "event_id", *[F.col(f).cast("float").alias(f) for f in spec.FEATURES])


def _pit(spark: SparkSession, tables_dir: str, spine: DataFrame, ttl_days: int = 3650) -> DataFrame:
    return fo.point_in_time_join(spine, _served_features(spark, tables_dir), spec.FEATURES, ttl_days=ttl_days)


def point_in_time_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid label with the entity's newest valid feature row at or before its time."""
    spine = label_spine(spark, tables_dir, max_rows=0)
    return _pit(spark, tables_dir, spine)


_PIT_BODY = (
    f"{osql.valid_features_cte()}, {osql.valid_labels_cte()}, "
    "spine AS (SELECT event_id AS label_event_id, entity_id, label_timestamp AS event_timestamp, target FROM vl), "
    "cand AS (SELECT s.label_event_id, f.event_id AS feature_event_id, f.event_timestamp AS feature_timestamp, "
    + ", ".join(f"f.{x}" for x in spec.FEATURES) +
    ", row_number() OVER (PARTITION BY s.label_event_id ORDER BY f.event_timestamp DESC, f.event_id DESC) AS rn "
    "FROM spine s JOIN vf f ON f.entity_id = s.entity_id AND f.event_timestamp <= s.event_timestamp "
    "AND f.event_timestamp >= s.event_timestamp - INTERVAL 3650 DAY), "
    "pit AS (SELECT s.label_event_id, s.entity_id, s.event_timestamp, s.target, c.feature_event_id, "
    "c.feature_timestamp, " + ", ".join(f"CAST(c.{x} AS FLOAT) AS {x}" for x in spec.FEATURES) +
    " FROM spine s LEFT JOIN cand c ON c.label_event_id = s.label_event_id AND c.rn = 1)"
)
POINT_IN_TIME_JOIN_SQL = f"WITH {_PIT_BODY} SELECT * FROM pit"


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The as-of joined labels that have every feature, with the count of those dropped."""
    joined = materialized(point_in_time_join(spark, tables_dir), "drop_incomplete", "joined")
    kept = fo.drop_incomplete(joined)
    return kept.select("label_event_id", "entity_id", "event_timestamp", "target", "dropped_rows")


DROP_INCOMPLETE_SQL = (f"WITH {_PIT_BODY}, kept AS (SELECT * FROM pit WHERE feature_event_id IS NOT NULL) "
                       "SELECT label_event_id, entity_id, event_timestamp, target, "
                       "(SELECT count(*) FROM pit WHERE feature_event_id IS NULL) AS dropped_rows FROM kept")


def build_training_frame(spark: SparkSession, tables_dir: str, as_of=TRAINING_AS_OF, max_rows: int = 200000,
                         view: spec.FeatureView = spec.DETECTOR_VIEW, drop: bool = True) -> DataFrame:
    """Label spine -> as-of feature join -> (optionally) drop incomplete rows."""
    spine = label_spine(spark, tables_dir, as_of=as_of, max_rows=max_rows)
    joined = _pit(spark, tables_dir, spine, ttl_days=view.ttl_days)
    if drop:
        joined = fo.drop_incomplete(materialized(joined, "training_frame", "joined"))
    return joined.select("entity_id", "event_timestamp", "target", *view.features)


def training_frame_with_provenance(spark: SparkSession, tables_dir: str, as_of=TRAINING_AS_OF,
                                   max_rows: int = 200000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The training set written once to a new work folder (``as_of`` resolved once), with its
    profile and fingerprint recorded beside it as JSON."""
    folder = work_dir(spark, "training_frame")
    build_training_frame(spark, tables_dir, as_of, max_rows).write.mode("overwrite").parquet(f"{folder}/frame")
    frame = spark.read.parquet(f"{folder}/frame")
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    (to.dataset_provenance(frame).write.mode("overwrite").option("timestampFormat", micros)
     .json(f"{folder}/provenance"))
    provenance = (spark.read.schema(to.PROVENANCE_SCHEMA).option("timestampFormat", micros)
                  .json(f"{folder}/provenance"))
    profile = provenance.drop("fingerprint")
    return frame, profile, provenance.select("fingerprint", "n_rows")


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reproducible training set. Its profile and fingerprint are recorded beside it."""
    return training_frame_with_provenance(spark, tables_dir)[0]


_TF_BODY = (
    f"{osql.valid_features_cte()}, {osql.valid_labels_cte()}, "
    "spine AS (SELECT event_id AS label_event_id, entity_id, label_timestamp AS event_timestamp, target FROM vl "
    "WHERE label_timestamp <= TIMESTAMPTZ '2026-03-01 00:00:00+00' "
    "ORDER BY label_timestamp DESC, event_id DESC LIMIT 200000), "
    "cand AS (SELECT s.label_event_id, f.event_id AS feature_event_id, "
    + ", ".join(f"f.{x}" for x in spec.FEATURES) +
    ", row_number() OVER (PARTITION BY s.label_event_id ORDER BY f.event_timestamp DESC, f.event_id DESC) AS rn "
    "FROM spine s JOIN vf f ON f.entity_id = s.entity_id AND f.event_timestamp <= s.event_timestamp "
    "AND f.event_timestamp >= s.event_timestamp - INTERVAL 3650 DAY), "
    "tf AS (SELECT s.entity_id, s.event_timestamp, s.target, "
    + ", ".join(f"CAST(c.{x} AS FLOAT) AS {x}" for x in spec.FEATURES) +
    " FROM spine s JOIN cand c ON c.label_event_id = s.label_event_id AND c.rn = 1)"
)
TRAINING_FRAME_SQL = f"WITH {_TF_BODY} SELECT * FROM tf"


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, entities, time range, largest entity id and positive share of the training set."""
    return to.dataset_profile(build_training_frame(spark, tables_dir))


DATASET_PROFILE_SQL = (f"WITH {_TF_BODY} SELECT count(*) AS n_rows, count(DISTINCT entity_id) AS n_entities, "
                       "min(event_timestamp) AS min_event_timestamp, max(event_timestamp) AS max_event_timestamp, "
                       "max(entity_id) AS max_entity_id, coalesce(avg(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END), 0) "
                       "AS positive_fraction, 'detector_features' AS feature_view, "
                       "'unversioned' AS feature_view_version FROM tf")


def dataset_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order-independent 16-hex-digit fingerprint of the training set's rows."""
    return to.dataset_fingerprint(build_training_frame(spark, tables_dir))


def materialize_latest(spark: SparkSession, tables_dir: str, start=SNAPSHOT_START, end=SNAPSHOT_END) -> DataFrame:
    """The newest valid feature row per entity with event time in [start, end]."""
    rows = valid_features(spark, tables_dir).select("entity_id", "event_id", "event_timestamp", "features")
    return fo.materialize_latest(rows, start, end)


MATERIALIZE_LATEST_SQL = (
    f"WITH {osql.valid_features_cte()} SELECT entity_id, event_id, event_timestamp, features FROM "
    "(SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY event_timestamp DESC, event_id DESC) rn "
    "FROM vf WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND "
    "TIMESTAMPTZ '2026-03-02 00:00:00+00') WHERE rn = 1")


def online_snapshot(spark: SparkSession, tables_dir: str, ingested_until=None, event_until=None) -> DataFrame:
    """Latest valid flat feature row per entity, optionally as of an arrival time."""
    rows = valid_features(spark, tables_dir)
    if ingested_until is not None:
        rows = rows.where(F.col("ingested_at") <= lit_ts(ingested_until))
    if event_until is not None:
        rows = rows.where(F.col("event_timestamp") <= lit_ts(event_until))
    return fo.latest_per_key(rows.select("entity_id", "event_id", "event_timestamp", *spec.FEATURES))


def online_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest features for every scoring request that names an entity."""
    requests = read_table(spark, tables_dir, "score_requests").where(F.col("entity_id").isNotNull()) \
        .select("request_id", "entity_id")
    out = fo.online_lookup(requests, online_snapshot(spark, tables_dir))
    return out.select("request_id", "entity_id", "found", "lepton_pt", "m_bb")


ONLINE_LOOKUP_SQL = (
    f"WITH {osql.valid_features_cte()}, snap AS (SELECT * FROM (SELECT *, row_number() OVER "
    "(PARTITION BY entity_id ORDER BY event_timestamp DESC, event_id DESC) rn FROM vf) WHERE rn = 1) "
    "SELECT r.request_id, r.entity_id, s.entity_id IS NOT NULL AS found, s.lepton_pt, s.m_bb "
    "FROM score_requests r LEFT JOIN snap s ON s.entity_id = r.entity_id WHERE r.entity_id IS NOT NULL")


def leakage_audit(spark: SparkSession, tables_dir: str, shift_days: int = 1) -> DataFrame:
    """Join features at label time and ``shift_days`` earlier and report the counts; fails only
    when a matched feature row is newer than its query time. Each landing table is validated once."""
    spine = materialized(label_spine(spark, tables_dir, max_rows=0), "leakage_audit", "spine")
    rows = materialized(_served_features(spark, tables_dir), "leakage_audit", "features")
    at_t = materialized(fo.point_in_time_join(spine, rows, spec.FEATURES), "leakage_audit", "joined")
    earlier_spine = spine.withColumn("event_timestamp", F.col("event_timestamp") - F.make_dt_interval(F.lit(shift_days)))
    earlier = materialized(fo.point_in_time_join(earlier_spine, rows, spec.FEATURES), "leakage_audit", "joined_earlier")
    miss = any_missing(spec.FEATURES)
    t_stats = at_t.agg(F.count(F.lit(1)).alias("spine_rows"),
                       F.count_if(miss).alias("missing_at_t"),
                       F.count_if(~miss).alias("matched_at_t"),
                       F.count_if(F.col("feature_timestamp") > F.col("event_timestamp")).alias("_newer_t"))
    e_stats = earlier.agg(F.count_if(~miss).alias("matched_earlier"),
                          F.count_if(F.col("feature_timestamp") > F.col("event_timestamp")).alias("_newer_e"))
    return (t_stats.withColumn("matched_earlier", e_stats.select("matched_earlier").scalar())
            .withColumn("newer_than_query", F.col("_newer_t") + e_stats.select("_newer_e").scalar())
            .withColumn("passed", (F.col("matched_at_t") > 0) & (F.col("newer_than_query") == 0))
            .select("spine_rows", "missing_at_t", "matched_at_t", "matched_earlier", "newer_than_query", "passed"))


def online_offline_parity(spark: SparkSession, tables_dir: str, online_until="2026-02-23 00:00:00",
                          event_until=SNAPSHOT_END, tol: float = 1e-6) -> DataFrame:
    """Mismatches between the online snapshot (as of an arrival time) and the offline store."""
    online = online_snapshot(spark, tables_dir, ingested_until=online_until, event_until=event_until)
    offline = online_snapshot(spark, tables_dir, event_until=event_until)
    return fo.online_offline_parity(online, offline, tol=tol)


def equi_depth_windows(spark: SparkSession, tables_dir: str, start=SNAPSHOT_START, end=SNAPSHOT_END,
                       rows: int = 25000) -> DataFrame:
    """Contiguous event-time windows of about ``rows`` feature rows each."""
    times = read_table(spark, tables_dir, "feature_landing").select(F.col("event_timestamp").alias("ts"))
    return fo.equi_depth_windows(times, start, end, rows)


EQUI_DEPTH_WINDOWS_SQL = (
    "WITH t AS (SELECT event_timestamp AS ts, row_number() OVER (ORDER BY event_timestamp) AS rk FROM feature_landing "
    "WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00'), "
    "b AS (SELECT DISTINCT ts FROM t WHERE rk % 25000 = 0 AND ts > TIMESTAMPTZ '2026-02-02 00:00:00+00' "
    "AND ts < TIMESTAMPTZ '2026-03-02 00:00:00+00' UNION SELECT TIMESTAMPTZ '2026-02-02 00:00:00+00' "
    "UNION SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00'), "
    "p AS (SELECT ts AS window_start, lead(ts) OVER (ORDER BY ts) AS window_end FROM b) "
    "SELECT CAST(row_number() OVER (ORDER BY window_start) AS INTEGER) AS window_no, window_start, window_end "
    "FROM p WHERE window_end IS NOT NULL AND window_end > window_start")


def recent_entities(spark: SparkSession, tables_dir: str, n: int = 20, offset: int = 0) -> DataFrame:
    """The most recently loaded entity ids (ties on the larger id)."""
    last = (read_table(spark, tables_dir, "feature_landing").groupBy("entity_id")
            .agg(F.max("ingested_at").alias("last_ingested_at")))
    top = last.orderBy(F.col("last_ingested_at").desc(), F.col("entity_id").desc()).offset(offset).limit(n)
    w = Window.orderBy(F.col("last_ingested_at").desc(), F.col("entity_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity_id", "last_ingested_at")


RECENT_ENTITIES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY last_ingested_at DESC, entity_id DESC) AS INTEGER) AS rank, "
    "entity_id, last_ingested_at FROM (SELECT entity_id, max(ingested_at) AS last_ingested_at FROM feature_landing "
    "GROUP BY entity_id ORDER BY last_ingested_at DESC, entity_id DESC LIMIT 20)")

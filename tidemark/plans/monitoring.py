"""Monitoring jobs: prediction volumes and latency, tracing spans, trace completeness and
message rates, computed over the logs rather than scraped counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import lit_ts
from tidemark.plans.ingest import ingest_outcome_rows
from tidemark.sources.tables import read_table

# Upper bounds (seconds) of the prediction-latency histogram; the last bucket is unbounded.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5)
REQUIRED_SERVICES = ("scoring-api", "feature-cache", "prediction-db", "event-bus")


def predictions_by_model(spark: SparkSession, tables_dir: str, now="2026-03-01 00:00:00",
                         window_hours: int = 24) -> DataFrame:
    """Per model version over the trailing window: count, mean latency and mean probability,
    ordered by version as text."""
    log = read_table(spark, tables_dir, "prediction_log")
    hi = lit_ts(now)
    recent = log.where((F.col("created_at") > hi - F.make_dt_interval(F.lit(0), F.lit(window_hours)))
                       & (F.col("created_at") <= hi))
    return (recent.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("predictions"), F.round(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
                 F.round(F.avg("probability"), 3).alias("avg_probability"))
            .orderBy("model_version"))


PREDICTIONS_BY_MODEL_SQL = (
    "SELECT model_version, count(*) AS predictions, round(avg(latency_ms), 2) AS avg_latency_ms, "
    "round(avg(probability), 3) AS avg_probability FROM prediction_log WHERE created_at > "
    "TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 24 HOUR AND created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' "
    "GROUP BY model_version ORDER BY model_version")


def _bucket_counts(seconds) -> list:
    return [F.count_if(seconds <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(LATENCY_BOUNDS)] + \
        [F.count(F.lit(1)).alias(f"_le{len(LATENCY_BOUNDS)}")]


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency counts per scoring source at fixed bounds (seconds), +Inf last."""
    log = read_table(spark, tables_dir, "prediction_log")
    agg = log.groupBy("source").agg(*_bucket_counts(F.col("latency_ms") / 1000.0))
    bounds = list(LATENCY_BOUNDS) + [float("inf")]
    pairs = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"_le{i}").alias("cumulative_count"))
                      for i, b in enumerate(bounds)])
    return agg.select("source", F.explode(pairs).alias("b")).select("source", "b.le", "b.cumulative_count")


LATENCY_HISTOGRAM_SQL = (
    "SELECT source, le, count(*) FILTER (WHERE latency_ms / 1000.0 <= le) AS cumulative_count FROM prediction_log, "
    "(SELECT unnest([" + ", ".join(str(b) for b in LATENCY_BOUNDS) + ", 'inf'::DOUBLE]) AS le) GROUP BY source, le")


def latency_quantiles(spark: SparkSession, tables_dir: str, window: str = "5 minutes", qs=(0.5, 0.95)) -> DataFrame:
    """p50 and p95 latency per tumbling window, interpolated linearly inside the histogram
    bucket that holds the rank (the unbounded bucket gives the largest finite bound)."""
    log = read_table(spark, tables_dir, "prediction_log")
    agg = log.groupBy(F.window("created_at", window).start.alias("window_start")).agg(
        *_bucket_counts(F.col("latency_ms") / 1000.0))
    n = len(LATENCY_BOUNDS) + 1
    cum = "array(" + ", ".join(f"_le{i}" for i in range(n)) + ")"
    upper = "array(" + ", ".join(repr(b) for b in LATENCY_BOUNDS) + ")"
    cols = []
    for q, name in zip(qs, ("p50_ms", "p95_ms")):
        rank = f"({q} * _le{n - 1})"
        idx = f"array_position(transform({cum}, x -> x >= {rank}), true)"
        below = f"CASE WHEN {idx} = 1 THEN 0 ELSE element_at({cum}, CAST({idx} - 1 AS INT)) END"
        lower = f"CASE WHEN {idx} = 1 THEN 0.0 ELSE element_at({upper}, CAST({idx} - 1 AS INT)) END"
        value = (f"CASE WHEN {idx} = {n} THEN {LATENCY_BOUNDS[-1]} ELSE {lower} + "
                 f"(element_at({upper}, CAST({idx} AS INT)) - {lower}) * ({rank} - {below}) / "
                 f"(element_at({cum}, CAST({idx} AS INT)) - {below}) END")
        cols.append(F.expr(f"({value}) * 1000.0").cast("double").alias(name))
    return agg.select("window_start", *cols)


def latency_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95, p99 of raw latency per model version and UTC day (rank error at
    most 1/accuracy of the group; a mergeable sketch, so large groups combine map-side)."""
    log = read_table(spark, tables_dir, "prediction_log")
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (log.groupBy("model_version", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("predictions"), q.alias("_q"))
            .select("model_version", "day", "predictions", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))


def span_red_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, errors and a duration histogram per minute, service, route, kind and peer."""
    spans = read_table(spark, tables_dir, "trace_spans")
    keys = [F.date_trunc("minute", "start_time").alias("minute"), "service_name", "span_name", "span_kind",
            "peer_service"]
    return (spans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status_code") == "ERROR").alias("errors"),
        F.sum("duration_ms").alias("total_duration_ms"), F.count_if(F.col("duration_ms") <= 10).alias("le_10ms"),
        F.count_if(F.col("duration_ms") <= 100).alias("le_100ms"))
        .withColumn("request_rate", F.when(F.col("span_kind") == "SERVER", F.col("calls") / 60.0)))


SPAN_RED_METRICS_SQL = (
    "SELECT date_trunc('minute', start_time) AS minute, service_name, span_name, span_kind, peer_service, "
    "count(*) AS calls, count(*) FILTER (WHERE status_code = 'ERROR') AS errors, sum(duration_ms) AS total_duration_ms, "
    "count(*) FILTER (WHERE duration_ms <= 10) AS le_10ms, count(*) FILTER (WHERE duration_ms <= 100) AS le_100ms, "
    "CASE WHEN span_kind = 'SERVER' THEN count(*) / 60.0 END AS request_rate FROM trace_spans "
    "GROUP BY 1, 2, 3, 4, 5")


def trace_correlation(spark: SparkSession, tables_dir: str, required=REQUIRED_SERVICES) -> DataFrame:
    """Per trace id: spans, services, log lines and stored predictions, and completeness.
    The three sources are tagged and unioned, so one aggregation on trace id does it all."""
    spans = read_table(spark, tables_dir, "trace_spans").select(
        "trace_id", F.lit(0).alias("_kind"), "service_name", "peer_service")
    logs = read_table(spark, tables_dir, "service_logs").select(
        "trace_id", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("service_name"),
        F.lit(None).cast("string").alias("peer_service"))
    preds = read_table(spark, tables_dir, "prediction_log").select(
        "trace_id", F.lit(2).alias("_kind"), F.lit(None).cast("string").alias("service_name"),
        F.lit(None).cast("string").alias("peer_service"))
    rows = spans.unionByName(logs).unionByName(preds).where(F.col("trace_id").isNotNull())
    agg = rows.groupBy("trace_id").agg(
        F.count_if(F.col("_kind") == 0).alias("spans"),
        F.array_sort(F.array_union(F.collect_set("service_name"), F.collect_set("peer_service"))).alias("services"),
        F.count_if(F.col("_kind") == 1).alias("log_lines"),
        F.count_if(F.col("_kind") == 2).alias("predictions"))
    needed = F.array(*[F.lit(s) for s in required])
    complete = (F.size(F.array_except(needed, F.col("services"))) == 0) & (F.col("log_lines") >= 1) & \
        (F.col("predictions") == 1)
    return agg.withColumn("complete", complete)


def _sliding_counts(df: DataFrame, ts: str, keys, size: str, slide: str | None, name: str) -> DataFrame:
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(w.start.alias("window_start"), *keys).agg(F.count(F.lit(1)).alias(name))
            .withColumn("rate", F.col(name) / 60.0))


def event_rates(spark: SparkSession, tables_dir: str, size: str = "1 minute", slide: str | None = "15 seconds") -> DataFrame:
    """Messages per second by topic and ingest outcome over sliding windows of broker time."""
    timed = ingest_outcome_rows(spark, tables_dir, carry=("broker_time",))
    return _sliding_counts(timed, "broker_time", ["topic", "outcome"], size, slide, "messages")


def prediction_rates(spark: SparkSession, tables_dir: str, size: str = "1 minute",
                     slide: str | None = "15 seconds") -> DataFrame:
    """Predictions per second by scoring source over sliding windows of creation time."""
    log = read_table(spark, tables_dir, "prediction_log")
    return _sliding_counts(log, "created_at", ["source"], size, slide, "predictions")


PREDICTION_RATES_SQL = (
    "WITH s AS (SELECT source, created_at, epoch_us(created_at) AS us FROM prediction_log), "
    "w AS (SELECT source, make_timestamptz((((us // 15000000) - k) * 15000000)::BIGINT) AS window_start, created_at "
    "FROM s, range(0, 4) t(k)) SELECT window_start, source, count(*) AS predictions, count(*) / 60.0 AS rate FROM w "
    "WHERE created_at >= window_start AND created_at < window_start + INTERVAL 1 MINUTE GROUP BY window_start, source")

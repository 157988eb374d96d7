"""From a training run to scoring: a candidate is registered, judged, promoted and then loaded."""

from pyspark.sql import functions as F

from tidemark import spec
from tidemark.plans import features, scoring
from tidemark.plans.registry import Registry


def learnable_tables(spark, folder, rows):
    """Tables made up for the test: the label follows ``m_bb``, and each entity has one feature event and one label."""
    ids = spark.range(rows).select(F.format_string("ent-%06d", "id").alias("entity_id"), "id", (F.xxhash64("id") % 100 / 50).alias("m_bb"),
                                   F.timestamp_seconds(F.lit(1770000000) + F.col("id")).alias("at"))
    values = F.create_map(*[x for f in spec.FEATURES for x in (F.lit(f), F.col("m_bb") if f == "m_bb" else F.lit(1.0))])
    ids.select(F.concat(F.lit("f"), "id").alias("event_id"), "entity_id", F.col("at").alias("event_timestamp"), F.lit("1.0.0").alias("schema_version"),
               F.lit("test").alias("source"), values.alias("features"), F.lit("t").alias("trace_id"), F.lit(0).alias("kafka_partition"),
               F.col("id").alias("kafka_offset"), F.col("at").alias("ingested_at")).write.parquet(f"{folder}/feature_landing.parquet")
    ids.select(F.concat(F.lit("l"), "id").alias("event_id"), "entity_id", (F.col("m_bb") > 0).cast("int").alias("target"),
               F.col("at").alias("label_timestamp"), F.lit("1.0.0").alias("schema_version"), F.lit(0).alias("kafka_partition"),
               F.col("id").alias("kafka_offset"), F.col("at").alias("ingested_at")).write.parquet(f"{folder}/label_landing.parquet")
    one = {f: 1.0 for f in spec.FEATURES}
    asked = [("raw", None, one | {"m_bb": 1.5}), ("nan", None, one | {"m_bb": float("nan")}), ("short", None, {"m_bb": 1.0}),
             ("entity", "ent-000001", None), ("unknown", "ent-x", None), ("neither", None, None)]
    spark.createDataFrame([(r, e, f, "t", None) for r, e, f in asked], "request_id string, entity_id string, features map<string,double>, "
                          "trace_id string, requested_at timestamp").write.parquet(f"{folder}/score_requests.parquet")
    return str(folder)


def test_a_release_ends_with_scores_or_without_a_model(spark, tmp_path):
    for rows, expected in ((3000, "scored"), (300, "no_model")):
        got = {r["request_id"]: r for r in scoring.model_release(spark, learnable_tables(spark, tmp_path / expected, rows)).collect()}
        assert {k: r["outcome"] for k, r in got.items()} == {"raw": expected, "entity": expected, "nan": "no_features", "unknown": "no_features"}
        for r in got.values():
            scored = r["outcome"] == "scored"
            assert all((r[c] is not None) == scored for c in ("model_version", "probability", "prediction", "latency_ms"))
            assert not scored or r["latency_ms"] > 0 and r["prediction"] == int(r["probability"] >= 0.5)
    assert expected == "no_model" and got["raw"]["source"] == "raw"


def test_each_answer_is_logged_and_published_once(spark, tmp_path):
    tables, registry = learnable_tables(spark, tmp_path / "tables", 3000), Registry(spark, f"{tmp_path}/registry")
    assert scoring.release(spark, tables, registry, min_accuracy=1.1).startswith("rejected: test_accuracy=")
    assert registry.by_alias(spec.MODEL_NAME, "champion") is None
    assert scoring.release(spark, tables, registry) is None
    requests, snapshot = spark.read.parquet(f"{tables}/score_requests.parquet"), features.online_snapshot(spark, tables)
    for _ in range(2):
        answers = scoring.answer_requests(spark, requests, snapshot, registry.load(spec.MODEL_NAME, "champion"), f"{tmp_path}/out")
    log = spark.read.parquet(f"{tmp_path}/out/prediction_log").collect()
    assert {r["prediction_id"] for r in log} == {r["prediction_id"] for r in answers.where("outcome = 'scored'").collect()} and len(log) == 2
    assert spark.read.parquet(f"{tmp_path}/out/prediction_events").count() == 2
    assert all(r["model_version"] == "2" and r["latency_ms"] > 0 for r in log)
    assert [r["outcome"] for r in registry.lake.read_or_empty("releases", "version string").orderBy("decided_at").collect()] == ["rejected", "promoted"]

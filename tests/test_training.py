"""Training sets, splits, fingerprints, the tree, metrics and promotion decisions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import evaluation as ev
from tidemark.operators import training as to

DAY = "TIMESTAMP '2026-02-09 06:00:00'"


def frame(spark, n, target):
    """A made-up training frame: features spread evenly over -1 to 1 by a hash, one row a minute, and a
    target given as SQL over them."""
    features = [F.expr(f"pmod(xxhash64(id, '{f}'), 2001) / 1000.0 - 1.0").cast("double").alias(f) for f in spec.FEATURES]
    return (spark.range(n).select("id", F.format_string("ent-%06d", "id").alias("entity_id"),
                                  F.expr(f"{DAY} + make_dt_interval(0, 0, id)").alias("event_timestamp"), *features)
            .withColumn("target", F.expr(target).cast("int")).select("entity_id", "event_timestamp", "target", *spec.FEATURES))


def test_split_takes_its_share_of_each_class(spark):
    # 1 in 5 of 230 rows is positive: 46. A tenth for the test split is 23 rows, of which 4.6 should be
    # positive; a fifth for validation is ceil(0.2 / 0.9 * 207) = 46 rows, of which 9.2 should be.
    rows = frame(spark, 230, "id % 5 = 2")
    parts = to.stratified_split(rows, seed=11, validation=0.2, test=0.1)
    got = {r["split"]: (r["n"], r["positive"]) for r in
           parts.groupBy("split").agg(F.count("*").alias("n"), F.sum("target").alias("positive")).collect()}
    assert got["test"] == (23, 5) and got["validation"][0] == 46 and got["validation"][1] in (9, 10)
    assert got["train"][0] == 161 and parts.select("entity_id").distinct().count() == 230


def test_split_depends_on_the_seed_alone(spark):
    rows = frame(spark, 90, "id % 2")
    chosen = lambda df, seed: {r[0] for r in to.stratified_split(df, seed=seed).where("split = 'test'").select("entity_id").collect()}
    assert chosen(rows, 3) == chosen(rows.repartition(5, "m_bb"), 3) != chosen(rows, 4)
    with pytest.raises(ValueError):
        to.split_sizes(12, 0.7, 0.3)


def test_split_with_a_hot_group_of_copies(spark):
    # Two fifths of the rows are copies of one row; sizes stay exact.
    rows = frame(spark, 300, "id % 3 = 0")
    rows = rows.unionByName(rows.limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("copy"))
    sizes = {r["split"]: r["count"] for r in to.stratified_split(rows, seed=5).groupBy("split").count().collect()}
    assert (sizes["test"], sizes["validation"], sizes["train"]) == (75, 75, 350)


def test_fingerprint_sees_each_change(spark):
    rows = [("a", dt.datetime(2026, 2, 9, 1, 2, 3, 400_001), 1), ("b", dt.datetime(2026, 2, 9), 0), ("b", dt.datetime(2026, 2, 9), 0)]
    digest = lambda data: to.dataset_fingerprint(spark.createDataFrame(
        data, "entity_id string, event_timestamp timestamp, target int")).first()["fingerprint"]
    known = digest(rows)
    assert digest(rows[::-1]) == known
    a_microsecond_later = ("a", dt.datetime(2026, 2, 9, 1, 2, 3, 400_002), 1)
    for changed in ([a_microsecond_later, *rows[1:]], rows[:2], [*rows, rows[1]], [("a", rows[0][1], None), *rows[1:]]):
        assert digest(changed) != known


def test_confusion_matrix_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5)], "target int, probability double") \
        .withColumn("model_version", F.lit("1")).withColumn("split", F.lit("test"))
    cm = ev.confusion_matrix(df).collect()[0]
    assert (cm["tn"], cm["fn"], cm["tp"], cm["fp"]) == (1, 1, 0, 0)


def test_tree_learns_a_rule_of_two_features(spark):
    rows = frame(spark, 2400, "m_jj > 0.25 AND jet2_eta < 0.5")
    parts = to.stratified_split(rows, seed=9, validation=0.25, test=0.25).cache()
    model, seconds = to.fit_tree(parts.where("split = 'train'"), max_depth=3, min_leaf=15)
    depth, leaves = to.tree_shape(model)
    assert 2 <= depth <= 3 and leaves >= 3 and seconds > 0
    scored = to.score_probability(model, parts.where("split = 'test'")).withColumn("model_version", F.lit("new"))
    assert ev.metric_table(scored, by=("model_version",)).first()["accuracy"] > 0.95
    ranked = to.feature_importances(model)
    assert {ranked[0][0], ranked[1][0]} == {"m_jj", "jet2_eta"} and sum(v for _, v, _ in ranked) == pytest.approx(1.0)


def test_training_set_checks(spark):
    rows = frame(spark, 40, "id % 2")
    found = lambda df, least=20: {r["check"]: r["detail"] for r in to.training_set_checks(df, min_rows=least).collect()}
    assert found(rows) == {} and set(found(rows, 41)) == {"too_few_rows"}
    assert found(rows.withColumn("m_jlv", F.expr("if(entity_id = 'ent-000007', double('NaN'), m_jlv)"))) == {"null_or_nan_features": "m_jlv"}
    assert "non_binary_target" in found(rows.withColumn("target", F.col("target") + 1))
    with pytest.raises(to.TrainingSetError):
        to.assert_training_set(to.training_set_checks(rows.withColumn("target", F.lit(0)), min_rows=20))


@pytest.mark.parametrize("acc, auc, champ, has, ok", [
    (0.68, 0.72, None, False, True),
    (0.60, 0.72, None, False, False),
    (None, None, None, False, False),
    (0.690, 0.75, 0.700, True, False),
    (0.697, 0.75, 0.700, True, True),
    (0.66, 0.70, None, False, True),
    (0.70, 0.75, None, True, True),
])
def test_gate_decisions(spark, acc, auc, champ, has, ok):
    approved, reasons = ev.gate_decision(acc, auc, champ, has)
    assert approved is ok and len(reasons) == 3
    metrics = spark.createDataFrame([("cand", acc, auc), ("champ", champ, 0.8)],
                                    "model_version string, accuracy double, roc_auc double")
    row = ev.promotion_gate(metrics, "champ" if has else None).where("model_version = 'cand'").collect()[0]
    assert row["approved"] is ok and row["reasons"] == reasons


def test_feature_importance_ranking_example():
    class Tree:
        class featureImportances:
            @staticmethod
            def toArray():
                import numpy as np
                return np.array([0.1, 0.7, 0.2])

    class Model:
        stages = [Tree()]

    assert [f for f, _, _ in to.feature_importances(Model(), ["a", "b", "c"])] == ["b", "c", "a"]

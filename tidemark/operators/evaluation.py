"""Model evaluation over scored rows and the champion/challenger promotion logic.

Scored rows have ``target`` (0/1) and ``probability`` of class 1; rows with a null or NaN
probability are left out. Evaluation predicts class 1 only when the probability is strictly
above 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import running_sums

EPSILON = 2.220446049250313e-16  # double machine epsilon, the clip of the log loss


def scored_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("probability").isNotNull() & ~F.isnan("probability"))


def confusion_matrix(scored: DataFrame, by=("model_version", "split"), threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per group, all four always present."""
    rows = scored_rows(scored).withColumn("_p", (F.col("probability") > F.lit(threshold)).cast("int"))
    t, p = F.col("target"), F.col("_p")
    return rows.groupBy(*by).agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"), F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"), F.count_if((t == 1) & (p == 1)).alias("tp"))


def classification_metrics(cm: DataFrame, by=("model_version", "split")) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0)).cast("double")

    return cm.select(*by, ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                     ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
                     ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def roc_auc(scored: DataFrame, by=("model_version", "split")) -> DataFrame:
    """Exact area under the ROC curve: the chance a random positive scores above a random
    negative, ties counting one half; null when a group has one class only.

    Rows are first reduced to one row per (group, score) with its positive and negative
    counts; the running count of negatives below each score comes from a range-partitioned
    running sum, so a large group is not sorted in one task.
    """
    by = list(by)
    per_score = (scored_rows(scored).groupBy(*by, "probability")
                 .agg(F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") == 0).alias("neg")))
    cum = running_sums(per_score, by, "probability", ["neg"])
    part = cum.withColumn("_credit", F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg")))
    agg = part.groupBy(*by).agg(F.sum("_credit").alias("_c"), F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return agg.select(*by, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                  F.col("_c") / (F.col("_P") * F.col("_N"))).cast("double").alias("roc_auc"))


def log_loss(scored: DataFrame, by=("model_version", "split"), eps: float = EPSILON) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("target").cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return scored_rows(scored).groupBy(*by).agg(F.avg(loss).alias("log_loss"))


def metric_table(scored: DataFrame, by=("model_version", "split")) -> DataFrame:
    """All six metrics per group in one wide row."""
    cm = confusion_matrix(scored, by)
    return (classification_metrics(cm, by).join(roc_auc(scored, by), list(by), "left")
            .join(log_loss(scored, by), list(by), "left"))


def _fmt(x) -> str:
    return "missing" if x is None else f"{x:.4f}"


def gate_decision(accuracy, auc, champion_accuracy, has_champion: bool, min_accuracy=0.66, min_auc=0.70,
                  max_regression=0.005) -> tuple[bool, list[str]]:
    """Approve when both floors hold (inclusive) and, with a champion, accuracy is not below
    the champion's minus the tolerance. A missing metric rejects; a champion without an
    accuracy counts as 0. One reason per check, in that order."""
    reasons, ok = [], True
    if accuracy is None:
        reasons.append("test_accuracy missing")
        ok = False
    else:
        passed = accuracy >= min_accuracy
        reasons.append(f"test_accuracy={accuracy:.4f} {'>=' if passed else '<'} min {min_accuracy:.4f}")
        ok &= passed
    if auc is None:
        reasons.append("test_roc_auc missing")
        ok = False
    else:
        passed = auc >= min_auc
        reasons.append(f"test_roc_auc={auc:.4f} {'>=' if passed else '<'} min {min_auc:.4f}")
        ok &= passed
    if has_champion:
        champ = champion_accuracy if champion_accuracy is not None else 0.0
        if accuracy is None:
            reasons.append(f"no accuracy to compare with champion {champ:.4f}")
            ok = False
        else:
            passed = accuracy >= champ - max_regression
            reasons.append(f"test_accuracy={accuracy:.4f} {'>=' if passed else '<'} champion {champ:.4f} "
                           f"- {max_regression:.4f}")
            ok &= passed
    else:
        reasons.append("no champion")
    return bool(ok), reasons


def promotion_gate(metrics: DataFrame, champion: str | None, min_accuracy=0.66, min_auc=0.70,
                   max_regression=0.005) -> DataFrame:
    """Approve or reject each version other than the champion. ``metrics`` has one row per
    version with test ``accuracy`` and ``roc_auc``. The champion's accuracy is a scalar
    subquery; the decision is one expression per row."""
    champ_acc = metrics.where(F.col("model_version") == F.lit(champion)).agg(F.max("accuracy")).scalar() \
        if champion is not None else F.lit(None).cast("double")
    has_champ = F.lit(champion is not None)
    acc, auc = F.col("accuracy"), F.col("roc_auc")
    champ = F.coalesce(champ_acc, F.lit(0.0))

    def f4(c):
        return F.format_string("%.4f", c)

    r1 = F.when(acc.isNull(), F.lit("test_accuracy missing")).otherwise(F.concat(
        F.lit("test_accuracy="), f4(acc), F.when(acc >= min_accuracy, F.lit(" >= min ")).otherwise(F.lit(" < min ")),
        F.lit(f"{min_accuracy:.4f}")))
    r2 = F.when(auc.isNull(), F.lit("test_roc_auc missing")).otherwise(F.concat(
        F.lit("test_roc_auc="), f4(auc), F.when(auc >= min_auc, F.lit(" >= min ")).otherwise(F.lit(" < min ")),
        F.lit(f"{min_auc:.4f}")))
    r3 = F.when(~has_champ, F.lit("no champion")).when(
        acc.isNull(), F.concat(F.lit("no accuracy to compare with champion "), f4(champ))).otherwise(F.concat(
            F.lit("test_accuracy="), f4(acc),
            F.when(acc >= champ - max_regression, F.lit(" >= champion ")).otherwise(F.lit(" < champion ")),
            f4(champ), F.lit(f" - {max_regression:.4f}")))
    approved = (F.coalesce(acc >= min_accuracy, F.lit(False)) & F.coalesce(auc >= min_auc, F.lit(False)) &
                (~has_champ | F.coalesce(acc >= champ - max_regression, F.lit(False))))
    rows = metrics if champion is None else metrics.where(F.col("model_version") != F.lit(champion))
    return rows.select("model_version", "accuracy", "roc_auc", approved.alias("approved"),
                       F.array(r1, r2, r3).alias("reasons"))


def current_champion(audit: DataFrame) -> DataFrame:
    """Per model, the latest promotion to 'champion' (promoted_at, then largest id)."""
    best = F.max_by(F.struct("version", F.col("id").alias("promotion_id"), "promoted_at",
                             F.col("from_alias").isNull().alias("forced")), F.struct("promoted_at", "id"))
    return (audit.where(F.col("to_alias") == "champion").groupBy("model_name").agg(best.alias("_c"))
            .select("model_name", "_c.*"))


def promotion_history(audit: DataFrame) -> DataFrame:
    """Each promotion with the version it replaced, derived from the log's own order, and
    whether the logged previous champion agrees."""
    w = Window.partitionBy("model_name").orderBy("promoted_at", "id")
    derived = F.lag("version").over(w)
    cand = F.try_element_at(F.col("candidate_metrics"), F.lit("test_accuracy"))
    champ = F.try_element_at(F.col("champion_metrics"), F.lit("test_accuracy"))
    return audit.select("id", "model_name", "version", derived.alias("derived_previous"),
                        F.col("previous_champion_version").alias("logged_previous")) \
        .withColumn("consistent", F.col("derived_previous").eqNullSafe(F.col("logged_previous"))) \
        .join(audit.select("id", F.col("from_alias").isNull().alias("forced"),
                           (cand - champ).alias("accuracy_change")), "id")

"""Training sets: the label spine, profile and fingerprint, pre-fit checks, the stratified
three-way split, the decision tree and its importances."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.columns import missing_or_nan, ts_lit
from tidemark.operators.ranking import global_rank


class EmptySpineError(ValueError):
    """The label spine selected no rows."""


class TrainingSetError(ValueError):
    """A training set failed its pre-fit checks."""


def label_spine(labels: DataFrame, as_of=None, max_rows: int = 200000) -> DataFrame:
    """The newest ``max_rows`` labels with ``label_timestamp <= as_of`` (ties on the larger
    event id; 0 means all), as ``label_event_id, entity_id, event_timestamp, target``."""
    rows = labels
    if as_of is not None:
        rows = rows.where(F.col("label_timestamp") <= ts_lit(as_of))
    rows = rows.select(F.col("event_id").alias("label_event_id"), "entity_id",
                       F.col("label_timestamp").alias("event_timestamp"), "target")
    if max_rows:
        # A top-k: each task keeps its best max_rows and one task merges them.
        rows = rows.orderBy(F.col("event_timestamp").desc(), F.col("label_event_id").desc()).limit(max_rows)
    return rows


def require_rows(df: DataFrame, what: str = "label spine") -> DataFrame:
    if df.isEmpty():
        raise EmptySpineError(f"the {what} is empty")
    return df


PROVENANCE_SCHEMA = ("n_rows bigint, n_entities bigint, min_event_timestamp timestamp, max_event_timestamp timestamp, "
                     "max_entity_id string, positive_fraction double, feature_view string, "
                     "feature_view_version string, fingerprint string")


def _profile_aggs() -> list:
    return [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("entity_id").alias("n_entities"),
            F.min("event_timestamp").alias("min_event_timestamp"), F.max("event_timestamp").alias("max_event_timestamp"),
            F.max("entity_id").alias("max_entity_id"),
            F.coalesce(F.avg((F.col("target") == 1).cast("double")), F.lit(0.0)).alias("positive_fraction")]


def _row_hash(cols) -> F.Column:
    row_text = F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.conv(F.substring(F.md5(row_text), 1, 15), 16, 10).cast("decimal(38,0)")


def _digest() -> F.Column:
    return F.substring(F.sha2(F.concat_ws(":", F.col("n_rows").cast("string"), F.col("_s").cast("string")), 256), 1, 16)


def dataset_provenance(df: DataFrame, view: spec.FeatureView = spec.DETECTOR_VIEW,
                       cols=("entity_id", "event_timestamp", "target")) -> DataFrame:
    """The profile and the fingerprint of a training set from one aggregate pass."""
    agg = df.agg(*_profile_aggs(), F.coalesce(F.sum(_row_hash(cols)), F.lit(0).cast("decimal(38,0)")).alias("_s"))
    return agg.select(*[c.split()[0] for c in PROVENANCE_SCHEMA.split(", ")[:6]],
                      F.lit(view.name).alias("feature_view"), F.lit(view.version).alias("feature_view_version"),
                      _digest().alias("fingerprint"))


def dataset_profile(df: DataFrame, view: spec.FeatureView = spec.DETECTOR_VIEW) -> DataFrame:
    """One row: rows, distinct entities, time range, largest entity id (code-point order),
    positive fraction (0 when empty), and the feature view it was built from."""
    return (df.agg(*_profile_aggs()).withColumn("feature_view", F.lit(view.name))
            .withColumn("feature_view_version", F.lit(view.version)))


def dataset_fingerprint(df: DataFrame, cols=("entity_id", "event_timestamp", "target")) -> DataFrame:
    """16 lower-case hex digits that depend only on the multiset of ``cols`` rows.

    Each row's canonical JSON is hashed (md5, first 60 bits); the hashes are summed exactly
    as ``decimal(38,0)``, so the order and partitioning of rows do not matter, and the count
    and sum are digested with SHA-256.
    """
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum(_row_hash(cols)), F.lit(0).cast("decimal(38,0)")).alias("_s"))
    return agg.select(_digest().alias("fingerprint"), "n_rows")


def training_set_checks(df: DataFrame, features=spec.FEATURES, min_rows: int = 1000,
                        max_imbalance: float = 0.9) -> DataFrame:
    """Every failed pre-fit check as (check, detail); no rows means the set passes.

    Checks: too_few_rows, missing_columns, null_or_nan_features (detail: the affected
    features, sorted), non_binary_target (nulls included), imbalanced (majority share strictly
    above the limit). One aggregate pass computes all of them.
    """
    required = ["entity_id", "event_timestamp", "target", *features]
    missing_cols = sorted(c for c in required if c not in df.columns)
    present_feats = [f for f in features if f in df.columns]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(missing_or_nan(F.col(f))).alias(f"_m_{i}") for i, f in enumerate(present_feats)]
    has_target = "target" in df.columns
    if has_target:
        aggs += [F.count_if(F.col("target").isNull() | ~F.col("target").isin(0, 1)).alias("_bad"),
                 F.count_if(F.col("target") == 1).alias("_pos"), F.count_if(F.col("target") == 0).alias("_neg")]
    stats = df.agg(*aggs)

    def row(cond, check: str, detail) -> F.Column:
        return F.when(cond, F.struct(F.lit(check).alias("check"), detail.cast("string").alias("detail")))

    affected = F.array_compact(F.array(*[F.when(F.col(f"_m_{i}") > 0, F.lit(f))
                                         for i, f in enumerate(present_feats)])) if present_feats else F.array()
    checks = [row(F.col("_n") < min_rows, "too_few_rows",
                  F.format_string("rows=%d < min_rows=%d", F.col("_n"), F.lit(min_rows)))]
    if missing_cols:
        checks.append(row(F.lit(True), "missing_columns", F.lit(", ".join(missing_cols))))
    checks.append(row(F.size(affected) > 0, "null_or_nan_features", F.array_join(F.array_sort(affected), ", ")))
    if has_target:
        share = F.try_divide(F.greatest(F.col("_pos"), F.col("_neg")), F.col("_pos") + F.col("_neg"))
        checks.append(row(F.col("_bad") > 0, "non_binary_target",
                          F.format_string("%d rows with target outside {0, 1}", F.col("_bad"))))
        checks.append(row(F.coalesce(share > F.lit(max_imbalance), F.lit(False)), "imbalanced",
                          F.format_string("majority share %.4f > %.4f", share, F.lit(max_imbalance))))
    return stats.select(F.explode(F.array_compact(F.array(*checks))).alias("c")).select("c.*")


def assert_training_set(report: DataFrame) -> None:
    problems = report.collect()
    if problems:
        raise TrainingSetError("; ".join(f"{r['check']}: {r['detail']}" for r in problems))


def _quotas(counts: dict, total_take: int) -> dict:
    """Largest-remainder apportionment of ``total_take`` rows over classes by their counts."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total_take * c / n for k, c in counts.items()}
    base = {k: min(counts[k], math.floor(v)) for k, v in exact.items()}
    left = total_take - sum(base.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - math.floor(exact[k])), k))
    for k in order:
        if left <= 0:
            break
        if base[k] < counts[k]:
            base[k] += 1
            left -= 1
    return base


def split_sizes(n: int, validation: float, test: float) -> tuple[int, int]:
    if not (0 < validation + test < 1) or validation < 0 or test < 0:
        raise ValueError("validation and test shares must satisfy 0 < validation + test < 1")
    n_test = math.ceil(test * n)
    rest = n - n_test
    n_val = math.ceil(validation / (1 - test) * rest) if rest else 0
    return n_test, min(n_val, rest)


def stratified_split(df: DataFrame, label: str = "target", seed: int = 42, validation: float = 0.15,
                     test: float = 0.15, key_cols=("entity_id", "event_timestamp")) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test'): seeded, disjoint, exhaustive, with exact
    sizes and per-class shares within one row of the overall share.

    Rows are ordered within their class by a seeded hash of the row, and each class's test and
    validation quotas (largest remainder) take the lowest ranks. The per-class rank comes from a
    range-partitioned global rank, never a window partitioned by the (binary) label.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    n_test, n_val = split_sizes(n, validation, test)
    q_test = _quotas(counts, n_test)
    rest = {k: counts[k] - q_test[k] for k in counts}
    q_val = _quotas(rest, n_val)

    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols], F.col(label))
    # A hash of the whole row orders rows that share a key; only exact copies are left tied,
    # and a row id spreads those over range slices (copies are interchangeable, so the
    # resulting rows and splits do not depend on which copy gets which rank).
    whole = F.xxhash64(*[F.col(c) for c, t in df.dtypes if not t.startswith("map")])
    keyed = df.withColumn("_h", h).withColumn(
        "_order", F.struct(F.col(label).isNull().alias("_lnull"), F.col(label), F.col("_h"),
                           *[F.col(c) for c in key_cols], whole.alias("_whole"),
                           F.monotonically_increasing_id().alias("_copy")))
    ranked = global_rank(keyed, "_order")
    # Offset of each class in the global order (classes are few).
    ordered = sorted(counts, key=lambda k: (k is None, k if k is not None else 0))
    offsets, acc = {}, 0
    for k in ordered:
        offsets[k] = acc
        acc += counts[k]

    def per_class(values: dict) -> F.Column:
        expr = None
        for k, v in values.items():
            cond = F.col(label).isNull() if k is None else (F.col(label) == F.lit(k))
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
        return expr if expr is not None else F.lit(0)

    rank_in_class = F.col("_rank") - per_class(offsets)
    split = (F.when(rank_in_class <= per_class(q_test), F.lit("test"))
             .when(rank_in_class <= per_class(q_test) + per_class(q_val), F.lit("validation"))
             .otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("_h", "_order", "_rank")


# Decision tree -------------------------------------------------------------------------------

def tree_pipeline(features=spec.FEATURES, criterion: str = "gini", max_depth: int = 8, min_leaf: int = 200,
                  seed: int = 42, max_bins: int = 64, label: str = "target"):
    """An MLlib pipeline: assemble the features (single precision) and fit a tree.

    For ``gini`` the tree is a regression tree on the 0/1 target: variance is half the Gini
    impurity for a binary target, so the splits are the same, and each leaf's mean is the
    class-1 share read as P(class 1). (The classifier would merge sibling leaves that predict
    the same class and coarsen those probabilities.) ``entropy`` uses the classifier.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    common = dict(featuresCol="_features", labelCol=label, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                  maxBins=max_bins, seed=seed)
    if criterion == "gini":
        tree = DecisionTreeRegressor(impurity="variance", predictionCol="_score", **common)
    elif criterion == "entropy":
        tree = DecisionTreeClassifier(impurity="entropy", predictionCol="_class", probabilityCol="_prob",
                                      rawPredictionCol="_raw", **common)
    else:
        raise ValueError(f"unknown criterion {criterion!r}")
    return Pipeline(stages=[assembler, tree])


def fit_tree(train: DataFrame, features=spec.FEATURES, criterion: str = "gini", max_depth: int = 8,
             min_leaf: int = 200, seed: int = 42, label: str = "target"):
    """Fit on single-precision features; returns (model, fit seconds)."""
    rows = train.select(*[F.col(f).cast("float").alias(f) for f in features], F.col(label).cast("double").alias(label))
    start = time.perf_counter()
    model = tree_pipeline(features, criterion, max_depth, min_leaf, seed, label=label).fit(rows)
    return model, time.perf_counter() - start


def tree_of(model):
    return model.stages[-1]


def tree_shape(model) -> tuple[int, int]:
    """(depth, leaves); a fitted binary tree with n nodes has (n + 1) / 2 leaves."""
    tree = tree_of(model)
    return int(tree.depth), int((tree.numNodes + 1) // 2)


def score_probability(model, df: DataFrame, features=spec.FEATURES) -> DataFrame:
    """Add ``probability`` = P(class 1): features narrowed to single precision in training
    order, then the tree's leaf share."""
    prepared = df.withColumns({f: F.col(f).cast("float") for f in features})
    out = model.transform(prepared)
    if "_score" in out.columns:
        p = F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(1.0))
        return out.withColumn("probability", p).drop("_features", "_score")
    from pyspark.ml.functions import vector_to_array
    return (out.withColumn("probability", vector_to_array("_prob")[1])
            .drop("_features", "_prob", "_raw", "_class"))


def feature_importances(model, features=spec.FEATURES, top: int | None = None):
    """(feature, importance, rank) rows: impurity decrease per feature normalised to sum to 1,
    descending, ties by name; ``top`` keeps the first ranks."""
    values = tree_of(model).featureImportances.toArray().tolist()
    pairs = sorted(zip(features, values), key=lambda p: (-p[1], p[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(pairs)]
    return rows if top is None else rows[:top]

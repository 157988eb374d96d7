"""Feature serving: flatten and nest, feature views, the point-in-time join and the
latest-value snapshot.

Skew: one entity may own a large share of all rows, so nothing here orders the raw rows of a
whole entity in one task. Latest-per-entity is an aggregate (``max_by``) that combines
map-side; the as-of join windows raw rows only within (entity, time bucket) groups and carries
older matches forward over per-bucket maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.columns import any_missing, ts_lit
from tidemark.operators.ranking import running_sums


def flatten_features(df: DataFrame, features=spec.FEATURES, map_col: str = "features",
                     keep=("event_id", "entity_id", "event_timestamp", "schema_version")) -> DataFrame:
    """One double column per declared feature from the map (absent key -> null, NaN kept);
    undeclared keys are dropped."""
    cols = [f"`{c}`" for c in keep if c in df.columns]
    return df.selectExpr(*cols, *[f"CAST(try_element_at({map_col}, '{f}') AS double) AS `{f}`"
                                  for f in features])


def nest_features(df: DataFrame, features=spec.FEATURES, keep=("event_id",),
                  map_col: str = "features") -> DataFrame:
    """The inverse of flattening: the declared columns as one map (null values kept)."""
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS double)" for f in features)
    return df.selectExpr(*[f"`{c}`" for c in keep if c in df.columns], f"map({pairs}) AS {map_col}")


def feature_view_select(df: DataFrame, view: spec.FeatureView, refs) -> DataFrame:
    """Resolve ``view:feature`` references to single-precision columns carrying the view name
    and version. ``df`` is flat (one double column per feature) or has a ``features`` map."""
    names = view.resolve(refs)

    def value(f: str) -> Column:
        if f in df.columns:
            return F.col(f)
        return F.try_element_at(F.col("features"), F.lit(f))

    return df.select(F.col(view.entity), F.col(view.timestamp),
                     *[value(f).cast("float").alias(f) for f in names],
                     F.lit(view.name).alias("feature_view"),
                     F.lit(view.version).alias("feature_view_version"))


def latest_per_key(df: DataFrame, key: str = "entity_id", ts: str = "event_timestamp",
                   tiebreak: str = "event_id", cols=None) -> DataFrame:
    """The newest row per key by (ts, tiebreak). An aggregate, so a hot key is combined
    map-side instead of being sorted in one task."""
    cols = [c for c in (cols or df.columns) if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(ts), F.col(tiebreak)))
    return df.groupBy(key).agg(best.alias("_row")).select(key, "_row.*")


def materialize_latest(features: DataFrame, start=None, end=None, key: str = "entity_id",
                       ts: str = "event_timestamp", tiebreak: str = "event_id", cols=None) -> DataFrame:
    """The newest feature row per entity among rows with ``start <= ts <= end``."""
    rows = features
    if start is not None:
        rows = rows.where(F.col(ts) >= ts_lit(start))
    if end is not None:
        rows = rows.where(F.col(ts) <= ts_lit(end))
    return latest_per_key(rows, key, ts, tiebreak, cols)


def fold_into_snapshot(snapshot: DataFrame, rows: DataFrame, key: str = "entity_id",
                       ts: str = "event_timestamp", tiebreak: str = "event_id") -> DataFrame:
    """Fold new rows into a latest-value snapshot: per key the newest of the snapshot row and
    the new rows, so an older late row never replaces a newer one and a repeat changes nothing."""
    cols = snapshot.columns
    return latest_per_key(snapshot.unionByName(rows.select(*cols)), key, ts, tiebreak, cols).select(*cols)


def point_in_time_join(spine: DataFrame, features: DataFrame, feature_cols, key: str = "entity_id",
                       spine_ts: str = "event_timestamp", feature_ts: str = "event_timestamp",
                       feature_id: str = "event_id", ttl_days: int = 3650,
                       bucket_seconds: int = 3600) -> DataFrame:
    """Backward as-of left join.

    For each spine row (key, T) attach the key's newest feature row with
    ``T - ttl <= ts <= T`` (ties on the largest ``feature_id``); no match gives nulls. Spine
    columns pass through unchanged; added columns are ``feature_event_id``,
    ``feature_timestamp`` and ``feature_cols``, all from the same feature row.

    Plan: (1) spine and feature rows are unioned and windowed per (key, time bucket), so a
    spine row finds the newest feature of its own bucket; (2) the per-bucket newest features
    are aggregated (no new shuffle, same partitioning) and a running maximum over buckets, per
    key, gives the newest feature of all earlier buckets; (3) the better of the two wins and the
    TTL is applied. Only step (2) orders a key's history, and it sees one row per bucket.
    """
    feature_cols = list(feature_cols)
    micros = int(bucket_seconds) * 1_000_000
    fstruct = "named_struct(" + ", ".join(["'_ts', _ts", "'_fid', _fid", *(f"'{c}', `{c}`" for c in feature_cols)]) + ")"
    spine_cols = spine.columns
    spine_struct = "named_struct(" + ", ".join(f"'{c}', `{c}`" for c in spine_cols) + ")"
    ftypes = {fld.name: fld.dataType.simpleString() for fld in features.schema.fields}
    bucket = f"CAST(floor(unix_micros(_ts) / {micros}) AS bigint)"

    srows = spine.selectExpr(f"`{key}`", f"`{spine_ts}` AS _ts", "1 AS _side", f"{spine_struct} AS _spine",
                             "CAST(NULL AS string) AS _fid",
                             *[f"CAST(NULL AS {ftypes[c]}) AS `{c}`" for c in feature_cols])
    stype = srows.schema["_spine"].dataType.simpleString()
    frows = (features.selectExpr(f"`{key}`", f"`{feature_ts}` AS _ts", "0 AS _side",
                                 f"CAST(NULL AS {stype}) AS _spine", f"CAST(`{feature_id}` AS string) AS _fid",
                                 *[f"`{c}`" for c in feature_cols])
             .where(f"`{key}` IS NOT NULL AND _ts IS NOT NULL"))
    both = srows.unionByName(frows).withColumn("_b", F.expr(bucket))

    w_in = (Window.partitionBy(key, "_b").orderBy("_ts", "_side")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    windowed = both.withColumn("_in", F.max(F.expr(f"CASE WHEN _side = 0 THEN {fstruct} END")).over(w_in))

    in_bucket = windowed.where("_side = 1").select(key, "_b", "_ts", "_spine", "_in")
    per_bucket = windowed.where("_side = 0").groupBy(key, "_b").agg(F.max(F.expr(fstruct)).alias("_bmax"))

    # Running maximum over the buckets strictly before each spine bucket: one row per
    # (key, bucket), so even a hot key's history is small here.
    btype = per_bucket.schema["_bmax"].dataType.simpleString()
    spine_buckets = in_bucket.select(key, "_b").distinct().selectExpr(
        f"`{key}`", "_b", "0 AS _kind", f"CAST(NULL AS {btype}) AS _bmax")
    chain = spine_buckets.unionByName(per_bucket.withColumn("_kind", F.lit(1)))
    w_carry = (Window.partitionBy(key).orderBy("_b", "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (chain.withColumn("_carry", F.max("_bmax").over(w_carry))
             .where("_kind = 0").select(key, "_b", "_carry"))

    out = (in_bucket.join(carry, [key, "_b"], "left")
           .withColumn("_m", F.expr("greatest(_in, _carry)")))
    ok = f"(_m IS NOT NULL AND _m._ts >= _ts - make_dt_interval({int(ttl_days)}))"
    return out.selectExpr(
        *[f"_spine.`{c}` AS `{c}`" for c in spine_cols],
        f"CASE WHEN {ok} THEN _m._fid END AS feature_event_id",
        f"CASE WHEN {ok} THEN _m._ts END AS feature_timestamp",
        *[f"CASE WHEN {ok} THEN _m.`{c}` END AS `{c}`" for c in feature_cols],
    )


def drop_incomplete(joined: DataFrame, features=spec.FEATURES) -> DataFrame:
    """Keep rows with every feature present and not NaN; ``dropped_rows`` counts the rest and
    is repeated on every kept row."""
    miss = any_missing(features)
    flagged = joined.withColumn("_missing", miss)
    dropped = flagged.agg(F.count_if(F.col("_missing"))).scalar()
    return (flagged.where(~F.col("_missing")).drop("_missing")
            .withColumn("dropped_rows", dropped))


def equi_depth_windows(times: DataFrame, start, end, rows: int = 25000, ts: str = "ts") -> DataFrame:
    """Cut [start, end] at every ``rows``-th timestamp (ascending rank) of ``times`` inside the
    range. Cuts on or outside the ends and repeated cuts are dropped, and zero-width windows
    too; windows are consecutive pairs of [start, cuts..., end], so they share boundaries.

    Rows are first counted per distinct timestamp (combined map-side, so a timestamp shared by
    a large share of the rows is one row), then running counts over range slices give each
    timestamp its rank range (cum - n, cum]; it is a cut when a multiple of ``rows`` falls in it.
    """
    start_c, end_c = ts_lit(start), ts_lit(end)
    spark = times.sparkSession
    inside = times.select(F.col(ts).alias("ts")).where((F.col("ts") >= start_c) & (F.col("ts") <= end_c))
    per_ts = inside.groupBy("ts").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_sums(per_ts, [], "ts", ["n"])
    cuts = (ranked.where(F.floor(F.col("cum_n") / rows) > F.floor((F.col("cum_n") - F.col("n")) / rows))
            .where((F.col("ts") > start_c) & (F.col("ts") < end_c))
            .select("ts"))
    bounds = (cuts.unionByName(spark.range(1).select(start_c.alias("ts")))
              .unionByName(spark.range(1).select(end_c.alias("ts"))).distinct())
    # The bounds are few (rows in range / N + 2), so one ordered window over them is cheap.
    w = Window.orderBy("ts")
    pairs = (bounds.withColumn("window_end", F.lead("ts").over(w))
             .where(F.col("window_end").isNotNull() & (F.col("window_end") > F.col("ts")))
             .where(start_c < end_c))
    return pairs.select(F.row_number().over(w).cast("int").alias("window_no"),
                        F.col("ts").alias("window_start"), F.col("window_end"))


def online_lookup(requests: DataFrame, snapshot: DataFrame, features=spec.FEATURES,
                  key: str = "entity_id") -> DataFrame:
    """Latest features per requested entity: ``found`` when the entity is in the snapshot and
    none of its features is null or NaN; feature values only when found."""
    snap = snapshot.select(F.col(key).alias("_k"), *[F.col(f) for f in features]) \
        .withColumn("_found", ~any_missing(features))
    # The snapshot is broadcast only when the optimizer's estimate proves it small.
    joined = requests.join(snap, requests[key] == snap["_k"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(*[requests[c] for c in requests.columns], found.alias("found"),
                         *[F.when(found, F.col(f)).alias(f) for f in features])


def online_offline_parity(online: DataFrame, offline: DataFrame, features=spec.FEATURES,
                          key: str = "entity_id", tol: float = 1e-6) -> DataFrame:
    """Per (entity, feature) of the offline set where the online value is missing, NaN on either
    side, or differs by more than ``tol``. Values are unpivoted to rows so the comparison
    is one expression."""
    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key), F.explode(F.map_from_arrays(
            F.array(*[F.lit(f) for f in features]),
            F.array(*[F.col(f).cast("double") for f in features]))).alias("feature", name))

    off = long(offline, "offline_value")
    on = long(online, "online_value")
    j = off.join(on, [key, "feature"], "left")
    a, b = F.col("online_value"), F.col("offline_value")
    bad = a.isNull() | F.isnan(a) | b.isNull() | F.isnan(b) | (F.abs(a - b) > F.lit(tol))
    return j.where(bad).select(key, "feature", "online_value", "offline_value")

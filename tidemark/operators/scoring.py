"""Bulk scoring with the champion model, the prediction log and prediction events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions import json_contract as jc
from tidemark.operators import features as fo
from tidemark.operators import training as to
from tidemark.operators.ingest import insert_if_absent

EVENT_FIELDS = ("prediction_id", "entity_id", "source", "model_name", "model_version", "model_run_id",
                "prediction", "probability", "trace_id", "predicted_at")
NULLABLE_EVENT_FIELDS = ("entity_id", "model_run_id")
LOG_COLUMNS = ("prediction_id", "entity_id", "source", "model_name", "model_version", "model_run_id", "features",
               "prediction", "probability", "latency_ms", "trace_id", "created_at")


def request_contract(requests: DataFrame, features=spec.FEATURES) -> DataFrame:
    """Classify scoring requests: ``kind`` raw (features given), entity (only an entity id)
    or invalid (neither); ``valid``; sorted ``missing_keys`` and ``unexpected_keys``.

    A raw request needs exactly the declared keys and an entity id that is null or at most
    64 characters; an entity request needs an id of 1 to 64 characters. Null or NaN values
    do not fail this check.
    """
    declared = jc.sql_array(features)
    keys = "coalesce(map_keys(features), array())"
    missing = f"CASE WHEN features IS NULL THEN array() ELSE array_sort(array_except({declared}, {keys})) END"
    unexpected = f"CASE WHEN features IS NULL THEN array() ELSE array_sort(array_except({keys}, {declared})) END"
    kind = ("CASE WHEN features IS NOT NULL THEN 'raw' WHEN entity_id IS NOT NULL THEN 'entity' "
            "ELSE 'invalid' END")
    valid = (f"CASE WHEN features IS NOT NULL THEN size({missing}) = 0 AND size({unexpected}) = 0 AND "
             f"(entity_id IS NULL OR char_length(entity_id) <= {spec.MAX_ID_LENGTH}) "
             f"WHEN entity_id IS NOT NULL THEN char_length(entity_id) BETWEEN 1 AND {spec.MAX_ID_LENGTH} "
             f"ELSE false END")
    return requests.withColumns({"kind": F.expr(kind), "valid": F.expr(valid),
                                 "missing_keys": F.expr(missing), "unexpected_keys": F.expr(unexpected)})


def prediction_id(request_id: Column, model_version: Column) -> Column:
    """A UUID-shaped id that is a pure function of the request and the model version, so a
    replayed batch produces the same ids (and the log write skips them)."""
    h = F.sha2(F.concat_ws("\u001f", request_id, model_version), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def score_rows(requests: DataFrame, model, model_meta: dict, features=spec.FEATURES) -> DataFrame:
    """Score raw feature maps: features in training order, single precision, P(class 1),
    ``prediction`` = 1 when the probability is at least 0.5."""
    flat = requests.withColumns({f: F.try_element_at(F.col("features"), F.lit(f)) for f in features})
    scored = to.score_probability(model, flat, features)
    return scored.select(
        *requests.columns,
        prediction_id(F.col("request_id"), F.lit(model_meta["version"])).alias("prediction_id"),
        F.lit("raw").alias("source"), F.lit(model_meta["name"]).alias("model_name"),
        F.lit(model_meta["version"]).alias("model_version"), F.lit(model_meta.get("run_id")).alias("model_run_id"),
        "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def score_entities(requests: DataFrame, snapshot: DataFrame, model, model_meta: dict,
                   features=spec.FEATURES) -> DataFrame:
    """Score requested entities from their latest online features; an entity without a
    complete feature row gets outcome ``no_features`` and no probability."""
    looked = fo.online_lookup(requests, snapshot, features)
    scored = to.score_probability(model, looked, features)
    found = F.col("found")
    return scored.select(
        *requests.columns,
        prediction_id(F.col("request_id"), F.lit(model_meta["version"])).alias("prediction_id"),
        F.lit("entity").alias("source"),
        F.when(found, F.lit("scored")).otherwise(F.lit("no_features")).alias("outcome"),
        F.lit(model_meta["name"]).alias("model_name"), F.lit(model_meta["version"]).alias("model_version"),
        F.lit(model_meta.get("run_id")).alias("model_run_id"),
        F.when(found, F.col("probability")).alias("probability"),
        F.when(found, (F.col("probability") >= 0.5).cast("int")).alias("prediction"),
        F.when(found, F.create_map(*[x for f in features for x in (F.lit(f), F.col(f).cast("double"))]))
        .alias("_entity_features"))


def latency_since(began_ms: int) -> Column:
    """Milliseconds from ``began_ms`` (the clock's time) until a task gets to this row."""
    now = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("double")
    return F.greatest(now - F.lit(began_ms), F.lit(0.001))


def log_rows(scored: DataFrame, created_at=None, latency_ms=None) -> DataFrame:
    """Prediction-log rows for scored predictions (features kept as the input map)."""
    created_at = F.current_timestamp() if created_at is None else created_at
    feats = F.col("_entity_features") if "_entity_features" in scored.columns else F.col("features")
    lat = F.lit(None).cast("double") if latency_ms is None else latency_ms
    return scored.where(F.col("probability").isNotNull()).select(
        "prediction_id", "entity_id", "source", "model_name", "model_version", "model_run_id",
        feats.alias("features"), "prediction", "probability", lat.alias("latency_ms"), "trace_id",
        created_at.alias("created_at"))


def new_log_rows(batch: DataFrame, existing_log: DataFrame) -> DataFrame:
    """The batch rows whose prediction id is not stored yet (first write wins)."""
    marked = insert_if_absent(batch, existing_log, ["prediction_id"], [F.col("created_at"), F.col("trace_id")])
    return marked.where("inserted").drop("inserted")


def prediction_events(log: DataFrame) -> DataFrame:
    """One JSON event per logged prediction, without the features, keyed by entity id or
    else prediction id; null fields are kept and the time is ISO-8601 UTC."""
    value = F.to_json(F.struct(
        "prediction_id", "entity_id", "source", "model_name", "model_version", "model_run_id", "prediction",
        "probability", "trace_id",
        F.date_format(F.col("created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("predicted_at"),
        F.lit(spec.DEFAULT_SCHEMA_VERSION).alias("schema_version")), {"ignoreNullFields": "false"})
    return log.select("prediction_id", F.coalesce("entity_id", "prediction_id").alias("event_key"),
                      value.alias("value"))


def event_contract(events: DataFrame, value_col: str = "value") -> DataFrame:
    """Validate prediction events: every field but schema_version present (entity_id and
    model_run_id may be null), prediction 0 or 1, probability within [0, 1], no other field."""
    obj = "_obj"
    parsed = events.withColumn(obj, F.expr(jc.as_object(f"try_parse_json({value_col})")))
    allowed = EVENT_FIELDS + ("schema_version",)
    present = " AND ".join(f"{jc.field(obj, n)} IS NOT NULL" for n in EVENT_FIELDS)
    strings = " AND ".join(
        (f"({jc.is_string(jc.field(obj, n))} OR {jc.jtype(jc.field(obj, n))} = 'VOID')" if n in NULLABLE_EVENT_FIELDS
         else jc.is_string(jc.field(obj, n)))
        for n in ("prediction_id", "entity_id", "source", "model_name", "model_version", "model_run_id", "trace_id"))
    pred = jc.field(obj, "prediction")
    prob = jc.field(obj, "probability")
    valid = (f"{obj} IS NOT NULL AND {jc.only_allowed_keys(obj, allowed)} AND {present} AND {strings} "
             f"AND {jc.is_number(pred)} AND {jc.as_double(pred)} IN (0.0, 1.0) "
             f"AND {jc.is_number(prob)} AND {jc.as_double(prob)} BETWEEN 0.0 AND 1.0 "
             f"AND ({jc.field(obj, 'schema_version')} IS NULL OR {jc.is_string(jc.field(obj, 'schema_version'))}) "
             f"AND ({jc.event_time(jc.field(obj, 'predicted_at'))}) IS NOT NULL")
    return parsed.withColumn("valid", F.coalesce(F.expr(valid), F.lit(False))).drop(obj)

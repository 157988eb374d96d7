"""Decode raw broker messages against the event contracts, land them once, dead-letter the rest.

A message row has Kafka's columns ``topic, kafka_partition, kafka_offset, msg_key, payload,
broker_time``. Rows equal in (topic, kafka_partition, kafka_offset) are exact replays of one
message; every job here counts such a message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions import json_contract as jc

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): exact replays collapse to one message."""
    return messages.dropDuplicates(MESSAGE_KEY)


def with_parsed(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    """Add a column that later filters don't compute again.

    The optimizer moves filters below a projection by copying its expressions into them, so a filter on a column
    built from many parsed members would parse the payload once for each; it doesn't do so below an explode."""
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def parse_payloads(messages: DataFrame, tolerant: bool = False) -> DataFrame:
    """Add ``_doc`` (the payload parsed as a VARIANT; NULL when it is not valid UTF-8 JSON),
    ``_obj`` (the top level as ``map<string,variant>``, NULL unless a JSON object) and ``_fobj``
    (the ``features`` member as such a map, NULL unless an object). ``tolerant`` leaves undeclared
    members out of both maps, so that the contracts no longer see them."""
    obj, fobj = jc.as_object("_doc"), jc.as_object(jc.field("_obj", "features"))
    if tolerant:
        declared = {spec.FEATURES_TOPIC: jc.FEATURE_FIELDS_REQUIRED + jc.FEATURE_FIELDS_OPTIONAL,
                    spec.LABELS_TOPIC: jc.LABEL_FIELDS_REQUIRED + jc.LABEL_FIELDS_OPTIONAL}
        obj = "CASE topic " + " ".join(f"WHEN '{t}' THEN {jc.only_declared(obj, names)}" for t, names in declared.items()) + f" ELSE {obj} END"
        fobj = jc.only_declared(fobj, spec.FEATURES)
    read = messages.withColumn("_read", F.expr(jc.enclosed("cast(payload AS string)")))
    return (
        with_parsed(read, "_doc", F.expr(jc.whole_document("_read", "cast(payload AS string)"))).drop("_read")
        .withColumn("_obj", F.expr(obj))
        .withColumn("_fobj", F.expr(fobj))
    )


def _reason(topic_col: str = "topic") -> str:
    return (
        f"CASE WHEN payload IS NULL THEN '{spec.EMPTY_MESSAGE}' "
        f"WHEN _doc IS NULL THEN '{spec.INVALID_JSON}' "
        f"WHEN _obj IS NULL THEN '{spec.SCHEMA_FAILED}' "
        f"WHEN {topic_col} = '{spec.FEATURES_TOPIC}' AND NOT {jc.feature_contract_ok('_obj', '_fobj')} "
        f"THEN '{spec.SCHEMA_FAILED}' "
        f"WHEN {topic_col} = '{spec.LABELS_TOPIC}' AND NOT {jc.label_contract_ok('_obj')} "
        f"THEN '{spec.SCHEMA_FAILED}' "
        f"WHEN {topic_col} NOT IN ('{spec.FEATURES_TOPIC}', '{spec.LABELS_TOPIC}') THEN '{spec.SCHEMA_FAILED}' "
        f"END"
    )


def decode_messages(messages: DataFrame, tolerant: bool = False) -> DataFrame:
    """Classify each message and type the valid ones. ``tolerant`` ignores undeclared fields and feature
    names instead of rejecting the message.

    Adds ``reason`` (first match wins: null payload ``empty_message_value``; not UTF-8 JSON
    ``invalid_json``; not an object or failing the topic's contract ``schema_validation_failed``;
    NULL when valid) and, for valid rows, ``event_id, entity_id, event_time, target`` (labels),
    ``schema_version, source, trace_id, features`` (features). Invalid rows carry NULLs there.
    """
    is_feat = f"topic = '{spec.FEATURES_TOPIC}'"
    decoded = with_parsed(parse_payloads(messages, tolerant), "reason", F.expr(_reason()))
    ok = "reason IS NULL"
    ts = (f"CASE WHEN {is_feat} THEN {jc.event_time(jc.field('_obj', 'event_timestamp'))} "
          f"ELSE {jc.event_time(jc.field('_obj', 'label_timestamp'))} END")

    def get(name: str) -> str:
        return jc.as_string(jc.field("_obj", name))

    return (
        decoded.select(
            *messages.columns,
            "reason",
            F.expr(f"CASE WHEN {ok} THEN {get('event_id')} END").alias("event_id"),
            F.expr(f"CASE WHEN {ok} THEN {get('entity_id')} END").alias("entity_id"),
            F.expr(f"CASE WHEN {ok} THEN {ts} END").alias("event_time"),
            F.expr(f"CASE WHEN {ok} AND NOT ({is_feat}) THEN {jc.label_target('_obj')} END").alias("target"),
            F.expr(f"CASE WHEN {ok} THEN coalesce({get('schema_version')}, "
                   f"'{spec.DEFAULT_SCHEMA_VERSION}') END").alias("schema_version"),
            F.expr(f"CASE WHEN {ok} AND {is_feat} THEN coalesce({get('source')}, "
                   f"'{spec.DEFAULT_SOURCE}') END").alias("source"),
            F.expr(f"CASE WHEN {ok} AND {is_feat} THEN {get('trace_id')} END")
            .alias("trace_id"),
            F.expr(f"CASE WHEN {ok} AND {is_feat} THEN {jc.feature_map('_fobj')} END").alias("features"),
        )
    )


def feature_contract_report(messages: DataFrame) -> DataFrame:
    """Per feature message whose payload is a JSON object: ``valid`` plus the sorted
    ``missing_keys`` and ``unexpected_keys`` of its ``features`` object."""
    parsed = (parse_payloads(messages.where(F.col("topic") == spec.FEATURES_TOPIC))
              .where("_obj IS NOT NULL"))
    return parsed.select(
        "kafka_partition", "kafka_offset",
        F.expr(jc.feature_contract_ok("_obj", "_fobj")).alias("valid"),
        F.expr(jc.missing_keys_when_object("_fobj")).alias("missing_keys"),
        F.expr(jc.unexpected_keys("_fobj")).alias("unexpected_keys"),
    )


def label_contract_report(messages: DataFrame) -> DataFrame:
    """Per label message whose payload is a JSON object: ``valid`` and the coerced ``target``."""
    parsed = (parse_payloads(messages.where(F.col("topic") == spec.LABELS_TOPIC))
              .where("_obj IS NOT NULL"))
    ok = jc.label_contract_ok("_obj")
    return parsed.select(
        "kafka_partition", "kafka_offset",
        F.expr(ok).alias("valid"),
        F.expr(f"CASE WHEN {ok} THEN {jc.label_target('_obj')} END").alias("target"),
    )


def base64_no_breaks(col) -> F.Column:
    """Standard base64 without the line breaks Spark's ``base64`` inserts every 76 characters;
    a null payload encodes as the empty string."""
    return F.coalesce(F.regexp_replace(F.base64(col), r"[\r\n]", ""), F.lit(""))


def dead_letter_envelopes(decoded: DataFrame, failed_at=None) -> DataFrame:
    """One envelope per rejected message (decoded rows with a reason), routed per source topic."""
    failed_at = F.current_timestamp() if failed_at is None else failed_at
    dlq_topic = F.when(F.col("topic") == spec.FEATURES_TOPIC, F.lit(spec.DLQ_TOPICS[spec.FEATURES_TOPIC])) \
        .when(F.col("topic") == spec.LABELS_TOPIC, F.lit(spec.DLQ_TOPICS[spec.LABELS_TOPIC]))
    return decoded.where(F.col("reason").isNotNull()).select(
        F.col("topic").alias("original_topic"),
        F.col("kafka_partition").alias("original_partition"),
        F.col("kafka_offset").alias("original_offset"),
        "reason",
        base64_no_breaks(F.col("payload")).alias("raw_value_base64"),
        failed_at.alias("failed_at"),
        dlq_topic.alias("dlq_topic"),
    )


def first_per_key(df: DataFrame, key: list[str], order_by: list) -> DataFrame:
    """Flag ``_first``: the lowest row per key in ``order_by`` order (ties are impossible when
    the order ends in a unique column)."""
    w = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn("_first", F.row_number().over(w) == 1)


def insert_if_absent(batch: DataFrame, existing_keys: DataFrame, key: list[str],
                     order_by: list) -> DataFrame:
    """Mark each batch row ``inserted`` when it is the first of its key in the batch and the key
    is not already stored. Existing rows are never touched, so writing the same batch twice
    inserts nothing the second time.

    One shuffle on ``key``: the de-duplicated existing keys and the ranked batch share it.
    """
    present = existing_keys.select(*key).dropDuplicates(key).withColumn("_present", F.lit(True))
    ranked = first_per_key(batch, key, order_by)
    return (ranked.join(present, key, "left")
            .withColumn("inserted", F.col("_first") & F.col("_present").isNull())
            .drop("_first", "_present"))


def ingest_outcomes(decoded: DataFrame, landed_keys: DataFrame | None = None, carry=()) -> DataFrame:
    """Outcome of each distinct message in one pass: ``dlq`` for a rejected one; for a valid
    one, ``persisted`` when it is the first valid message of its topic with that event id
    (lowest (partition, offset)) and the id is not landed yet, else ``duplicate_skipped``.

    Rejected messages are keyed by their own position, so they spread over all tasks
    instead of gathering under a null event id.
    """
    valid = F.col("reason").isNull()
    key = F.when(valid, F.col("event_id")).otherwise(
        F.concat(F.lit("\u0000"), F.col("kafka_partition").cast("string"), F.lit(":"),
                 F.col("kafka_offset").cast("string")))
    w = Window.partitionBy("topic", "_k").orderBy("kafka_partition", "kafka_offset")
    ranked = decoded.withColumn("_k", key).withColumn("_first", F.row_number().over(w) == 1)
    if landed_keys is not None:
        present = (landed_keys.select("topic", F.col("event_id").alias("_k")).dropDuplicates(["topic", "_k"])
                   .withColumn("_present", F.lit(True)))
        ranked = ranked.join(present, ["topic", "_k"], "left")
    else:
        ranked = ranked.withColumn("_present", F.lit(None).cast("boolean"))
    outcome = (F.when(~valid, F.lit(spec.DLQ))
               .when(F.col("_first") & F.col("_present").isNull(), F.lit(spec.PERSISTED))
               .otherwise(F.lit(spec.DUPLICATE_SKIPPED)))
    return ranked.select(*MESSAGE_KEY, *carry, F.when(valid, F.col("event_id")).alias("event_id"),
                         outcome.alias("outcome"), F.when(~valid, F.col("reason")).alias("reason"))


def landing_rows(decoded: DataFrame, topic: str, ingested_at=None) -> DataFrame:
    """Landing-table rows of one topic from decoded valid messages, stamped with arrival time."""
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    rows = decoded.where((F.col("topic") == topic) & F.col("reason").isNull())
    if topic == spec.FEATURES_TOPIC:
        cols = [F.col("event_id"), F.col("entity_id"), F.col("event_time").alias("event_timestamp"),
                F.col("schema_version"), F.col("source"), F.col("features"), F.col("trace_id")]
    else:
        cols = [F.col("event_id"), F.col("entity_id"), F.col("target"),
                F.col("event_time").alias("label_timestamp"), F.col("schema_version")]
    return rows.select(*cols, F.col("kafka_partition"), F.col("kafka_offset"),
                       ingested_at.alias("ingested_at"))

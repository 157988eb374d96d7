"""Which fields and value types JSON payloads hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_contract as jc
from tidemark.session import materialized

TYPE = (f"CASE WHEN {jc.jtype('value')} LIKE 'OBJECT%' THEN 'object' WHEN {jc.jtype('value')} LIKE 'ARRAY%' THEN 'array' "
        f"WHEN {jc.is_number('value')} THEN 'number' ELSE decode({jc.jtype('value')}, 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null') END")


def value_types(documents: DataFrame, by: list[str], seen: str) -> DataFrame:
    """Count the values of ``documents`` (``by``, ``seen``, ``value`` as a VARIANT) by JSON Pointer and type.

    Returns (``by``, path, type, messages, first_seen, last_seen); '' is the path of a whole document. Objects are
    entered level by level, however deep, and arrays are not. Only nested objects are carried to the next level.
    """
    level, counted = documents.select(*by, seen, F.lit("").alias("path"), "value"), []
    while True:
        typed = level.withColumn("type", F.expr(TYPE))
        counted.append(materialized(typed.groupBy(*by, "path", "type").agg(
            F.count("*").alias("messages"), F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen")), "payload_schema", "counts"))
        if counted[-1].where("type = 'object'").isEmpty():
            return reduce(DataFrame.union, counted)
        objects = materialized(typed.where("type = 'object'").drop("type"), "payload_schema", "objects")
        name = "replace(replace(member.key, '~', '~0'), '/', '~1')"
        level = (objects.withColumn("member", F.explode(F.map_entries(F.expr(jc.as_object("value")))))
                 .select(*by, seen, F.expr(f"concat(path, '/', {name})").alias("path"), "member.value"))

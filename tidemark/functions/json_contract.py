"""Strict JSON event contracts as Spark SQL expressions over a parsed VARIANT.

``from_json`` is too lenient for a contract: it ignores unknown fields and coerces types.
Here each payload is parsed once with ``try_parse_json`` and cast to ``map<string,variant>``
(NULL unless it is a JSON object). Every rule is then an explicit test on that map: which
keys exist, the JSON type of each value, value ranges. The 28 feature values are checked by
one higher-order function over the ``features`` object rather than 28 separate expressions.
"""

from __future__ import annotations

from tidemark import spec

NUMERIC_TYPES = "'^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$'"

FEATURE_FIELDS_REQUIRED = ("event_id", "entity_id", "event_timestamp", "features", "trace_id")
FEATURE_FIELDS_OPTIONAL = ("schema_version", "source")
LABEL_FIELDS_REQUIRED = ("event_id", "entity_id", "label_timestamp", "target")
LABEL_FIELDS_OPTIONAL = ("schema_version",)


def sql_array(names) -> str:
    return "array(" + ", ".join(f"'{n}'" for n in names) + ")"


def enclosed(text: str) -> str:
    """Text parsed as a member of an object with a second member after it, so that text which goes on
    after its first JSON value is no valid JSON (the parser itself stops at the value's end). The second
    member holds the text's hash, so no text can bring it along."""
    return (f"""CASE WHEN is_valid_utf8({text}) THEN try_parse_json(concat('{{"value":', {text}, ',"ended":', """
            f"""xxhash64({text}), '}}')) END""")


def whole_document(read: str, text: str) -> str:
    """The JSON value of an ``enclosed`` text; NULL if the text isn't exactly one value."""
    members = f"cast({read} AS map<string,variant>)"
    return (f"CASE WHEN try_variant_get({read}, '$.ended', 'bigint') = xxhash64({text}) AND size({members}) = 2 "
            f"THEN element_at({members}, 'value') END")


def as_object(variant: str) -> str:
    """A variant as ``map<string,variant>``; NULL unless it is a JSON object."""
    return f"try_cast({variant} AS map<string,variant>)"


def field(obj: str, name: str) -> str:
    """A member of an object map (NULL when absent, a variant null for JSON null)."""
    return f"{obj}['{name}']"


def jtype(v: str) -> str:
    """JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null), ..."""
    return f"schema_of_variant({v})"


def is_string(v: str) -> str:
    return f"coalesce({jtype(v)} = 'STRING', false)"


def is_number(v: str) -> str:
    return f"coalesce({jtype(v)} RLIKE {NUMERIC_TYPES}, false)"


def as_string(v: str) -> str:
    return f"try_variant_get({v}, '$', 'string')"


def as_double(v: str) -> str:
    return f"try_variant_get({v}, '$', 'double')"


def id_ok(v: str) -> str:
    """A required identifier: a JSON string of at most 64 characters."""
    return f"({is_string(v)} AND char_length({as_string(v)}) <= {spec.MAX_ID_LENGTH})"


def optional_string_ok(v: str) -> str:
    """Absent is fine (a default applies); present must be a string, explicit null fails."""
    return f"({v} IS NULL OR {is_string(v)})"


def event_time(v: str) -> str:
    """ISO-8601 text with a date (no zone means UTC) or epoch seconds as a JSON number -> timestamp.
    A time alone is refused: it would read as today's."""
    return (
        f"CASE WHEN {is_string(v)} AND {as_string(v)} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' "
        f"THEN try_cast({as_string(v)} AS timestamp) "
        f"WHEN {is_number(v)} THEN timestamp_seconds(try_variant_get({v}, '$', 'decimal(24,6)')) END"
    )


def only_allowed_keys(obj: str, allowed) -> str:
    return f"coalesce(size(array_except(map_keys({obj}), {sql_array(allowed)})) = 0, false)"


def missing_keys(fobj: str, declared=spec.FEATURES) -> str:
    """Declared names absent from the object, sorted by code point (empty if not an object)."""
    return f"array_sort(array_except({sql_array(declared)}, coalesce(map_keys({fobj}), array())))"


def missing_keys_when_object(fobj: str, declared=spec.FEATURES) -> str:
    return f"CASE WHEN {fobj} IS NULL THEN array() ELSE {missing_keys(fobj, declared)} END"


def unexpected_keys(fobj: str, declared=spec.FEATURES) -> str:
    """Keys that are not declared names, sorted by code point (empty if not an object)."""
    return f"array_sort(array_except(coalesce(map_keys({fobj}), array()), {sql_array(declared)}))"


def numeric_value_ok(v: str) -> str:
    """A JSON number, or text that reads as a number. Null, booleans and words fail."""
    return f"({as_double(v)} IS NOT NULL AND {jtype(v)} <> 'BOOLEAN')"


def feature_values_ok(fobj: str) -> str:
    return f"forall(map_values({fobj}), v -> {numeric_value_ok('v')})"


def feature_map(fobj: str) -> str:
    """The features object as ``map<string,double>`` (numeric text converted)."""
    return f"transform_values({fobj}, (k, v) -> {as_double('v')})"


def only_declared(obj: str, declared) -> str:
    """An object map without its undeclared members."""
    return f"map_filter({obj}, (k, v) -> k IN ({', '.join(repr(n) for n in declared)}))"


def feature_contract_ok(obj: str, fobj: str) -> str:
    """The strict feature-event contract over the top-level object ``obj`` and its
    ``features`` object ``fobj``, as one boolean SQL expression."""
    return (
        f"({only_allowed_keys(obj, FEATURE_FIELDS_REQUIRED + FEATURE_FIELDS_OPTIONAL)}"
        f" AND {id_ok(field(obj, 'event_id'))} AND {id_ok(field(obj, 'entity_id'))} AND {is_string(field(obj, 'trace_id'))}"
        f" AND {optional_string_ok(field(obj, 'schema_version'))} AND {optional_string_ok(field(obj, 'source'))}"
        f" AND ({event_time(field(obj, 'event_timestamp'))}) IS NOT NULL"
        f" AND {fobj} IS NOT NULL"
        f" AND size({fobj}) = {len(spec.FEATURES)} AND size(array_except({sql_array(spec.FEATURES)}, map_keys({fobj}))) = 0"
        f" AND {feature_values_ok(fobj)})"
    )


def label_target(obj: str) -> str:
    """The label's target coerced to 0/1: numbers equal to 0 or 1, texts '0'/'1', booleans.
    Anything else (2, -1, 1.5, 'signal', null) gives NULL."""
    v = field(obj, "target")
    return (
        f"CASE WHEN {jtype(v)} = 'BOOLEAN' THEN "
        f"CASE WHEN try_variant_get({v}, '$', 'boolean') THEN 1 ELSE 0 END "
        f"WHEN {is_string(v)} AND {as_string(v)} IN ('0', '1') THEN cast({as_string(v)} AS int) "
        f"WHEN {is_number(v)} AND {as_double(v)} IN (0.0, 1.0) THEN cast({as_double(v)} AS int) END"
    )


def label_contract_ok(obj: str) -> str:
    """The label-event contract over the top-level object ``obj``."""
    return (
        f"({only_allowed_keys(obj, LABEL_FIELDS_REQUIRED + LABEL_FIELDS_OPTIONAL)}"
        f" AND {id_ok(field(obj, 'event_id'))} AND {id_ok(field(obj, 'entity_id'))}"
        f" AND {optional_string_ok(field(obj, 'schema_version'))}"
        f" AND ({event_time(field(obj, 'label_timestamp'))}) IS NOT NULL"
        f" AND ({label_target(obj)}) IS NOT NULL)"
    )

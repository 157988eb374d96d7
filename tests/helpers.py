import datetime as dt
import json
import math

from tidemark import spec

UTC = dt.timezone.utc


def feature_payload(**overrides) -> bytes:
    """A made-up feature event for the tests (all 28 values 1.0 unless overridden)."""
    body = {"event_id": "fe-1", "entity_id": "ent-1", "event_timestamp": "2026-02-02T00:00:00Z",
            "features": {f: 1.0 for f in spec.FEATURES}, "trace_id": "t-1"}
    body.update(overrides)
    body = {k: v for k, v in body.items() if v is not DROP}
    return json.dumps(body).encode()


def label_payload(**overrides) -> bytes:
    """A made-up label event for the tests."""
    body = {"event_id": "le-1", "entity_id": "ent-1", "label_timestamp": "2026-02-02T00:00:10+00:00", "target": 1}
    body.update(overrides)
    body = {k: v for k, v in body.items() if v is not DROP}
    return json.dumps(body).encode()


class _Drop:
    pass


DROP = _Drop()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(UTC).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)

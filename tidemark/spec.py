"""Fixed vocabulary of the platform: feature names, topics, views and defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 28 detector features of a collision event, in their declared (positional) order.
FEATURES: tuple[str, ...] = (
    "lepton_pt", "lepton_eta", "lepton_phi",
    "missing_energy_magnitude", "missing_energy_phi",
    "jet1_pt", "jet1_eta", "jet1_phi", "jet1_b_tag",
    "jet2_pt", "jet2_eta", "jet2_phi", "jet2_b_tag",
    "jet3_pt", "jet3_eta", "jet3_phi", "jet3_b_tag",
    "jet4_pt", "jet4_eta", "jet4_phi", "jet4_b_tag",
    "m_jj", "m_jjj", "m_lv", "m_jlv", "m_bb", "m_wbb", "m_wwbb",
)

# Topics of the two event streams and their dead-letter destinations.
FEATURES_TOPIC = "detector.features.v1"
LABELS_TOPIC = "detector.labels.v1"
DLQ_TOPICS = {
    FEATURES_TOPIC: "detector.features.dlq",
    LABELS_TOPIC: "detector.labels.dlq",
}

# Defaults that absent optional event fields take.
DEFAULT_SCHEMA_VERSION = "1.0.0"
DEFAULT_SOURCE = "source_simulator"

# Longest identifier the landing tables accept.
MAX_ID_LENGTH = 64

# Names of the stored arrival-time bookmarks.
FEATURES_PIPELINE = "curated_features"
LABELS_PIPELINE = "curated_labels"
MATERIALIZE_PIPELINE = "feature_store_materialize"

# Rejection reasons of the ingest path.
EMPTY_MESSAGE = "empty_message_value"
INVALID_JSON = "invalid_json"
SCHEMA_FAILED = "schema_validation_failed"

# Ingest outcomes.
PERSISTED = "persisted"
DUPLICATE_SKIPPED = "duplicate_skipped"
DLQ = "dlq"

MODEL_NAME = "collision-tree"


@dataclass(frozen=True)
class FeatureView:
    """A named, versioned group of features keyed by an entity and a timestamp."""

    name: str
    entity: str = "entity_id"
    timestamp: str = "event_timestamp"
    features: tuple[str, ...] = FEATURES
    ttl_days: int = 3650
    version: str = "unversioned"
    tags: dict = field(default_factory=dict)

    def resolve(self, refs: list[str] | tuple[str, ...]) -> list[str]:
        """Turn ``view:feature`` references into feature names; unknown ones raise."""
        out = []
        for ref in refs:
            view, sep, feat = ref.partition(":")
            if not sep or view != self.name:
                raise ValueError(f"unknown feature view in reference {ref!r}")
            if feat not in self.features:
                raise ValueError(f"unknown feature {feat!r} in view {self.name!r}")
            out.append(feat)
        return out


DETECTOR_VIEW = FeatureView(name="detector_features")

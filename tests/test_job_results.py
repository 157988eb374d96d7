"""Results of small jobs against plain Python over the same tables or made-up rows."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark import spec
from tidemark.operators import scoring
from tidemark.plans import curation_steps, features, ingest, monitoring
from tidemark.sources.tables import read_table


def test_requests_are_told_apart_and_checked(spark):
    # Requests made up for the test.
    full = {f: 1.0 for f in spec.FEATURES}
    short = {f: 1.0 for f in spec.FEATURES[1:]}
    rows = [("full", None, full), ("long id", "x" * 65, full), ("short", "e", short), ("more", "e", {**full, "extra": 1.0}),
            ("null value", "e", {**full, spec.FEATURES[0]: None}), ("entity", "e", None), ("empty id", "", None), ("nothing", None, None)]
    frame = spark.createDataFrame(rows, "request_id string, entity_id string, features map<string,double>")
    got = {r.request_id: (r.kind, r.valid, r.missing_keys, r.unexpected_keys) for r in scoring.request_contract(frame).collect()}
    assert got == {
        "full": ("raw", True, [], []), "long id": ("raw", False, [], []), "short": ("raw", False, [spec.FEATURES[0]], []),
        "more": ("raw", False, [], ["extra"]), "null value": ("raw", True, [], []), "entity": ("entity", True, [], []),
        "empty id": ("entity", False, [], []), "nothing": ("invalid", False, [], [])}


def test_dead_letters_are_summed_up(spark, small_tables):
    want = defaultdict(list)
    for r in ingest.decode_messages(spark, small_tables).where("reason IS NOT NULL").collect():
        want[r.topic, r.reason].append(r.kafka_offset)
    got = {(r.original_topic, r.reason): (r.dead_letters, r.first_offset_seen) for r in ingest.dead_letter_summary(spark, small_tables).collect()}
    assert want and got == {key: (len(offsets), min(offsets)) for key, offsets in want.items()}


def test_traces_are_complete_with_every_service_a_log_line_and_one_prediction(spark, small_tables):
    services, counts = defaultdict(set), defaultdict(Counter)
    for table in ("trace_spans", "service_logs", "prediction_log"):
        for r in read_table(spark, small_tables, table).where("trace_id IS NOT NULL").collect():
            counts[r.trace_id][table] += 1
            if table == "trace_spans":
                services[r.trace_id] |= {r.service_name, r.peer_service} - {None}
    got = {r.trace_id: (r.spans, r.log_lines, r.predictions, r.complete) for r in monitoring.trace_correlation(spark, small_tables).collect()}
    assert got == {t: (c["trace_spans"], c["service_logs"], c["prediction_log"],
                       set(monitoring.REQUIRED_SERVICES) <= services[t] and c["service_logs"] > 0 and c["prediction_log"] == 1)
                   for t, c in counts.items()}


def test_approximate_quantiles_are_near_their_rank(spark, small_tables):
    groups = defaultdict(list)
    for r in read_table(spark, small_tables, "prediction_log").select("model_version", F.to_date("created_at").alias("day"), "latency_ms").collect():
        groups[r.model_version, r.day].append(r.latency_ms)
    found = monitoring.latency_quantiles_approx(spark, small_tables).collect()
    assert len(found) == len(groups)
    for r in found:
        values = groups[r.model_version, r.day]
        assert r.predictions == len(values)
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert value in values and below - 1 <= share * len(values) <= upto + 1


def test_each_message_counts_in_four_sliding_windows(spark, small_tables):
    want = Counter()
    for r in ingest.ingest_outcome_rows(spark, small_tables, carry=("broker_time",)).select(
            "topic", "outcome", F.unix_micros("broker_time").alias("us")).collect():
        for k in range(4):
            want[r.topic, r.outcome, (r.us // 15_000_000 - k) * 15] += 1
    rates = monitoring.event_rates(spark, small_tables).withColumn("start", F.unix_seconds("window_start")).collect()
    assert {(r.topic, r.outcome, r.start): r.messages for r in rates} == want
    assert all(r.rate == r.messages / 60 for r in rates)


def test_a_zone_holds_its_run_once(spark, small_tables):
    marks = {r.pipeline_name: r.watermark for r in read_table(spark, small_tables, "curation_watermarks").collect()}
    bounds = F.lit(marks[spec.FEATURES_PIPELINE]), F.lit(datetime(2026, 2, 23, tzinfo=timezone.utc))
    landed = read_table(spark, small_tables, "feature_landing")
    want = landed.where((F.col("ingested_at") > bounds[0]) & (F.col("ingested_at") <= bounds[1])).count()
    assert [r.rows for r in curation_steps.write_zone(spark, small_tables).collect()] == [want]


def test_gold_holds_the_new_records_with_their_features(spark, small_tables):
    key = lambda r: (r.entity_id, r.feature_event_id, r.label_event_id, r.target)
    gold = curation_steps.write_gold(spark, small_tables).collect()
    assert gold and Counter(map(key, gold)) == Counter(map(key, curation_steps.new_training_records(spark, small_tables).collect()))
    landed = {r.event_id: r.features for r in read_table(spark, small_tables, "feature_landing").collect()}
    assert all(r.features == landed[r.feature_event_id] for r in gold)


def test_no_feature_is_newer_than_its_label(spark, small_tables):
    row = features.leakage_audit(spark, small_tables).first()
    assert row.passed and row.newer_than_query == 0 and row.spine_rows == row.missing_at_t + row.matched_at_t
    assert row.matched_at_t >= row.matched_earlier

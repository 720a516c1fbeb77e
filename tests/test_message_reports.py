"""Further reports, splits and model jobs against plain Python over the same rows."""

import math
import time
from collections import defaultdict

import pytest
from cardwatch.plans import labelled_reports, log_reports as lr, stream_jobs as sj
from cardwatch.plans.forest_reports import frozen_forest
from cardwatch.spec import FEATURES, TRAINING_COLUMNS


def hour(time):
    return time.replace(minute=0, second=0, microsecond=0)


def is_number(x):
    return x is not None and not math.isnan(x)


@pytest.fixture(scope="module")
def scored(spark, tables):
    """Every row of the log with its parsed fields and scores."""
    return lr.scored_log(spark, tables).collect()


@pytest.fixture(scope="module")
def clean(spark, tables):
    rows = spark.read.parquet(f"{tables}/labelled_txns.parquet").collect()
    return {r.row_id: r for r in rows if all(r[c] is not None and r[c] == r[c] for c in TRAINING_COLUMNS)}


def test_payload_validity_report(spark, tables, scored):
    want = defaultdict(lambda: [0, set()])
    for r in scored:
        # Missing V fields are filled with 0 by now.
        fields = [r.Time, *(None if r[f] == 0.0 else r[f] for f in FEATURES[:-1]), r.Amount]
        outcome = "valid" if is_number(r.Amount) else "no_value" if r.value is None else "amount_nan" if r.Amount is not None else "unparsed" if not any(x is not None for x in fields) else "amount_missing"
        counts = want[(r.partition, hour(r.timestamp), outcome)]
        counts[0] += 1
        counts[1].add(r.offset)
    got = {(r.partition, r.hour, r.outcome): (r.messages, r.distinct_offsets) for r in lr.payload_validity_report(spark, tables).collect()}
    assert got == {k: (n, len(offsets)) for k, (n, offsets) in want.items()}


def test_late_event_report(spark, tables, scored):
    want = defaultdict(list)
    for r in scored:
        if r.Time is not None and math.isfinite(r.Time):
            want[hour(r.timestamp)].append((r.timestamp - r.timestamp.__class__(1970, 1, 1)).total_seconds() - r.Time)
    got = lr.late_event_report(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        lags = want[r.hour]
        assert (r.messages, r.late_1m, r.late_1h, r.late_1d, r.ahead) == (len(lags), *(sum(x > s for x in lags) for s in (60, 3600, 86400)), sum(x < 0 for x in lags))
        assert r.max_lag_seconds == pytest.approx(max(lags), abs=1e-5)


def test_score_drift_by_hour(spark, tables, scored):
    want = defaultdict(list)
    for r in scored:
        if r.valid:
            want[hour(r.timestamp)].append((r.fraud_probability, r.prediction))
    got = {r.hour: (r.valid, r.mean_probability, r.alert_share) for r in lr.score_drift_by_hour(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(got[h] == pytest.approx((len(x), *(sum(v) / len(x) for v in zip(*x)))) for h, x in want.items())


def test_terminal_alert_bursts(spark, tables, scored):
    alerts = {(r.topic, r.partition, r.offset): r for r in scored if r.prediction == 1.0 and r.key is not None}
    want = defaultdict(list)
    for r in alerts.values():
        start = r.timestamp.replace(minute=r.timestamp.minute // 10 * 10, second=0, microsecond=0)
        want[(bytes(r.key).decode(), start)].append(r.Amount)
    got = {(r.terminal, r.window_start): (r.alerts, r.alert_amount) for r in lr.terminal_alert_bursts(spark, tables, min_alerts=1).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx((len(x), sum(x))) for k, x in want.items())
    three = {k for k, x in want.items() if len(x) >= 3}
    assert {(r.terminal, r.window_start) for r in lr.terminal_alert_bursts(spark, tables).collect()} == three


def test_leaf_assignments(spark, small_tables):
    forest, want = frozen_forest(spark, small_tables), defaultdict(int)
    for r in lr.scored_log(spark, small_tables).where("valid").collect():
        x = [r[f] for f in FEATURES]
        for tree_id, tree in forest.trees.items():
            node, depth = tree[0], 0
            while node.left >= 0:
                node, depth = tree[node.left if x[node.feature] <= node.threshold else node.right], depth + 1
            want[(r.partition, r.offset, tree_id, node.node_id, depth, node.fraud)] += 1
    got = defaultdict(int)
    for r in lr.leaf_assignments(spark, small_tables).collect():
        got[tuple(r)] += 1
    assert got == want


def test_feature_vectors_hold_the_features_in_order(spark, tables, clean):
    got = {r.row_id: r.features for r in labelled_reports.assemble_feature_vectors(spark, tables).collect()}
    assert got == {i: [float(r[f]) for f in FEATURES] for i, r in clean.items()}


def test_feature_quantiles_within_rank_error(spark, tables):
    rows = spark.read.parquet(f"{tables}/labelled_txns.parquet").collect()
    got = labelled_reports.approx_feature_quantiles(spark, tables).collect()
    assert {r.feature for r in got} == set(FEATURES)
    for r in got:
        values = [x[r.feature] for x in rows if x[r.feature] is not None and math.isfinite(x[r.feature])]
        below, upto = sum(v < r.value for v in values), sum(v <= r.value for v in values)
        assert below - 1 <= r.probability * len(values) <= upto + 1


def test_trained_model_scores_what_the_frozen_forest_scores(spark, small_tables):
    """Both streams read, check and fill alike; only the predictions may differ."""
    columns = ["topic", "partition", "offset", "Time", "Amount"]
    trained, frozen = sj.score_with_trained_model(spark, small_tables), sj.score_message_stream(spark, small_tables)
    assert sorted(map(repr, trained.select(*columns).collect())) == sorted(map(repr, frozen.select(*columns).collect()))
    assert {r.prediction for r in trained.collect()} <= {0.0, 1.0}


def test_generated_stream_tells_the_present_time(spark, small_tables):
    started = time.time()
    rows = sj.generate_transaction_stream(spark, small_tables, batches=2).collect()
    assert len(rows) >= spark.read.parquet(f"{small_tables}/txn_messages.parquet").count()
    assert all(started - 60 < r.Time < started + 3600 for r in rows)

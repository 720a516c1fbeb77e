"""Jobs on messages and their reported labels, against plain Python over the same rows."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import outcomes as labels
from cardwatch.plans import log_reports as lr
from cardwatch.plans import outcome_jobs as oj
from cardwatch.plans.forest_reports import frozen_forest
from cardwatch.sources.log import ArchivedLog
from cardwatch.sources.tables import read_stream
from cardwatch.spec import FEATURES, MESSAGE_KEY
from cardwatch.streaming.upsert import VersionedTable
from tests.compare import assert_same

KEY = list(MESSAGE_KEY)


def key_of(row):
    return tuple(row[c] for c in KEY)


def labels_by_plain_python(spark, tables, before=None):
    """Message key -> (reported_at, fraud) of the last report that says something."""
    known = {}
    for r in spark.read.parquet(f"{tables}/txn_outcomes.parquet").collect():
        if r.Class is not None and (before is None or r.reported_at < before):
            known[key_of(r)] = max(known.get(key_of(r), (datetime.min, 0)), (r.reported_at, int(r.Class == 1)))
    return known


def scored_messages(spark, tables):
    return lr.scored_log(spark, tables).select(*KEY, "timestamp", "key", "value", "valid", "prediction", "Amount").collect()


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_terminal_fraud_history(spark, request, folder):
    duck = request.getfixturevalue("duck" if folder == "tables" else "duck_odd")
    assert_same(oj.terminal_fraud_history(spark, request.getfixturevalue(folder)), duck, oj.FRAUD_HISTORY_SQL)


def test_a_correction_counts_from_its_own_report_on(spark, tmp_path):
    # Made-up day of one terminal: a first label, its correction, and an undecided report.
    at = lambda hour: datetime(2026, 3, 2, hour)
    messages = [("t", 0, i, bytearray(b"pos"), at(h)) for i, h in enumerate([1, 5, 9, 10])]
    reports = [("t", 0, 0, at(5), 0), ("t", 0, 0, at(9), 1), ("t", 0, 1, at(6), None), ("t", 0, 99, at(2), 1)]
    spark.createDataFrame(messages, "topic string, partition int, offset long, key binary, timestamp timestamp").write.parquet(f"{tmp_path}/txn_messages.parquet")
    spark.createDataFrame(reports, "topic string, partition int, offset long, reported_at timestamp, Class int").write.parquet(f"{tmp_path}/txn_outcomes.parquet")
    got = {r.offset: (r.known, r.known_frauds, r.fraud_share) for r in oj.terminal_fraud_history(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 0, None), 1: (0, 0, None), 2: (1, 0, 0.0), 3: (1, 1, 1.0)}


def test_fraud_losses_by_day(spark, tables):
    known, payments = labels_by_plain_python(spark, tables), defaultdict(list)
    for r in scored_messages(spark, tables):
        payments[(r.key and bytes(r.key), r.value and bytes(r.value)) if r.valid else key_of(r)].append(r)
    want = {}
    for sent in payments.values():
        label = max((known[key_of(r)] for r in sent if key_of(r) in known), default=(None, 0))
        if label[1] == 1:
            first = min(sent, key=lambda r: (r.partition, r.offset))
            day = want.setdefault(first.timestamp.date(), [0, 0, 0, 0, 0.0, 0.0])
            kind = 2 if not first.valid else 0 if first.prediction == 1.0 else 1
            day[0] += 1
            day[1 + kind] += 1
            if kind < 2:
                day[4 + kind] += first.Amount
    got = {r.day: list(r)[1:] for r in oj.fraud_losses_by_day(spark, tables).collect()}
    assert got.keys() == want.keys() and all(got[d] == pytest.approx(want[d]) for d in want)


def precision_by_plain_python(spark, tables):
    known, hours = labels_by_plain_python(spark, tables), defaultdict(lambda: [0, 0, 0])
    alerts = {key_of(r): r.timestamp.replace(minute=0, second=0, microsecond=0) for r in scored_messages(spark, tables) if r.prediction == 1.0}
    for key, hour in alerts.items():
        for i, counts in enumerate((True, key in known, known.get(key, (0, 0))[1] == 1)):
            hours[hour][i] += counts
    return {hour: (a, n, f, f / n if n else None) for hour, (a, n, f) in hours.items()}


def precision_rows(df):
    return {r.hour: (r.alerts, r.labelled, r.frauds, r.precision) for r in df.collect()}


def test_stream_alert_precision(spark, tables):
    assert precision_rows(oj.stream_alert_precision(spark, tables)) == precision_by_plain_python(spark, tables)


def test_precision_is_revised_as_portions_arrive(spark, tables, tmp_path):
    """Labels arrive first for some messages and last for others; later portions correct figures given out before."""
    want = precision_by_plain_python(spark, tables)
    alerts, forest, given = VersionedTable(f"{tmp_path}/alerts", KEY), frozen_forest(spark, tables), []
    for portion in range(3):
        for name, order in (("txn_messages", portion), ("txn_outcomes", 2 - portion)):
            rows = spark.read.parquet(f"{tables}/{name}.parquet")
            rows.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == order).write.mode("append").parquet(f"{tmp_path}/{name}")
        outcomes = read_stream(spark, f"{tmp_path}/txn_outcomes")
        oj.follow_alert_labels(spark, ArchivedLog(f"{tmp_path}/txn_messages"), outcomes, forest, alerts, f"{tmp_path}/checkpoint")
        given.append(precision_rows(oj.hourly_precision(alerts.read(spark))))
    assert given[2] == want
    assert any(given[0][hour][1:] != want[hour][1:] and given[0][hour][0] == want[hour][0] for hour in given[0])


def test_retrained_forest_is_judged_on_later_messages(spark, tables):
    row = oj.retrain_on_reported_outcomes(spark, tables).first()
    cutoff = oj.RETRAIN_CUTOFF.replace(tzinfo=None)
    early, now = labels_by_plain_python(spark, tables, cutoff), labels_by_plain_python(spark, tables)
    train, test = {}, {}
    for r in lr.parsed_log(spark, tables).collect():
        fields = [r[c] for c in ("Time", *FEATURES)]
        if all(x is not None and x == x for x in fields):
            side, known = (train, early) if r.timestamp < cutoff else (test, now)
            if key_of(r) in known:
                side[key_of(r)] = known[key_of(r)][1]
    assert (row.train_rows, row.train_frauds, row.test_rows, row.test_frauds) == (len(train), sum(train.values()), len(test), sum(test.values()))
    assert row.frozen_auc > 0.9 and row.new_auc > 0.8 and row.saved == (row.new_auc > row.frozen_auc)


def test_nothing_is_fitted_before_any_fraud_is_reported(spark, tables):
    row = oj.retrain_on_reported_outcomes(spark, tables, oj.RETRAIN_CUTOFF - timedelta(days=30)).first()
    assert row.train_rows == 0 and row.test_rows > 0 and row.new_auc is None and row.saved is False


def test_label_changes_add_up_to_the_last_label(spark, tables):
    outcomes = spark.read.parquet(f"{tables}/txn_outcomes.parquet")
    summed = {key_of(r): (r.known, r.frauds) for r in labels.label_changes(outcomes).groupBy(*KEY).agg(F.sum("known").alias("known"), F.sum("frauds").alias("frauds")).collect()}
    assert summed == {key: (1, fraud) for key, (_, fraud) in labels_by_plain_python(spark, tables).items()}


def test_explained_alerts(spark, tables):
    """Contributions by a plain walk from root to leaf; with the roots' shares they add up to the probability."""
    forest = frozen_forest(spark, tables)
    alerts = {key_of(r): r for r in lr.scored_log(spark, tables).where("prediction = 1").collect()}
    want, total = {}, defaultdict(float)
    for key, r in alerts.items():
        x = [0.0 if r[f] is None or r[f] != r[f] else r[f] for f in FEATURES]
        for tree in forest.trees.values():
            node = tree[0]
            total[key] += node.fraud / len(forest.trees)
            while node.left >= 0:
                child = tree[node.left if x[node.feature] <= node.threshold else node.right]
                place = (*key, FEATURES[node.feature])
                want[place] = want.get(place, 0.0) + (child.fraud - node.fraud) / len(forest.trees)
                node = child
    got = {(*key_of(r), r.feature): r for r in lr.explain_alerts(spark, tables).collect()}
    assert got.keys() == want.keys() and len(got) > len(alerts)
    for place, r in got.items():
        assert r.contribution == pytest.approx(want[place], abs=1e-12)
        given = alerts[place[:3]][r.feature]
        assert r.value == (0.0 if given is None or given != given else given)
        total[place[:3]] += r.contribution
    assert all(total[key] == pytest.approx(r.fraud_probability, abs=1e-12) for key, r in alerts.items())

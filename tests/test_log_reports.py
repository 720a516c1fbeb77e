"""Message-log reports against brute-force Python over the same rows."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import log_reports as lr
from cardwatch.spec import PAYLOAD_FIELDS


@pytest.fixture(scope="module")
def scored(spark, tables):
    """Every distinct message with its parse and scores, as plain rows."""
    return lr.scored_log(spark, tables, distinct=True).collect()


def terminal_of(key):
    return None if key is None else bytes(key).decode("utf-8")


def test_terminal_sessions(spark, tables):
    rows = lr.parsed_log(spark, tables).dropDuplicates(["topic", "partition", "offset"]).where(F.col("key").isNotNull())
    per = defaultdict(list)
    for r in rows.collect():
        per[terminal_of(r.key)].append((r.timestamp, r.Amount))
    want = {}
    for t, items in per.items():
        items.sort(key=lambda x: x[0])
        start = prev = None
        for ts, amount in items:
            if prev is None or (ts - prev).total_seconds() > 1800:
                start = ts
                want[(t, start)] = [ts, 0, 0.0]
            s = want[(t, start)]
            s[0], s[1] = ts, s[1] + 1
            if amount is not None and not math.isnan(amount):
                s[2] += amount
            prev = ts
    got = {(r.terminal, r.session_start): [r.session_end, r.messages, r.amount_total]
           for r in lr.terminal_sessions(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][2] == pytest.approx(want[k][2], rel=1e-9, abs=1e-9)


def test_threshold_for_alert_budget(spark, tables, scored):
    probs = [r.fraud_probability for r in scored if r.valid]
    got = {r.budget: r for r in lr.threshold_for_alert_budget(spark, tables).collect()}
    for budget in (0.001, 0.005, 0.01, 0.02):
        fits = [t for t in set(probs) if sum(p >= t for p in probs) <= budget * len(probs)]
        want = min(fits) if fits else None
        assert got[budget].valid == len(probs)
        assert got[budget].threshold == want
        assert got[budget].alerts == (sum(p >= want for p in probs) if fits else 0)


def test_top_risk_messages(spark, tables, scored):
    valid = [r for r in scored if r.valid]
    valid.sort(key=lambda r: (-round(r.fraud_probability, 12), r.partition, r.offset))
    got = lr.top_risk_messages(spark, tables).orderBy("rank").collect()
    assert [(r.partition, r.offset) for r in got] == [(r.partition, r.offset) for r in valid[:100]]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_largest_alert_amounts_per_day(spark, tables, scored):
    per = defaultdict(list)
    for r in scored:
        if r.prediction == 1.0:
            per[r.timestamp.date()].append(r)
    want = set()
    for day, items in per.items():
        items.sort(key=lambda r: (-r.Amount, r.partition, r.offset))
        want |= {(day, i + 1, r.partition, r.offset) for i, r in enumerate(items[:10])}
    got = {(r.day, r.rank, r.partition, r.offset) for r in lr.largest_alert_amounts_per_day(spark, tables).collect()}
    assert got == want


def test_alert_rate_by_terminal(spark, tables, scored):
    want = defaultdict(lambda: [0, 0, 0, None])
    for r in scored:
        w = want[terminal_of(r.key)]
        w[0] += 1
        if r.valid:
            w[1] += 1
            w[2] += r.prediction == 1.0
            w[3] = r.fraud_probability if w[3] is None else max(w[3], r.fraud_probability)
    got = {r.terminal: [r.messages, r.valid, r.alerts, r.max_probability] for r in lr.alert_rate_by_terminal(spark, tables).collect()}
    assert got == {k: list(v) for k, v in want.items()}


def test_payload_key_census(spark, tables):
    want_rows, want_non = Counter(), Counter()
    for r in lr.log(spark, tables).select("value").collect():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except (TypeError, UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict):
            for k, v in obj.items():
                want_rows[k] += 1
                want_non[k] += not (isinstance(v, (int, float)) and not isinstance(v, bool))
    got = {r.key_name: (r.messages, r.non_number, r.expected) for r in lr.payload_key_census(spark, tables).collect()}
    assert got == {k: (want_rows[k], want_non[k], k in PAYLOAD_FIELDS) for k in want_rows}


def test_distinct_terminals_within_five_percent(spark, tables):
    rows = lr.log(spark, tables).where(F.col("key").isNotNull())
    exact = {r.h: r.n for r in rows.groupBy(F.date_trunc("hour", "timestamp").alias("h")).agg(
        F.count_distinct("key").alias("n")).collect()}
    for r in lr.distinct_terminals_per_hour_approx(spark, tables).collect():
        assert abs(r.terminals - exact.get(r.hour, 0)) <= 0.05 * exact.get(r.hour, 0) + 1


def test_amount_quantiles_within_rank_error(spark, tables):
    per = defaultdict(list)
    for r in lr.parsed_log(spark, tables).select(F.date_trunc("hour", "timestamp").alias("h"), "Amount").collect():
        if r.Amount is not None and math.isfinite(r.Amount):
            per[r.h].append(r.Amount)
    for r in lr.amount_quantiles_per_hour_approx(spark, tables).collect():
        values = sorted(per[r.hour])
        n = len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def velocity_by_brute_force(rows, window_seconds=3600):
    """(topic, partition, offset) -> (count, amount total) over [t - window, t] of the same terminal."""
    per = defaultdict(list)
    for r in rows:
        if r.key is not None and r.Amount is not None and not math.isnan(r.Amount):
            per[terminal_of(r.key)].append(r)
    want = {}
    for items in per.values():
        for r in items:
            reach = [o for o in items if 0 <= (r.timestamp - o.timestamp).total_seconds() <= window_seconds]
            amounts = [o.Amount for o in reach]
            if math.inf in amounts and -math.inf in amounts:
                total = math.nan
            else:
                total = math.fsum(amounts)
            want[(r.topic, r.partition, r.offset)] = (len(reach), total)
    return want


def assert_velocity(spark, folder):
    rows = lr.parsed_log(spark, folder).dropDuplicates(["topic", "partition", "offset"]).collect()
    want = velocity_by_brute_force(rows)
    got = {(r.topic, r.partition, r.offset): (r.txn_count_window, r.amount_sum_window)
           for r in lr.terminal_velocity_features(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (n, amount) in want.items():
        assert got[k][0] == n
        if math.isnan(amount):
            assert math.isnan(got[k][1])
        else:
            assert got[k][1] == pytest.approx(amount, rel=1e-9, abs=1e-9)


def test_terminal_velocity_features(spark, tables, odd_tables):
    assert_velocity(spark, tables)
    assert_velocity(spark, odd_tables)


def test_terminal_velocity_edges(spark, tmp_path):
    """Same-instant ties, the inclusive one-hour edge, copies and unscorable payloads, built by hand."""
    from datetime import datetime, timedelta, timezone

    import pyarrow as pa
    import pyarrow.parquet as pq

    base = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
    # Made-up terminals and payloads for the test.
    rows = [
        (b"t-1", b'{"Amount": 1.0}', 0, base),
        (b"t-1", b'{"Amount": 2.0}', 1, base + timedelta(hours=1)),
        (b"t-1", b'{"Amount": 4.0}', 2, base + timedelta(hours=1)),
        (b"t-1", b'{"Amount": 8.0}', 3, base + timedelta(hours=2, microseconds=1)),
        (b"t-1", b'{"Amount": 8.0}', 3, base + timedelta(hours=2, microseconds=1)),
        (b"t-1", b'{"Amount": NaN}', 4, base + timedelta(hours=2, microseconds=2)),
        (b"t-1", b"not json", 5, base + timedelta(hours=2, microseconds=3)),
        (None, b'{"Amount": 16.0}', 6, base + timedelta(hours=2)),
        (b"t-2", b'{"Amount": 32.0}', 7, base + timedelta(minutes=59)),
        (b"t-3", b'{"Amount": Infinity}', 8, base),
        (b"t-3", b'{"Amount": 1.5}', 9, base + timedelta(minutes=30)),
        (b"t-3", b'{"Amount": -Infinity}', 10, base + timedelta(minutes=45)),
        (b"t-3", b'{"Amount": 2.5}', 11, base + timedelta(minutes=100)),
        (b"t-3", b'{"Amount": 3.0}', 12, base + timedelta(minutes=200)),
    ]
    table = pa.table({
        "key": pa.array([r[0] for r in rows], pa.binary()),
        "value": pa.array([r[1] for r in rows], pa.binary()),
        "topic": ["card_txn_events"] * len(rows),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([r[2] for r in rows], pa.int64()),
        "timestamp": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    })
    pq.write_table(table, str(tmp_path / "txn_messages.parquet"))
    got = {r.offset: (r.txn_count_window, r.amount_sum_window)
           for r in lr.terminal_velocity_features(spark, str(tmp_path)).collect()}
    assert math.isnan(got.pop(10)[1])
    assert got == {0: (1, 1.0), 1: (3, 7.0), 2: (3, 7.0), 3: (1, 8.0), 7: (1, 32.0),
                   8: (1, math.inf), 9: (2, math.inf), 11: (2, -math.inf), 12: (1, 3.0)}
    assert_velocity(spark, str(tmp_path))

"""Calibrated probabilities, similar cases, repaired payloads and model releases, against plain Python."""

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.functions import forest as forest_fn
from cardwatch.functions.repair import parse_repaired
from cardwatch.operators import neighbours
from cardwatch.operators.calibration import calibrate
from cardwatch.plans import log_reports as lr
from cardwatch.plans import outcome_jobs as oj
from cardwatch.plans import stream_jobs as sj
from cardwatch.plans.forest_reports import frozen_forest
from cardwatch.sources.log import ArchivedLog
from cardwatch.spec import MESSAGE_KEY, V_COLUMNS
from cardwatch.streaming.releases import ReleaseFolder, read_release_scores, release_writers
from cardwatch.streaming.runner import run_available_together
from cardwatch.streaming.scoring import SinkPaths
from cardwatch.streaming.upsert import VersionedTable

KEY = list(MESSAGE_KEY)


def never_falling(points):
    """Least-squares never-falling values by pooling neighbours: sorted (x, mean, weight) -> [(x, value)]."""
    pools = []
    for x, y, w in points:
        pools.append([[x], y, w])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            (xs, y2, w2), (before, y1, w1) = pools.pop(), pools.pop()
            pools.append([before + xs, (y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2])
    return [(x, y) for xs, y, _ in pools for x in xs]


@pytest.mark.parametrize("seed", range(2))
def test_calibration_is_the_closest_never_falling_function(spark, seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 40, 400) / 40
    rows = [(float(a), int(rng.random() < a * a) if rng.random() < 0.6 and 0.1 < a < 0.9 else None) for a in x]
    known = {}
    for a, label in rows:
        if label is not None:
            known.setdefault(a, []).append(label)
    fit = never_falling([(a, sum(v) / len(v), len(v)) for a, v in sorted(known.items())])
    got = calibrate(spark.createDataFrame(rows, "score double, label int"), "score", "label").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.calibrated == pytest.approx(np.interp(r.score, *zip(*fit)), abs=1e-12)
    assert sum(r.calibrated for r in got if r.label is not None) == pytest.approx(sum(r.label or 0 for r in got))


def test_calibration_without_labels_is_null(spark):
    rows = spark.createDataFrame([(0.1, None), (0.2, None)], "score double, label int")
    assert [r.calibrated for r in calibrate(rows, "score", "label").collect()] == [None, None]


def test_calibrated_messages(spark, tables):
    got = oj.calibrate_fraud_probability(spark, tables)
    rows = got.orderBy("fraud_probability").collect()
    assert len(rows) == lr.scored_log(spark, tables, distinct=True).where("valid").count() == len({tuple(r[c] for c in KEY) for r in rows})
    assert all(a.calibrated <= b.calibrated + 1e-12 for a, b in zip(rows, rows[1:]))
    labelled = got.join(oj.labels.latest_labels(spark.read.parquet(f"{tables}/txn_outcomes.parquet")), KEY)
    total = labelled.agg(F.sum("calibrated").alias("expected"), F.sum("fraud").alias("frauds")).first()
    assert total.expected == pytest.approx(total.frauds)


@pytest.mark.parametrize("size", [0, 3, 400])
def test_nearest_points_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", 16)
    rng = np.random.default_rng(size)
    # A third of the points lie close together, and some coincide.
    points = np.concatenate([rng.normal(0, 3, (size - size // 3, 4)), rng.normal(5, 0.01, (size // 3, 4))]).round(2)
    asked = np.concatenate([rng.normal(0, 3, (30, 4)), rng.normal(5, 0.01, (30, 4))]).round(2)
    names = list("abcd")
    frame = lambda rows, name: spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], f"{name} long, a double, b double, c double, d double")
    got = neighbours.nearest_points(frame(asked, "q"), ["q"], frame(points, "p"), "p", names, 5).collect()
    want = []
    for q, x in enumerate(asked):
        near = sorted((math.dist(x, y), p) for p, y in enumerate(points))[:5]
        want += [(q, p, rank) for rank, (_, p) in enumerate(near, 1)]
        assert [r.distance for r in sorted(got, key=lambda r: r.rank) if r.q == q] == pytest.approx([d for d, _ in near])
    same = sum(1 for r in got if (r.q, r.p, r["rank"]) in set(want))
    assert len(got) == len(want) and same >= 0.99 * len(want)  # equal distances may differ in their last bit


def test_similar_known_frauds(spark, tables):
    vector = lambda r: tuple(0.0 if r[v] is None or r[v] != r[v] else r[v] for v in V_COLUMNS)
    cases = {}
    for r in spark.read.parquet(f"{tables}/labelled_txns.parquet").where("Class = 1").collect():
        if all(x is not None and x == x for x in r) and not any(math.isinf(r[v]) for v in V_COLUMNS):
            cases[vector(r)] = min(r.row_id, cases.get(vector(r), r.row_id))
    want = {}
    for r in lr.scored_log(spark, tables, distinct=True).where("prediction = 1").collect():
        if not any(map(math.isinf, x := vector(r))):
            want[tuple(r[c] for c in KEY)] = [row_id for _, row_id in sorted((math.dist(x, y), row_id) for y, row_id in cases.items())[:5]]
    got = {}
    for r in lr.similar_known_frauds(spark, tables).orderBy("rank").collect():
        got.setdefault(tuple(r[c] for c in KEY), []).append(r.row_id)
    assert got == want and got


# Made-up values as faulty producers send them: (value, Amount after repair or None).
FAULTY = [
    ('﻿{"Amount": 5}'.encode("utf-16-le"), 5.0),
    ('﻿{"Amount": 5, "V1": 2}'.encode("utf-16-be"), 5.0),
    ('﻿ [{"Amount": "7.50"}]\n'.encode("utf-16-le"), 7.5),
    ('﻿{"Amount": 5'.encode("utf-16-le"), None),
    ('﻿{"Amount": 5}'.encode("utf-16-le")[:-1], None),
    ('{"Amount": 5}'.encode("utf-16-le"), None),
    (b'[{"Amount": 1, "V1": "3"}]', 1.0),
    (b'[{"Amount": 1}, {"Amount": 2}]', None),
    (b'[[{"Amount": 1}]]', None),
    (b'[{"Amount": 1},]', None),
    (b"[]", None),
    (b'{"Amount": "12.50"}', 12.5),
    (b'{"Amount": "-1e2"}', -100.0),
    (b'{"Amount": " 12"}', None),
    (b'{"Amount": "12\\n"}', None),
    (b'{"Amount": "012"}', None),
    (b'{"Amount": "12,5"}', None),
    (b'{"Amount": "NaN"}', None),
    (b'{"Amount": ["12"]}', None),
    (b'{"Amount": "12"', None),
    (b'{"V1": 1}', None),
    (b"", None),
    (None, None),
]


def test_repairs(spark):
    rows = [(i, None if value is None else bytearray(value)) for i, (value, _) in enumerate(FAULTY)]
    got = parse_repaired(spark.createDataFrame(rows, "i int, value binary")).orderBy("i").collect()
    assert [r.Amount for r in got] == [amount for _, amount in FAULTY]
    assert got[1].V1 == 2.0 and got[6].V1 is None


def test_rescored_quarantine(spark, tables):
    tried = sj.rescore_quarantined_payloads(spark, tables).collect()
    bad = sj.quarantine_invalid_payloads(spark, tables).dropDuplicates(KEY).collect()
    assert Counter((*[r[c] for c in KEY], r.reason) for r in tried) == Counter((*[r[c] for c in KEY], r.reason) for r in bad)
    repaired = [r for r in tried if r.repaired]
    assert repaired and all(0 <= r.fraud_probability <= 1 and r.Amount is not None for r in repaired)
    assert all(r.Time is r.Amount is r.fraud_probability is r.prediction is None for r in tried if not r.repaired)


def test_a_second_repair_adds_nothing(spark, small_tables, tmp_path):
    tables, forest = (VersionedTable(f"{tmp_path}/{name}", KEY) for name in ("scores", "unrepaired")), frozen_forest(spark, small_tables)
    scores, unrepaired = tables
    rows = [("t", 0, i, datetime(2026, 3, 2), None if v is None else bytearray(v), "unparsed") for i, (v, _) in enumerate(FAULTY)]
    quarantine = spark.createDataFrame(rows + rows[:3], "topic string, partition int, offset long, timestamp timestamp, value binary, reason string")
    for _ in range(2):
        assert sj.rescore_quarantined(quarantine, forest, scores, unrepaired).count() == len(rows)
        assert {r.offset: r.Amount for r in scores.read(spark).collect()} == {i: a for i, (_, a) in enumerate(FAULTY) if a is not None}
        kept = {r.offset: r.value and bytes(r.value) for r in unrepaired.read(spark).collect()}
        assert kept == {i: v or None if v is None else v for i, (v, a) in enumerate(FAULTY) if a is None}


def test_each_message_has_the_release_of_its_time(spark, tables, tmp_path):
    """Messages arrive in three portions, out of order; a release appears and the job restarts in between."""
    nodes = spark.read.parquet(f"{tables}/forest_nodes.parquet")
    turn = datetime(2026, 3, 5, tzinfo=timezone.utc)
    half, whole = (forest_fn.load_forest(n) for n in (nodes.where("treeID < 10"), nodes))
    log = spark.read.parquet(f"{tables}/txn_messages.parquet")
    early = F.col("timestamp") < F.lit(turn)
    scores, quarantine = SinkPaths.under(str(tmp_path), "scores"), SinkPaths.under(str(tmp_path), "quarantine")
    ReleaseFolder(f"{tmp_path}/releases").publish(nodes.where("treeID < 10"), 1, None)
    even = F.col("offset") % 2 == 0
    for portion, number in ((log.where(early & even), 0), (log.where(~early), 2), (log.where(early & ~even), 0)):
        releases = ReleaseFolder(f"{tmp_path}/releases")
        if number:
            releases.publish(nodes, number, turn)
        portion.write.mode("append").parquet(f"{tmp_path}/log")
        run_available_together(release_writers(spark, ArchivedLog(f"{tmp_path}/log"), releases, scores, quarantine))
    want = Counter()
    for number, forest, part in ((1, half, log.where(early)), (2, whole, log.where(~early))):
        for r in lr.msg.scored_messages(part, forest).collect():
            want[(r.topic, r.partition, r.offset, number, r.fraud_probability, r.prediction)] += 1
    assert Counter(tuple(r) for r in read_release_scores(spark, scores).collect()) == want
    assert spark.read.parquet(quarantine.path).count() + sum(want.values()) == log.count()


def test_a_start_belongs_to_the_release_that_starts(spark, small_tables, tmp_path):
    from cardwatch.streaming.releases import score_by_release

    nodes, turn = spark.read.parquet(f"{small_tables}/forest_nodes.parquet"), datetime(2026, 3, 5, tzinfo=timezone.utc)
    releases = ReleaseFolder(f"{tmp_path}/releases")
    for number, start in ((1, None), (2, turn), (3, turn + timedelta(days=1))):
        releases.publish(nodes, number, start)
    value = bytearray(json.dumps({"Amount": 1.0}).encode())
    sent = [turn - timedelta(microseconds=1), turn, turn + timedelta(days=2), None]
    rows = spark.createDataFrame([(value, "t", 0, i, at) for i, at in enumerate(sent)], "value binary, topic string, partition int, offset long, timestamp timestamp")
    assert {r.offset: r.release for r in score_by_release(rows, releases.read(spark)).collect()} == {0: 1, 1: 2, 2: 3, 3: 1}

"""Payload parsing, filling and quarantine against a plain-Python reading of the same bytes."""

import json
import math

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.payload import AMOUNT_MISSING, AMOUNT_NAN, NO_VALUE, UNPARSED, VALID
from cardwatch.operators import messages as msg
from cardwatch.plans import log_reports as lr
from cardwatch.spec import PAYLOAD_FIELDS, V_COLUMNS


def fields_by_python_json(value):
    """The 30 fields as the payload rules define them, read with Python's JSON parser."""
    empty = {name: None for name in PAYLOAD_FIELDS}
    if value is None:
        return empty
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for name in PAYLOAD_FIELDS:
        v = obj.get(name)
        out[name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_parse_matches_python_json(spark, request, folder):
    tables = request.getfixturevalue(folder)
    raw = {(r.partition, r.offset, bytes(r.value) if r.value is not None else None) for r in
           lr.log(spark, tables).select("partition", "offset", "value").collect()}
    want = {}
    for p, o, v in raw:
        want.setdefault((p, o), fields_by_python_json(v))
    got = lr.parse_payloads(spark, tables).collect()
    assert len(got) == lr.log(spark, tables).count()
    bad = [(r.partition, r.offset, n) for r in got for n in PAYLOAD_FIELDS if not same(r[n], want[(r.partition, r.offset)][n])]
    assert not bad, bad[:10]


def test_parse_rules_by_hand(spark):
    # Made-up payloads covering each parsing rule.
    values = [
        b'{"Time": 1.5, "Amount": 12, "V1": NaN, "V2": Infinity, "V3": -Infinity, "V4": "1.5", "V5": null, "v6": 2}',
        b'{"Amount": "NaN", "V1": {"a": 1}, "V2": [1]}',
        b'{"Amount": 3.25',
        b"heartbeat",
        b"[1, 2]",
        b"{}",
        b"",
        None,
        '{"Amount": 1}'.encode("utf-16"),
    ]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value binary, offset long")
    rows = {r.offset: r for r in msg.with_outcome(msg.parse_messages(df)).collect()}
    first = rows[0]
    assert first.Time == 1.5 and first.Amount == 12.0 and math.isnan(first.V1)
    assert first.V2 == math.inf and first.V3 == -math.inf
    assert first.V4 is None and first.V5 is None and first.V6 is None
    assert rows[1].Amount is None and rows[1].V1 is None and rows[1].V2 is None
    for i in range(2, 9):
        assert all(rows[i][n] is None for n in PAYLOAD_FIELDS)
    assert first.outcome == VALID and rows[1].outcome == UNPARSED
    assert rows[7].outcome == NO_VALUE and rows[3].outcome == UNPARSED


@pytest.mark.parametrize("text", [
    '{"Amount": 1.0} trailing', '{"Amount": 1.0}{"Amount": 2.0}', '{"Amount": 4} }', "{'Amount': 4}", '{"Amount": +INF}',
    '{"Amount": 1}, "other": {"Amount": 2}', '{"Amount": NaN}, "x": {"Amount": 1}', '{"Amount": 1}, {"complete text": 1}]', '{"V1": 1, "x": -INF}', '{"Amount": 3.25', '[{"Amount": 1}]',
])
def test_text_that_is_not_one_object_gives_nulls(spark, text):
    # Made-up broken payloads.
    row = msg.parse_messages(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert all(row[n] is None for n in PAYLOAD_FIELDS)


def test_nested_fields_do_not_affect_outer_ones(spark):
    # Made-up payload with a nested field of the same name.
    row = msg.parse_messages(spark.createDataFrame([(b'{"x": {"Amount": "5"}, "Amount": Infinity, "V1": "Infinity"}',)], "value binary")).first()
    assert row.Amount == math.inf and row.V1 is None


def test_infinity_inside_a_string_is_no_number(spark):
    # Made-up payload whose note holds what would be a wrong number outside quotes.
    text = r'{"Amount": NaN, "note": "gate \" : +Infinity", "V1": 2}'
    row = msg.parse_messages(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert math.isnan(row.Amount) and row.V1 == 2.0


def test_fill_only_touches_v_columns(spark, tables):
    parsed = {(r.partition, r.offset): r for r in lr.parse_payloads(spark, tables).collect()}
    for r in lr.fill_missing_features(spark, tables).collect():
        p = parsed[(r.partition, r.offset)]
        assert same(r.Time, p.Time) and same(r.Amount, p.Amount)
        for n in V_COLUMNS:
            want = 0.0 if p[n] is None or math.isnan(p[n]) else p[n]
            assert r[n] == want


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [(None, 0), (b"junk", 1), (b'{"Amount": NaN}', 2), (b'{"V1": 1}', 3), (b'{"Amount": 2}', 4)],
        "value binary, offset long",
    ).withColumns({"topic": F.lit("t"), "partition": F.lit(0), "timestamp": F.current_timestamp()})
    got = {r.offset: r.reason for r in msg.quarantine_rows(msg.parse_messages(df)).collect()}
    assert got == {0: NO_VALUE, 1: UNPARSED, 2: AMOUNT_NAN, 3: AMOUNT_MISSING}

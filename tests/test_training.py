"""Training, saving and reusing the forest on a small extract made up by the generator."""

import math
import os
from pathlib import Path
from statistics import mean, stdev

import pytest
from cardwatch.operators.generate import generate_transactions
from cardwatch.plans import labelled_reports, log_reports
from cardwatch.spec import FEATURES


@pytest.fixture(scope="module")
def labelled(spark):
    return generate_transactions(spark.range(3000), "id").withColumnRenamed("txn_id", "row_id").persist()


def test_drift_against_plain_python(spark, small_tables):
    finite = lambda rows, name: [r[name] for r in rows if r[name] is not None and math.isfinite(r[name])]
    train = spark.read.parquet(f"{small_tables}/labelled_txns.parquet").collect()
    live = {(r.topic, r.partition, r.offset): r for r in log_reports.parse_payloads(spark, small_tables).collect() if r.Amount is not None and not math.isnan(r.Amount)}.values()
    got = {r.feature: r for r in labelled_reports.train_stream_drift(spark, small_tables).collect()}
    assert set(got) == set(FEATURES)
    for name, r in got.items():
        a, b = finite(train, name), finite(live, name)
        missing = sum(x[name] is None or math.isnan(x[name]) for x in live) / len(live)
        want = [mean(a), mean(b), stdev(a), stdev(b), missing, (mean(b) - mean(a)) / stdev(a)]
        assert list(r)[1:] == pytest.approx(want, rel=1e-9, abs=1e-12)

"""Synthetic labelled transactions with the transaction simulator's distributions.

Every value is drawn from ``uniform(id, seed, salt)``, a hash of the row's id,
so a row depends only on its id and the seed: the same ids give the same rows
on any cluster, partitioning or retry, and generation is a narrow projection
that scales with the number of ids.

Distributions (the simulator's): a row is fraud with probability
``fraud_rate``.  Fraud rows have Amount uniform on [500, 5000] and each of
V1..V28 uniform on [-5, 5]; genuine rows have Amount uniform on [1, 200] and
V values uniform on [-1, 1].  Amounts are whole cents.  Time is epoch
seconds: ``start_epoch + id * step_seconds`` for a table, the row's creation
time for a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.uniform import uniform
from cardwatch.spec import LABEL, V_COLUMNS

FRAUD_RATE = 0.05
FRAUD_AMOUNT = (500.0, 5000.0)
GENUINE_AMOUNT = (1.0, 200.0)
FRAUD_V = (-5.0, 5.0)
GENUINE_V = (-1.0, 1.0)
# 2026-03-02 00:00:00 UTC, the start of the simulated message period.
START_EPOCH = 1772409600.0
# The simulator sends one transaction every half second.
STEP_SECONDS = 0.5


def _between(u: Column, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return F.lit(lo) + F.lit(hi - lo) * u


def _cents_between(u: Column, bounds: tuple[float, float]) -> Column:
    """Whole cents uniform on [lo, hi], both ends included, as a money value."""
    lo, hi = (int(round(b * 100)) for b in bounds)
    cents = F.lit(lo) + F.floor(u * F.lit(hi - lo + 1)).cast("long")
    return F.least(cents, F.lit(hi)) / F.lit(100.0)


def transaction_columns(key: Column, seed: int = 42, fraud_rate: float = FRAUD_RATE) -> dict[str, Column]:
    """Class, Amount and V1..V28 of the transaction identified by ``key``."""
    fraud = uniform(key, seed, "class") < F.lit(fraud_rate)
    out = {LABEL: F.when(fraud, F.lit(1)).otherwise(F.lit(0))}
    amount_u = uniform(key, seed, "Amount")
    out["Amount"] = F.when(fraud, _cents_between(amount_u, FRAUD_AMOUNT)).otherwise(
        _cents_between(amount_u, GENUINE_AMOUNT)
    )
    for name in V_COLUMNS:
        u = uniform(key, seed, name)
        out[name] = F.when(fraud, _between(u, FRAUD_V)).otherwise(_between(u, GENUINE_V))
    return out


def generate_transactions(ids: DataFrame, id_col: str = "id", seed: int = 42, fraud_rate: float = FRAUD_RATE,
                          start_epoch: float = START_EPOCH, step_seconds: float = STEP_SECONDS) -> DataFrame:
    """One labelled transaction per row of ``ids``: txn_id, Time, V1..V28, Amount, Class."""
    key = F.col(id_col).cast("long")
    cols = transaction_columns(key, seed, fraud_rate)
    time = F.lit(start_epoch) + key.cast("double") * F.lit(step_seconds)
    return ids.select(
        key.alias("txn_id"),
        time.alias("Time"),
        *[cols[n].alias(n) for n in V_COLUMNS],
        cols["Amount"].alias("Amount"),
        cols[LABEL].cast("int").alias(LABEL),
    )


def generate_stream(rate_rows: DataFrame, seed: int = 42, fraud_rate: float = FRAUD_RATE) -> DataFrame:
    """Transactions from a ``rate`` / ``rate-micro-batch`` stream (columns timestamp, value).

    ``value`` is the row's sequence number and becomes the txn_id; Time is
    the row's creation time in epoch seconds.
    """
    key = F.col("value").cast("long")
    cols = transaction_columns(key, seed, fraud_rate)
    return rate_rows.select(
        key.alias("txn_id"),
        (F.unix_micros("timestamp") / F.lit(1e6)).alias("Time"),
        *[cols[n].alias(n) for n in V_COLUMNS],
        cols["Amount"].alias("Amount"),
        cols[LABEL].cast("int").alias(LABEL),
    )

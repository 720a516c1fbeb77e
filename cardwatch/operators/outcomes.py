"""Fraud labels that are reported for messages after the fact, and corrected by later reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.spec import LABEL, MESSAGE_KEY


def decided(outcomes: DataFrame) -> DataFrame:
    """Reports that say something, as message key, ``reported_at`` and ``fraud`` (1 or 0)."""
    said = outcomes.where(F.col(LABEL).isNotNull())
    return said.select(*MESSAGE_KEY, "reported_at", (F.col(LABEL) == 1).cast("int").alias("fraud"))


def latest() -> Column:
    """Aggregate: the last report of a group as ``reported_at`` and ``fraud``; of several at that time, fraud wins."""
    return F.max(F.struct("reported_at", "fraud"))


def latest_labels(outcomes: DataFrame, before: Column | None = None) -> DataFrame:
    """Per message with a label its key, ``reported_at`` and ``fraud``, as known just before the time ``before`` or by now."""
    known = decided(outcomes) if before is None else decided(outcomes).where(F.col("reported_at") < before)
    return known.groupBy(*MESSAGE_KEY).agg(latest().alias("label")).select(*MESSAGE_KEY, "label.*")


def label_changes(outcomes: DataFrame) -> DataFrame:
    """Each report as what it changes: message key, ``reported_at``, ``known`` (1 on a message's first label) and ``frauds`` (1, 0 or -1)."""
    reports = decided(outcomes).groupBy(*MESSAGE_KEY, "reported_at").agg(F.max("fraud").alias("fraud"))
    before = F.lag("fraud").over(Window.partitionBy(*MESSAGE_KEY).orderBy("reported_at"))
    return reports.select(
        *MESSAGE_KEY, "reported_at", before.isNull().cast("int").alias("known"), (F.col("fraud") - F.coalesce(before, F.lit(0))).alias("frauds")
    )

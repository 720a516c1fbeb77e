"""Ordered scans per group that never put a whole group into one task.

A plain ``Window.partitionBy(group).orderBy(x)`` sends every row of a group to
one task.  When one model, terminal or partition holds a third of the data
that task becomes the job.  The helpers here split each group into ordered
buckets, scan every bucket in its own task, and stitch the buckets together
with a small per-bucket summary table (groups x buckets rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bounds(df: DataFrame, group: Sequence[str], order: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    return df.groupBy(*group).agg(
        F.percentile_approx(F.col(order), probs, 10_000).alias("_bounds")
    )


def _bucket_of(order: Column) -> Column:
    return F.size(F.filter(F.col("_bounds"), lambda b: b < order)).cast("int")


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    bucket: Column | None = None,
) -> DataFrame:
    """Append ``<v>_before`` and ``<v>_total`` for each value column ``v``.

    ``df`` holds one row per distinct (group, order) value; group columns are
    never null.  ``<v>_before`` is the sum of ``v`` over rows of the same group
    with a smaller ``order``; ``<v>_total`` is the group's sum.

    Buckets come from approximate quantiles of ``order`` per group, so they are
    balanced whatever the distribution; only the summary (at most ``buckets``
    rows per group) is scanned per group.  Where ``order`` has natural ranges,
    such as hours, give them as ``bucket`` (never falling while ``order`` rises):
    that saves the quantiles, and a join on the group alone, which a very large
    group would send to one task.
    """
    group = list(group)
    if bucket is None:
        bucketed = df.join(_bounds(df, group, order, buckets), group).withColumn("_bucket", _bucket_of(F.col(order))).drop("_bounds")
    else:
        bucketed = df.withColumn("_bucket", bucket)

    per_bucket = bucketed.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_{v}_in") for v in values])
    before_bucket = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole_group = Window.partitionBy(*group)
    offsets = per_bucket.select(
        *group,
        "_bucket",
        *[F.coalesce(F.sum(f"_{v}_in").over(before_bucket), F.lit(0)).alias(f"_{v}_offset") for v in values],
        *[F.sum(f"_{v}_in").over(whole_group).alias(f"{v}_total") for v in values],
    )

    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select(
        "*", *[F.coalesce(F.sum(v).over(in_bucket), F.lit(0)).alias(f"_{v}_local") for v in values]
    )
    joined = local.join(offsets, [*group, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_{v}_offset") + F.col(f"_{v}_local")).alias(f"{v}_before") for v in values],
        *[F.col(f"{v}_total") for v in values],
    )


def totals_before(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str], bucket: Column) -> DataFrame:
    """Append ``<v>_before`` for each value column ``v``: its sum over rows of the same group with a smaller ``order``.

    ``order`` is a long and may tie. ``bucket`` never falls while ``order``
    rises within a group (a time range, for instance). A task scans one bucket
    of a group; what lies before it comes from a summary with one row per
    bucket, so the size of a group does not matter.
    """
    group = list(group)
    rows = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*group, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*group, "_bucket", *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}_carried") for v in values])
    local = rows.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"_{v}_local") for v in values])
    return local.join(carried, [*group, "_bucket"]).select(
        *df.columns, *[(F.col(f"_{v}_carried") + F.col(f"_{v}_local")).alias(f"{v}_before") for v in values]
    )


def previous_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    bucket: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Append ``prev_<order>`` (and ``prev_<c>`` for ``carry``): the previous row's values.

    ``bucket`` must be non-decreasing in ``order`` within a group (a coarse
    time or offset range, for instance).  Rows are scanned per (group, bucket);
    the first row of a bucket takes the last row of the nearest earlier
    non-empty bucket from a per-bucket summary.  Ties in ``order`` are broken
    by the ``carry`` columns so the result is deterministic.
    """
    group = list(group)
    tie = [order, *carry]
    withb = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(*tie)
    local = withb.select(
        "*",
        *[F.lag(c).over(in_bucket).alias(f"_lprev_{c}") for c in tie],
        (F.row_number().over(in_bucket) == 1).alias("_first"),
    )
    last = withb.groupBy(*group, "_bucket").agg(F.max(F.struct(*tie)).alias("_last"))
    earlier = Window.partitionBy(*group).orderBy("_bucket")
    carried = last.select(*group, "_bucket", F.lag("_last").over(earlier).alias("_carry"))
    joined = local.join(carried, [*group, "_bucket"])
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}")
            for c in tie
        ],
    )
    return out

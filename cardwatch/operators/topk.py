"""Top-k rows per group without sending a hot group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salt: Column, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    First each (group, salt) sub-group keeps its own top k, so a hot group is
    ranked by many tasks; the final ranking per group then sees at most
    k x (number of salts) candidates.
    """
    pre = Window.partitionBy(*group, salt).orderBy(*order)
    candidates = df.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k).drop("_pre")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)

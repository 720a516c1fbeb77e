"""Bootstrap resamples of scored rows, drawn where the rows' counts lie.

A resample of n rows with replacement is one multinomial draw over the
distinct (score, label) counts. Such a draw can be taken in two levels: first
how many rows fall into each range of scores, then, range by range, how these
spread over the range's scores. So every task draws for its own range, and no
row is copied for the resamples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.ranking import score_counts
from cardwatch.session import ensure_checkpoint_dir

#: Distinct scores that a task draws for at a time, for all resamples at once.
CHUNK_SCORES = 2048


class _Range:
    """One group's scores within one task, taken in rising order, for the sample itself (first) and all resamples."""

    def __init__(self, rows: int, drawn: np.ndarray, random: np.random.Generator):
        self.rows, self.drawn, self.random = rows, drawn, random  # still to come, and how many of them each resample takes
        self.positives, self.negatives, self.pairs = (np.zeros(len(drawn) + 1) for _ in range(3))

    def add(self, counts: np.ndarray) -> None:
        """``counts``: scores x (positives, negatives)."""
        size = int(counts.sum())
        taken = self.drawn if size == self.rows else self.random.binomial(self.drawn, size / self.rows)
        self.rows, self.drawn = self.rows - size, self.drawn - taken
        drawn = self.random.multinomial(taken, counts.ravel() / size)
        weights = np.vstack([counts.ravel(), drawn]).astype(np.float64)
        positives, negatives = weights[:, 0::2], weights[:, 1::2]
        below = self.negatives[:, None] + np.cumsum(negatives, axis=1) - negatives / 2
        self.pairs += (positives * below).sum(axis=1)
        self.positives += positives.sum(axis=1)
        self.negatives += negatives.sum(axis=1)


def resampled_aucs(rows: DataFrame, group: str, score: str = "score", label: str = "label", resamples: int = 250, seed: int = 42) -> DataFrame:
    """Exact AUCs as ``group``, ``resample`` and ``auc``: resample 0 is the sample itself, 1 to ``resamples`` are bootstrap resamples.

    Each resample has as many rows as its group. ``group`` is a string column.
    ``auc`` is null where a resample lacks a class.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Written once, so that both passes and any repeated task see the same ranges.
    counts = score_counts(rows, [group], score, label).repartitionByRange(group, "score").sortWithinPartitions(group, "score").checkpoint()
    placed = counts.groupBy(group, F.spark_partition_id().alias("range")).agg(F.sum(F.col("p") + F.col("n")).alias("rows"))
    sizes: dict[str, dict[int, int]] = {}
    for r in placed.orderBy(group, "range").collect():
        sizes.setdefault(r[group], {})[r["range"]] = r["rows"]

    def start(name: str, part: int) -> _Range:
        own = sizes[name]
        key = [seed, zlib.crc32(name.encode())]
        total = sum(own.values())
        # Every task of the group draws the same numbers here and takes its own column.
        drawn = np.random.default_rng(key).multinomial(total, np.array(list(own.values())) / total, size=resamples)
        return _Range(own[part], drawn[:, list(own).index(part)], np.random.default_rng([*key, part]))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ranges: dict[str, _Range] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            starts = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
            both = np.column_stack([batch.column(i).to_numpy() for i in (1, 2)])
            for first, stop in zip(starts, [*starts[1:], len(names)]):
                name = names[first]
                if name not in ranges:
                    ranges[name] = start(name, part)
                for i in range(first, stop, CHUNK_SCORES):
                    ranges[name].add(both[i : min(i + CHUNK_SCORES, stop)])
        for name, r in ranges.items():
            number = np.arange(resamples + 1)
            columns = [pa.array([name] * len(number)), pa.array(number), pa.array(np.full(len(number), part)), *map(pa.array, (r.positives, r.negatives, r.pairs))]
            yield pa.RecordBatch.from_arrays(columns, names=["g", "resample", "range", "p", "n", "pairs"])

    drawn = counts.select(group, "p", "n").mapInArrow(draw, "g string, resample long, range long, p double, n double, pairs double")
    lower = Window.partitionBy("g", "resample").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("pairs") + F.col("p") * F.coalesce(F.sum("n").over(lower), F.lit(0.0))
    sums = drawn.withColumn("pairs", pairs).groupBy("g", "resample").agg(*[F.sum(c).alias(c) for c in ("p", "n", "pairs")])
    return sums.select(F.col("g").alias(group), "resample", F.try_divide("pairs", F.col("p") * F.col("n")).alias("auc"))

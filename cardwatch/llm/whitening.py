"""Whitening embeddings: principal components of equal variance, from an exactly counted covariance.

Covariances come from variances alone: that of two dimensions' sum is the sum
of their variances plus twice their covariance. Components are rounded to whole
numbers first, so every sum of squares is exact in whatever order tasks add it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.negatives import finite
from cardwatch.session import ensure_checkpoint_dir

#: A component c is fitted as the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Numbers that a task holds at a time while it squares sums of dimensions.
CHUNK_NUMBERS = 1 << 21
#: Sums that a task passes on in one list.
PART_SUMS = 1024
#: Variances below this share of the largest are rounding: the vectors do not vary in that direction.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What a fit yields; its size depends on the number of dimensions only."""

    n: int
    sums: list[int]  # per dimension, over the n fitted vectors
    directions: np.ndarray  # dimensions x components: unit eigenvectors by falling variance
    variances: np.ndarray
    total_variance: float

    @property
    def nearest(self) -> np.ndarray:
        """Each dimension's mean, rounded down. Differences from it are small whole numbers."""
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def rests(self) -> np.ndarray:
        """``sums - n * nearest``: what the rounded means leave, 0 to n - 1."""
        return np.array([s % self.n for s in self.sums], np.int64)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of whole-number vectors; NaN where the vectors do not vary."""
        centred = (rows - self.nearest) - self.rests / self.n
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.directions / np.sqrt(self.variances), np.nan)


def whole_numbers(embedding: str) -> Column:
    return F.transform(F.col(embedding), lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch.column("x")).to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], number: type) -> list:
    """``width`` sums over all vectors, of ``number`` int or float.

    Each task adds up its own rows. What it passes on is a few lists, each a
    part of its sums, and every part is added up by itself.
    """
    kind = "long" if number is int else "double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(_rows(batch)) for batch in batches if batch.num_rows), np.zeros(width, np.int64 if number is int else np.float64))
        starts = np.arange(0, width, PART_SUMS)
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, width), pa.int32()), pa.array(total))
        yield pa.RecordBatch.from_arrays([pa.array(starts), lists], names=["start", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, sums in zip(batch.column("start").to_pylist(), batch.column("sums")):
                # As Python's own numbers, which have no greatest whole number.
                totals[start] = totals.get(start, 0) + sums.values.to_numpy().astype(object)
        for start, sums in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([[repr(x) for x in sums.tolist()]])], names=["start", "sums"])

    parts = vectors.select("x").mapInArrow(scan, f"start long, sums array<{kind}>").repartition("start")
    merged = parts.mapInArrow(merge, "start long, sums array<string>").orderBy("start").collect()
    return [number(x) for part in merged for x in part["sums"]]


def fit(distinct: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the column ``x`` of ``distinct``, lists of ``dimensions`` whole numbers. None if there are no rows.

    Differences from each dimension's rounded mean are squared and added up per
    dimension and per sum of two dimensions; what the rounding left of the mean
    is then taken off exactly, in whole numbers of any length.
    """
    n = distinct.count()
    if not n:
        return None
    sums = _summed(distinct, dimensions, lambda rows: rows.sum(axis=0), int)
    nearest = np.array([s // n for s in sums], np.int64)
    first, second = np.triu_indices(dimensions, 1)
    step = max(1, CHUNK_NUMBERS // max(len(first), 1))

    def squares(rows: np.ndarray) -> np.ndarray:
        total = np.zeros(dimensions + len(first), np.int64)
        for start in range(0, len(rows), step):
            centred = rows[start : start + step] - nearest
            total[:dimensions] += (centred**2).sum(axis=0)
            total[dimensions:] += ((centred[:, first] + centred[:, second]) ** 2).sum(axis=0)
        return total

    squared = _summed(distinct, dimensions + len(first), squares, int)
    rest = np.array([s % n for s in sums], object)
    # n * n times each variance.
    spread = np.array([n * q for q in squared], object) - np.concatenate([rest, rest[first] + rest[second]]) ** 2
    own, paired = spread[:dimensions], spread[dimensions:]
    covariance = np.diag([int(v) / n**2 for v in own])
    covariance[first, second] = covariance[second, first] = [int(v) / (2 * n**2) for v in paired - own[first] - own[second]]
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    kept = np.where(variances[order] > LEAST_VARIANCE * variances.max(), variances[order], 0.0)
    return Whitening(n, sums, directions[:, order], kept, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, fitted: Whitening) -> float | None:
    """Largest absolute entry of the fitted vectors' whitened covariance minus the identity, over components that vary."""
    varying = int((fitted.variances > 0).sum())
    if not varying:
        return None

    def products(rows: np.ndarray) -> np.ndarray:
        white = fitted.project(rows)[:, :varying]
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = np.array(_summed(distinct, varying + varying**2, products, float)) / fitted.n
    means, squares = sums[:varying], sums[varying:].reshape(varying, varying)
    return float(np.abs(squares - np.outer(means, means) - np.eye(varying)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null, empty or hold null or non-finite components are left
    out, and so are those that have not the most common length (of several, the
    greatest). The fit takes each distinct vector once, so copies do not weigh;
    ``n`` is their number. Components are numbered from 1 by falling variance.
    ``deviation`` is a vector's squared distance from the mean times ``n`` squared, a whole
    number (null beyond the range of a long). ``explained`` is the component's share of the
    variance. ``identity_error`` measures the fit: the largest difference
    between the whitened vectors' covariance and the identity. In a direction
    where vectors do not vary, ``whitened`` is null and nothing is explained.
    Sums are exact for components of up to 10,000 in size. Rows are returned as often as given.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kind = vectors.schema[key].dataType.simpleString()
    usable = vectors.where(finite(embedding)).select(F.col(key).alias("key"), whole_numbers(embedding).alias("x"))
    common = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = common["size"] if common else 0
    usable = usable.where(F.size("x") == dimensions)
    distinct = usable.select("x").distinct().checkpoint()
    fitted = fit(distinct, dimensions, components)
    empty = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], empty)
    error, nearest, rests = identity_error(distinct, fitted), fitted.nearest, fitted.rests

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch)
                white = pa.array(fitted.project(rows).ravel(), from_pandas=True)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * fitted.variances.size, pa.int32()), white)
                centred = rows - nearest
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array((centred**2).sum(axis=1)), pa.array(centred @ rests), lists], names=["key", "squares", "products", "white"])

    # The squared distance from the exact mean, times n squared, out of whole numbers that fit a long.
    wide = lambda x: F.col(x).cast("decimal(20,0)")
    number = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    exact = wide("squares") * number(fitted.n**2) - wide("products") * number(2 * fitted.n) + number(sum(int(r) ** 2 for r in rests))
    explained = F.array(*[F.lit(float(v / fitted.total_variance) if fitted.total_variance else 0.0) for v in fitted.variances])
    projected = usable.mapInArrow(project, f"key {kind}, squares long, products long, white array<double>")
    return projected.select("key", exact.try_cast("long").alias("deviation"), F.posexplode("white").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )

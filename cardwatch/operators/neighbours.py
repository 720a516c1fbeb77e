"""The nearest known points of each query row, exactly, without comparing every pair.

Points are divided into cells around pivots, which are points themselves. A
query's k-th nearest pivot bounds the distance of its k-th nearest point, so it
only visits the cells that can hold anything closer. Cells are cut into blocks
of bounded size and queries travel in groups, so that the join carries a few
large rows and a crowded cell is shared by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir

#: Pivots at most; below that there are as many as the square root of the number of points.
MOST_PIVOTS = 2048
#: Points of a block and queries of a group, about.
BLOCK_POINTS, GROUP_QUERIES = 2048, 256
#: Relative error of a distance that no rounding exceeds.
ROUNDING = 1e-9


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``left`` from each row of ``right``."""
    total = np.zeros((len(left), len(right)))
    for a, b in zip(left.T, right.T):
        total += (a[:, None] - b) ** 2
    return np.sqrt(total)


def cells_to_visit(x: np.ndarray, pivots: np.ndarray, radius: np.ndarray, k: int) -> np.ndarray:
    """Which cells can hold one of the k nearest points of each row of ``x``: rows x pivots."""
    far = distances(x, pivots)
    bound = np.partition(far, k - 1, axis=1)[:, k - 1] if len(pivots) >= k else np.full(len(x), np.inf)
    nearest = far.argmin(axis=1)
    own = far[np.arange(len(x)), nearest][:, None]
    between = distances(pivots[nearest], pivots)
    # A cell's points lie within its radius, and on its pivot's side of the plane halfway to any other pivot.
    with np.errstate(divide="ignore", invalid="ignore"):
        to_plane = np.where(between > 0, (far**2 - own**2) / (2 * between), 0)
    slack = ROUNDING * (far + own + radius)
    return np.maximum(far - radius, to_plane) <= bound[:, None] + slack


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_points(queries: DataFrame, key: Sequence[str], points: DataFrame, point: str, features: Sequence[str], k: int) -> DataFrame:
    """``key``, ``point``, ``distance`` and ``rank`` of the k points nearest to each query row.

    ``key`` identifies a row of ``queries`` and the long ``point`` one of ``points``.
    All ``features`` are finite. Ties go to the smaller ``point``; with fewer than
    k points, every query gets them all.
    """
    ensure_checkpoint_dir(points.sparkSession)
    width, key_type = len(features), queries.select(F.struct(*key)).schema[0].dataType.simpleString()
    vector = F.array(*[F.col(f).cast("double") for f in features]).alias("x")
    given = points.select(F.col(point).cast("long").alias("point"), vector).checkpoint()
    size = given.count()
    many = min(MOST_PIVOTS, max(k, math.isqrt(size)))
    pivots = np.array([r.x for r in given.orderBy(F.xxhash64("point"), "point").limit(many).collect()]).reshape(-1, width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_QUERIES):
                part = batch.slice(start, GROUP_QUERIES)
                far = distances(_matrix(part.column("x"), width), pivots)
                columns = [part.column("point"), part.column("x"), pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["point", "x", "cell", "far"])

    placed = given.mapInArrow(assign, "point long, x array<double>, cell long, far double").checkpoint()
    radius, blocks = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for r in placed.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("points")).collect():
        radius[r.cell], blocks[r.cell] = r.far, -(-r.points // BLOCK_POINTS)
    per_cell = F.element_at(F.array(*[F.lit(int(n)) for n in blocks]), F.col("cell").cast("int") + 1) if len(pivots) else F.lit(1)
    block = F.pmod(F.xxhash64("point"), per_cell).alias("block")
    held = placed.groupBy("cell", block).agg(F.collect_list(F.struct("point", "x")).alias("held"))
    held = held.select("cell", "block", F.col("held.point").alias("points"), F.flatten("held.x").alias("points_x"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if len(pivots) else 0, GROUP_QUERIES):
                part = batch.slice(start, GROUP_QUERIES)
                x = _matrix(part.column("x"), width)
                cell, row = np.nonzero(cells_to_visit(x, pivots, radius, k).T & (blocks > 0)[:, None])
                cells, first = np.unique(cell, return_index=True)
                ends = np.append(first, len(cell)).astype(np.int32)
                groups = pa.ListArray.from_arrays(pa.array(ends), part.column("key").take(pa.array(row)))
                vectors = pa.ListArray.from_arrays(pa.array(ends * width), pa.array(x[row].reshape(-1)))
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(blocks[cells]), groups, vectors], names=["cell", "blocks", "keys", "keys_x"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = row.column("points").flatten().to_numpy()
                far = distances(_matrix(row.column("keys_x"), width), _matrix(row.column("points_x"), width))
                last = np.partition(far, k - 1, axis=1)[:, k - 1 : k] if len(ids) > k else np.inf
                query, found = np.nonzero(far <= last)
                columns = [row.column("keys").flatten().take(pa.array(query)), pa.array(ids[found]), pa.array(far[query, found])]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "point", "distance"])

    asked = queries.select(F.struct(*key).alias("key"), vector).mapInArrow(visit, f"cell long, blocks long, keys array<{key_type}>, keys_x array<double>")
    asked = asked.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "keys", "keys_x")
    near = asked.join(held, ["cell", "block"]).select("keys", "keys_x", "points", "points_x").mapInArrow(compare, f"key {key_type}, point long, distance double")
    rank = F.row_number().over(Window.partitionBy("key").orderBy("distance", "point"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("key.*", F.col("point").alias(point), "distance", "rank")

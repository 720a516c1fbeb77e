"""Groups of linked rows: comparing within groups of any size, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir


def block_pairs(rows: DataFrame, group: str, row: str, block_rows: int) -> DataFrame:
    """Deal rows into cells so that every two rows of a group share one, and no cell is large.

    ``group`` is a long, ``row`` identifies a row. A group of at most
    ``block_rows`` rows is one cell. A larger one is cut into blocks by a hash
    of ``row``, and each two blocks make a cell, so a hot group is compared by
    many tasks. Adds ``cell`` (long) and ``side``: 0 or 1 for the two blocks of
    a cell, whose rows need comparing only across, or -1 in a cell of one block.
    """
    large = rows.groupBy(group).count().where(F.col("count") > block_rows)
    blocks = large.select(group, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(row, F.lit(7)), F.col("_blocks")).cast("int")
    dealt = (
        rows.join(blocks, group, "left")
        .withColumn("_own", F.coalesce(own, F.lit(0)))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_blocks"), F.lit(1)) - 1)))
    )
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return dealt.select(
        *rows.columns,
        F.xxhash64(group, low, high).alias("cell"),
        F.when(low == high, -1).when(F.col("_own") == low, 0).otherwise(1).alias("side"),
    )


def pairs_in_cells(cell: np.ndarray, side: np.ndarray):
    """Index arrays (i, j) that together name every pair to compare, for rows sorted by ``cell``."""
    i, step = np.arange(len(cell)), 1
    while True:
        i = i[: np.searchsorted(i, len(cell) - step)]
        i = i[cell[i] == cell[i + step]]
        if not len(i):
            return
        wanted = (side[i] < 0) | (side[i] != side[i + step])
        yield i[wanted], i[wanted] + step
        step += 1


def join_linked(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (each row's smallest linked row so far) after linking rows ``i`` with rows ``j``."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links (``a``, ``b``) lead to, for every linked node.

    Alternates two steps until every node points at the smallest of its
    component: each node hands its smallest neighbour to its larger ones, then
    to its smaller ones. Each step is a minimum and a join, so a node with very
    many links needs no task of its own. Links that name a node twice or hold a
    null are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    while not _is_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("low"))
        edges = (
            edges.join(least, "u")
            .select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
            .distinct()
            .checkpoint()
        )
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, or only edges to larger ones."""
    ends = edges.select("u", F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    mixed = ends.groupBy("u").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return mixed.where("down > 1 or (down = 1 and up = 1)").isEmpty()


#: Keys that are sent to every task at most; more are joined by a shuffle.
BROADCAST_KEYS = 500_000


def without(documents: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """``documents`` less those whose ``key`` is in ``unwanted``."""
    return documents.join(_counted(unwanted, key), key, "left_anti")


def only(documents: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Those of ``documents`` whose ``key`` is in ``wanted``."""
    return documents.join(_counted(wanted, key), key, "left_semi")


def _counted(rows: DataFrame, key: str) -> DataFrame:
    """The distinct keys of ``rows``, counted before they are broadcast."""
    ensure_checkpoint_dir(rows.sparkSession)
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct().checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys

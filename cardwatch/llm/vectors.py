"""Near-copies among embeddings: Euclidean (p-stable) hashing, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.linking import block_pairs, components, join_linked, pairs_in_cells
from cardwatch.llm.textbytes import mixed, whole_groups
from cardwatch.session import ensure_checkpoint_dir

LEAST_COSINE = 0.98
#: Unit vectors are projected on HASHES random directions per table and cut every WIDTH. Two at cosine 0.98 lie 0.2
#: apart; they share all cuts of a table with probability 0.29, and those of one of 24 tables with 0.9997.
TABLES, HASHES, WIDTH = 24, 7, 1.0
#: Vectors that one cell compares; larger buckets are cut into blocks.
BLOCK_ROWS = 1024


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    values = F.col(embedding).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def _unit_rows(values: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix, each scaled to length 1."""
    rows = pc.list_flatten(values).to_numpy(zero_copy_only=False).reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(vectors: DataFrame, tables: int, hashes: int, width: float) -> DataFrame:
    """``vectors`` (node, label, vector, copies) with ``buckets``, one per table."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                random = np.random.default_rng(int(size))
                directions = random.standard_normal((size, tables * hashes))
                shifts = random.uniform(0, width, tables * hashes)
                cuts = np.floor((_unit_rows(own.column("vector")) @ directions + shifts) / width).astype(np.int64).view(np.uint64)
                labels = own.column("label_hash").to_numpy().view(np.uint64)
                buckets = mixed(labels[:, None] + np.arange(tables, dtype=np.uint64) + np.uint64(size << 32))
                for i in range(hashes):
                    buckets = mixed(buckets + cuts.reshape(-1, tables, hashes)[:, :, i])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(own.num_rows + 1) * tables, pa.int32()), pa.array(buckets.view(np.int64).reshape(-1)))
                yield pa.RecordBatch.from_arrays([own.column(c) for c in ("node", "vector", "copies")] + [lists], names=["node", "vector", "copies", "buckets"])

    return vectors.select("node", "label_hash", "vector", "copies").mapInArrow(scan, "node long, vector array<double>, copies long, buckets array<long>")


def _compared(cells: DataFrame, least_cosine: float) -> DataFrame:
    """Per cell and vector with links there: ``node``, ``links`` (vectors linked with) and ``root``, one it is connected to.

    Two vectors may share several buckets; they are compared in the table where they first meet.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "cell"):
            rows = rows.combine_chunks()
            column = lambda name: rows.column(name).chunk(0) if rows.column(name).num_chunks else pa.array([], rows.schema.field(name).type)
            sizes = pc.list_value_length(column("vector")).to_numpy()
            flat, starts = column("vector").flatten().to_numpy(), np.cumsum(sizes) - sizes
            buckets = column("buckets").flatten().to_numpy().reshape(len(rows), -1)
            table, copies, node = (column(c).to_numpy() for c in ("table", "copies", "node"))
            units = np.zeros((len(rows), int(sizes.max())))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                values = flat[starts[own][:, None] + np.arange(size)]
                values = values / np.abs(values).max(axis=1, keepdims=True)
                units[own, :size] = values / np.linalg.norm(values, axis=1, keepdims=True)
            earlier = np.arange(buckets.shape[1])
            links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for i, j in pairs_in_cells(column("cell").to_numpy(), column("side").to_numpy()):
                met = ((buckets[i] == buckets[j]) & (earlier < table[i][:, None])).any(axis=1)
                i, j = i[~met], j[~met]
                near = np.einsum("ij,ij->i", units[i], units[j]) >= least_cosine
                i, j = i[near], j[near]
                if len(i):
                    links += np.bincount(i, copies[j], len(links)).astype(np.int64) + np.bincount(j, copies[i], len(links)).astype(np.int64)
                    root = join_linked(root, i, j)
            own = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(links[own]), pa.array(node[root[own]])], names=["node", "links", "root"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(scan, "node long, links long, root long")


def near_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    least_cosine: float = LEAST_COSINE,
    tables: int = TABLES,
    hashes: int = HASHES,
    width: float = WIDTH,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors with equal labels are linked when their cosine is ``least_cosine``
    or more. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``key`` that links lead to, and ``kept`` is
    true for the vector that has it. Rows whose label is null, or whose vector
    is null, zero or holds a null or non-finite component, link with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(key).alias("key"),
        F.when(usable(embedding) & F.col(label).isNotNull(), F.xxhash64(F.col(label), F.col(embedding).cast("array<double>"))).alias("node"),
        F.xxhash64(label).alias("label_hash"),
        F.col(embedding).cast("array<double>").alias("vector"),
    )
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.any_value("label_hash").alias("label_hash"), F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("first")
    ).checkpoint()
    hashed = _hashed(distinct, tables, hashes, width).checkpoint()
    met = hashed.select("node", F.posexplode("buckets").alias("table", "bucket"))
    shared = met.groupBy("bucket").count().where("count > 1").select("bucket")
    cells = block_pairs(met.join(shared, "bucket"), "bucket", "node", block_rows).join(hashed, "node")
    found = _compared(cells, least_cosine).checkpoint()

    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (
        distinct.select("node", "copies", "first")
        .join(linked, "node", "left")
        .join(groups, "node", "left")
        .select("node", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    named = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    component = F.coalesce("component_id", "key")
    return rows.select("key", "node").join(named.select("node", "n_links", "component_id"), "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )

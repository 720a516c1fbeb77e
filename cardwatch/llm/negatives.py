"""Hard negatives for contrastive training: vectors of other labels that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.covertree import CoverTree
from cardwatch.llm.textbytes import whole_groups
from cardwatch.session import ensure_checkpoint_dir, run_dir

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Positives of an anchor, negatives for each, and the least share (in percent) of the positive's score that a negative has.
POSITIVES, NEGATIVES, LEAST_PERCENT = 5, 5, 80
#: Candidates of one tree, and anchors that are sent to all tasks at a time; both are means.
TREE_ROWS, BLOCK_ANCHORS = 8192, 16_384

FOUND = "query long, found_id long, score long"


def finite(embedding: str) -> Column:
    """Whether a vector is not null, not empty, and has finite components only."""
    values = F.col(embedding).cast("array<double>")
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(values) > 0), F.lit(False))


def _scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix of whole numbers."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def _search(candidates: DataFrame, queries: dict[int, tuple[np.ndarray, ...]], same: bool, scale: int, k: int) -> DataFrame:
    """Per tree the ``k`` best candidates of each query, as ``query``, ``found_id`` and ``score``.

    ``queries`` has for each vector length the queries' numbers, anchors' keys,
    labels and vectors, and the least and greatest score. Candidates have the
    anchor's label if ``same``, another one if not, and never its key.
    """
    sent = candidates.sparkSession.sparkContext.broadcast(queries)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "tree"):
            sizes = pc.list_value_length(rows.column("vector")).to_numpy()
            for size in np.unique(sizes):
                if size not in sent.value:
                    continue
                number, anchor, wanted, vectors, low, high = sent.value[size]
                own = rows.filter(pa.array(sizes == size)).combine_chunks()
                keys, labels = (own.column(c).to_numpy() for c in ("key", "label"))
                allowed = lambda q, p: ((wanted[q][:, None] == labels[p]) == same) & (anchor[q][:, None] != keys[p])
                tree = CoverTree(_scaled(own.column("vector").chunk(0), scale))
                query, point, score = tree.largest(vectors, low, high, allowed, k)
                yield pa.RecordBatch.from_arrays([pa.array(number[query]), pa.array(keys[point]), pa.array(score.astype(np.int64))], names=["query", "found_id", "score"])

    return candidates.mapInArrow(scan, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``; every task drops what can't be among them before the shuffle."""
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _by_size(anchors: pa.Table, rows: np.ndarray, low: np.ndarray, high: np.ndarray, scale: int) -> dict[int, tuple[np.ndarray, ...]]:
    """Queries for ``_search``, the n-th of which asks for row ``rows[n]`` of ``anchors``."""
    sizes = pc.list_value_length(anchors.column("vector")).to_numpy()[rows]
    queries = {}
    for size in np.unique(sizes):
        number = np.flatnonzero(sizes == size)
        own = anchors.take(pa.array(rows[number])).combine_chunks()
        vectors = _scaled(own.column("vector").chunk(0), scale)
        queries[int(size)] = (number, own.column("key").to_numpy(), own.column("label").to_numpy(), vectors, low[number], high[number])
    return queries


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    tree_rows: int = TREE_ROWS,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down; scores above 2**53 are not exact. For each row
    with ``is_anchor``, its positives are the ``positives`` best other rows of its
    label. For each positive, the ``negatives`` best rows of other labels follow
    whose score is at most the positive's and at least ``least_percent`` of it,
    ranked from 1. Of equal scores the smaller ``key`` (an integer, distinct)
    comes first. Where fewer rows qualify, all are returned.

    Rows without a label, and vectors that are null, empty or hold null or
    non-finite components, take no part. Vectors of different lengths are not
    compared.

    Candidates are dealt over cover trees of about ``tree_rows`` rows by a hash of
    their key, so copies spread over all trees. Anchors are searched for in
    blocks of bounded size; each block's result is written before the next one
    starts.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = vectors.where(finite(embedding) & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.xxhash64(label).alias("label"), F.col(embedding).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    )
    rows, anchors = usable.agg(F.count("*"), F.count_if("anchor")).first()
    trees, blocks = -(-rows // tree_rows) or 1, -(-anchors // block_anchors) or 1
    candidates = (
        usable.withColumn("tree", F.pmod(F.xxhash64("key"), F.lit(trees)))
        .repartition(trees, "tree").sortWithinPartitions("tree", "key").checkpoint()
    )
    folder = run_dir(spark, "hard-negatives")
    for block in range(blocks):
        asked = candidates.where(F.col("anchor") & (F.pmod(F.xxhash64("key", F.lit(1)), F.lit(blocks)) == block)).select("key", "label", "vector").toArrow()
        anyone = np.full(len(asked), np.inf)
        near = _best(_search(candidates, _by_size(asked, np.arange(len(asked)), -anyone, anyone, scale), True, scale, positives), positives).toArrow()
        anchor, positive, score = (near.column(c).to_numpy() for c in ("query", "found_id", "score"))
        least = -(-least_percent * score // 100)
        far = _best(_search(candidates, _by_size(asked, anchor, least, score, scale), False, scale, negatives), negatives)
        names = ["query", "anchor_id", "positive_id", "positive_score"]
        pairs = spark.createDataFrame(pa.table([np.arange(len(anchor)), asked.column("key").to_numpy()[anchor], positive, score], names=names))
        far.join(F.broadcast(pairs), "query").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)

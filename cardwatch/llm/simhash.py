"""Near-copies of documents: SimHash fingerprints linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.linking import block_pairs, components, join_linked, pairs_in_cells
from cardwatch.llm.textbytes import whole_groups
from cardwatch.session import ensure_checkpoint_dir

SEED = 42
#: Fingerprints that one cell of the search holds; larger branches of the tree are split.
LEAF = 2048
#: Vantage points that a branch is split by, one below the other, before it is cut into blocks.
LEVELS = 3


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit integer: each bit is the majority over all shingles' hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. Fewer words than ``shingle`` are one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every document. A null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x or b"", shingle) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], names=["key", "fingerprint"]
            )

    kind = documents.schema[key].dataType.simpleString()
    given = documents.select(F.col(key).alias("key"), F.encode(F.col(text), "UTF-8").alias("text"))
    return given.mapInArrow(scan, f"key {kind}, fingerprint long")


def tree_branches(prints: DataFrame, most_bits: int, leaf: int = LEAF, levels: int = LEVELS) -> DataFrame:
    """Deal distinct fingerprints into branches so that any two within ``most_bits`` bits share one.

    The root has a branch for each value of each of ``most_bits + 1`` equal
    parts of the bits: of fingerprints that differ in fewer bits than there are
    parts, one part is equal. A branch of more than ``leaf`` fingerprints is
    split by Hamming distance to a vantage point, one of its own members, into
    rings ``most_bits + 1`` wide. Two fingerprints within ``most_bits`` of each
    other have distances that differ by no more (the triangle inequality), so
    they lie in the same ring or in neighbouring ones; a fingerprint near the
    outer edge of its ring therefore also joins the next.
    """
    parts, width = most_bits + 1, 64 // (most_bits + 1)
    part = [F.shiftrightunsigned("fingerprint", width * i) for i in range(parts)]
    part = [x.bitwiseAND(F.lit((1 << width) - 1)) if i < parts - 1 else x for i, x in enumerate(part)]
    branches = prints.select("fingerprint", F.posexplode(F.array(*part)).alias("part", "value")).select(
        "fingerprint", F.xxhash64("part", "value").alias("branch")
    )
    for level in range(levels):
        large = (
            branches.groupBy("branch")
            .agg(F.count("*").alias("n"), F.min_by("fingerprint", F.xxhash64("fingerprint", F.lit(level))).alias("vantage"))
            .where(F.col("n") > leaf)
            .drop("n")
            .checkpoint()
        )
        if large.isEmpty():
            break
        distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
        ring = F.floor(distance / parts)
        rings = F.when(distance % parts == 0, F.array(ring)).otherwise(F.array(ring, ring + 1))
        branches = (
            branches.join(large, "branch", "left")
            .withColumn("ring", F.explode(F.when(F.col("vantage").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(rings)))
            .select("fingerprint", F.when(F.col("ring") < 0, F.col("branch")).otherwise(F.xxhash64("branch", "ring")).alias("branch"))
            .checkpoint()
        )
    return branches


def linked_fingerprints(prints: DataFrame, most_bits: int, leaf: int = LEAF) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``most_bits`` bits of each other.

    Each cell compares all its fingerprints exactly and returns only the links
    from each to the first one it is connected with there, so a dense group
    gives as many links as it has members, not their square.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            bits = table.column("fingerprint").to_numpy().view(np.uint64)
            root = np.arange(len(bits))
            for i, j in pairs_in_cells(table.column("cell").to_numpy(), table.column("side").to_numpy()):
                near = np.bitwise_count(bits[i] ^ bits[j]) <= most_bits
                if near.any():
                    root = join_linked(root, i[near], j[near])
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits[linked].view(np.int64)), pa.array(bits[root[linked]].view(np.int64))], names=["a", "b"]
            )

    cells = block_pairs(tree_branches(prints, most_bits, leaf), "branch", "fingerprint", leaf)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(scan, "a long, b long")


def near_copies(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most_bits: int = 3, leaf: int = LEAF
) -> DataFrame:
    """Each document's SimHash ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest ``key`` that links lead to, its own
    included. Null and wordless texts have fingerprint 0 and are linked like any
    other. Rows with a null ``key`` are kept; they do not name a component
    unless it has no other key. Repeated rows are returned as often as given.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, key, text, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    found = components(linked_fingerprints(distinct.select("fingerprint"), most_bits, leaf))
    placed = distinct.join(found, distinct.fingerprint == found.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Token ids in binary files: patched frame-of-reference blocks.

Ids are stored in blocks of 128. A block holds its smallest id, and each id's
distance from it in as few bits as nine tenths of the distances need; the
others are exceptions, listed with their places. A chunk is a run of whole
documents in one byte string:

======================  =====================================================
bytes                   content (little-endian)
======================  =====================================================
4                       number of ids
4 x (blocks + 1)        where each block starts, from the end of this index
per block: 4, 1, 1      smallest id, bits per distance, number of exceptions
16 x bits               the low bits of 128 distances, first distance first
1 x exceptions          places of the exceptions in the block
4 x exceptions          their whole distances
======================  =====================================================

Spark writes chunks as the rows of Parquet files, beside the keys and lengths
of their documents, so a retried or repeated task leaves no partial file, and
any block can be read without unpacking those before it.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.textbytes import text_slices

BLOCK = 128
#: Share of a block's distances that the packed bits hold whole.
PACKED_SHARE = 0.9
#: Ids after which a chunk ends with the document at hand.
CHUNK_IDS = 1 << 18
#: Chunks whose places are sent to every reading task at most; those of more are joined by a shuffle.
BROADCAST_CHUNKS = 1_000_000
#: Bytes of text that a task encodes at a time: more is faster, and takes more memory.
ENCODED_BYTES = 4 << 20
#: Words whose ids a Python worker remembers; beyond that it forgets them all and begins again.
REMEMBERED = 1 << 20
WORD_AND_PUNCTUATION = r"^(?P<stem>.*[A-Za-z])(?P<tail>[[:punct:]]+)$"
END_OF_DOCUMENT = 2


def pack(ids: np.ndarray) -> bytes:
    """One chunk of the file format from 32-bit ids."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    if not count:
        return np.zeros(2, "<u4").tobytes()
    grid = np.concatenate([ids, np.full(blocks * BLOCK - count, ids[-1])]).astype(np.uint32).reshape(blocks, BLOCK)
    base = grid.min(axis=1)
    gaps = grid - base[:, None]
    usual = np.partition(gaps, int(PACKED_SHARE * BLOCK), axis=1)[:, int(PACKED_SHARE * BLOCK)]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.int64)
    outside = (gaps.astype(np.uint64) >> widths[:, None].astype(np.uint64)) > 0
    exceptions = outside.sum(axis=1)
    starts = np.concatenate([[0], np.cumsum(6 + BLOCK // 8 * widths + 5 * exceptions)])
    out = np.zeros(starts[-1], np.uint8)
    out[starts[:-1, None] + np.arange(4)] = base.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts[:-1] + 4], out[starts[:-1] + 5] = widths, exceptions
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        whole = "<u2" if width <= 16 else "<u4"
        bits = np.unpackbits(gaps[rows].astype(whole).view(np.uint8), axis=1, bitorder="little").reshape(len(rows), BLOCK, -1)
        packed = np.packbits(bits[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")
        out[starts[rows, None] + 6 + np.arange(packed.shape[1])] = packed
    row, place = np.nonzero(outside)
    if len(row):
        nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        lists = starts[row] + 6 + BLOCK // 8 * widths[row]
        out[lists + nth] = place
        values = lists + exceptions[row] + 4 * nth
        out[values[:, None] + np.arange(4)] = gaps[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.uint32(count).astype("<u4").tobytes() + starts.astype("<u4").tobytes() + out.tobytes()


def unpack(chunk: bytes) -> np.ndarray:
    """The ids of a chunk made by ``pack``."""
    count = int(np.frombuffer(chunk, "<u4", 1)[0])
    blocks = -(-count // BLOCK)
    starts = np.frombuffer(chunk, "<u4", blocks + 1, 4).astype(np.int64)[:-1]
    data = np.frombuffer(chunk, np.uint8, offset=8 + 4 * blocks)
    base = data[starts[:, None] + np.arange(4)].copy().view("<u4").reshape(-1) if blocks else np.zeros(0, "<u4")
    widths, exceptions = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    gaps = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        packed = data[starts[rows, None] + 6 + np.arange(BLOCK // 8 * width)]
        bits = np.zeros((len(rows), BLOCK, 16 if width <= 16 else 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        gaps[rows] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little").view("<u2" if width <= 16 else "<u4")
    if exceptions.any():
        row = np.repeat(np.arange(blocks), exceptions)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        lists = starts[row] + 6 + BLOCK // 8 * widths[row]
        values = lists + exceptions[row] + 4 * nth
        gaps[row, data[lists + nth]] = data[values[:, None] + np.arange(4)].copy().view("<u4").reshape(-1)
    return (gaps + base[:, None]).astype(np.uint32).reshape(-1)[:count]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and keeps letters apart from punctuation.

    Such a tokenizer gives a text the ids of its words in a row, and a word that
    ends in punctuation after an ASCII letter those of its two parts. Each
    distinct part is therefore encoded once and its ids remembered, in lower case
    if the tokenizer folds case. Texts that hold a special token are encoded whole.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        rules = json.loads(tokenizer)
        self._special = [x["content"] for x in rules["added_tokens"]]
        self._folds_case = '"Lowercase"' in json.dumps(rules["normalizer"])
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._starts = self._lengths = np.zeros(0, np.int64)

    def _remember(self, parts: pa.Array) -> np.ndarray:
        """The place of each of the distinct parts among those remembered, after encoding the new ones."""
        if len(self._known) > REMEMBERED:
            self._forget()
        found = pc.index_in(parts, self._known)
        new = pc.is_null(found).to_numpy(zero_copy_only=False)
        places = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        if new.any():
            places[new] = len(self._known) + np.arange(new.sum())
            added = parts.filter(pa.array(new))
            ids, lengths = self._encode_parts(added)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._known = pa.concat_arrays([self._known, added])
            self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (none null) in a row, and how many belong to each text."""
        folded = pc.ascii_lower(texts) if self._folds_case else texts
        whole = np.zeros(len(texts), bool)
        for token in self._special:
            whole |= pc.match_substring(folded, token).to_numpy(zero_copy_only=False)
        if whole.any():
            folded = pc.if_else(pa.array(whole), pa.scalar(""), folded)
        words = pc.ascii_split_whitespace(folded)
        distinct = words.flatten().dictionary_encode()
        split = pc.extract_regex(distinct.dictionary, WORD_AND_PUNCTUATION)
        stems = pc.coalesce(pc.struct_field(split, "stem"), distinct.dictionary)
        tails = pc.fill_null(pc.struct_field(split, "tail"), "")
        parts = pa.concat_arrays([stems, tails]).dictionary_encode()
        places = self._remember(parts.dictionary)

        part = places[parts.indices.to_numpy()].reshape(2, -1).T[distinct.indices.to_numpy()].reshape(-1)
        lengths = self._lengths[part]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._starts[part] - upto[:-1], lengths) + np.arange(upto[-1])]
        ends = upto[2 * np.cumsum(pc.list_value_length(words).to_numpy())]
        counts = np.diff(ends, prepend=0)
        if whole.any():
            pieces = np.split(ids, ends[:-1])
            for i in np.flatnonzero(whole):
                pieces[i] = np.array(self._tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, counts = np.concatenate(pieces), np.array([len(x) for x in pieces])
        return ids, counts

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the parts, one part's after the other's, and how many each has.

        Parts of letters alone go to the tokenizer many at a time, with spaces
        between. The tokenizer may expand a letter and so make several words of
        one part; then ids belong to the part that holds their first character.
        """
        letters = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        order = np.argsort(~letters, kind="stable")
        texts, plain = parts.take(pa.array(order)).to_pylist(), int(letters.sum())
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        groups = [texts[i : min(i + 1000, plain)] for i in range(0, plain, 1000)]
        for group, found in zip(groups, self._encoded([" ".join(group) for group in groups], 10)):
            ids.append(np.array(found.ids, np.uint32))
            part = np.array(found.word_ids, np.int64)
            if not len(part) or part[-1] + 1 != len(group):
                ends = np.cumsum([len(text) + 1 for text in group])
                first = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
                part = np.searchsorted(ends, first, "right")
            counts.append(np.bincount(part, minlength=len(group)))
        others = [found.ids for found in self._encoded(texts[plain:], 10_000)]
        ids.append(np.array([i for own in others for i in own], np.uint32))
        counts.append(np.array([len(own) for own in others], np.int64))
        found, lengths = np.concatenate(ids), np.concatenate(counts)
        back = np.argsort(order)
        starts, sorted_lengths = (np.cumsum(lengths) - lengths)[back], lengths[back]
        upto = np.cumsum(sorted_lengths)
        return found[np.repeat(starts - (upto - sorted_lengths), sorted_lengths) + np.arange(len(found))], sorted_lengths

    def _encoded(self, texts: list[str], most: int) -> Iterator:
        """Each text encoded, ``most`` texts at a time: the tokenizer's results take far more memory than their ids."""
        for i in range(0, len(texts), most):
            yield from self._tokenizer.encode_batch(texts[i : i + most], add_special_tokens=False)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str, path: str) -> WordEncoder:
    """The encoder that a Python worker's tasks share while they write to ``path``, so that a word is not encoded again for every task."""
    return WordEncoder(tokenizer)


def write_tokens(
    documents: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END_OF_DOCUMENT, encoded_bytes: int = ENCODED_BYTES
) -> None:
    """Write every whole text's ids and ``end`` to files under ``path``, in ascending order of ``key``.

    ``tokenizer`` is the content of a tokenizers JSON file whose pre-tokenizer
    drops white space. A null text is an empty one. Rows with equal keys are
    ordered by text; a null key comes first.
    """
    kind = documents.schema[key].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(sent.value, path)
        part, chunk = TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def record() -> pa.RecordBatch:
            size = pa.array([len(keys)]).cast(pa.int32())
            offsets = pa.array([0, size[0].as_py()], pa.int32())
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([held], pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys, key_type)),
                    pa.ListArray.from_arrays(offsets, pa.array(lengths, pa.int64())),
                    pa.array([pack(np.concatenate(ids))], pa.binary()),
                ],
                names=["part", "chunk", "n_ids", "keys", "lengths", "ids"],
            )

        for batch in text_slices(batches, "text", encoded_bytes):
            key_type = batch.schema.field("key").type
            found, counts = encoder.encode(pc.fill_null(batch.column("text"), ""))
            ends = np.cumsum(counts)
            found = np.insert(found, ends, end)
            starts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            first = 0
            for i, own in enumerate(batch.column("key").to_pylist()):
                keys.append(own)
                lengths.append(int(counts[i]) + 1)
                held += lengths[-1]
                if held >= CHUNK_IDS:
                    ids.append(found[starts[first] : starts[i + 1]])
                    yield record()
                    keys, lengths, ids, held, chunk, first = [], [], [], 0, chunk + 1, i + 1
            ids.append(found[starts[first] :])
        if keys:
            yield record()

    given = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    packed = given.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(
        scan, f"part int, chunk int, n_ids long, keys array<{kind}>, lengths array<long>, ids binary"
    )
    packed.write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """What files under ``path`` hold, per document: ``key``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian 32-bit integers.
    """
    chunks = spark.read.parquet(path)
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("_ids")).select("part", F.coalesce(F.sum("_ids").over(before_part), F.lit(0)).alias("_before"))
    before_chunk = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(before_chunk), F.lit(0)).alias("_within")).join(parts, "part")
    if chunks.count() <= BROADCAST_CHUNKS:
        starts = F.broadcast(starts)
    placed = chunks.join(starts, ["part", "chunk"]).select((F.col("_before") + F.col("_within")).alias("start"), "keys", "lengths", "ids")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = unpack(batch.column("ids")[row].as_py()).astype("<u4")
                lengths = batch.column("lengths")[row].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[b - n : b]) for b, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[row].values, pa.array(batch.column("start")[row].as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=[key, "start", "n_tokens", "ids_crc32"],
                )

    kind = chunks.schema["keys"].dataType.elementType.simpleString()
    return placed.mapInArrow(scan, f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long")

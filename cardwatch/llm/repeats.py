"""Long passages that occur more than once in a corpus, found exactly and cut out.

The question for every byte position is whether the ``size`` bytes that start
there (its window) also start somewhere else. A suffix array answers it: equal
windows are neighbours in it. This module builds only what is needed of one,
block by block, from a cover sample:

* The **cover sample** holds, for each window, the place inside it whose next
  few bytes hash lowest. Equal windows have their sampled place at the same
  offset, and neighbouring windows mostly share theirs, so about one place in
  two hundred is sampled.
* Windows with the same sampled place fall into **blocks** of neighbours. All
  windows of a block contain its core and lie within its hull. If no other
  block has the same core, none of its windows occurs elsewhere; if another has
  the same hull, all do. Hashes of cores and hulls serve as ranks: blocks are
  compared by them alone, however long the texts go on alike.
* Only blocks in which a repeated passage begins or ends are left. They are cut
  into smaller blocks and compared again, and at last window by window.

Every comparison is a count per hash, so a passage that a third of all
documents share needs no task of its own, and no text is shuffled to compare it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.textbytes import HashedBytes, byte_view, mixed, text_slices
from cardwatch.session import ensure_checkpoint_dir

#: Bytes that a repeated passage has at least.
SIZE = 400
#: Bytes hashed at each place to choose the sample from.
SEED_BYTES = 16
#: Windows in a block at most: at first, then for the blocks that are still open, and at last.
WIDTHS = (128, 16, 1)
#: Places in texts that are sent to every task at most; more are joined by a shuffle.
BROADCAST_PLACES = 1_000_000

BLOCKS = "core long, hull long, row long, start int, windows int, sampled int"
SPANS = "array<struct<start: int, stop: int>>"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    count = len(values) - width + 1
    grid = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    upto = np.minimum.accumulate(grid, axis=1).reshape(-1)
    onward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(onward[:count], upto[width - 1 : width - 1 + count])


def sampled_places(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of the texts that lie in a row in ``data``: the text's number, the start, and the sampled place."""
    if len(data) < size:
        return (np.zeros(0, np.int64),) * 3
    places = np.arange(len(data) - SEED_BYTES + 1)
    # High bits of the hash, then the place: of equal hashes the first counts.
    ranked = (HashedBytes(data).of(places, places + SEED_BYTES) >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    lowest = (_lowest(ranked, size - SEED_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    window = np.arange(counts.sum()) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    return np.repeat(np.arange(len(counts)), counts), window, lowest[window]


def _cut_into_blocks(
    data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, windows: tuple[np.ndarray, np.ndarray, np.ndarray], width: int, size: int
) -> pa.RecordBatch:
    """Blocks of at most ``width`` neighbouring windows with one sampled place, with the hashes of core and hull.

    A hull that would leave its text has a hash of its own, which only equal rows share.
    """
    text, window, sampled = windows
    block = (sampled - window) // width
    first = np.flatnonzero((np.diff(sampled, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    count = np.diff(first, append=len(window))
    text, start, sampled, block = text[first], window[first], sampled[first], block[first]
    nearest = sampled - block * width
    furthest = nearest - width + 1
    hashed = HashedBytes(data)
    # With the block's number: neighbouring blocks of two sampled places can have the same core.
    core = mixed(hashed.of(nearest, np.maximum(furthest + size, 0)) + block.astype(np.uint64))
    inside = (furthest >= offsets[text]) & (nearest + size <= offsets[text + 1])
    hull = hashed.of(np.maximum(furthest, 0), np.minimum(nearest + size, len(data)))
    begin = offsets[text]
    hull = np.where(inside, hull, mixed((start - begin).astype(np.uint64) ^ rows[text].view(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [_longs(core), _longs(hull), pa.array(rows[text])] + [pa.array(x.astype(np.int32)) for x in (start - begin, count, sampled - begin)],
        names=["core", "hull", "row", "start", "windows", "sampled"],
    )


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _identified(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text`` and ``row``, a hash of both: equal rows share it, other rows with an equal key do not."""
    return documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(key, text).alias("row"))


def _all_blocks(rows: DataFrame, size: int) -> DataFrame:
    """The blocks of all windows of all texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = byte_view(batch.column("text"))
            yield _cut_into_blocks(data, offsets, batch.column("row").to_numpy(), sampled_places(data, offsets, size), WIDTHS[0], size)

    return rows.select("text", "row").mapInArrow(scan, BLOCKS)


def _smaller_blocks(rows: DataFrame, blocks: DataFrame, width: int, size: int) -> DataFrame:
    """The windows of some blocks in blocks of at most ``width``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = byte_view(batch.column("text"))
            places = batch.column("places")
            own = {name: pc.struct_field(places.flatten(), name).to_numpy().astype(np.int64) for name in ("start", "windows", "sampled")}
            text = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy())
            count = own["windows"]
            window = np.arange(count.sum()) + np.repeat(offsets[text] + own["start"] - (np.cumsum(count) - count), count)
            windows = (np.repeat(text, count), window, np.repeat(offsets[text] + own["sampled"], count))
            yield _cut_into_blocks(data, offsets, batch.column("row").to_numpy(), windows, width, size)

    # Equal rows have equal blocks, and only one of them was left open: its windows are wanted once.
    once = _by_document(blocks, "start", "windows", "sampled")
    return rows.join(once, "row").select("text", "row", "places").mapInArrow(scan, BLOCKS).distinct()


def _by_document(places: DataFrame, *columns: str) -> DataFrame:
    """One row per document with the list of its ``places``; broadcast when they are counted to be few."""
    gathered = places.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(*columns))).alias("places")).checkpoint()
    count = gathered.agg(F.sum(F.size("places"))).first()[0] or 0
    return F.broadcast(gathered) if count <= BROADCAST_PLACES else gathered


def repeated_passages(rows: DataFrame, size: int) -> DataFrame:
    """``row``, ``start`` and ``stop`` of passages that together cover every repeated window."""
    blocks, found = _all_blocks(rows, size), None
    for level, width in enumerate(WIDTHS):
        shared = blocks.groupBy("core").count().where("count > 1").select("core")
        blocks = blocks.join(shared, "core").checkpoint()
        hulls = blocks.groupBy("core", "hull").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("first"))
        kinds = hulls.groupBy("core").agg((F.count("*") > 1).alias("mixed"))
        judged = blocks.join(hulls.join(kinds, "core"), ["core", "hull"]).select(
            *("row", "start", "windows", "sampled", "mixed"), (F.col("copies") > 1).alias("repeated"), (F.struct("row", "start") == F.col("first")).alias("is_first")
        ).where("mixed or repeated").checkpoint()
        whole = judged.where("repeated").select("row", "start", (F.col("start") + F.col("windows") - 1 + size).alias("stop"))
        found = whole if found is None else found.unionByName(whole)
        if level + 1 < len(WIDTHS):
            # Blocks with one core and several hulls: one of each hull, to compare in smaller parts.
            still_open = judged.where("mixed and (is_first or not repeated)")
            blocks = _smaller_blocks(rows, still_open, WIDTHS[level + 1], size)
    return found


def _merged(places: DataFrame) -> DataFrame:
    """Overlapping and adjoining places of each document as one."""
    in_order = Window.partitionBy("row").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = places.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = begins.withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def cut_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE) -> DataFrame:
    """Each document without its repeated passages: ``key``, ``n_bytes``, ``spans`` and ``kept``.

    A byte goes if any ``size`` bytes of the text (as UTF-8) around it also
    start at another place, in the same document or another; both occurrences
    go, and places may overlap. ``spans`` are the removed runs in order (``stop``
    not included), ``kept`` the remaining bytes, which may be cut within a
    character. Null texts are empty. Repeated rows are copies like any other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = _identified(documents, key, text)
    found = _by_document(_merged(repeated_passages(rows, size)), "start", "stop")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, offsets = byte_view(batch.column("text"))
            places = batch.column("places")
            flat = places.flatten()
            own = np.repeat(np.arange(len(places)), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
            change = np.bincount(offsets[own] + pc.struct_field(flat, "start").to_numpy(), minlength=len(data) + 1)
            change -= np.bincount(offsets[own] + pc.struct_field(flat, "stop").to_numpy(), minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            upto = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            padded = np.concatenate([[False], gone, [False]])
            first = np.flatnonzero(padded[1:] & (~padded[:-1] | edge))
            last = np.flatnonzero(padded[:-1] & (~padded[1:] | edge))
            text_of = np.searchsorted(offsets, first, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array((first - offsets[text_of]).astype(np.int32)), pa.array((last - offsets[text_of]).astype(np.int32))], names=["start", "stop"]
            )
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(np.searchsorted(first, offsets), pa.int32()), spans), kept],
                names=["key", "n_bytes", "spans", "kept"],
            )

    joined = rows.join(found, "row", "left").select("key", "text", "places")
    kind = documents.schema[key].dataType.simpleString()
    return joined.mapInArrow(scan, f"key {kind}, n_bytes long, spans {SPANS}, kept binary").withColumnRenamed("key", key)

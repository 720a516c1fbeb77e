"""Arrow text columns as byte arrays, so that tasks scan many texts with few numpy calls."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task turns into numpy arrays at a time. A longer text is taken alone, whole.
SLICE_BYTES = 1 << 19
#: Bytes that a worker keeps hashing tables for; those of a longer text are made for it alone.
TABLE_BYTES = 1 << 21


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets between them. Null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row.

    What Arrow holds in reserve goes back to the system after every batch given:
    Python workers live on for later stages, and would keep it.
    """
    for batch in batches:
        _, offsets = byte_view(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold every row of each of their keys, from batches sorted by the long column ``key``."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if held and (cut or keys[0] != held_key):
            first = int(np.searchsorted(keys, held_key, "right"))
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held, batch, cut = [], batch.slice(first), cut - first
        if cut > 0:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
            held_key = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


class HashedBytes:
    """64-bit hashes of any substring of a byte array, in constant time each.

    The hash of ``data[a:b]`` is the sum of a random 64-bit value per byte times
    a power of an odd number, modulo 2**64, shifted back to the substring's
    start and mixed. Equal substrings have equal hashes wherever they lie.
    """

    BASE = 0x9E3779B97F4A7C15
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)
    _values = np.random.default_rng(20260302).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if len(self._powers) < size:
            kept = HashedBytes if size <= TABLE_BYTES else self
            length = min(2 * size, TABLE_BYTES) if size <= TABLE_BYTES else size
            kept._powers = self._series(self.BASE, length)
            kept._inverse = self._series(pow(self.BASE, -1, 2**64), length)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(self._values[data] * self._powers[: size - 1], out=self._sums[1:])

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self._sums[stop] - self._sums[start]) * self._inverse[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

"""Benchmark passages in training documents: an FM-index per shard of the corpus, searched for every test phrase."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.fmindex import FmIndex
from cardwatch.llm.textbytes import HashedBytes, byte_view, text_slices

#: Consecutive words of a test item that must not occur in a document.
WINDOW = 10
#: Bytes of test items that tasks search for in one pass over the documents.
PASS_BYTES = 16 << 20
#: Indexed words after which a task searches a shard and begins the next.
SHARD_WORDS = 1 << 18

_SIGNS = np.arange(256, dtype=np.uint8)
_SIGNS[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

SPANS = "array<struct<start: long, stop: long>>"


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in a row, and how many words each text has.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case.
    """
    data, offsets = byte_view(texts)
    data = _SIGNS[data]
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return HashedBytes(data).of(starts, stops), np.diff(np.searchsorted(starts, offsets))


@dataclass(frozen=True)
class Phrases:
    """The windows of some test items, as numbers of their words."""

    words: np.ndarray  # sorted hashes; the word with number n + 2 is words[n]
    windows: np.ndarray  # a window per row, padded with 0
    lengths: np.ndarray
    items: list[str | None]
    pairs: np.ndarray  # (window, item) rows in the order of windows

    @classmethod
    def of(cls, items: list[str | None], texts: list[str | None], window: int) -> Phrases:
        hashes, counts = hashed_words(pa.array(texts, pa.string()))
        words = np.unique(hashes)
        numbers = np.searchsorted(words, hashes) + 2
        rows, owners = [], []
        for item, (start, count) in enumerate(zip(np.cumsum(counts) - counts, counts)):
            for first in range(start, start + max(min(count, 1), count - window + 1)):
                own = numbers[first : min(first + window, start + count)]
                rows.append(np.pad(own, (0, window - len(own))))
                owners.append(item)
        windows, which = np.unique(np.array(rows, np.int64).reshape(-1, window), axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([which.reshape(-1), np.array(owners, np.int64)]), axis=0)
        return cls(words, windows, (windows > 0).sum(axis=1), items, pairs)


class Shard:
    """Documents whose words are searched together.

    Only runs of words that all occur in test items, as long as the shortest
    window or longer, can hold a window; the index is built over these runs,
    with a 1 after each. A word's number is its place in the items' vocabulary.
    """

    def __init__(self, phrases: tuple):
        self._words, self._windows, self._lengths, self._items, self._pairs = phrases
        self._shortest = int(self._lengths.min(initial=1 << 30))
        self.keys: list[pa.Array] = []
        self.counts: list[np.ndarray] = []
        self._text: list[np.ndarray] = []
        self._document: list[np.ndarray] = []
        self._place: list[np.ndarray] = []
        self.documents = self.size = 0

    def add(self, keys: pa.Array, texts: pa.Array) -> None:
        hashes, counts = hashed_words(texts)
        self.keys.append(keys)
        self.counts.append(counts)
        if len(self._words) and len(hashes):
            at = np.minimum(np.searchsorted(self._words, hashes), len(self._words) - 1)
            known = self._words[at] == hashes
            document = np.repeat(np.arange(len(counts)), counts)
            breaks = np.flatnonzero(np.diff(known, prepend=~known[0]) | (np.diff(document, prepend=-1) > 0))
            lengths = np.diff(breaks, append=len(known))
            kept = known[breaks] & (lengths >= self._shortest)
            starts, lengths = breaks[kept], lengths[kept]
            # One entry more than words per run, for the 1 that ends it.
            ends = np.cumsum(lengths + 1)
            place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths - 1), lengths + 1)
            text = np.append(at, 0)[place] + 2
            text[ends - 1] = 1
            own = np.repeat(document[starts], lengths + 1)
            self._text.append(text)
            self._document.append(own + self.documents)
            self._place.append(place - (np.cumsum(counts) - counts)[own])
            self.size += len(text)
        self.documents += len(counts)

    def result(self) -> pa.RecordBatch:
        """Per document its number of words, the merged spans of words that windows cover, and the items found."""
        text = np.concatenate(self._text) if self.size else np.zeros(0, np.int64)
        spans = np.zeros((0, 3), np.int64)
        found = np.zeros((0, 2), np.int64)
        if len(text):
            index = FmIndex(text)
            document, place = np.concatenate(self._document), np.concatenate(self._place)
            low, high = index.search(self._windows, self._lengths)
            hits = high - low
            window = np.repeat(np.arange(len(hits)), hits)
            rows = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
            at = index.locate(rows)
            change = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + self._lengths[window], minlength=len(text) + 1)
            covered = np.diff(np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8))
            first, last = np.flatnonzero(covered > 0), np.flatnonzero(covered < 0) - 1
            spans = np.column_stack([document[first], place[first], place[last] + 1])
            # Each window occurs in few different documents' worth of items: pair them without repeats.
            seen = np.unique(np.column_stack([window, document[at]]), axis=0)
            begin = np.searchsorted(self._pairs[:, 0], seen[:, 0])
            many = np.searchsorted(self._pairs[:, 0], seen[:, 0], "right") - begin
            upto = np.cumsum(many)
            pair = np.repeat(begin - (upto - many), many) + np.arange(many.sum())
            found = np.unique(np.column_stack([np.repeat(seen[:, 1], many), self._pairs[pair, 1]]), axis=0)
        each = np.arange(self.documents + 1)
        pieces = pa.StructArray.from_arrays([pa.array(spans[:, 1]), pa.array(spans[:, 2])], names=["start", "stop"])
        names = pa.array([self._items[i] for i in found[:, 1]], pa.string())
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays(self.keys),
                pa.array(np.concatenate(self.counts).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(spans[:, 0], each), pa.int32()), pieces),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(found[:, 0], each), pa.int32()), names),
            ],
            names=["key", "n_words", "spans", "items"],
        )


def find_passages(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """For each document ``key``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the merged runs of words (numbered from 0, ``stop`` not
    included) that lie in an occurrence of ``window`` consecutive words of a
    test item, or of a whole item that is shorter. ``items`` names the items
    with such occurrences, as sorted strings; an item without a name counts in
    ``spans`` only. Texts that are null or without words match nothing. Rows of
    ``documents`` are returned as often as given, in no order.

    Tasks hold the test items, so their text is taken in parts of at most 16 MB
    (or one item), with a pass over the documents for each part.
    """
    total = benchmark.agg(F.sum(F.octet_length(F.col(item_text)))).first()[0] or 0
    parts = -(-total // PASS_BYTES) or 1
    chosen = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    part = F.pmod(F.xxhash64("text", "item"), F.lit(parts))
    kind = documents.schema[key].dataType.simpleString()
    found = None
    for number in range(parts):
        rows = chosen.where(part == number).toArrow()
        phrases = Phrases.of(rows.column("item").to_pylist(), rows.column("text").to_pylist(), window)
        sent = documents.sparkSession.sparkContext.broadcast((phrases.words, phrases.windows, phrases.lengths, phrases.items, phrases.pairs))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            shard = Shard(sent.value)
            for batch in text_slices(batches, "text"):
                shard.add(batch.column("key"), batch.column("text"))
                if shard.size >= SHARD_WORDS:
                    yield shard.result()
                    shard = Shard(sent.value)
            if shard.documents:
                yield shard.result()

        given = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        one = given.mapInArrow(scan, f"key {kind}, n_words long, spans {SPANS}, items array<string>")
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        found = _merge_passes(found)
    return found.select(F.col("key").alias(key), "n_words", "spans", F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull()))).alias("items"))


def _merge_passes(found: DataFrame) -> DataFrame:
    """One row per document from one row per document and pass; overlapping spans become one. Needs distinct keys."""
    gathered = found.groupBy("key").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.flatten(F.collect_list("items")).alias("items")
    )

    def extend(merged, span):
        last = F.element_at(merged, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        grown = F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(longer))
        return F.when((F.size(merged) > 0) & (F.try_element_at(merged, F.lit(-1))["stop"] >= span["start"]), grown).otherwise(F.concat(merged, F.array(span)))

    return gathered.withColumn("spans", F.aggregate("spans", F.array().cast(SPANS), extend))

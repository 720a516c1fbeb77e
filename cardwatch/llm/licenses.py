"""Licences named or quoted in texts: a positional index of licence words, looked up by the rarest first."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import hashed_words
from cardwatch.llm.textbytes import SLICE_BYTES, byte_view, text_slices

#: Mentions that name a licence on their own, by label.
MENTIONS = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Passages of licences and of the notices that refer to them: label and words. The parts between bars are key
#: phrases: a text without one of them does not carry the licence.
NOTICES = (
    ("mit", "|permission is hereby granted free of charge| to any person obtaining a copy of this software and associated documentation files the software to |deal in the software without restriction|"),
    ("isc", "|permission to use copy modify and or distribute this software| for any purpose |with or without fee is hereby granted|"),
    ("bsd", "|redistribution and use in source and binary forms| with or without modification |are permitted provided that the following conditions are met|"),
    ("bsd-3-clause", "|neither the name of| the copyright holder nor the names of its contributors may be used to |endorse or promote products derived from this software|"),
    ("zlib", "|in no event will the authors be held liable| for any damages |arising from the use of this software|"),
    ("unlicense", "this is |free and unencumbered software| released |into the public domain|"),
    ("apache-2", "|licensed under the apache license version 2| 0 the license |you may not use this file except in compliance|"),
    ("gpl-2", "|gnu general public license version 2|"),
    ("gpl-3", "|gnu general public license version 3|"),
    ("gpl-2", "|gnu general public license as published by the free software foundation| either |version 2 of the license|"),
    ("gpl-3", "|gnu general public license as published by the free software foundation| either |version 3 of the license|"),
    ("lgpl", "|gnu lesser general public license|"),
    ("agpl", "|gnu affero general public license|"),
    ("mpl-2", "|subject to the terms of the mozilla public license| v |2 0|"),
    ("cc-by-sa", "|cc by sa|"),
    ("cc-by-nc", "|creative commons attribution noncommercial|"),
    ("cc-by-sa", "|creative commons attribution sharealike|"),
    ("cc0", "|cc0 1 0 universal|"),
)
#: Words that a text may have more or fewer than the passage between two key phrases.
SHIFT = 8

MATCHES = "array<struct<label: string, mention: boolean, start: long, stop: long, share: double>>"


@dataclass(frozen=True)
class Passage:
    label: str
    mention: bool
    words: np.ndarray  # numbers of vocabulary words
    phrases: list[tuple[int, np.ndarray]]  # place in the passage and words of each key phrase


@dataclass(frozen=True)
class Library:
    """The passages to look for, with each word as its number in their common vocabulary."""

    hashes: np.ndarray  # of the vocabulary, sorted
    passages: list[Passage]

    @classmethod
    def of(cls, mentions: Mapping[str, str], notices: Sequence[tuple[str, str]]) -> Library:
        texts = [(label, True, f"|{words}|") for label, words in mentions.items()] + [(label, False, words) for label, words in notices]
        vocabulary = np.unique(hashed_words(pa.array([words for _, _, words in texts], pa.string()))[0])
        passages = []
        for label, mention, marked in texts:
            hashes, counts = hashed_words(pa.array(marked.split("|"), pa.string()))
            words = np.searchsorted(vocabulary, hashes).astype(np.int32)
            # Every second part lies between bars.
            parts = list(accumulate(counts.tolist(), initial=0))
            phrases = [(parts[i], words[parts[i] : parts[i + 1]]) for i in range(1, len(counts), 2)]
            passages.append(Passage(label, mention, words, phrases))
        return cls(vocabulary, passages)

    def numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's words as vocabulary numbers, -1 for others and -2 after each text; and the n + 1 places between texts."""
        found, counts = [], np.zeros(len(texts), np.int64)
        for text, piece in _pieces(texts):
            hashes, sizes = hashed_words(piece)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found.append(np.where(self.hashes[at] == hashes, at, -1).astype(np.int32))
            counts[text : text + len(sizes)] += sizes
        places = np.concatenate([[0], np.cumsum(counts + 1)])
        words = np.full(places[-1], -2, np.int32)
        words[np.arange(counts.sum()) + np.repeat(np.arange(len(counts)), counts)] = np.concatenate(found) if found else []
        return words, places


def _pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` as given, or a single long one in pieces that end between words, with the number of the first text."""
    data, _ = byte_view(texts)
    if len(texts) != 1 or len(data) <= SLICE_BYTES:
        yield 0, texts
        return
    start, size = 0, SLICE_BYTES
    while start < len(data):
        # Bytes below the digit 0 belong to no word.
        breaks = np.flatnonzero(data[start : start + size] < 48)
        if start + size < len(data) and not len(breaks):
            size *= 2
            continue
        stop = start + int(breaks[-1]) + 1 if start + size < len(data) else len(data)
        yield 0, pa.array([data[start:stop].tobytes()], pa.binary())
        start, size = stop, SLICE_BYTES


def word_weights(documents: DataFrame, library: Library) -> np.ndarray:
    """Inverse document frequency of every vocabulary word, counted over the column ``text`` of all documents."""
    size = len(library.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(size, np.int64), 0
        for batch in text_slices(batches, "text"):
            words, places = library.numbered(batch.column("text"))
            known = np.flatnonzero(words >= 0)
            own = np.unique((np.searchsorted(places, known, "right") - 1) * size + words[known])
            seen += np.bincount(own % size, minlength=size)
            texts += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(np.append(seen, texts))], names=["word", "n"])

    counts = np.zeros(size + 1)
    for r in documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[r["word"]] = r["n"]
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5))


def _standing(phrase: np.ndarray, words: np.ndarray, postings: dict[int, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Where ``phrase`` stands in ``words``: places of its rarest words that agree, then word by word."""
    starts = None
    for i in np.argsort(-weights[phrase], kind="stable")[:2]:
        word = int(phrase[i])
        if word not in postings:
            postings[word] = np.flatnonzero(words == word)
        own = postings[word] - i
        starts = own if starts is None else np.intersect1d(starts, own, assume_unique=True)
        if not len(starts):
            return starts
    starts = starts[(starts >= 0) & (starts + len(phrase) <= len(words))]
    for i, word in enumerate(phrase):
        starts = starts[words[starts + i] == word]
    return starts


def _matches(passage: Passage, words: np.ndarray, places: np.ndarray, postings: dict[int, np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of the passage in ``words``, and the weighed share of its words that stand at their places."""
    (begin, first), *others = passage.phrases
    starts = _standing(first, words, postings, weights)
    stops = starts + len(first)
    text = np.searchsorted(places, starts, "right")
    for place, phrase in others:
        found = _standing(phrase, words, postings, weights)
        expected = starts + (place - begin)
        # The nearest place from SHIFT words too early on; it must follow the phrase before.
        at = np.searchsorted(found, np.maximum(expected - SHIFT, stops))
        next_one = np.append(found, 1 << 60)[at]
        kept = (next_one <= expected + SHIFT) & (np.searchsorted(places, next_one, "right") == text)
        starts, text, stops = starts[kept], text[kept], next_one[kept] + len(phrase)
    shares = np.zeros(len(starts))
    for i, word in enumerate(passage.words):
        at = np.clip(starts - begin + i, 0, len(words) - 1)
        shares += weights[word] * (words[at] == word)
    return starts, stops, np.clip(shares / weights[passage.words].sum(), 0, 1)


def find_licenses(
    documents: DataFrame, key: str = "doc_id", text: str = "text", mentions: Mapping[str, str] = MENTIONS, notices: Sequence[tuple[str, str]] = NOTICES
) -> DataFrame:
    """For each document ``key``, ``n_words`` and ``matches``, in the order of their starts.

    A match has the licence's ``label``, whether it is one of the ``mentions``
    (whose words stand consecutively) or a notice (whose key phrases stand in
    order, about as far apart as in the licence), the words it spans (from 0,
    ``stop`` not included), and the ``share`` of the passage's words, weighed by
    rarity, that stand at their places.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. Null and empty texts have no words and no matches. Rows are returned
    as often as given. A long text is held as four bytes a word.
    """
    library = Library.of(mentions, notices)
    given = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    weights = word_weights(given, library)
    sent = documents.sparkSession.sparkContext.broadcast((library, weights))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, weights = sent.value
        for batch in text_slices(batches, "text"):
            words, places = library.numbered(batch.column("text"))
            postings: dict[int, np.ndarray] = {}
            found = [_matches(passage, words, places, postings, weights) for passage in library.passages]
            which = np.repeat(np.arange(len(found)), [len(starts) for starts, _, _ in found])
            starts, stops, shares = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((which, starts))
            which, starts, stops, shares = which[order], starts[order], stops[order], shares[order]
            own = places[np.searchsorted(places, starts, "right") - 1]
            columns = {
                "label": pa.array([library.passages[i].label for i in which], pa.string()),
                "mention": pa.array([library.passages[i].mention for i in which], pa.bool_()),
                "start": pa.array(starts - own, pa.int64()), "stop": pa.array(stops - own, pa.int64()), "share": pa.array(shares, pa.float64()),
            }
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, places), pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.diff(places) - 1), lists], names=["key", "n_words", "matches"])

    kind = documents.schema[key].dataType.simpleString()
    return given.mapInArrow(scan, f"key {kind}, n_words long, matches {MATCHES}").withColumnRenamed("key", key)

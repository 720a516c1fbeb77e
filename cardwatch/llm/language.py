"""Language identification with error-correcting output codes over hashed byte n-grams.

Each language gets a codeword of +1 and -1. One binary classifier per codeword
bit learns to tell the languages that have +1 there from those that have -1.
A text belongs to the language whose codeword its bits fit best, so a few wrong
bits do no harm, and a text that fits two codewords alike is flagged ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from cardwatch.llm.textbytes import SLICE_BYTES, byte_view, text_slices

UNDETERMINED = "und"
#: Hashed features: byte n-grams of NGRAM bytes fall into so many.
FEATURES, NGRAM = 1 << 15, 3
#: Labelled documents to learn from: about this many, spread evenly over the languages.
TRAINING_DOCUMENTS = 20_000
#: A text whose two best languages are closer than this score is ambiguous.
LEAST_SCORE = 0.02


@dataclass(frozen=True)
class Classifier:
    """What identification needs: 32,768 weights per codeword bit, whatever the corpus size."""

    languages: list[str]
    codes: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # features x bits: log odds of +1 against -1
    trust: np.ndarray  # languages x bits: how often the bit is right on this language, scaled to sum to 1


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``count`` languages, as different from each other as can be had.

    Up to seven languages get every split of the languages in two as a column;
    more get the best of 50 random codes of 10 log2(count) columns.
    """
    if count <= 7:
        splits = [s for n in range(1, count) for s in combinations(range(count), n) if 0 in s]
        return np.array([[1 if i in s else -1 for s in splits or [(0,)]] for i in range(count)], np.float64).reshape(count, -1)
    random = np.random.default_rng(count)
    tries = (random.choice([-1.0, 1.0], (count, int(np.ceil(10 * np.log2(count))))) for _ in range(50))
    return max(tries, key=lambda c: -np.max(c @ c.T - np.eye(count) * 1e9))


def features(data: np.ndarray) -> np.ndarray:
    """The hashed n-gram that starts at each byte; ASCII other than letters counts as one space-like sign."""
    signs = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint32)
    size = max(0, len(signs) - NGRAM + 1)
    grams = np.zeros(size, np.uint32)
    for i in range(NGRAM):
        grams = grams * np.uint32(256) + signs[i : size + i]
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - 15)


def _texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of all texts in lower case, each with a space before and after, and the n + 1 places between texts.

    A single long text comes in several parts.
    """
    data, offsets = byte_view(pc.utf8_lower(texts))
    for start in range(0, max(len(data), 1), SLICE_BYTES) if len(texts) == 1 else [0]:
        stop = min(start + SLICE_BYTES, len(data)) if len(texts) == 1 else len(data)
        own = np.clip(offsets, start, stop) - start
        # One space between neighbours; the n-grams that reach over it into the next text are left out.
        spaced = np.full(stop - start + len(texts) + 1, 32, np.uint8)
        places = np.arange(stop - start) + np.repeat(np.arange(len(texts)), np.diff(own))
        spaced[places + 1] = data[start:stop]
        if start:
            spaced[0] = data[start - 1]
        if stop < len(data):
            spaced[-1] = data[stop]
        yield features(spaced)[places], own


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Per text and bit the mean log odds of its n-grams."""
    sums, sizes = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    for x, offsets in _texts(texts):
        filled = np.flatnonzero(np.diff(offsets))
        sizes += np.diff(offsets)
        if len(filled):
            for bit, own in enumerate(np.ascontiguousarray(weights.T)):
                sums[filled, bit] += np.add.reduceat(own[x], offsets[filled], dtype=np.float64)
    return sums / np.maximum(sizes, 1)[:, None]


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", documents: int = TRAINING_DOCUMENTS) -> Classifier:
    """Learn from the whole texts of about ``documents`` rows that have a text and a language.

    Languages with fewer rows than their even share give all of them. Rows are
    chosen by a hash of ``key``, so reruns learn from the same rows. What the
    driver gets are n-gram counts: at most 32,768 per language.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {r[language]: r["count"] for r in labelled.groupBy(language).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Classifier([], np.zeros((0, 1)), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1)))
    share = documents / len(languages)
    rates = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, share / sizes[name]))])
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.where(draw < rates[F.col(language)]).select(F.col(text).alias("text"), F.col(language).alias("language"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            names = batch.column("language").to_pylist()
            for x, offsets in _texts(batch.column("text")):
                for name, start, stop in zip(names, offsets[:-1], offsets[1:]):
                    totals[name] = totals.get(name, 0) + np.bincount(x[start:stop], minlength=FEATURES)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], names=["language", "feature", "n"])

    counts = np.zeros((len(languages), FEATURES))
    found = chosen.mapInArrow(count, "language string, feature long, n long").groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
    rows = pc.index_in(found.column("language").combine_chunks(), pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
    counts[rows, found.column("feature").to_numpy()] = found.column("n").to_numpy()

    codes = codewords(len(languages))
    shares = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    plus, minus = (codes > 0).astype(float), (codes < 0).astype(float)
    sides = [(side / np.maximum(side.sum(axis=0), 1)).T @ shares + 1e-12 for side in (plus, minus)]
    weights = np.log(sides[0] / sides[1]).T.astype(np.float32) if len(languages) > 1 else np.ones((FEATURES, codes.shape[1]), np.float32)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros_like(codes)
        seen = np.zeros(len(languages), np.int64)
        for batch in text_slices(batches, "text"):
            known = pc.index_in(batch.column("language"), pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
            np.add.at(right, known, _margins(batch.column("text"), weights) * codes[known] > 0)
            np.add.at(seen, known, 1)
        at = np.indices(right.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(right.ravel()), pa.array(seen[at[0]])], names=["row", "bit", "hits", "n"])

    judged = chosen.mapInArrow(judge, "row long, bit long, hits double, n long").groupBy("row", "bit").agg((F.sum("hits") / F.greatest(F.sum("n"), F.lit(1))).alias("trust"))
    trust = np.full(codes.shape, 1.0)
    for r in judged.collect():
        trust[r["row"], r["bit"]] = r["trust"]
    trust = np.maximum(trust, 0.01)
    return Classifier(languages, codes, weights, trust / trust.sum(axis=1, keepdims=True))


def identify(documents: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` appended.

    Only the text is looked at. ``lang_pred`` is one of the learned languages,
    or ``und`` with score 0 when the text is null or holds no letter (or when
    nothing was learned). The score compares the losses of the two best
    codewords: 0 when they fit alike, near 1 when only one does. A column of
    ``documents`` with one of the three names is replaced. A long text is read in
    parts, so it takes little more memory than its own size.
    """
    languages = classifier.languages
    sent = documents.sparkSession.sparkContext.broadcast((classifier.codes, classifier.weights, classifier.trust))

    def decide(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        codes, weights, trust = sent.value
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not languages:
            return pa.array([UNDETERMINED] * len(texts), pa.string()), np.zeros(len(texts))
        margins = _margins(texts, weights)
        # Logistic loss of each bit, weighed by how far that bit can be trusted for the language.
        losses = np.einsum("tlb,lb->tl", np.logaddexp(0, -3 * margins[:, None, :] * codes), trust)
        best = losses.argmin(axis=1)
        ordered = np.sort(losses, axis=1)
        second = ordered[:, 1] if ordered.shape[1] > 1 else np.full(len(losses), np.inf)
        score = np.where(letters, 1 - ordered[:, 0] / np.maximum(second, 1e-300), 0.0)
        names = pa.array(languages, pa.string()).take(pa.array(best))
        return pc.if_else(pa.array(letters), names, pa.scalar(UNDETERMINED)), np.clip(score, 0, 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            names, score = decide(batch.column("_text"))
            kept = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, names, pa.array(score), pa.array(score < LEAST_SCORE)], names=[*kept.schema.names, "lang_pred", "score", "ambiguous"])

    kept = documents.drop("lang_pred", "score", "ambiguous")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())])
    return kept.withColumn("_text", F.col(text)).mapInArrow(scan, schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training to measure accuracy on: one in five, by the CRC-32 of its key as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 0, F.lit(False))

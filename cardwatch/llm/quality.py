"""Text quality by perplexity: an interpolated modified Kneser-Ney model of trusted text's words.

The model predicts each word or punctuation mark from the two before it. Its
tables grow with the trusted text, so no task holds them. All that is known of
three words in a row meets by the middle one: how often they were seen, what
else follows the first two, and what else comes before the last two. Only how
readily a word follows others at all is counted over the whole text first.

The n-grams take more room than the texts. They are therefore never stored:
texts are scanned once for each of a few portions of the middle words, and a
portion's shuffle files are gone before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.textbytes import HashedBytes, byte_view, mixed, text_slices
from cardwatch.session import ensure_checkpoint_dir

#: Documents stay if their perplexity is at most this quantile of their language's trusted documents.
QUANTILE = 0.95
#: Sums of the same scores in another order differ by less than this share.
ROUNDING = 1e-9
#: Bytes of text whose n-grams a task deals out together.
COUNTED_BYTES = 4 << 20
#: Trusted words that a task holds at most, on average, and the bytes that a word takes at least, on average.
PART_GRAMS, WORD_BYTES = 1 << 20, 4
#: How many times texts are scanned, each time for other middle words.
PORTIONS = 3
#: The most common words are dealt out as numbers of two bytes; the last number stands for any other word.
COMMON = (1 << 16) - 1
#: What stands before and after a text, and before its start.
START, END, NONE = np.uint64(1), np.uint64(2), np.uint64(0)
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What rows hold that are not of a slice of judged texts: trusted triples, and counts of words.
TRUSTED, COUNTS = -1, -2
DEALT = "part long, slice long, middle binary, last binary, first binary, n binary"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of every job in this block as soon as the job ends."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)


class Slice(NamedTuple):
    """Every word of some texts with the two before it, as places in ``words``. A text's end is a word."""

    #: Hashes of the distinct words, in the order of their parts, and the hashes that say so.
    words: np.ndarray
    order: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    #: The number of each word's text.
    text: np.ndarray


def _triples(texts: pa.Array) -> Slice:
    """The words and punctuation marks of lower-cased texts, between each text's start and end."""
    between = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    strings = pc.list_flatten(between).dictionary_encode()
    # Punctuation is taken off the distinct strings only.
    split = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(strings.dictionary), r"([[:punct:]])", r" \1 "))
    words = pc.list_flatten(split)
    data, offsets = byte_view(words)
    filled = offsets[1:] > offsets[:-1]
    hashes = np.append(np.array([NONE, START, END]), HashedBytes(data).of(offsets[:-1][filled], offsets[1:][filled]))
    order, at, place = np.unique(mixed(hashes), return_index=True, return_inverse=True)
    none, start, end, *_ = place = place.astype(np.int32)
    ends = np.append(0, np.cumsum(filled))[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
    string = strings.indices.to_numpy()
    lengths = np.diff(ends)[string]
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    own = np.repeat(np.repeat(np.arange(len(texts), dtype=np.int32), pc.list_value_length(between).to_numpy()), lengths)
    signs = np.full(len(own) + 2 * len(texts), end)
    signs[np.arange(len(own)) + 2 * own + 1] = place[3:][np.repeat(ends[string], lengths) + within]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.bincount(own, minlength=len(texts)) + 2)
    starts = np.diff(text, prepend=-1) > 0
    signs[starts] = start
    at_word = np.flatnonzero(~starts)
    return Slice(hashes[at], order, np.where(starts[at_word - 1], none, signs[at_word - 2]), signs[at_word - 1], signs[at_word], text[at_word])


def _squeezed(values: np.ndarray) -> bytes:
    return len(raw := values.tobytes()).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _stretched(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), kind)


def _pack(places: np.ndarray, numbers: np.ndarray, words: np.ndarray) -> bytes:
    """The low bytes of all words' numbers, their high bytes, and the hashes of those that have no number of their own."""
    own = numbers[places]
    return _squeezed(np.concatenate([own.astype(np.uint8), (own >> 8).astype(np.uint8), words[places[own == COMMON]].view(np.uint8)]))


def _unpack(packed: bytes, length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes and numbers."""
    raw = _stretched(packed, np.uint8)
    numbers = raw[:length] | raw[length : 2 * length].astype(np.uint16) << 8
    words = np.append(common, np.zeros(COMMON + 1 - len(common), np.uint64))[numbers]
    words[numbers == COMMON] = raw[2 * length :].copy().view(np.uint64)
    return words, numbers


def _numbers(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    return _find(np.sort(common), np.argsort(common), words, COMMON).astype(np.uint16)


def _parts(order: np.ndarray, portion: int, parts: int) -> np.ndarray:
    """Where each of the portion's parts begins and ends among hashes in order: a part is a range of them."""
    return np.searchsorted((order >> np.uint64(32)) * np.uint64(parts * PORTIONS) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) + np.uint64(portion * parts))


def _deal(number: int, found: Slice, columns: list[np.ndarray], values: np.ndarray, edges: np.ndarray, numbers: np.ndarray) -> Iterator[tuple]:
    """A row for each part that has any ``values``: they and the packed words of ``columns``, of which the first says the part."""
    own = np.flatnonzero((columns[0] >= edges[0]) & (columns[0] < edges[-1]))
    own = own[np.argsort(columns[0][own], kind="stable")]
    ends = np.searchsorted(columns[0][own], edges)
    for i in np.flatnonzero(np.diff(ends)):
        these = own[ends[i] : ends[i + 1]]
        packed = [_pack(x[these], numbers, found.words) for x in columns]
        yield (int(i), number, *[*packed, None, None][:3], _squeezed(values[these]))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["part", "slice", "middle", "last", "first", "n"])


def _dealt_triples(trusted: DataFrame, portion: int, parts: int, common: np.ndarray) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", COUNTED_BYTES):
            found = _triples(batch.column("text"))
            if rows := [*_deal(TRUSTED, found, [found.middle, found.last, found.first], np.ones_like(found.text), _parts(found.order, portion, parts), _numbers(found.words, common))]:
                yield _batch(rows)

    return trusted.mapInArrow(scan, DEALT)


def _read(rows: list[dict], column: str, common: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(_unpack(row[column], len(_stretched(row["n"], np.int32)), common)[0] for row in rows)])


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(mixed(a) * np.uint64(5) + b)


class Known(NamedTuple):
    """What trusted texts have around some middle words."""

    #: Distinct triples in order, those of a text's first word included, their first two words, and how often each was seen.
    triples: np.ndarray
    contexts: np.ndarray
    whole: np.ndarray
    n: np.ndarray
    #: Each triple's pair of last words; the distinct pairs in order, their words, and after how many different words each was seen.
    ends: np.ndarray
    pairs: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    before: np.ndarray


def _known(rows: list[dict], common: np.ndarray) -> Known:
    first, middle, last = (_read(rows, column, common) for column in ("first", "middle", "last"))
    seen = np.concatenate([np.zeros(0, np.int32), *(_stretched(row["n"], np.int32) for row in rows)])
    triples, at, where = np.unique(_pair(_pair(first, middle), last), return_index=True, return_inverse=True)
    n = np.bincount(where, seen, len(at)).astype(np.int64)
    first, middle, last = first[at], middle[at], last[at]
    pairs, at, ends = np.unique(_pair(middle, last), return_index=True, return_inverse=True)
    # A text's first word has no two words before it; there a pair counts as often as it was seen.
    before = np.bincount(ends, np.where(first == NONE, n, 1), len(at)).astype(np.int64)
    return Known(triples, _pair(first, middle), first != NONE, n, ends, pairs, middle[at], last[at], before)


def _discounts(seen: dict[int, int]) -> np.ndarray:
    """What is taken from a count of 0, 1, 2, and 3 or more; it follows from how many n-grams were seen once to four times."""
    n1, n2, n3, n4 = (max(seen.get(i, 0), 1) for i in range(1, 5))
    scale = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(max(d, 0.05), 0.95 * i) for i, d in ((1, 1 - 2 * scale * n2 / n1), (2, 2 - 3 * scale * n3 / n2), (3, 3 - 4 * scale * n4 / n3)))])


class Model(NamedTuple):
    #: The trusted texts; their n-grams are counted again whenever texts are judged.
    trusted: DataFrame
    #: ``portion``, ``part``, ``size``, ``words`` and ``n``: in a portion's part, after how many middle words each word was seen (``size`` 1).
    counted: DataFrame
    #: ``word`` and ``n``: after how many different words each word was seen.
    words: DataFrame
    #: The most common words, the first most, and their ``n``.
    common: np.ndarray
    common_n: np.ndarray
    #: What is taken from the counts of words, pairs and triples.
    less: list[np.ndarray]
    #: The sum of all words' ``n``, and an unknown word's probability.
    total: int
    unknown: float
    #: How many n-grams are known.
    size: int
    #: Tasks for each portion.
    parts: int


def fit(trusted: DataFrame, text: str = "text") -> Model:
    """The model of the ``trusted`` texts."""
    spark = trusted.sparkSession
    ensure_checkpoint_dir(spark)
    trusted = trusted.select(F.col(text).alias("text"))
    size = trusted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, size // (WORD_BYTES * PORTIONS * PART_GRAMS))
    none = np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by(batches, "part"):
            known = _known([*rows], none)
            words, n = np.unique(known.last, return_counts=True)
            columns = [(words.view(np.int64), n)]
            for counts in (known.before, known.n[known.whole]):
                columns.append((np.arange(6), np.bincount(np.minimum(counts, 5), minlength=6)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * 3), pa.array([1, 2, 3]), pa.array([x for x, _ in columns], pa.list_(pa.int64())), pa.array([x for _, x in columns], pa.list_(pa.int64()))],
                names=["part", "size", "words", "n"],
            )

    portions = []
    with _shuffles_removed(spark):
        for portion in range(PORTIONS):
            dealt = _dealt_triples(trusted, portion, parts, none).repartition(parts, "part").sortWithinPartitions("part")
            portions.append(dealt.mapInArrow(count, "part long, size long, words array<long>, n array<long>").withColumn("portion", F.lit(portion)).checkpoint())
        counted = reduce(DataFrame.unionAll, portions)
        each = counted.select("size", F.explode(F.arrays_zip("words", "n")).alias("_")).select("size", F.col("_.words").alias("word"), F.col("_.n").alias("n"))
        words = each.where("size = 1").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
        seen: list[dict[int, int]] = [{}, {}, {}]
        for row in each.where("size > 1").groupBy("size", "word").agg(F.sum("n").alias("n")).collect():
            seen[row["size"] - 1][row["word"]] = row["n"]
        few = words.groupBy(F.least("n", F.lit(5)).alias("least")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
        seen[0] = {row["least"]: row["words"] for row in few}
        total, known = sum(row["n"] for row in few), sum(seen[0].values())
        most = words.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    less = [_discounts(x) for x in seen]
    taken = sum(less[0][min(n, 3)] * count for n, count in seen[0].items())
    common, n = most.column("word").to_numpy().view(np.uint64), most.column("n").to_numpy()
    unknown = taken / total / (known + 1) if total else 1.0
    return Model(trusted, counted, words, common, n, less, total or 1, float(unknown), sum(sum(x.values()) for x in seen), parts)


def _by(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """The rows of each key, one after the other, from batches sorted by it."""
    return groupby((row for batch in batches for row in batch.to_pylist()), itemgetter(key))


def _dealt_counts(model: Model, portion: int) -> DataFrame:
    """The ``n`` of less common words, for every part where trusted texts have them and for the part that they belong to."""
    parts = model.parts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, words, n = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("part", "word", "n"))
            order = np.argsort(mixed(words.view(np.uint64)) if (own := len(part) and part[0] < 0) else part)
            ends = _parts(mixed(words[order].view(np.uint64)), portion, parts) if own else np.searchsorted(part[order], np.arange(parts + 1))
            if rows := [(int(i), COUNTS, None, _squeezed(words[order[ends[i] : ends[i + 1]]]), None, _squeezed(n[order[ends[i] : ends[i + 1]]].astype(np.int32))) for i in np.flatnonzero(np.diff(ends))]:
                yield _batch(rows)

    rare = model.words.where(F.col("n") <= (int(model.common_n.min()) if len(model.common) == COMMON else 0))
    there = model.counted.where((F.col("portion") == portion) & (F.col("size") == 1)).select("part", F.explode("words").alias("word"))
    own = rare.select(F.lit(-1).cast("long").alias("part"), "word", "n")
    return there.join(rare, "word").select("part", "word", "n").mapInArrow(pack, DEALT).unionAll(own.mapInArrow(pack, DEALT))


def _find(table: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The value of each ``wanted`` key of the sorted ``table``."""
    place = np.searchsorted(table, wanted)
    return np.where(np.append(table, NONE)[place] == wanted, np.append(values, missing)[place], missing)


def _rests(keys: np.ndarray, n: np.ndarray, less: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct contexts, what share of their counts is left to others, and for each count its own share and its context's rest."""
    contexts, where = np.unique(keys, return_inverse=True)
    taken, total = less[np.minimum(n, 3)], np.bincount(where, n, len(contexts))
    rest = np.bincount(where, taken, len(contexts)) / total
    return contexts, rest, (n - taken) / total[where], rest[where]


def perplexities(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` without ``text``, with ``perplexity`` per word of the whole text appended."""
    spark, parts, common, total, unknown, less = documents.sparkSession, model.parts, model.common, model.total, model.unknown, model.less
    common_n = model.common_n
    share_of = lambda n: (n - less[0][np.minimum(n, 3)]) / total + unknown

    def scan(portion: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches, "text", COUNTED_BYTES), task):
            found = _triples(batch.column("text"))
            edges, numbers = _parts(found.order, portion, parts), _numbers(found.words, common)
            lengths = np.bincount(found.text, minlength=len(batch)).astype(np.int32)
            rows = [(number % parts, number, None, None, batch.column("_text").to_numpy().tobytes(), lengths.tobytes())]
            rows += _deal(number, found, [found.middle, found.last, found.first], found.text, edges, numbers)
            rare = np.flatnonzero(numbers[found.last] == COMMON)
            rows += _deal(number, found, [found.last[rare]], found.text[rare], edges, numbers)
            yield _batch(rows)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sum of each text's logarithms in a part; what is known of the texts themselves goes through."""
        names = ["slice", "texts", "sums", "words"]
        common_logs = np.append(np.log(share_of(common_n)), np.zeros(COMMON + 1 - len(common)))
        for _, rows in _by(batches, "part"):
            # What trusted texts have comes first. Judged texts follow in slices, of which a task holds a few at a time.
            given, judged = [], None
            for judged in rows:
                if judged["slice"] >= 0:
                    break
                given.append(judged)
            counts = [row for row in given if row["slice"] == COUNTS]
            words, at = np.unique(np.concatenate([common, *(_stretched(row["last"], np.uint64) for row in counts)]), return_index=True)
            shares = share_of(np.concatenate([common_n, *(_stretched(row["n"], np.int32) for row in counts)])[at])
            known = _known([row for row in given if row["slice"] == TRUSTED], common)
            # A word's own share is added for every word, known or not. The gains say how much more likely the words before make it.
            share = _find(words, shares, known.last, unknown)
            middles, rest, own, left = _rests(known.middle, known.before, less[1])
            pair_shares = own + left * share
            pair_gains, middle_gains = np.log(pair_shares / share), np.log(rest)
            whole, ends = known.whole, known.ends[known.whole]
            contexts, rest, own, left = _rests(known.contexts[whole], known.n[whole], less[2])
            triples, gains, context_gains = known.triples[whole], np.log((own + left * pair_shares[ends]) / share[ends]), np.log(rest)
            for row in chain([judged], rows):
                if row["slice"] < 0:
                    continue
                if row["middle"] is None:
                    yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip((row["slice"], row["first"], None, row["n"]), kinds)], names=names)
                    continue
                n = _stretched(row["n"], np.int32)
                middle = _unpack(row["middle"], len(n), common)[0]
                if row["last"] is None:
                    found = np.log(_find(words, shares, middle, unknown))
                else:
                    last, numbers = _unpack(row["last"], len(n), common)
                    first = _unpack(row["first"], len(n), common)[0]
                    context = _pair(first, middle)
                    found = _find(triples, gains, _pair(context, last), np.nan)
                    new = np.flatnonzero(np.isnan(found))
                    shorter = _find(known.pairs, pair_gains, _pair(middle[new], last[new]), np.nan)
                    shorter = np.where(np.isnan(shorter), _find(middles, middle_gains, middle[new], 0.0), shorter)
                    found[new] = _find(contexts, context_gains, context[new], 0.0) + shorter
                    found += common_logs[numbers]
                sums = np.bincount(n, found)
                texts = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip((row["slice"], texts.astype(np.int32).tobytes(), sums[texts].tobytes(), None), kinds)], names=names)

    kinds = [pa.int64(), *[pa.binary()] * 3]

    def total_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's sum over the parts. Texts are numbered within their slice."""
        for _, parts_of in _by(batches, "slice"):
            rows = [*parts_of]
            own = next(row for row in rows if row["words"] is not None)
            sums = np.zeros(len(own["words"]) // 4)
            for row in rows:
                if row["sums"] is not None:
                    sums[np.frombuffer(row["texts"], np.int32)] += np.frombuffer(row["sums"])
            columns = [np.frombuffer(own["texts"], np.int64), sums, np.frombuffer(own["words"], np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["_text", "score", "words"])

    given = documents.withColumn("_text", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    texts, portions = given.select(F.col(text).alias("text"), "_text"), []
    with _shuffles_removed(spark):
        for portion in range(PORTIONS):
            judged = texts.mapInArrow(partial(scan, portion), DEALT)
            met = judged.unionAll(_dealt_triples(model.trusted, portion, parts, common)).unionAll(_dealt_counts(model, portion))
            sums = met.repartition(parts, "part").sortWithinPartitions("part", "slice").mapInArrow(add, "slice long, texts binary, sums binary, words binary")
            totals = sums.repartition("slice").sortWithinPartitions("slice").mapInArrow(total_of, "_text long, score double, words int")
            # Copies of a text have the same sum.
            portions.append(totals.groupBy("_text").agg(F.min("score").alias("score"), F.min("words").alias("words")).checkpoint())
    scores = reduce(DataFrame.unionAll, portions).groupBy("_text").agg(F.exp(-F.sum("score") / F.min("words")).alias("perplexity"))
    return given.drop(text).join(scores, "_text").drop("_text")


def judge(
    documents: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", quantile: float = QUANTILE
) -> DataFrame:
    """``key``, ``language``, ``perplexity``, ``threshold`` and ``keep`` for every document.

    The model learns from four fifths of the ``trusted`` documents. The
    threshold is the ``quantile`` of the others' perplexities
    in the document's language, or in all languages where there are none (a null
    language is one of its own). A null text is an empty one. Without trusted
    documents to measure, everything is kept.
    """
    measured = F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 0, F.lit(False))
    model = fit(trusted.where(~measured), text)
    rows = lambda given, judged: given.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"), F.lit(judged).alias("judged"))
    scored = perplexities(rows(documents, True).unionAll(rows(trusted.where(measured), False)), model).checkpoint()
    known = scored.where("not judged")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    own = known.groupBy(F.coalesce("language", F.lit("")).alias("group")).agg(limit.alias("own"))
    overall = known.agg(limit).first()[0]
    scored = scored.where("judged").withColumn("group", F.coalesce("language", F.lit(""))).join(own, "group", "left")
    threshold = F.coalesce("own", F.lit(overall).cast("double"))
    return scored.select(
        F.col("key").alias(key), F.col("language").alias(language), "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold * (1 + ROUNDING), F.lit(True)).alias("keep")
    )

"""Corpus operators against brute force, on small rows made up here: nulls, empty texts, ties and repeated rows included."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, extraction, fmindex, language, mixing, quality, repeats, revisits, simhash, tokenfile, vectors
from cardwatch.session import ensure_checkpoint_dir

WORDS = "river stone lamp window paper green quiet morning letter garden table winter music silver road".split()
DOCUMENT = "doc_id long, text string, lang string, source string, size int"


def made_up_texts():
    random = np.random.default_rng(5)
    prose = [" ".join(random.choice(WORDS, n)) for n in (3, 40, 200, 200, 900)]
    shared = " ".join(random.choice(WORDS, 90))
    return [*prose, prose[3], prose[3] + " end", prose[4][:2000] + " change " + prose[4][2000:], shared, "Start " + shared + " stop", "a b " * 300, "", None, None, "¿Qué? ÉTÉ!", "123 456"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", [None, "a", "b"][i % 3], 7) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_repeated_passages(documents, nothing):
    texts = [(text or "").encode() for text in made_up_texts()]
    counts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    got = {r.doc_id: r for r in repeats.cut_repeats(documents).collect()}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if counts[text[at : at + 400]] > 1:
                gone[at : at + 400] = True
        assert bytes(got[i].kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(s.stop - s.start for s in got[i].spans) == gone.sum()
    assert repeats.cut_repeats(nothing).count() == 0


def test_a_repeated_row_keeps_nothing(spark):
    random = np.random.default_rng(8)
    texts = [" ".join(random.choice(WORDS, 400))[:size] for size in (500, 2000)]
    rows = [(i, text, "en", "s", 1) for i, text in enumerate(texts)]
    got = repeats.cut_repeats(spark.createDataFrame([*rows, (5, "x" * 90, "en", "s", 1), *rows], DOCUMENT)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in got) == [(0, 0), (0, 0), (1, 0), (1, 0), (5, 90)]


def test_a_shared_passage_goes_from_400_bytes_on(spark):
    random = np.random.default_rng(9)
    own = ["".join(random.choice(list("abcdefgh "), 300)) for _ in range(4)]
    short, long = ("".join(random.choice(list("ijklmnop "), size)) for size in (399, 400))
    # Marks around the passages, so that they can't go on alike by chance.
    rows = [(i, f"{own[i]}{i}{passage}{i}", "en", "s", 1) for i, passage in enumerate([short, short, long, long])]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in repeats.cut_repeats(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {0: [], 1: [], 2: [(301, 701)], 3: [(301, 701)]}


def by_definition(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("leaf", [2048, 3])
def test_simhash_groups(documents, nothing, leaf):
    prints = [by_definition(text) if text != "¿Qué? ÉTÉ!" else None for text in made_up_texts()]
    got = {r.doc_id: r for r in simhash.near_copies(documents, leaf=leaf).collect()}
    prints = [int(got[i].fingerprint, 16) if p is None else p for i, p in enumerate(prints)]
    assert [int(got[i].fingerprint, 16) for i in range(len(prints))] == prints
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got[i].component_id for i in range(len(prints))] == group
    assert simhash.near_copies(nothing).count() == 0


def test_fm_index_finds_every_occurrence():
    random = np.random.default_rng(2)
    text = random.integers(1, 4, 500)
    phrases = random.integers(1, 5, (40, 5))
    low, high = fmindex.FmIndex(text).search(phrases, np.full(40, 5))
    for phrase, a, b in zip(phrases, low, high):
        assert sorted(fmindex.FmIndex(text).locate(np.arange(a, b))) == [i for i in range(496) if (text[i : i + 5] == phrase).all()]


def test_benchmark_passages(spark, documents, nothing):
    texts = made_up_texts()
    items = [("x", " ".join(texts[3].upper().split()[20:35])), ("y", "change"), ("z", None), (None, texts[0])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(documents, benchmark).collect()}
    assert [i for i in got if "x" in got[i]["items"]] and all(texts[3] in texts[i] for i in got if "x" in got[i]["items"])
    assert [i for i in got if "y" in got[i]["items"]] == [7]
    assert got[12].n_words == 0 and not got[12].spans
    assert (20, 35) in [tuple(s) for s in got[3].spans] or any(s.start <= 20 and s.stop >= 35 for s in got[3].spans)
    assert decontamination.find_passages(nothing, benchmark).count() == 0


def test_mix_reaches_targets(spark, nothing):
    rows = [(i, "w " * (1 + i % 50), "en", [None, "a", "b", "c"][i % 4], 1) for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCUMENT)).collect()
    for source in (None, "a", "b", "c"):
        own = [r for r in mixed if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 25
        assert max(r.copies for r in own) <= 2
    assert mixing.mix(nothing).count() == 0


def test_mix_with_clashing_names_and_empty_texts(spark):
    """Weights favour good documents; extra columns named like the operator's own stay as they are."""
    rows = [(i, "w " * (i % 7), "a" if i % 2 else "b", i, "e", 3.5) for i in range(700)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, cut long, epochs string, weight double")
    weights = spark.createDataFrame([(i, 50.0 if i % 3 else 1.0) for i in range(700)] + [(None, 2.0)], "doc_id long, weight double")
    mixed = mixing.mix(documents, weights, share=1.2).collect()
    assert sorted((r.doc_id, r.text, r.source, r.cut, r.epochs, r.weight) for r in mixed) == sorted(rows)
    assert max(r.copies for r in mixed) == 2
    twice = lambda good: np.mean([r.copies > r.target // r.source_size for r in mixed if r.size and bool(r.doc_id % 3) == good and r.target < 2 * r.source_size])
    assert twice(True) > twice(False) + 0.2


def test_packed_ids_round_trip():
    random = np.random.default_rng(3)
    for count in (0, 1, 128, 129, 3000):
        for most in (1, 300, 49_408, 2**32):
            ids = random.integers(0, most, count).astype(np.uint32)
            ids[random.random(count) < 0.03] = most - 1
            assert np.array_equal(tokenfile.unpack(tokenfile.pack(ids)), ids)


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, tmp_path):
    import os

    from tokenizers import Tokenizer

    rules = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    odd = [(100, "it's we'RE 'ready foo<|endoftext|>bar.", "en", "a", 1), (101, "≠. é! Á*** —.a.b,c ²x. 12a3", "en", "a", 1)]
    rows = documents.union(spark.createDataFrame(odd, DOCUMENT))
    tokenfile.write_tokens(rows, str(tmp_path / "ids"), rules)
    got, start = sorted(tokenfile.read_tokens(spark, str(tmp_path / "ids")).collect()), 0
    for found, row in zip(got, sorted(rows.collect()), strict=True):
        ids = Tokenizer.from_str(rules).encode(row.text or "", add_special_tokens=False).ids + [2]
        assert tuple(found) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_ids_stay_with_words_whose_letters_the_tokenizer_expands():
    import os

    from tokenizers import Tokenizer

    rules = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    texts = ["river \u0130stanbul stone", "\u092a\u095c\u0928 lamp", "\u0130\u0130 \ufb01ne \u095c window"]
    ids, counts = tokenfile.WordEncoder(rules).encode(pa.array(texts))
    expected = [Tokenizer.from_str(rules).encode(text, add_special_tokens=False).ids for text in texts]
    assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_tasks_that_write_the_same_files_encode_each_word_once(monkeypatch):
    import os

    from tokenizers import Tokenizer

    rules = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    encoded, encode_parts = [], tokenfile.WordEncoder._encode_parts

    def counted(self, parts):
        encoded.extend(parts.to_pylist())
        return encode_parts(self, parts)

    monkeypatch.setattr(tokenfile.WordEncoder, "_encode_parts", counted)
    for text in ("river stone.", "stone. lamp river"):
        ids, _ = tokenfile.worker_encoder(rules, "some files").encode(pa.array([text]))
        assert ids.tolist() == Tokenizer.from_str(rules).encode(text, add_special_tokens=False).ids
    assert sorted(encoded) == ["", ".", "lamp", "river", "stone"]
    tokenfile.worker_encoder(rules, "other files").encode(pa.array(["lamp"]))
    assert encoded.count("lamp") == 2


def test_near_vectors(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.1 * random.standard_normal(16)).tolist(), i % 2) for i in range(120)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None), (204, rows[0][1], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_rows=8).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i < 200 or i == 204}
    labels = {i: label for i, _, label in rows}
    links = {i: {j for j in unit if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    found, there = sum(r.n_links for r in got.values()), sum(map(len, links.values()))
    assert 0.98 * there <= found <= there and there > 100
    assert all(got[i].n_links == 0 and got[i].kept for i in (200, 201, 202, 203))


def test_language_of_held_out_texts(spark):
    random = np.random.default_rng(6)
    kinds = {"xa": "bado gumi reno taku".split(), "xb": "scherz pfund licht wachs".split(), "xc": "queue jouer mieux voix".split()}
    rows = [(i, " ".join(random.choice(kinds[k], 20)), k, "s", 1) for i in range(90) for k in [sorted(kinds)[i % 3]]]
    table = spark.createDataFrame([*rows, (900, None, "xa", "s", 1), (901, "12 !?", "xa", "s", 1)], DOCUMENT)
    got = {r.doc_id: r for r in language.identify(table, language.fit(table.where(~language.held_out()))).collect()}
    assert all(got[i].lang_pred == k for i, _, k, _, _ in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[900].score == 0


def margins_by_definition(text, weights):
    data = f" {text or ''} ".lower().encode()
    signs = [b if b >= 128 or 97 <= b <= 122 else 32 for b in data]
    grams = [(signs[i] << 16) + (signs[i + 1] << 8) + signs[i + 2] for i in range(len(signs) - 2)]
    places = [(gram * 2654435761 % 2**32) >> 17 for gram in grams]
    return weights[places].mean(axis=0, dtype=np.float64) if places else np.zeros(weights.shape[1])


def test_language_features_of_texts_read_together_and_in_parts():
    weights = np.random.default_rng(1).normal(size=(language.FEATURES, 3))
    texts = ["", "ab c", None, "x", "", "Élan, 12!", ""]
    long_text = "Wörter und mehr " * 70_000
    for own in (texts, [long_text], [""], [None]):
        want = np.array([margins_by_definition(text, weights) for text in own])
        assert language._margins(pa.array(own, pa.string()), weights) == pytest.approx(want, abs=1e-9)


def test_quality_tells_noise_from_prose(spark):
    random = np.random.default_rng(7)
    prose = [(i, " ".join(random.choice(WORDS, 60)), "en", "s", 1) for i in range(80)]
    noise = [(1000, "#$% QX ZZ! " * 30, "en", "s", 1), (1001, None, None, "s", 1)]
    trusted = spark.createDataFrame(prose[:60], DOCUMENT)
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(prose + noise, DOCUMENT), trusted).collect()}
    assert all(got[i].keep for i in range(80)) and not got[1000].keep


def test_quality_tells_word_order(spark):
    line = " ".join(WORDS)
    shuffled = " ".join(WORDS[::-1])
    trusted = spark.createDataFrame([(i, f"{line} " * (2 + i % 3), "en", "s", 1) for i in range(60)], DOCUMENT)
    rows = [(100, f"{line} {line}", "en", "s", 1), (101, f"{shuffled} {shuffled}", "en", "s", 1)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, DOCUMENT), trusted).collect()}
    assert got[100].keep and not got[101].keep


def kneser_ney_perplexity(trusted, text):
    """The textbook recursion over dictionaries."""
    triples, pairs = (Counter(tuple(w[i : i + n]) for t in trusted for w in [["<", *t.split(), ">"]] for i in range(len(w) - n + 1)) for n in (3, 2))
    before = Counter(t[1:] for t in triples)
    pairs = {p: before.get(p, n) for p, n in pairs.items()}
    levels = [{(w,): n for w, n in Counter(p[1] for p in pairs).items()}, pairs, triples]

    def taken(level, n):
        n1, n2, n3, n4 = (max(list(level.values()).count(i), 1) for i in range(1, 5))
        d, i = n1 / (n1 + 2 * n2), min(n, 3)
        return min(max(i - (i + 1) * d * (n2 / n1, n3 / n2, n4 / n3)[i - 1], 0.05), 0.95 * i)

    def share(gram):
        if not gram:
            return 1 / (len(levels[0]) + 1)
        level = levels[len(gram) - 1]
        beside = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not beside:
            return share(gram[1:])
        own = level[gram] - taken(level, level[gram]) if gram in level else 0
        return (own + sum(taken(level, n) for n in beside) * share(gram[1:])) / sum(beside)

    assert abs(sum(share(("a", "b", w)) for w in (*(g[0] for g in levels[0]), "unknown")) - 1) < 1e-9
    words = ["<", *text.split(), ">"]
    return np.exp(-np.mean([np.log(share(tuple(words[max(0, i - 2) : i + 1]))) for i in range(1, len(words))]))


def test_quality_perplexity_by_definition(spark):
    trusted = ["a b a c", "a b b", "c a b", "b", "a b a b a c c", ""]
    texts = ["a", "a b a c", "b b", "a zzz b", "", "c c a b a", "a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: r.perplexity for r in quality.perplexities(rows, quality.fit(spark.createDataFrame([(t,) for t in trusted], "text string"))).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx([kneser_ney_perplexity(trusted, t) for t in texts])


def test_quality_adds_up_over_parts_of_the_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "PART_GRAMS", 2)
    trusted = [" ".join(WORDS[i:] + WORDS[:i]) for i in range(4)]
    texts = [*trusted, " ".join(WORDS[::-1]), "", "zzz", trusted[0]]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    model = quality.fit(spark.createDataFrame([(t,) for t in trusted], "text string"))
    assert model.size > 20
    got = {r.i: r.perplexity for r in quality.perplexities(rows, model).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx([kneser_ney_perplexity(trusted, t) for t in texts])


def test_quality_keeps_no_ngrams_on_disk(spark):
    words = np.random.default_rng(3).integers(0, 400, (40, 1000))
    texts = [(i, " ".join(f"word{x}" for x in row), "en", "s", 1) for i, row in enumerate(words)]
    rows = spark.createDataFrame(texts, DOCUMENT)
    ensure_checkpoint_dir(spark)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(file.stat().st_size for file in folder.rglob("part-*"))
    before = stored()
    assert quality.judge(rows, rows).count() == len(texts)
    assert 0 < stored() - before < sum(len(text[1]) for text in texts)


def test_main_text_leaves_the_template_out(spark):
    page = "<html><head><title>T</title><script>x='<p>'</script></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>{0}</h1><p>Text &amp; <b>more</b>  of {0}.<p>Last {0}</article><aside>Other</aside><div id=comments>Nice!</div><footer>(c)</footer></body></html>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [(8, None, None), (9, "::", "plain <i>te</i>xt")]
    got = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"{i} Text & more of {i}. Last {i}" for i in range(8))
    assert got[8] == "" and got[9] == "plain text"


def test_main_text_keeps_heading_and_lead_beside_the_body(spark):
    body = " ".join(WORDS)
    page = "<body><nav>Home</nav><article><h1>Title {0}</h1><p>Lead {0}</p><div class=body><p>{1} {0}</p></div></article><div class=box>All news</div></body>"
    rows = [(i, f"http://{'a' if i < 8 else 'b'}.example/", page.format(i, body)) for i in range(9)]
    got = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i} Lead {i} {body} {i}" for i in range(8))
    assert got[8] == f"Title 8 Lead 8 {body} 8 All news"


def test_main_text_is_not_hidden_by_names(spark):
    story = " ".join(WORDS)
    pages = {
        f"<div class='content has-sidebar'><p>{story}</div>": story,
        f"<main class='no-sidebar'><p>{story}</main><div class='sidebar'>Other</div>": story,
        f"<article class='post comments-open comment'><p>{story}</article>": story,
        f"<form id=page><div class='widget'><p>{story}</div><div class=ad>Buy</div></form>": story,
        f"<article>Short</article><div id=comments>{story}</div>": "Short",
        f"<div class=widget><main>Short</main></div><p>{story}": f"Short {story}",
        f"<article><div class=header><h1>Title</h1></div><p>{story}<div class=share>Send</div></article>": f"Title {story}",
    }
    rows = [(i, f"http://{i}.example/", f"<html><body>{html}</body></html>") for i, html in enumerate(pages)]
    got = {r.page_id: r.text for r in extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(len(pages))] == list(pages.values())


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://www.A.example/p/?b=2&a=1", 10, 200, {"ETag": '"v1"', "etag": '"v0"', "Content-Type": "text/html"}, "d1", 5),
        (2, "https://a.example:443/p?a=1&b=2#top", 9000, 304, {"etag": 'W/"v1"', "Content-Type": "x"}, None, None),
        (3, "a.example/p?a=1&b=2", 9100, 200, {"ETag": '"v2"'}, "d2", 6),
        (4, "a.example/p?a=1&b=2", 9101, 304, {"ETag": '"v1"'}, None, None),
        (5, "a.example/p?a=1&b=2", 10, 304, {"ETag": '"v1"'}, None, None),
        (6, None, None, 304, None, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, at long, status int, headers map<string,string>, digest string, length long")
    got = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    assert [got[i].outcome for i in range(1, 7)] == ["response", "resolved", "response", "changed", "missing", "missing"]
    assert (got[2].source_id, got[2].digest, got[2].headers) == (1, "d1", {"etag": 'W/"v1"', "content-type": "text/html"})

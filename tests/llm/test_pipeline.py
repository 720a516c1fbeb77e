"""The pipeline's stages on a small corpus made up here, with nulls, repeated rows, an empty table and columns of clashing names."""

import zlib

import numpy as np
import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cut string, epochs int, row int, component_id long, spans string, lang_pred string"
ENGLISH = "river stone lamp window paper green quiet morning letter garden table winter music silver road".split()
GERMAN = "schwarz brücke größe zwischen nächste straße frühling schöne wünsche müde gäste plötzlich zwölf schnee".split()
COPY, LEAK, DIGITS, NULL, NO_ID = 1000, 1001, 1002, 1003, None
PASSAGE = "seven pale otters carried copper kettles across frozen harbour bridges before dawn"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    random = np.random.default_rng(11)
    texts = [" ".join(random.choice((ENGLISH, GERMAN)[i % 2], 80)) for i in range(120)]
    rows = [(i, text, ("en", "de")[i % 2], "abc"[i % 3]) for i, text in enumerate(texts)]
    rows += [(COPY, texts[0], "en", "a"), (LEAK, f"{texts[2][:200]} {PASSAGE} {texts[4][:200]}", "en", "b")]
    rows += [(DIGITS, "12 34 56", None, "a"), (NULL, None, None, None), (NO_ID, texts[7] + " " + texts[9], "de", None), rows[5], rows[5]]
    folder = str(tmp_path_factory.mktemp("corpus"))
    whole = [(*row, len(row[1] or ""), "x", 3, 4, 5, "y", "fr") for row in rows]
    spark.createDataFrame(whole, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


def left(spark, corpus, docs, stage):
    out = STAGES[stage](spark, docs, corpus)
    assert out.schema.names == docs.schema.names
    return sorted((r.doc_id for r in out.collect()), key=lambda i: (i is None, i))


def test_documents_without_a_language_go(spark, corpus, docs):
    kept = left(spark, corpus, docs, "language ID")
    assert not {DIGITS, NULL} & set(kept) and len(kept) >= 0.95 * (docs.count() - 2) and kept.count(5) == 3


def test_one_of_each_group_of_copies_stays(spark, corpus, docs):
    kept = left(spark, corpus, docs, "SimHash near-dedup")
    assert COPY not in kept and {0, LEAK, NULL, NO_ID} <= set(kept)


def test_only_contaminated_documents_go(spark, corpus, docs):
    kept = left(spark, corpus, docs, "benchmark decontamination")
    assert LEAK not in kept and len(kept) == docs.count() - 1


def test_mix_takes_no_document_more_than_twice(spark, corpus, docs):
    kept = left(spark, corpus, docs.dropDuplicates(["doc_id"]).where("doc_id < 1000"), "source mixing")
    assert max(kept.count(i) for i in set(kept)) <= 2 and 1.3 * 120 < len(kept) < 1.7 * 120


def test_token_files_hold_every_row(spark, corpus, docs):
    rows = STAGES["token files"](spark, docs, corpus).collect()
    assert len(rows) == docs.count()
    end = (2).to_bytes(4, "little")
    assert [(r.n_tokens, r.ids_crc32) for r in rows if r.doc_id == NULL] == [(1, zlib.crc32(end))]


def test_whole_pipeline(spark, corpus):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()}
    assert len(kept) > 80 and not kept & {COPY, LEAK, DIGITS, NULL}


def test_empty_corpus_passes_every_stage(spark, corpus, docs):
    nothing = docs.limit(0)
    for name in STAGES:
        assert STAGES[name](spark, nothing, corpus).count() == 0

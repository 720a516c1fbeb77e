"""Hard negatives, whitening and licence scans against plain versions, on small rows made up here."""

import math
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm.covertree import CoverTree
from cardwatch.llm.licenses import MENTIONS, find_licenses
from cardwatch.llm.negatives import hard_negatives
from cardwatch.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, label int, tree string, x int"


def made_up_vectors():
    """Clusters with copies and ties, and rows that take no part."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + random.normal(size=6) * (0.3 if i % 3 else 0)).round(2).tolist(), i % 5) for i in range(300)]
    odd = [None, [], [0.1, None, 0.2, 0.3, 0.4, 0.5], [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0]]
    rows += [(300 + i, vector, 1) for i, vector in enumerate(odd)]
    return [(*row, "t", 1) for row in [*rows, (310, [1.0] * 6, None), (311, [0.0] * 6, 2)]]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(), VECTORS)


def is_usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def test_cover_tree_finds_the_largest_products_in_a_window():
    random = np.random.default_rng(1)
    centres = random.integers(-50, 50, (20, 8))
    points = (centres[random.integers(0, 20, 2000)] + random.integers(-3, 4, (2000, 8))).astype(float)
    points[500:900] = points[0]
    tree, queries = CoverTree(points), points[::50]
    assert sorted(np.concatenate([[0], *tree.children.values()])) == list(range(2000))
    products = queries @ points.T
    high = np.median(products, axis=1)
    low = high * 0.5
    query, point, product = tree.largest(queries, low, high, lambda q, p: np.ones((len(q), len(p)), bool), 3)
    for i in range(len(queries)):
        fits = [j for j in range(2000) if low[i] <= products[i, j] <= high[i]]
        want = sorted(fits, key=lambda j: (-products[i, j], j))[:3]
        assert point[query == i].tolist() == want and product[query == i].tolist() == products[i, want].tolist()


def test_many_queries_share_a_bounded_amount_of_memory():
    random = np.random.default_rng(2)
    points = random.integers(-50, 50, (4000, 64)).astype(float)
    tree, queries = CoverTree(points), points[random.integers(0, 4000, 10_000)]
    limit = np.full(len(queries), np.inf)
    tracemalloc.start()
    query, _, product = tree.largest(queries, -limit, limit, lambda q, p: np.ones((len(q), len(p)), bool), 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert query.tolist() == list(range(10_000)) and peak < 250e6
    assert product[::500].tolist() == (queries[::500] @ points.T).max(axis=1).tolist()


@pytest.mark.parametrize("tree_rows, block_anchors", [(8192, 16_384), (40, 7)])
def test_hard_negatives(vectors, tree_rows, block_anchors):
    rows = [(i, np.floor(256 * np.array(v)), label) for i, v, label, *_ in made_up_vectors() if is_usable(v) and label is not None]
    want = set()
    for anchor, a, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(a @ v), i, other == label) for i, v, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            below = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            want |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(below, 1)}
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, tree_rows=tree_rows, block_anchors=block_anchors).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_whitened_vectors(vectors):
    rows = {i: np.floor(64 * np.array(v)).astype(np.int64) + 1_000_000 for i, v, *_ in made_up_vectors() if is_usable(v)}
    fitted = np.unique(list(rows.values()), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov((fitted - 1_000_000).T, bias=True))
    got = whiten(vectors, components=4).collect()
    assert len(got) == 4 * len(rows)
    signs = {}
    for r in got:
        assert r.n == n and r.deviation == int(((n * rows[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-9
        want = (rows[r.vec_id] - sums / n) @ directions[:, -r.component] / math.sqrt(variances[-r.component])
        sign = signs.setdefault(r.component, 1 if want * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-6)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum())


def test_whitening_where_vectors_do_not_vary(spark):
    rows = [(i, [float(i % 3), 1.0], 0, "t", 1) for i in range(9)] + [(9, [1.0], 0, "t", 1)]
    got = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, VECTORS)).collect()}
    assert len(got) == 18 and got[0, 1].n == 3 and got[0, 1].explained == pytest.approx(1)
    assert all(got[i, 2].whitened is None and got[i, 2].explained == 0 for i in range(9))


def test_vector_operators_on_nothing(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert whiten(nothing).count() == 0 and hard_negatives(nothing, F.lit(True)).count() == 0


PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction'
)


def made_up_texts():
    return [
        "Released UNDER the MIT-License; under the mit license.", "Apache License, Version 2.0", "cc by", "nc cc by-nc 4", "under the mit", "license", None, "", "é ü",
        PERMISSION, PERMISSION.replace("without restriction", "with care"), "GNU General Public License, version 3", "word " * 300_000 + "Apache license version 2 " + "word " * 20,
        "x" * 1_200_000 + " cc by nc", "cc by nc " * 3,
    ]


def test_licenses(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, text, "m", 1) for i, text in enumerate([*texts, texts[0]])], "doc_id long, text string, matches string, key int")
    got = sorted(find_licenses(documents).collect())
    assert len(got) == len(texts) + 1
    for r, text in zip(got, [*texts, texts[0]]):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = [(i, label) for i in range(len(words)) for label, phrase in MENTIONS.items() if words[i : i + len(phrase.split())] == phrase.split()]
        assert r.n_words == len(words) and [(m.start, m.label) for m in r.matches if m.mention] == want
    assert [(m.label, m.start, m.stop) for m in got[9].matches] == [("mit", 0, 29)] and got[9].matches[0].share == pytest.approx(1)
    assert not got[10].matches and got[11].matches[0].label == "gpl-3"
    assert find_licenses(documents.limit(0)).count() == 0

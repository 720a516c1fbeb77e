"""Hold-out score reports against DuckDB and hand-computed values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import ranking
from cardwatch.operators.resampling import resampled_aucs
from cardwatch.plans import evaluation as ev
from tests.compare import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [
        (ev.holdout_auc_exact, ev.HOLDOUT_AUC_EXACT_SQL),
        (ev.roc_curve_points, ev.ROC_CURVE_POINTS_SQL),
        (ev.precision_recall_by_threshold, ev.PRECISION_RECALL_BY_THRESHOLD_SQL),
        (ev.confusion_matrix_at_half, ev.CONFUSION_MATRIX_AT_HALF_SQL),
        (ev.calibration_by_score_bin, ev.CALIBRATION_BY_SCORE_BIN_SQL),
        (ev.auc_by_amount_band, ev.AUC_BY_AMOUNT_BAND_SQL),
    ],
)
def test_eval_reports_match_sql(spark, tables, duck, query, sql):
    assert_same(query(spark, tables), duck, sql)


@pytest.mark.parametrize("query, sql", [(ev.holdout_auc_exact, ev.HOLDOUT_AUC_EXACT_SQL), (ev.roc_curve_points, ev.ROC_CURVE_POINTS_SQL)])
def test_eval_reports_on_odd_rows(spark, odd_tables, duck_odd, query, sql):
    assert_same(query(spark, odd_tables), duck_odd, sql)


def test_auc_by_hand(spark):
    rows = [(0.9, 1), (0.6, 1), (0.6, 0), (0.3, 1), (0.2, 0), (0.1, 0)]
    df = spark.createDataFrame([("m", s, l) for s, l in rows], "g string, score double, label int")
    got = ranking.exact_auc(df, ["g"]).collect()[0]
    assert got.positives == 3 and got.negatives == 3
    assert got.auc == pytest.approx(7.5 / 9, abs=1e-12)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("m", 0.3, 1), ("m", 0.4, 1)], "g string, score double, label int")
    assert ranking.exact_auc(df, ["g"]).collect()[0].auc is None


def test_auc_is_rank_invariant(spark, tables):
    rows = ev.scored_rows(spark, tables)
    a = {r.model_id: r.auc for r in ranking.exact_auc(rows, ["model_id"]).collect()}
    b = {r.model_id: r.auc for r in ranking.exact_auc(rows.withColumn("score", F.exp(F.col("score") * 3) - 7), ["model_id"]).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)


def test_running_totals_split_across_buckets(spark):
    df = spark.range(5000).select(F.lit("g").alias("g"), (F.col("id") * 1.0).alias("score"), F.lit(1).alias("p"))
    from cardwatch.operators.ordered import running_totals

    got = running_totals(df, ["g"], "score", ["p"], buckets=16).where(F.col("p_before") != F.col("score").cast("long"))
    assert got.count() == 0


def test_binned_auc_close_to_exact(spark, tables, duck):
    exact = {r[0]: r[3] for r in duck.sql(ev.HOLDOUT_AUC_EXACT_SQL).fetchall()}
    for r in ev.holdout_auc_binned(spark, tables).collect():
        if exact[r.model_id] is None:
            assert r.auc is None
        else:
            assert r.auc == pytest.approx(exact[r.model_id], rel=0.01)


def auc_by_pairs(scores, labels):
    positive, negative = scores[labels == 1], scores[labels == 0]
    if not len(positive) or not len(negative):
        return math.nan
    return ((positive[:, None] > negative).sum() + (positive[:, None] == negative).sum() / 2) / (len(positive) * len(negative))


def test_bootstrap_interval_like_plain_resampling(spark, tables, duck):
    exact = {r[0]: r[3] for r in duck.sql(ev.HOLDOUT_AUC_EXACT_SQL).fetchall()}
    rows = ev.bootstrap_auc_interval(spark, tables, resamples=4000).collect()
    assert {r.model_id for r in rows} == {model for model, auc in exact.items() if auc is not None}
    sample = {}
    for r in ev.scored_rows(spark, tables).collect():
        sample.setdefault(r.model_id, []).append((r.score, r.label))
    random = np.random.default_rng(5)
    for r in rows:
        assert r.auc == pytest.approx(exact[r.model_id], abs=1e-9)
        scores, labels = np.array(sample[r.model_id]).T
        drawn = [auc_by_pairs(scores[i], labels[i]) for i in random.integers(0, len(scores), (4000, len(scores)))]
        lower, upper = np.nanquantile(drawn, [0.025, 0.975])
        assert r.lower == pytest.approx(lower, abs=0.02) and r.upper == pytest.approx(upper, abs=0.02)


def test_resamples_are_as_large_as_the_sample(spark):
    # One score per class and range: the AUC then tells the drawn counts. Made-up scores over several tasks.
    rows = spark.range(3000).select(F.lit("m").alias("g"), (F.col("id") % 1500).cast("double").alias("score"), (F.col("id") % 2).cast("int").alias("label"))
    got = {r.resample: r.auc for r in resampled_aucs(rows, "g", resamples=500).collect()}
    assert len(got) == 501 and got[0] == pytest.approx(ranking.exact_auc(rows, ["g"]).first().auc, abs=1e-12)
    spread = np.std([got[i] for i in range(1, 501)])
    assert spread == pytest.approx(math.sqrt(2 / (12 * 1500)), rel=0.15)


def test_pr_auc_in_unit_range(spark, tables):
    for r in ev.pr_auc(spark, tables).collect():
        assert 0.0 <= r.pr_auc <= 1.0


def delong_by_brute_force(rows):
    """(model, previous) -> (rows, auc, previous auc, std error) over paired rows, by direct pair counts."""
    by_model = {}
    for r in rows:
        if r.score is not None and not math.isnan(r.score) and r.label in (0, 1):
            by_model.setdefault(r.model_id, {})[r.row_id] = (r.score, r.label)
    models = sorted(by_model)
    out = {}
    for prev, cur in zip(models, models[1:]):
        common = [(by_model[cur][i][0], by_model[prev][i][0], by_model[cur][i][1])
                  for i in by_model[cur] if i in by_model[prev] and by_model[prev][i][1] == by_model[cur][i][1]]
        pos = [r for r in common if r[2] == 1]
        neg = [r for r in common if r[2] == 0]

        def beats(a, b):
            return 1.0 if a > b else 0.5 if a == b else 0.0

        v10 = [[sum(beats(p[k], q[k]) for q in neg) / len(neg) for p in pos] for k in (0, 1)]
        v01 = [[sum(beats(p[k], q[k]) for p in pos) / len(pos) for q in neg] for k in (0, 1)]
        auc = [sum(v) / len(v) for v in v10]

        def cov(a, b):
            ma, mb = sum(a) / len(a), sum(b) / len(b)
            return sum((x - ma) * (y - mb) for x, y in zip(a, b)) / (len(a) - 1)

        var = ((cov(v10[0], v10[0]) + cov(v10[1], v10[1]) - 2 * cov(v10[0], v10[1])) / len(pos)
               + (cov(v01[0], v01[0]) + cov(v01[1], v01[1]) - 2 * cov(v01[0], v01[1])) / len(neg))
        out[(cur, prev)] = (len(common), auc[0], auc[1], math.sqrt(max(var, 0.0)))
    return out


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_auc_difference_paired(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{tables}/eval_scores.parquet").dropDuplicates(["model_id", "row_id"]).collect()
    want = delong_by_brute_force(rows)
    got = {(r.model_id, r.previous_model_id): r for r in ev.auc_difference_paired(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k, (n, auc, prev_auc, se) in want.items():
        g = got[k]
        assert g.rows == n
        assert g.auc == pytest.approx(auc, rel=1e-9) and g.previous_auc == pytest.approx(prev_auc, rel=1e-9)
        assert g.std_error == pytest.approx(se, rel=1e-6)
        assert g.auc_difference == pytest.approx(auc - prev_auc, abs=1e-12)
        assert g.p_value == pytest.approx(math.erfc(abs(g.auc_difference / se) / math.sqrt(2)), rel=1e-9)

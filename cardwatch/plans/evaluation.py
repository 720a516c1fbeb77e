"""Reports on hold-out scores of earlier model runs (the ``eval_scores`` table).

Exact repeats (same model_id and row_id) count once.  Rows with a null or NaN
score, or a label other than 0/1, are left out.  Label 1 is fraud.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.sampling import two_sided_normal_p
from cardwatch.operators import ranking
from cardwatch.operators.resampling import resampled_aucs
from cardwatch.session import ensure_checkpoint_dir
from cardwatch.sources.tables import read_table

GROUP = ["model_id"]
BOOTSTRAP_RESAMPLES = 250


def scored_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Usable hold-out rows, one per (model_id, row_id)."""
    rows = read_table(spark, tables, "eval_scores").dropDuplicates(["model_id", "row_id"])
    return ranking.usable(rows)


def holdout_auc_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ROC area per model run; null when a class is missing."""
    models = read_table(spark, tables, "eval_scores").select("model_id").distinct()
    auc = ranking.exact_auc(scored_rows(spark, tables), GROUP)
    return models.join(auc, GROUP, "left").select(
        "model_id",
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        "auc",
    )


def holdout_auc_binned(spark: SparkSession, tables: str) -> DataFrame:
    """ROC area per model run from at most 1000 score thresholds."""
    models = read_table(spark, tables, "eval_scores").select("model_id").distinct()
    return models.join(ranking.binned_auc(scored_rows(spark, tables), GROUP, bins=1000), GROUP, "left")


def roc_curve_points(spark: SparkSession, tables: str) -> DataFrame:
    """True and false positive rates at every distinct score threshold of each run."""
    return ranking.roc_points(scored_rows(spark, tables), GROUP)


def precision_recall_by_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score threshold of each run."""
    return ranking.precision_recall_points(scored_rows(spark, tables), GROUP)


def pr_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Area under the precision-recall curve of each run (trapezoid rule)."""
    return ranking.pr_area(scored_rows(spark, tables), GROUP)


def confusion_matrix_at_half(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion counts per run when a score above 0.5 is an alert."""
    rows = scored_rows(spark, tables)
    predicted = F.when(F.col("score") > 0.5, F.lit(1)).otherwise(F.lit(0))
    return rows.groupBy("model_id", F.col("label").cast("int").alias("label"), predicted.alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def calibration_by_score_bin(spark: SparkSession, tables: str) -> DataFrame:
    """Mean score and observed fraud rate in ten fixed score bins per run."""
    rows = scored_rows(spark, tables).where((F.col("score") >= 0) & (F.col("score") <= 1))
    bin_ = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return rows.groupBy("model_id", bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("fraud_rate"),
    )


def amount_band(amount: Column) -> Column:
    """Transaction size band used by the per-band reports."""
    return (
        F.when(amount.isNull() | F.isnan(amount), F.lit("unknown"))
        .when(amount <= 0, F.lit("zero_or_less"))
        .when(amount <= 50, F.lit("small"))
        .when(amount <= 500, F.lit("medium"))
        .otherwise(F.lit("large"))
    )


def auc_by_amount_band(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ROC area of each run within fixed transaction amount bands."""
    amounts = read_table(spark, tables, "labelled_txns").select("row_id", "Amount")
    rows = scored_rows(spark, tables).join(amounts, "row_id").withColumn("band", amount_band(F.col("Amount")))
    return ranking.exact_auc(rows, ["model_id", "band"])


def bootstrap_auc_interval(spark: SparkSession, tables: str, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 42) -> DataFrame:
    """AUC of each run with a 95% interval from bootstrap resamples of its rows; runs without both classes are left out."""
    aucs = resampled_aucs(scored_rows(spark, tables), "model_id", resamples=resamples, seed=seed)
    own = F.col("resample") == 0
    ends = F.percentile(F.when(~own, F.col("auc")), F.array(F.lit(0.025), F.lit(0.975)))
    return aucs.groupBy("model_id").agg(F.max(F.when(own, F.col("auc"))).alias("auc"), ends.alias("_ends")).where(F.col("auc").isNotNull()).select(
        "model_id", "auc", F.col("_ends")[0].alias("lower"), F.col("_ends")[1].alias("upper")
    )


def auc_difference_paired(spark: SparkSession, tables: str) -> DataFrame:
    """Each model run against the run before it (in model_id order) on the rows both scored.

    Rows are paired on row_id; a row whose label differs between the two runs
    is left out.  For each pair: common rows, positives, negatives, both
    exact AUCs, their difference, DeLong's paired standard error, z and the
    two-sided p-value, to tell whether a retrained forest is really better.

    Each run is joined with its predecessor only, never all pairs of runs.
    Paired rows collapse to counts per (score, previous score, label) before
    the placement values (the share of the other class each score beats,
    ties one half) are read from the distributed running totals; the
    covariances are then weighted sums over those counts.  The counts and the
    placements (both bounded by distinct scores) are checkpointed to the
    session's checkpoint folder, so each is computed once however many
    branches read it.
    """
    rows = scored_rows(spark, tables).select("model_id", "row_id", "score", "label")
    runs = rows.select("model_id").distinct()
    pairs = runs.select(
        "model_id", F.lag("model_id").over(Window.orderBy("model_id")).alias("previous_model_id")
    ).where(F.col("previous_model_id").isNotNull())
    previous = rows.select(
        F.col("model_id").alias("previous_model_id"), "row_id",
        F.col("score").alias("previous_score"), F.col("label").alias("previous_label"),
    )
    common = rows.join(pairs, "model_id").join(previous, ["previous_model_id", "row_id"])
    combos = common.where(F.col("label") == F.col("previous_label")).groupBy(
        "model_id", "score", "previous_score", "label"
    ).agg(F.count(F.lit(1)).alias("c"))
    # The counts feed the ordered scan and a join; checkpointing them scans and pairs the scores once.
    ensure_checkpoint_dir(spark)
    combos = combos.checkpoint()

    # Placement of each score within its run: the share of the other class it beats, ties one half.
    # Both runs of every pair are scanned together, told apart by ``side``.
    sides = [
        ranking.score_counts(combos, ["model_id"], column, "label", F.col("c")).withColumn("side", F.lit(side))
        for side, column in ((0, "score"), (1, "previous_score"))
    ]
    cum = ranking.cumulative(sides[0].unionByName(sides[1]), ["model_id", "side"])
    placed_scores = cum.select(
        "model_id", "side", "score",
        F.try_divide(F.col("n_before") + F.col("n") / 2.0, F.col("n_total")).alias("_pos"),
        F.try_divide(F.col("p_total") - F.col("p_before") - F.col("p") / 2.0, F.col("p_total")).alias("_neg"),
    ).checkpoint()

    def placements(score: str, prefix: str, side: int) -> DataFrame:
        return placed_scores.where(F.col("side") == side).select(
            "model_id", F.col("score").alias(score), F.col("_pos").alias(f"{prefix}_pos"), F.col("_neg").alias(f"{prefix}_neg")
        )

    placed = combos.join(placements("score", "_x", 0), ["model_id", "score"]).join(
        placements("previous_score", "_y", 1), ["model_id", "previous_score"]
    )
    pos = F.col("label") == 1
    x = F.when(pos, F.col("_x_pos")).otherwise(F.col("_x_neg"))
    y = F.when(pos, F.col("_y_pos")).otherwise(F.col("_y_neg"))
    c = F.col("c").cast("double")

    def by_class(cls, name, value):
        return F.sum(F.when(pos if cls else ~pos, value).otherwise(F.lit(0.0))).alias(f"_{name}{cls}")

    sums = []
    for cls in (1, 0):
        sums += [by_class(cls, "m", c), by_class(cls, "x", c * x), by_class(cls, "y", c * y),
                 by_class(cls, "xx", c * x * x), by_class(cls, "yy", c * y * y), by_class(cls, "xy", c * x * y)]
    stats = placed.groupBy("model_id").agg(*sums)

    def variance_of_difference(cls):
        m, sx, sy = F.col(f"_m{cls}"), F.col(f"_x{cls}"), F.col(f"_y{cls}")
        cxx = (F.col(f"_xx{cls}") - sx * sx / m) / (m - 1)
        cyy = (F.col(f"_yy{cls}") - sy * sy / m) / (m - 1)
        cxy = (F.col(f"_xy{cls}") - sx * sy / m) / (m - 1)
        return (cxx + cyy - 2 * cxy) / m

    enough = (F.col("_m1") >= 2) & (F.col("_m0") >= 2)
    out = pairs.join(stats, "model_id", "left").select(
        "model_id",
        "previous_model_id",
        F.coalesce(F.col("_m1") + F.col("_m0"), F.lit(0.0)).cast("long").alias("rows"),
        F.coalesce("_m1", F.lit(0.0)).cast("long").alias("positives"),
        F.coalesce("_m0", F.lit(0.0)).cast("long").alias("negatives"),
        F.when((F.col("_m1") > 0) & (F.col("_m0") > 0), F.col("_x1") / F.col("_m1")).alias("auc"),
        F.when((F.col("_m1") > 0) & (F.col("_m0") > 0), F.col("_y1") / F.col("_m1")).alias("previous_auc"),
        F.when(enough, F.sqrt(F.greatest(variance_of_difference(1) + variance_of_difference(0), F.lit(0.0))))
        .alias("std_error"),
    ).withColumn("auc_difference", F.col("auc") - F.col("previous_auc"))
    out = out.withColumn("z", F.when(F.col("std_error") > 0, F.col("auc_difference") / F.col("std_error")))
    return out.select(
        "model_id", "previous_model_id", "rows", "positives", "negatives", "auc", "previous_auc",
        "auc_difference", "std_error", "z", two_sided_normal_p(F.col("z")).alias("p_value"),
    )


# DuckDB SQL over the same tables, stating what the exact reports return.
_USABLE_SCORES = """
WITH d AS (SELECT DISTINCT model_id, row_id, score, label FROM eval_scores),
u AS (SELECT model_id, row_id, score, label FROM d
      WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
c AS (SELECT model_id, score,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS p,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::DOUBLE AS n
      FROM u GROUP BY model_id, score)
"""

HOLDOUT_AUC_EXACT_SQL = _USABLE_SCORES + """,
w AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY model_id ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
a AS (SELECT model_id, sum(p) AS positives, sum(n) AS negatives, sum(p * (nb + n / 2.0)) AS s
      FROM w GROUP BY model_id),
m AS (SELECT DISTINCT model_id FROM eval_scores)
SELECT m.model_id,
       coalesce(positives, 0)::BIGINT AS positives,
       coalesce(negatives, 0)::BIGINT AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN s / (positives * negatives) END AS auc
FROM m LEFT JOIN a USING (model_id)
"""

_CURVE = _USABLE_SCORES + """,
w AS (SELECT model_id, score,
             sum(p) OVER (PARTITION BY model_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(n) OVER (PARTITION BY model_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(p) OVER (PARTITION BY model_id) AS pt,
             sum(n) OVER (PARTITION BY model_id) AS nt
      FROM c)
"""

ROC_CURVE_POINTS_SQL = _CURVE + """
SELECT model_id, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN pt > 0 THEN tp / pt END AS tpr,
       CASE WHEN nt > 0 THEN fp / nt END AS fpr
FROM w
"""

PRECISION_RECALL_BY_THRESHOLD_SQL = _CURVE + """,
pr AS (SELECT model_id, score, tp, fp,
              CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN pt > 0 THEN tp / pt END AS recall
       FROM w)
SELECT model_id, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

CONFUSION_MATRIX_AT_HALF_SQL = _USABLE_SCORES + """
SELECT model_id, label::INTEGER AS label, (CASE WHEN score > 0.5 THEN 1 ELSE 0 END)::INTEGER AS predicted,
       count(*)::BIGINT AS rows
FROM u GROUP BY ALL
"""

CALIBRATION_BY_SCORE_BIN_SQL = _USABLE_SCORES + """
SELECT model_id, least(floor(score * 10), 9)::INTEGER AS bin, count(*)::BIGINT AS rows,
       avg(score) AS mean_score, avg(label::DOUBLE) AS fraud_rate
FROM u WHERE score >= 0 AND score <= 1 GROUP BY ALL
"""

AUC_BY_AMOUNT_BAND_SQL = """
WITH d AS (SELECT DISTINCT model_id, row_id, score, label FROM eval_scores),
u AS (SELECT d.model_id, d.score, d.label,
             CASE WHEN t.Amount IS NULL OR isnan(t.Amount) THEN 'unknown'
                  WHEN t.Amount <= 0 THEN 'zero_or_less'
                  WHEN t.Amount <= 50 THEN 'small'
                  WHEN t.Amount <= 500 THEN 'medium'
                  ELSE 'large' END AS band
      FROM d JOIN labelled_txns t USING (row_id)
      WHERE d.score IS NOT NULL AND NOT isnan(d.score) AND d.label IN (0, 1)),
c AS (SELECT model_id, band, score,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS p,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END)::DOUBLE AS n
      FROM u GROUP BY ALL),
w AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY model_id, band ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c)
SELECT model_id, band, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (nb + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM w GROUP BY model_id, band
"""

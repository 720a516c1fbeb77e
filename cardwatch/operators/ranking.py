"""Binary classifier metrics over (group, score, label) rows.

Every metric first collapses rows to one per distinct (group, score) with
positive and negative counts (a partial aggregate, so the shuffle carries
counts, not rows), then walks scores in order with ``running_totals``, which
splits each group across many tasks.  Ties in score count one half, as in the
Mann-Whitney form of the ROC area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.ordered import running_totals
from cardwatch.session import ensure_checkpoint_dir


def usable(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows with a real score and a 0/1 label."""
    s = F.col(score)
    return df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isin(0, 1))


def score_counts(df: DataFrame, group: Sequence[str], score: str, label: str, weight: Column | None = None) -> DataFrame:
    """One row per (group, score): ``p`` positives and ``n`` negatives (optionally weighted)."""
    w = F.lit(1) if weight is None else weight
    pos = F.col(label) == 1
    return df.groupBy(*group, F.col(score).alias("score")).agg(
        F.sum(F.when(pos, w).otherwise(F.lit(0))).cast("long").alias("p"),
        F.sum(F.when(~pos, w).otherwise(F.lit(0))).cast("long").alias("n"),
    )


def cumulative(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Counts plus ``p_before``/``n_before`` (lower scores) and group totals.

    The ordered scan reads its input several times, so the counts are
    checkpointed: the rows behind them are scored and counted once.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    return running_totals(counts.checkpoint(), group, "score", ["p", "n"])


def auc_from_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact AUC per group from per-score counts: positives, negatives, auc."""
    cum = cumulative(counts, group)
    pairs = F.col("p").cast("double") * (F.col("n_before").cast("double") + F.col("n").cast("double") / 2.0)
    agg = cum.groupBy(*group).agg(
        F.sum("p").cast("long").alias("positives"),
        F.sum("n").cast("long").alias("negatives"),
        F.sum(pairs).alias("_pairs"),
    )
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *group,
        "positives",
        "negatives",
        F.when(denom > 0, F.col("_pairs") / denom).alias("auc"),
    )


def exact_auc(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties one half; null without both classes."""
    return auc_from_counts(score_counts(df, group, score, label), group)


def curve_points(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per (group, distinct score) with ``tp``/``fp`` at threshold ``score >= s``.

    Also carries ``p``/``n`` at the score and the class totals ``pos_total``/``neg_total``.
    """
    cum = cumulative(score_counts(df, group, score, label), group)
    return cum.select(
        *group,
        F.col("score").alias("threshold"),
        (F.col("p_total") - F.col("p_before")).cast("long").alias("tp"),
        (F.col("n_total") - F.col("n_before")).cast("long").alias("fp"),
        "p",
        "n",
        F.col("p_total").alias("pos_total"),
        F.col("n_total").alias("neg_total"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def roc_points(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    pts = curve_points(df, group, score, label)
    return pts.select(
        *group, "threshold", "tp", "fp",
        _ratio(F.col("tp"), F.col("pos_total")).alias("tpr"),
        _ratio(F.col("fp"), F.col("neg_total")).alias("fpr"),
    )


def precision_recall_points(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    pts = curve_points(df, group, score, label)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("pos_total"))
    out = pts.select(*group, "threshold", "tp", "fp", precision.alias("precision"), recall.alias("recall"))
    s = F.col("precision") + F.col("recall")
    f1 = F.when(s.isNotNull() & (s != 0), 2 * F.col("precision") * F.col("recall") / s)
    return out.withColumn("f1", f1)


def pr_area(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Area under the precision-recall curve by the trapezoid rule.

    Points run from the highest threshold down; the curve starts at recall 0
    with the precision of the first point.  Each point's predecessor is known
    from its own counts (tp - p, fp - n), so no ordered scan is needed beyond
    the running totals.
    """
    pts = curve_points(df, group, score, label)
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    ptp, pfp = tp - F.col("p"), fp - F.col("n")
    precision = tp / (tp + fp)
    prev_precision = F.when(ptp + pfp > 0, ptp / (ptp + pfp)).otherwise(precision)
    recall = tp / F.col("pos_total")
    prev_recall = ptp / F.col("pos_total")
    area = (recall - prev_recall) * (precision + prev_precision) / 2.0
    agg = pts.where(F.col("pos_total") > 0).groupBy(*group).agg(
        F.sum(area).alias("pr_auc"),
        F.first("pos_total").alias("positives"),
        F.first("neg_total").alias("negatives"),
    )
    return agg.select(*group, F.col("positives").cast("long"), F.col("negatives").cast("long"), "pr_auc")


def binned_auc(df: DataFrame, group: Sequence[str], score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """AUC from at most ``bins`` thresholds per group (approximate-quantile edges).

    Scores in one bin are treated as tied, which is the trapezoid between the
    bin edges on the ROC curve.  Each group then has at most ``bins`` rows, so
    the final ordered pass is bounded.
    """
    rows = usable(df, score, label)
    probs = [i / bins for i in range(1, bins)]
    edges = rows.groupBy(*group).agg(F.percentile_approx(F.col(score), probs, 10 * bins).alias("_edges"))
    # The edges are searched once per distinct score, not once per row.
    binned = score_counts(rows, group, score, label).join(edges, list(group)).withColumn(
        "score", F.size(F.filter(F.array_distinct(F.col("_edges")), lambda e: e < F.col("score"))).cast("double")
    )
    counts = binned.groupBy(*group, "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    cum_before = Window.partitionBy(*group).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("n_before", F.coalesce(F.sum("n").over(cum_before), F.lit(0)))
    pairs = F.col("p").cast("double") * (F.col("n_before") + F.col("n") / 2.0)
    agg = cum.groupBy(*group).agg(F.sum("p").alias("pos_total"), F.sum("n").alias("neg_total"), F.sum(pairs).alias("_pairs"))
    denom = F.col("pos_total").cast("double") * F.col("neg_total").cast("double")
    return agg.select(*group, F.when(denom > 0, F.col("_pairs") / denom).alias("auc"))

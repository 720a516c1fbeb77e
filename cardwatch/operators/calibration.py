"""Scores turned into probabilities that can be taken at face value."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate(scored: DataFrame, score: str, label: str, calibrated: str = "calibrated") -> DataFrame:
    """``scored`` with ``calibrated`` appended: the never-falling function of ``score`` closest to the labels.

    ``label`` is 1, 0 or null (unknown). The function has the least sum of
    squared differences from the known labels, is a straight line between
    neighbouring scores with a label, and constant beyond the outermost ones. It
    is null if no row has a label. Rows are reduced to one per distinct score
    before the fit, so equal scores share one value. ``scored`` is read twice.
    """
    known = scored.where(F.col(label).isNotNull()).groupBy(F.col(score).alias("score"))
    counts = known.agg(F.avg(label).alias("share"), F.count("*").cast("double").alias("rows"))
    if counts.isEmpty():
        return scored.withColumn(calibrated, F.lit(None).cast("double"))
    fit = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows", predictionCol=calibrated).fit(counts)
    return fit.setFeaturesCol(score).transform(scored)

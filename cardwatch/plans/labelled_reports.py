"""Profiles of the labelled training extract (``labelled_txns``).

Every report is one or two aggregation passes with map-side partial
aggregation, so the shuffle carries one small buffer per task and group, not
rows.  Per-column statistics are computed for all columns in the same pass
and unpivoted afterwards with ``stack``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.payload import is_scorable
from cardwatch.operators import messages as msg
from cardwatch.operators.cleaning import assert_assemblable, complete, drop_incomplete
from cardwatch.sources.tables import read_table
from cardwatch.spec import FEATURES, LABEL, PAYLOAD_FIELDS, TRAINING_COLUMNS

PROFILE_COLUMNS = PAYLOAD_FIELDS
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Amount bands of the histogram, as (label, lower bound exclusive, upper bound inclusive).
AMOUNT_BANDS = (
    ("(0,1]", 0.0, 1.0),
    ("(1,10]", 1.0, 10.0),
    ("(10,100]", 10.0, 100.0),
    ("(100,1000]", 100.0, 1000.0),
    ("(1000,10000]", 1000.0, 10000.0),
)


def labelled(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labelled_txns")


def finite(column: Column) -> Column:
    return column.isNotNull() & ~F.isnan(column) & (F.abs(column) != F.lit(math.inf))


def _unpivot(wide: DataFrame, names, stats: list[str], label: str) -> DataFrame:
    """One row per name from a one-row frame holding ``<name>__<stat>`` columns."""
    parts = []
    for name in names:
        parts.append(F.lit(name))
        parts.extend(F.col(f"`{name}__{s}`") for s in stats)
    return wide.select(F.stack(F.lit(len(names)), *parts).alias(label, *stats))


# Cleaning --------------------------------------------------------------------

def drop_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with no null or NaN in Time, V1..V28, Amount, Class; columns unchanged."""
    return drop_incomplete(labelled(spark, tables)).select("row_id", *TRAINING_COLUMNS)


def assemble_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """row_id and the 29 features as one ordered array; a null or NaN fails the job."""
    clean = drop_incomplete(labelled(spark, tables))
    return clean.select("row_id", assert_assemblable(clean).alias("features"))


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per Class value (null included), how many survive cleaning, and the share."""
    rows = labelled(spark, tables)
    counts = rows.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(complete(rows), 1)).alias("clean_rows"),
    )
    # The aggregate has one row per class value, so a global window over it is tiny.
    return counts.select(
        LABEL, "rows", "clean_rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share")
    )


# Column profiles -------------------------------------------------------------

PROFILE_STATS = ["rows", "nulls", "nans", "infinities", "finite", "mean", "stddev", "min", "max"]


def feature_summary_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per column of Time, V1..V28, Amount: null / NaN / infinite / finite counts and finite moments."""
    rows = labelled(spark, tables)
    aggs = []
    for name in PROFILE_COLUMNS:
        c = F.col(name)
        ok = finite(c)
        aggs += [
            F.count(F.lit(1)).alias(f"{name}__rows"),
            F.count(F.when(c.isNull(), 1)).alias(f"{name}__nulls"),
            F.count(F.when(F.isnan(c), 1)).alias(f"{name}__nans"),
            F.count(F.when(F.abs(c) == F.lit(math.inf), 1)).alias(f"{name}__infinities"),
            F.count(F.when(ok, 1)).alias(f"{name}__finite"),
            F.avg(F.when(ok, c)).alias(f"{name}__mean"),
            F.stddev_samp(F.when(ok, c)).alias(f"{name}__stddev"),
            F.min(F.when(ok, c)).alias(f"{name}__min"),
            F.max(F.when(ok, c)).alias(f"{name}__max"),
        ]
    wide = rows.agg(*aggs)
    return _unpivot(wide, PROFILE_COLUMNS, PROFILE_STATS, "column")


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Values at probabilities 0.01 .. 0.99 of each feature's finite values (rank error <= n / 10000)."""
    rows = labelled(spark, tables)
    probs = list(QUANTILE_PROBABILITIES)
    wide = rows.agg(
        *[F.percentile_approx(F.when(finite(F.col(n)), F.col(n)), probs, QUANTILE_ACCURACY).alias(n) for n in FEATURES]
    )
    long = wide.select(F.stack(F.lit(len(FEATURES)), *[x for n in FEATURES for x in (F.lit(n), F.col(n))]).alias(
        "feature", "values"
    ))
    return long.select(
        "feature",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("v"))),
    ).select("feature", F.col("col.p").alias("probability"), F.col("col.v").alias("value"))


def amount_band(amount: Column) -> Column:
    """Histogram band of an Amount: '<0', '0', (0,1] .. (1000,10000], '>10000' or 'missing'."""
    band = F.when(amount.isNull() | F.isnan(amount), F.lit("missing")).when(amount < 0, F.lit("<0")).when(
        amount == 0, F.lit("0")
    )
    for label, lo, hi in AMOUNT_BANDS:
        band = band.when((amount > lo) & (amount <= hi), F.lit(label))
    return band.otherwise(F.lit(">10000"))


def amount_distribution_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and total Amount per (Class, amount band); null Class included."""
    rows = labelled(spark, tables).withColumn("band", amount_band(F.col("Amount")))
    return rows.groupBy(LABEL, "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.col("band") != "missing", F.sum("Amount")).alias("total_amount"),
    )


def duplicate_training_records(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of two or more rows with equal Time, V1..V28, Amount and Class (null = null, NaN = NaN).

    Spark's grouping already treats null as one key and normalises NaN (and
    -0.0), so a plain grouping over the 31 value columns is the equality the
    report needs; partial aggregation keeps the shuffle at one buffer per
    distinct record and task.
    """
    rows = labelled(spark, tables)
    groups = rows.groupBy(*TRAINING_COLUMNS).agg(
        F.min("row_id").alias("first_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("row_id")).alias("row_ids"),
    )
    return groups.where(F.col("copies") >= 2).select("first_row_id", "copies", "row_ids", LABEL)


def feature_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 29 features on clean, finite rows.

    Spark ML's ``Correlation`` accumulates the 29 x 29 co-moment matrix in one
    tree-aggregated pass; only that matrix (bounded by the feature count, not
    the data) reaches the driver.  A constant column has no correlation: its
    cells are null, the diagonal included.
    """
    clean = drop_incomplete(labelled(spark, tables))
    all_finite = F.lit(True)
    for n in FEATURES:
        all_finite = all_finite & (F.abs(F.col(n)) != F.lit(math.inf))
    kept = clean.where(all_finite)
    names = list(FEATURES)
    vectors = VectorAssembler(inputCols=names, outputCol="_features").transform(kept).select("_features")
    first = Correlation.corr(vectors, "_features", "pearson").first()
    matrix = first[0].toArray() if first is not None else None
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            value = None if matrix is None else float(matrix[i, j])
            if value is not None and math.isnan(value):
                value = None
            rows.append((a, b, value))
    if matrix is not None:
        constant = {i for i in range(len(names)) if all(math.isnan(matrix[i, j]) for j in range(len(names)) if j != i)}
        rows = [(a, b, None if (names.index(a) in constant or names.index(b) in constant) else v) for a, b, v in rows]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def train_stream_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per feature: finite mean and stddev in the labelled extract and in the valid log messages,
    the log's missing share and the standardised mean shift."""
    train = labelled(spark, tables)
    parsed = msg.parse_messages(read_table(spark, tables, "txn_messages"))
    stream = msg.distinct_messages(parsed.where(is_scorable(F.col("Amount"))).drop("value"))
    t_aggs, s_aggs = [], []
    for n in FEATURES:
        c = F.col(n)
        t_aggs += [F.avg(F.when(finite(c), c)).alias(f"{n}__tm"), F.stddev_samp(F.when(finite(c), c)).alias(f"{n}__ts")]
        s_aggs += [
            F.avg(F.when(finite(c), c)).alias(f"{n}__sm"),
            F.stddev_samp(F.when(finite(c), c)).alias(f"{n}__ss"),
            (F.count(F.when(c.isNull() | F.isnan(c), 1)) / F.count(F.lit(1))).alias(f"{n}__miss"),
        ]
    t_long = _unpivot(train.agg(*t_aggs), FEATURES, ["tm", "ts"], "feature")
    s_long = _unpivot(stream.agg(*s_aggs), FEATURES, ["sm", "ss", "miss"], "feature")
    both = t_long.join(s_long, "feature")
    return both.select(
        "feature",
        F.col("tm").alias("train_mean"),
        F.col("sm").alias("stream_mean"),
        F.col("ts").alias("train_stddev"),
        F.col("ss").alias("stream_stddev"),
        F.col("miss").alias("stream_missing_share"),
        F.try_divide(F.col("sm") - F.col("tm"), F.col("ts")).alias("shift"),
    )




# DuckDB SQL over the same tables, stating what the reports return.
_V_LIST = ", ".join(FEATURES[:-1])
_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in TRAINING_COLUMNS if c != LABEL] + [f"{LABEL} IS NOT NULL"]
)

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT row_id, Time, {_V_LIST}, Amount, Class FROM labelled_txns WHERE {_COMPLETE}
"""

CLASS_BALANCE_SQL = f"""
SELECT Class, count(*) AS rows, count(*) FILTER (WHERE {_COMPLETE}) AS clean_rows,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM labelled_txns GROUP BY Class
"""


def _profile_sql(c: str) -> str:
    f = f"FILTER (WHERE isfinite({c}))"
    return (
        f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE isnan({c})) AS nans, count(*) FILTER (WHERE isinf({c})) AS infinities, "
        f"count(*) {f} AS finite, avg({c}) {f} AS mean, stddev_samp({c}) {f} AS stddev, "
        f"min({c}) {f} AS min, max({c}) {f} AS max FROM labelled_txns"
    )


FEATURE_SUMMARY_STATS_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in PROFILE_COLUMNS)

AMOUNT_DISTRIBUTION_BY_CLASS_SQL = """
WITH b AS (
  SELECT Class, Amount,
         CASE WHEN Amount IS NULL OR isnan(Amount) THEN 'missing' WHEN Amount < 0 THEN '<0' WHEN Amount = 0 THEN '0'
              WHEN Amount <= 1 THEN '(0,1]' WHEN Amount <= 10 THEN '(1,10]' WHEN Amount <= 100 THEN '(10,100]'
              WHEN Amount <= 1000 THEN '(100,1000]' WHEN Amount <= 10000 THEN '(1000,10000]' ELSE '>10000' END AS band
  FROM labelled_txns)
SELECT Class, band, count(*) AS rows, CASE WHEN band <> 'missing' THEN sum(Amount) END AS total_amount
FROM b GROUP BY Class, band
"""

DUPLICATE_TRAINING_RECORDS_SQL = f"""
SELECT min(row_id) AS first_row_id, count(*) AS copies, list_sort(list(row_id)) AS row_ids, Class
FROM labelled_txns GROUP BY Time, {_V_LIST}, Amount, Class HAVING count(*) >= 2
"""


def _corr_cell_sql(a: str, b: str) -> str:
    value = "1.0" if a == b else f"corr({a}, {b})"
    return (
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
        f"CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN {value} END AS corr FROM k"
    )


FEATURE_CORRELATION_MATRIX_SQL = (
    f"WITH k AS (SELECT * FROM labelled_txns WHERE {_COMPLETE} AND "
    + " AND ".join(f"isfinite({c})" for c in FEATURES)
    + ")\n"
    + "\nUNION ALL\n".join(_corr_cell_sql(a, b) for a in FEATURES for b in FEATURES)
)

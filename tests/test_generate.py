"""Generated transactions: distributions, determinism and independence from partitioning."""

import math

from pyspark.sql import functions as F

from cardwatch.operators.generate import generate_transactions


def test_generated_distributions(spark):
    n = 40_000
    rows = generate_transactions(spark.range(n), "id", seed=42)
    stats = rows.agg(
        F.avg("Class").alias("share"),
        F.avg(F.when(F.col("Class") == 1, F.col("Amount"))).alias("fraud_amount"),
        F.avg(F.when(F.col("Class") == 0, F.col("Amount"))).alias("genuine_amount"),
        F.avg(F.when(F.col("Class") == 0, F.col("V7"))).alias("genuine_v7"),
        F.min("Amount").alias("lo"), F.max("Amount").alias("hi"),
        F.sum(F.when(F.round("Amount", 2) != F.col("Amount"), 1).otherwise(0)).alias("not_cents"),
    ).first()
    assert abs(stats.share - 0.05) <= 5 * math.sqrt(0.0475 / n)
    fraud_n = stats.share * n
    assert abs(stats.fraud_amount - 2750) <= 5 * (4500 / math.sqrt(12)) / math.sqrt(fraud_n)
    assert abs(stats.genuine_amount - 100.5) <= 5 * (199 / math.sqrt(12)) / math.sqrt(n - fraud_n)
    assert abs(stats.genuine_v7) <= 5 * (2 / math.sqrt(12)) / math.sqrt(n - fraud_n)
    assert stats.lo >= 1 and stats.hi <= 5000 and stats.not_cents == 0


def test_same_ids_same_rows_whatever_the_partitioning(spark):
    a = generate_transactions(spark.range(5000).repartition(7), "id").orderBy("txn_id").collect()
    b = generate_transactions(spark.range(5000).coalesce(1), "id").orderBy("txn_id").collect()
    assert a == b

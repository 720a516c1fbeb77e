"""A keyed table fed by micro-batches, where a later row for a key replaces an earlier one.

Each micro-batch is written as one version folder, named from the writer's
start time and the batch id.  Rewriting the same batch (a retry after a
failure) overwrites the same folder, so a batch counts once however often it
runs.  Readers see, per key, the row of the newest version; ``compact``
rewrites that view as a plain table.  Nothing is ever read back to the
driver and no batch rewrites earlier versions, so the cost of a batch is the
size of the batch, not of the table.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


class VersionedTable:
    def __init__(self, path: str, key: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = list(key)

    def writer(self):
        """A ``foreachBatch`` function for ``writeStream``; one writer per query run."""
        started = int(time.time() * 1000)

        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_version(batch, f"{started:013d}_{batch_id:012d}")

        return write

    def write_version(self, rows: DataFrame, version: str) -> None:
        """Write ``rows`` (one per key; exact repeats within the batch removed) as one version."""
        one_per_key = rows.dropDuplicates(self.key)
        one_per_key.write.mode("overwrite").parquet(f"{self.path}/{VERSION}={version}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: per key, the row of the newest version (version column dropped)."""
        versions = (
            spark.read.option("basePath", self.path)
            .parquet(f"{self.path}/{VERSION}=*")
            .withColumn(VERSION, F.col(VERSION).cast("string"))
        )
        values = [c for c in versions.columns if c != VERSION and c not in self.key]
        latest = versions.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col(VERSION)).alias("_row"))
        return latest.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, target: str) -> DataFrame:
        """Write the current view to ``target`` as a plain Parquet table and return it."""
        self.read(spark).write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)

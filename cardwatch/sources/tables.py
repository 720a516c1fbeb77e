"""Named Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def read_stream(spark: SparkSession, path: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of folder ``path`` as a stream, or the single file ``path``.

    A stream watches a folder, so a single file is read as its folder's only file of that name.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(path).schema
    if not is_folder(spark, path):
        path, glob = path.rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


#: Rows that a task gets at most of a table that is spread.
SPREAD_ROWS = 100_000


def spread_tasks(df: DataFrame) -> int | None:
    """Over how many tasks to spread the Parquet scan ``df``, or None if it has a partition for every core of the session.

    The number grows with the rows, so that a task's share does not.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return None
    return max(cores, -(-df.count() // SPREAD_ROWS))


def spread(df: DataFrame) -> DataFrame:
    """``df``, or a round-robin repartition of it when its scan has fewer partitions than the session has cores.

    A table stored as one large Parquet row group scans as one task, which
    leaves the cores idle through CPU-heavy narrow stages (JSON parsing,
    forest scoring).  A table of many files already has enough partitions,
    and then nothing changes and nothing is shuffled.
    """
    tasks = spread_tasks(df)
    return df.repartition(tasks) if tasks else df


def read_table(spark: SparkSession, base: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    df = spark.read.parquet(table_path(base, name))
    return spread(df) if spread_small else df

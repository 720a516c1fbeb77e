"""The transaction message log, read as a stream or as a bounded table.

Two kinds of location give the same rows (the broker envelope: key, value,
topic, partition, offset, timestamp, timestampType):

* ``KafkaLog``: a live topic.  Streams start from the earliest offset when the
  checkpoint is new; an existing checkpoint continues where it stopped.
  ``fail_on_data_loss=False`` (the default) lets the query continue past
  offsets the broker has already deleted, which skips those messages; set it
  to True to stop instead.  Each batch is split into at least as many tasks
  as the session has cores (``minPartitions``), however few topic partitions
  there are.
* ``ArchivedLog``: the log archived as Parquet files under one folder, or as a
  single file, for backfills, replays and tests.  A stream over it takes the files present,
  ``max_files_per_trigger`` at a time.  An archive that scans as fewer tasks
  than the session has cores (a few large files) is spread round-robin
  first, because parsing and scoring are CPU-bound narrow stages; an archive
  of many files is read as it is, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.tables import read_stream, spread, spread_tasks, table_path


@dataclass(frozen=True)
class KafkaLog:
    servers: str
    topic: str
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = None


@dataclass(frozen=True)
class ArchivedLog:
    folder: str
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = None


LogLocation = KafkaLog | ArchivedLog

_KAFKA_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def table_log(tables: str, name: str = "txn_messages", max_files_per_trigger: int | None = None) -> ArchivedLog:
    """The archived log stored as ``<tables>/<name>.parquet`` (a file or a folder of files)."""
    return ArchivedLog(table_path(tables, name), max_files_per_trigger=max_files_per_trigger)


def read_log_stream(spark: SparkSession, location: LogLocation) -> DataFrame:
    """The log as a streaming DataFrame with the envelope columns."""
    if isinstance(location, KafkaLog):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", location.servers)
            .option("subscribe", location.topic)
            .option("startingOffsets", location.starting_offsets)
            .option("failOnDataLoss", str(location.fail_on_data_loss).lower())
        )
        if location.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", location.max_offsets_per_trigger)
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return reader.load().select(*_KAFKA_COLUMNS)
    archive = spark.read.option("pathGlobFilter", location.glob).parquet(location.folder)
    stream = read_stream(spark, location.folder, location.glob, location.max_files_per_trigger).select(*_KAFKA_COLUMNS)
    tasks = spread_tasks(archive)
    return stream.repartition(tasks) if tasks else stream


def read_log_batch(spark: SparkSession, location: LogLocation, spread_small: bool = True) -> DataFrame:
    """The log as a bounded DataFrame (for Kafka: every offset currently retained).

    ``spread_small=False`` leaves a narrow archive scan as it is, for callers
    that repartition the log themselves.
    """
    if isinstance(location, KafkaLog):
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", location.servers)
            .option("subscribe", location.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", str(location.fail_on_data_loss).lower())
            .load()
            .select(*_KAFKA_COLUMNS)
        )
    rows = spark.read.option("pathGlobFilter", location.glob).parquet(location.folder).select(*_KAFKA_COLUMNS)
    return spread(rows) if spread_small else rows

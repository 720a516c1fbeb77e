"""Publishing key / value messages to a topic, and reading them back.

``KafkaTopic`` writes through Spark's Kafka sink: one message per row, and a
failed delivery fails the task and then the write (Spark's producer reports
send errors instead of dropping them).  ``FolderTopic`` keeps the same
key / value / topic layout as Parquet files under a folder, for clusters
without a broker and for tests; an interrupted write leaves no partial
output visible, because Spark commits a batch write only when every task
succeeded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class KafkaTopic:
    servers: str
    topic: str


@dataclass(frozen=True)
class FolderTopic:
    folder: str
    topic: str


Topic = KafkaTopic | FolderTopic


def _messages(df: DataFrame, topic: Topic) -> DataFrame:
    """``key`` (binary or null) and ``value`` (binary) columns, plus the topic name."""
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic.topic).alias("topic"))


def publish(df: DataFrame, topic: Topic) -> None:
    """Write one message per row of ``df`` (columns ``value`` and optionally ``key``)."""
    out = _messages(df, topic)
    if isinstance(topic, KafkaTopic):
        out.write.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.topic).save()
    else:
        out.write.mode("append").parquet(f"{topic.folder.rstrip('/')}/{topic.topic}")


def publish_stream(df: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """A stream writer publishing each row of a streaming ``df``; call ``.start()`` on it."""
    out = _messages(df, topic)
    writer = out.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if isinstance(topic, KafkaTopic):
        return writer.format("kafka").option("kafka.bootstrap.servers", topic.servers).option("topic", topic.topic)
    return writer.format("parquet").option("path", f"{topic.folder.rstrip('/')}/{topic.topic}")


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of the topic as a bounded table (key, value, topic)."""
    if isinstance(topic, KafkaTopic):
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select("key", "value", "topic")
        )
    return spark.read.parquet(f"{topic.folder.rstrip('/')}/{topic.topic}")

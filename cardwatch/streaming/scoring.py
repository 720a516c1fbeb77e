"""The streaming scoring job and its variants.

``score_stream`` is the stateless heart: decode, parse once, keep valid
messages, fill missing V values, score with the forest, project.  Each output
row depends on one input row only, so the plan has no shuffle and no state,
and the same function scores a bounded table (backfills) or a stream.

Jobs built on it write to durable Parquet sinks with their own checkpoints:
a file sink records every committed batch in its metadata log, so after a
crash or a stop the restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions import forest as forest_fn
from cardwatch.functions.payload import is_scorable, terminal
from cardwatch.operators import messages as msg
from cardwatch.sources.log import LogLocation, read_log_stream
from cardwatch.streaming.runner import run_available, run_available_together
from cardwatch.streaming.upsert import VersionedTable

SCORE_COLUMNS = ("topic", "partition", "offset", "Time", "Amount", "fraud_probability", "prediction")
ALERT_COLUMNS = ("topic", "partition", "offset", "terminal", "timestamp", "Time", "Amount", "fraud_probability")
QUARANTINE_COLUMNS = ("topic", "partition", "offset", "timestamp", "value", "reason")
#: Width of the windows of event time.
EVENT_WINDOW = "10 minutes"
#: How far a payload's time may lie after its message's.
CLOCK_AHEAD = "1 hour"


@dataclass(frozen=True)
class SinkPaths:
    """A Parquet sink folder and the checkpoint folder of the query writing it."""

    path: str
    checkpoint: str

    @staticmethod
    def under(root: str, name: str) -> "SinkPaths":
        root = root.rstrip("/")
        return SinkPaths(f"{root}/{name}", f"{root}/_checkpoints/{name}")


# Transformations (bounded or streaming) ---------------------------------------

def score_stream(log: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """One row per valid message: envelope, Time, Amount, fraud_probability, prediction."""
    return msg.scored_messages(log, forest).select(*SCORE_COLUMNS)


def alert_stream(log: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """Valid messages the forest flags as fraud, with terminal and message time."""
    scored = msg.scored_messages(log, forest).where(F.col("prediction") == 1.0)
    return scored.withColumn("terminal", terminal(F.col("key"))).select(*ALERT_COLUMNS)


def quarantine_stream(log: DataFrame) -> DataFrame:
    """Messages that cannot be scored, with their raw bytes and the reason."""
    return msg.quarantine_rows(msg.parse_messages(log)).select(*QUARANTINE_COLUMNS)


def fail_fast_scores(log: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """Scores of every message, failing the query at the first one that cannot be scored."""
    parsed = msg.with_outcome(msg.parse_messages(log))
    checked = parsed.withColumn(
        "_checked_amount",
        F.when(
            ~is_scorable(F.col("Amount")),
            F.raise_error(
                F.concat(
                    F.lit("payload cannot be scored ("), F.col("outcome"), F.lit(") at "), F.col("topic"), F.lit(":"),
                    F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string"),
                )
            ).cast("double"),
        ).otherwise(F.col("Amount")),
    ).withColumn("Amount", F.col("_checked_amount")).drop("_checked_amount", "outcome")
    return forest_fn.score(msg.fill_features(checked), forest).select(*SCORE_COLUMNS)


def scored_all(log: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """Every message with ``valid`` and, for valid ones, probability and prediction."""
    return msg.classify_and_score(msg.parse_messages(log), forest)


def window_counts() -> list:
    """Messages, valid payloads, alerts and alert amount of a group of scored messages."""
    alert = F.col("prediction") == 1.0
    return [
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(alert, 1)).alias("alerts"),
        F.coalesce(F.sum(F.when(alert, F.col("Amount"))), F.lit(0.0)).alias("alert_amount"),
    ]


# Streaming jobs ---------------------------------------------------------------

def parquet_sink(df: DataFrame, sink: SinkPaths, query_name: str | None = None) -> DataStreamWriter:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink.path)
        .option("checkpointLocation", sink.checkpoint)
    )
    return writer.queryName(query_name) if query_name else writer


def console_sink(df: DataFrame, checkpoint: str, rows_per_batch: int = 20) -> DataStreamWriter:
    """Print each micro-batch to the Spark driver's console, cells untruncated, for watching a stream by eye.

    The checkpoint keeps a restarted query from printing batches again.  The
    console is not durable; use ``parquet_sink`` for output that is kept.
    """
    return (
        df.writeStream.format("console")
        .outputMode("append")
        .option("truncate", "false")
        .option("numRows", rows_per_batch)
        .option("checkpointLocation", checkpoint)
    )


def scoring_writers(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, scores: SinkPaths,
                    quarantine: SinkPaths) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Writers of the scoring job: scores to one sink, invalid payloads to another.

    The two queries read the log independently and keep their own
    checkpoints, so each sink is exactly-once on its own.
    """
    scored = score_stream(read_log_stream(spark, log), forest)
    bad = quarantine_stream(read_log_stream(spark, log))
    return parquet_sink(scored, scores), parquet_sink(bad, quarantine)


def run_scoring(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, scores: SinkPaths,
                quarantine: SinkPaths) -> None:
    """Score everything available in the log now, then stop (both sinks, run side by side)."""
    run_available_together(scoring_writers(spark, log, forest, scores, quarantine))


def run_alerts(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, alerts: SinkPaths) -> None:
    run_available(parquet_sink(alert_stream(read_log_stream(spark, log), forest), alerts))


def minute_window_writer(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, table: VersionedTable,
                         checkpoint: str) -> DataStreamWriter:
    """Counts per one-minute window of message time, updated as the stream advances.

    Update mode emits, per batch, the windows that changed; the versioned
    table keeps the newest counts per window.  Every message counts, however
    late its partition is read, so there is no watermark; the state is one row
    per minute of the log.
    """
    rows = scored_all(read_log_stream(spark, log), forest)
    counts = rows.groupBy(F.window("timestamp", "1 minute").alias("w")).agg(*window_counts())
    out = counts.select(F.col("w.start").alias("window_start"), "messages", "valid", "alerts", "alert_amount")
    return (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.writer())
    )


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Append ``event_time``, the payload's ``Time``; null where it is missing, not finite, or ahead of the message.

    A sender's clock may run ahead by up to ``CLOCK_AHEAD``. Anything beyond
    is no event time: one such value would close every open window.
    """
    t = F.col("Time")
    time = F.when(F.abs(t) < 1e11, F.timestamp_micros((t * 1_000_000).cast("long")))
    return parsed.withColumn("event_time", F.when(time <= F.col("timestamp") + F.expr(f"INTERVAL {CLOCK_AHEAD}"), time))


def event_time_writer(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, table: VersionedTable,
                      checkpoint: str, watermark: str = "2 hours") -> DataStreamWriter:
    """Alert counts per ten-minute window of payload event time (``Time``), with a watermark.

    A window closes once the newest event seen is ``watermark`` past its end.
    Its state is then released, which keeps the state finite on an endless
    stream, and messages that come later are not in its counts;
    ``arrivals_writer`` accounts for them.
    """
    placed = with_event_time(scored_all(read_log_stream(spark, log), forest)).where("event_time is not null")
    counts = placed.withWatermark("event_time", watermark).groupBy(F.window("event_time", EVENT_WINDOW).alias("w")).agg(*window_counts())
    out = counts.select(F.col("w.start").alias("window_start"), "messages", "valid", "alerts", "alert_amount")
    return (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(table.writer())
    )


def arrivals_writer(spark: SparkSession, log: LogLocation, table: VersionedTable, checkpoint: str) -> DataStreamWriter:
    """How many messages of each event-time window every micro-batch brought, late or not.

    ``window_start`` is null for messages without a usable event time. The
    query keeps no state; ``table`` has the key (window_start, batch).
    """
    messages = with_event_time(msg.parse_messages(read_log_stream(spark, log))).select("event_time")
    write = table.writer()

    def count(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy(F.window("event_time", EVENT_WINDOW)["start"].alias("window_start")).agg(F.count("*").alias("arrived"))
        unplaced = batch.where("event_time is null").agg(F.count("*").alias("arrived")).where("arrived > 0")
        both = windows.unionByName(unplaced, allowMissingColumns=True)
        write(both.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)


def event_time_windows(counts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per window: its counts, and in ``late`` the messages that came after it had closed.

    The row without a window holds, as ``late``, the messages that have no
    usable event time. ``messages`` and ``late`` add up to the whole log.
    """
    arrived = arrivals.groupBy("window_start").agg(F.sum("arrived").alias("arrived"))
    found = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "valid", "alerts", "alert_amount")}
    return arrived.join(counts, "window_start", "left").select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {EVENT_WINDOW}")).alias("window_end"),
        *found.values(), (F.col("arrived") - found["messages"]).alias("late"),
    )


def upsert_scores_writer(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, table: VersionedTable,
                         checkpoint: str) -> DataStreamWriter:
    """Scores written into a table keyed by (topic, partition, offset), replacing rows on replay."""
    scored = score_stream(read_log_stream(spark, log), forest)
    return scored.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.writer())

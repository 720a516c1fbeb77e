"""Streaming, backfill and publishing jobs over the message log, as queries.

Each query takes (spark, tables), runs its job over the tables in that
folder (the log read as a stream where the job is a stream), writes to
sinks in a new folder under the session's shared work folder
(``spark.checkpoint.dir``), and returns the sink's content read back as a
bounded DataFrame.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import StreamingQueryException

from cardwatch.functions import forest as forest_fn
from cardwatch.functions.payload import (
    PAYLOAD_SCHEMA, encode_payload, json_integer, json_number, json_object, json_text, parse_object,
)
from cardwatch.functions.repair import parse_repaired
from cardwatch.functions.timebins import hour_utc
from cardwatch.operators import messages as msg
from cardwatch.operators import model as model_ops
from cardwatch.operators.generate import generate_stream, generate_transactions as generate_rows
from cardwatch.plans import training
from cardwatch.plans.forest_reports import frozen_forest
from cardwatch.session import ensure_checkpoint_dir, run_dir
from cardwatch.sources.log import LogLocation, read_log_batch, read_log_stream, table_log
from cardwatch.sources.tables import read_table
from cardwatch.sources.topic import FolderTopic, Topic, publish, publish_stream, read_topic
from cardwatch.spec import MESSAGE_KEY, PAYLOAD_FIELDS
from cardwatch.streaming import scoring
from cardwatch.streaming.runner import committed_batches, run_available, run_available_together, run_batches, run_until_interrupted, short_wait
from cardwatch.streaming.scoring import SinkPaths
from cardwatch.streaming.upsert import VersionedTable

ALERT_TOPIC = "card_txn_alerts"
TRANSACTION_TOPIC = "card_txn_events"


# Scoring stream ----------------------------------------------------------------

def score_message_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Score the log as a stream into a Parquet sink; invalid payloads go to a quarantine sink."""
    forest = frozen_forest(spark, tables)
    root = run_dir(spark, "score-stream")
    scores, quarantine = SinkPaths.under(root, "scores"), SinkPaths.under(root, "quarantine")
    scoring.run_scoring(spark, table_log(tables), forest, scores, quarantine)
    return spark.read.parquet(scores.path).select(*scoring.SCORE_COLUMNS)


def quarantine_invalid_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the log's unscorable payloads, raw bytes and reason, into their own sink."""
    sink = SinkPaths.under(run_dir(spark, "quarantine-stream"), "quarantine")
    run_available(scoring.parquet_sink(scoring.quarantine_stream(read_log_stream(spark, table_log(tables))), sink))
    return spark.read.parquet(sink.path).select(*scoring.QUARANTINE_COLUMNS)


def fraud_alert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream only the messages the frozen forest flags as fraud into an alert sink."""
    forest = frozen_forest(spark, tables)
    sink = SinkPaths.under(run_dir(spark, "alert-stream"), "alerts")
    scoring.run_alerts(spark, table_log(tables), forest, sink)
    return spark.read.parquet(sink.path).select(*scoring.ALERT_COLUMNS)


def score_stream_fail_fast(spark: SparkSession, tables: str) -> DataFrame:
    """Run the scoring stream in parity mode: the query stops at the first unscorable payload.

    Returns one row: whether the query failed, the error text, the number of
    batches committed before it stopped and the rows those batches wrote.
    """
    forest = frozen_forest(spark, tables)
    sink = SinkPaths.under(run_dir(spark, "fail-fast-stream"), "scores")
    stream = scoring.fail_fast_scores(read_log_stream(spark, table_log(tables)), forest)
    query = None
    failed, error = False, None
    try:
        query = scoring.parquet_sink(stream, sink).trigger(availableNow=True).start()
        query.awaitTermination()
    except StreamingQueryException as e:
        failed, error = True, str(e).splitlines()[0][:500]
    batches = committed_batches(query) if query is not None else 0
    try:
        written = spark.read.parquet(sink.path).count()
    except Exception:
        written = 0
    schema = "failed boolean, error string, committed_batches int, rows_written bigint"
    return spark.createDataFrame([(failed, error, batches, written)], schema)


def resume_after_stop(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, sink: SinkPaths,
                      stop_after_batches: int = 2) -> DataFrame:
    """Score part of the log, stop the query, restart it from the same checkpoint and finish.

    The file sink's metadata log records each committed batch, so the batch
    that the stop interrupted is redone once and the sink ends as if the
    query had run without a stop.
    """
    writer = scoring.parquet_sink(scoring.score_stream(read_log_stream(spark, log), forest), sink)
    run_batches(writer, stop_after_batches)
    again = scoring.parquet_sink(scoring.score_stream(read_log_stream(spark, log), forest), sink)
    run_available(again)
    return spark.read.parquet(sink.path).select(*scoring.SCORE_COLUMNS)


def score_live_log(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, scores: SinkPaths, quarantine: SinkPaths,
                   processing_time: str = "5 seconds", wait=short_wait) -> None:
    """Score messages as they arrive, and quarantine invalid ones, until the process is interrupted.

    Start it again with the same sinks to go on where it stopped.
    """
    run_until_interrupted(scoring.scoring_writers(spark, log, forest, scores, quarantine), processing_time, wait)


def message_outcomes(spark: SparkSession, scores: SinkPaths, quarantine: SinkPaths) -> DataFrame:
    """What became of every message: 'scored', with its probability and prediction, or 'quarantined'."""
    key = ["topic", "partition", "offset"]
    scored = spark.read.parquet(scores.path).select(*key, F.lit("scored").alias("outcome"), "fraud_probability", "prediction")
    nothing = [F.lit(None).cast("double").alias(c) for c in ("fraud_probability", "prediction")]
    return scored.unionByName(spark.read.parquet(quarantine.path).select(*key, F.lit("quarantined").alias("outcome"), *nothing))


def alerts_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, valid payloads and alerts per minute of message time, as a stateful stream."""
    forest = frozen_forest(spark, tables)
    root = run_dir(spark, "alerts-per-minute")
    table = VersionedTable(f"{root}/windows", ["window_start"])
    run_available(scoring.minute_window_writer(spark, table_log(tables), forest, table, f"{root}/_checkpoint"))
    return table.read(spark).select("window_start", "messages", "valid", "alerts", "alert_amount")


def count_event_times(spark: SparkSession, log: LogLocation, forest: forest_fn.Forest, root: str) -> DataFrame:
    """Count what is available in ``log`` by event time, with sinks and checkpoints under ``root``."""
    counts = VersionedTable(f"{root}/windows", ["window_start"])
    arrivals = VersionedTable(f"{root}/arrivals", ["window_start", "batch"])
    run_available_together([
        scoring.event_time_writer(spark, log, forest, counts, f"{root}/_checkpoints/windows"),
        scoring.arrivals_writer(spark, log, arrivals, f"{root}/_checkpoints/arrivals"),
    ])
    return scoring.event_time_windows(counts.read(spark), arrivals.read(spark))


def event_time_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert counts per ten-minute window of payload event time, with a two-hour watermark, and what came too late for it."""
    return count_event_times(spark, table_log(tables), frozen_forest(spark, tables), run_dir(spark, "event-time-windows"))


def idempotent_score_sink(spark: SparkSession, tables: str, replays: int = 2) -> DataFrame:
    """Feed the whole log ``replays`` times (each with a fresh checkpoint, as after a lost one)
    into a table keyed by (topic, partition, offset); the table keeps one row per message."""
    forest = frozen_forest(spark, tables)
    root = run_dir(spark, "score-table")
    table = VersionedTable(f"{root}/table", ["topic", "partition", "offset"])
    for run in range(replays):
        run_available(scoring.upsert_scores_writer(spark, table_log(tables), forest, table, f"{root}/_checkpoint-{run}"))
    return table.compact(spark, f"{root}/compacted").select(*scoring.SCORE_COLUMNS)


def rescore_quarantined(quarantine: DataFrame, forest: forest_fn.Forest, scores: VersionedTable, unrepaired: VersionedTable) -> DataFrame:
    """Repair what can be repaired in ``quarantine``, add its scores to ``scores`` and keep the rest, raw, in ``unrepaired``.

    Both tables hold one row per message, however often this runs. Returns one
    row per quarantined message; those not repaired have no values.
    """
    ensure_checkpoint_dir(quarantine.sparkSession)
    tried = msg.classify_and_score(parse_repaired(msg.distinct_messages(quarantine)), forest).withColumnRenamed("valid", "repaired")
    values = [F.when(F.col("repaired"), F.col(c)).alias(c) for c in scoring.SCORE_COLUMNS[3:]]
    tried = tried.select(*MESSAGE_KEY, "timestamp", "value", "reason", "repaired", *values).checkpoint()
    scores.writer()(tried.where("repaired").select(*scoring.SCORE_COLUMNS), 0)
    unrepaired.writer()(tried.where("not repaired").select(*scoring.QUARANTINE_COLUMNS), 0)
    return tried.drop("timestamp", "value")


def rescore_quarantined_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Score the log into a table keyed by message, then repair and score what went to quarantine."""
    forest, root = frozen_forest(spark, tables), run_dir(spark, "rescored-quarantine")
    scores, unrepaired = (VersionedTable(f"{root}/{name}", MESSAGE_KEY) for name in ("scores", "unrepaired"))
    quarantine = SinkPaths.under(root, "quarantine")
    run_available_together([
        scoring.upsert_scores_writer(spark, table_log(tables), forest, scores, f"{root}/_checkpoints/scores"),
        scoring.parquet_sink(scoring.quarantine_stream(read_log_stream(spark, table_log(tables))), quarantine),
    ])
    return rescore_quarantined(spark.read.parquet(quarantine.path), forest, scores, unrepaired)


# Bounded jobs over the log -----------------------------------------------------

def cluster_by_hour(log: DataFrame) -> DataFrame:
    """``log`` with ``hour``; a scan narrower than the session's cores is range-split on
    (hour, partition, offset) so that each task holds a few consecutive hours.

    A round-robin split would hand every hour to every task, and the
    hour-partitioned write would then make (tasks x hours) small files.  The
    range bounds come from a sample of the envelope columns only, and a
    large hour is cut between tasks on its offsets rather than kept whole in
    one.  A scan of many files (the archive at scale, written in time order)
    keeps its splits and is not shuffled.
    """
    with_hour = log.withColumn("hour", hour_utc(F.col("timestamp")))
    cores = log.sparkSession.sparkContext.defaultParallelism
    if log.rdd.getNumPartitions() < cores:
        return with_hour.repartitionByRange(cores, "hour", "partition", "offset")
    return with_hour


def backfill_scores(spark: SparkSession, log: DataFrame, forest: forest_fn.Forest, target: str) -> None:
    """Score a bounded log into ``target``, partitioned by hour, replacing only the hours present."""
    hours = msg.scored_messages(cluster_by_hour(log), forest).select(
        *scoring.SCORE_COLUMNS[:3], "hour", *scoring.SCORE_COLUMNS[3:]
    )
    (
        hours.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour")
        .parquet(target)
    )


def backfill_scores_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Re-score the archived log as a batch into an hour-partitioned table and read it back."""
    target = run_dir(spark, "backfill") + "/scores"
    log = read_log_batch(spark, table_log(tables), spread_small=False)
    backfill_scores(spark, log, frozen_forest(spark, tables), target)
    out = spark.read.parquet(target)
    return out.select(*scoring.SCORE_COLUMNS[:3], "hour", *scoring.SCORE_COLUMNS[3:])


# Trained model on the stream -------------------------------------------------------

def model_stream_scores(log: DataFrame, model: PipelineModel) -> DataFrame:
    """Score valid messages with a trained pipeline; prediction 1.0 when P(fraud) > 0.5."""
    rows = msg.fill_features(msg.valid_messages(msg.parse_messages(log)))
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(
        "topic", "partition", "offset", "Time", "Amount",
        F.when(p > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def score_with_trained_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the forest, load it once, and score the log as a stream with it; invalid payloads are quarantined."""
    root = run_dir(spark, "trained-model-stream")
    training.train_and_save(read_table(spark, tables, "labelled_txns"), f"{root}/model")
    model = model_ops.load_model(spark, f"{root}/model")
    sink, quarantine = SinkPaths.under(root, "scores"), SinkPaths.under(root, "quarantine")
    log = read_log_stream(spark, table_log(tables))
    run_available_together([scoring.parquet_sink(model_stream_scores(log, model), sink), scoring.parquet_sink(scoring.quarantine_stream(log), quarantine)])
    return spark.read.parquet(sink.path).select("topic", "partition", "offset", "Time", "Amount", "prediction")


# Publishing ------------------------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("Time", T.DoubleType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("fraud_probability", T.DoubleType()),
    ]
)


def alert_messages(log: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """One keyed message per alert (exact repeats once): key = source key, value = alert JSON."""
    scored = msg.distinct_messages(msg.scored_messages(log, forest).where(F.col("prediction") == 1.0).drop("value"))
    alert_id = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    value = json_object(
        [
            ("alert_id", json_text(alert_id)),
            ("topic", json_text(F.col("topic"))),
            ("partition", json_integer(F.col("partition"))),
            ("offset", json_integer(F.col("offset"))),
            ("Time", json_number(F.col("Time"))),
            ("Amount", json_number(F.col("Amount"))),
            ("fraud_probability", json_number(F.col("fraud_probability"))),
        ]
    )
    return scored.select("key", value.alias("value"))


def publish_alerts(log: DataFrame, forest: forest_fn.Forest, topic: Topic) -> None:
    publish(alert_messages(log, forest), topic)


def read_alerts(spark: SparkSession, topic: Topic) -> DataFrame:
    """Published alerts read back: key and the value's fields."""
    messages = read_topic(spark, topic).select("key", "value")
    return parse_object(messages, ALERT_SCHEMA).select("key", *ALERT_SCHEMA.fieldNames())


def publish_alert_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each frozen-forest alert to the alert topic and read the messages back."""
    topic = FolderTopic(run_dir(spark, "topics"), ALERT_TOPIC)
    publish_alerts(read_log_batch(spark, table_log(tables)), frozen_forest(spark, tables), topic)
    return read_alerts(spark, topic)


TRANSACTION_SCHEMA = T.StructType(list(PAYLOAD_SCHEMA.fields) + [T.StructField("row_id", T.LongType())])


def transaction_messages(labelled: DataFrame) -> DataFrame:
    """One unkeyed message per labelled row: the 30 payload fields and row_id, never Class."""
    value = encode_payload([("row_id", json_integer(F.col("row_id")))])
    return labelled.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every labelled row (without its label) as JSON and read the messages back parsed."""
    topic = FolderTopic(run_dir(spark, "topics"), TRANSACTION_TOPIC)
    publish(transaction_messages(read_table(spark, tables, "labelled_txns")), topic)
    back = parse_object(read_topic(spark, topic).select("value"), TRANSACTION_SCHEMA)
    return back.select("row_id", *PAYLOAD_FIELDS)


# Generation ----------------------------------------------------------------------

def generate_transactions(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """A seeded labelled transaction per distinct row_id of the labelled extract."""
    ids = read_table(spark, tables, "labelled_txns").select(F.col("row_id").alias("id")).distinct()
    return generate_rows(ids, "id", seed)


def generated_stream(spark: SparkSession, rows_per_batch: int, partitions: int, seed: int = 42, start_ms: int | None = None) -> DataFrame:
    """An endless stream of generated transactions from now on, ``rows_per_batch`` per micro-batch and second of ``Time``.

    ``start_ms`` is another start, in milliseconds since 1970.
    """
    rate = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .option("numPartitions", partitions)
        .option("startTimestamp", int(time.time() * 1000) if start_ms is None else start_ms)
        .load()
    )
    return generate_stream(rate, seed)


def _rows_to_generate(spark: SparkSession, tables: str) -> int:
    """As many generated transactions as the log holds messages, so the run grows with the data."""
    return read_table(spark, tables, "txn_messages").count()


def generate_transaction_stream(spark: SparkSession, tables: str, batches: int = 4) -> DataFrame:
    """Generate transactions as a stream and publish them (label left out) to a topic.

    The stream runs for ``batches`` micro-batches of (log size / batches)
    rows; the published messages are read back and parsed.
    """
    total = _rows_to_generate(spark, tables)
    per_batch = max(1, -(-total // batches))
    partitions = spark.sparkContext.defaultParallelism
    root = run_dir(spark, "generator")
    topic = FolderTopic(f"{root}/topics", TRANSACTION_TOPIC)
    stream = generated_stream(spark, per_batch, partitions)
    messages = stream.select(F.lit(None).cast("binary").alias("key"), encode_payload().alias("value"))
    run_batches(publish_stream(messages, topic, f"{root}/_checkpoint"), batches)
    back = parse_object(read_topic(spark, topic).select("value"), PAYLOAD_SCHEMA)
    return back.select(*PAYLOAD_FIELDS)


def load_test_scoring_stream(spark: SparkSession, tables: str, batches: int = 5) -> DataFrame:
    """Score generated traffic with the frozen forest and report each batch's throughput and latency.

    The test runs for ``batches`` seconds' worth of traffic, which together are
    as many messages as the log holds: an equal part is due every second,
    whether the job keeps up or not. The messages are encoded exactly as the
    producer sends them, and go through the full scoring path (decode, parse,
    fill, score) into a Parquet sink. One row per second of traffic, a batch of
    its own: ``latency_ms`` runs from the creation of its oldest message until
    its scores are in the sink. If it rises from batch to batch, the traffic is
    more than the job can take.
    """
    forest = frozen_forest(spark, tables)
    per_second = max(1, -(-_rows_to_generate(spark, tables) // batches))
    partitions = spark.sparkContext.defaultParallelism
    # Batches start on whole seconds, each after the second whose messages it holds.
    traffic = generated_stream(spark, per_second, partitions, start_ms=(int(time.time()) - 1) * 1000)
    envelope = traffic.select(
        F.lit(None).cast("binary").alias("key"),
        encode_payload().alias("value"),
        F.lit(TRANSACTION_TOPIC).alias("topic"),
        (F.col("txn_id") % F.lit(partitions)).cast("int").alias("partition"),
        F.col("txn_id").alias("offset"),
        F.timestamp_micros((F.col("Time") * F.lit(1e6)).cast("long")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    made = envelope.observe("traffic", F.min(F.unix_millis("timestamp")).alias("oldest"))
    sink = SinkPaths.under(run_dir(spark, "load-test"), "scores")
    query = run_batches(scoring.parquet_sink(scoring.score_stream(made, forest), sink), batches, "1 second")
    rows = []
    for p in query.recentProgress:
        if p.numInputRows and p.batchId < batches:
            started, taken = datetime.fromisoformat(p.timestamp).timestamp() * 1000, p.durationMs["triggerExecution"]
            latency = round(started + taken - p.observedMetrics["traffic"].oldest)
            rows.append((p.batchId, p.numInputRows, p.processedRowsPerSecond, latency, p.durationMs["addBatch"]))
    schema = "batch_id bigint, input_rows bigint, rows_per_second double, latency_ms bigint, write_ms bigint"
    return spark.createDataFrame(rows, schema)

"""Jobs that bring messages together with the fraud labels reported for them later."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import forest as forest_fn
from cardwatch.functions.payload import terminal
from cardwatch.functions.timebins import day_utc, hour_utc
from cardwatch.operators import messages as msg
from cardwatch.operators import model as model_ops
from cardwatch.operators import outcomes as labels
from cardwatch.operators.calibration import calibrate
from cardwatch.operators.cleaning import drop_incomplete
from cardwatch.operators.ordered import totals_before
from cardwatch.operators.ranking import exact_auc
from cardwatch.plans.forest_reports import frozen_forest
from cardwatch.plans.log_reports import SCAN_BUCKET_SECONDS, scored_log
from cardwatch.session import ensure_checkpoint_dir, run_dir
from cardwatch.sources.log import LogLocation, read_log_stream, table_log
from cardwatch.sources.tables import read_stream, read_table, table_path
from cardwatch.spec import FEATURES, LABEL, MESSAGE_KEY, PAYLOAD_FIELDS
from cardwatch.streaming.runner import run_available
from cardwatch.streaming.scoring import alert_stream
from cardwatch.streaming.upsert import VersionedTable

#: Messages from this time on judge a retrained forest; earlier ones train it.
RETRAIN_CUTOFF = datetime(2026, 3, 7, tzinfo=timezone.utc)


def terminal_fraud_history(spark: SparkSession, tables: str) -> DataFrame:
    """For each message of a known terminal, the terminal's labelled messages and frauds as known when it was sent.

    Two clocks run here: a label counts from the time of its report, not from
    that of the message it is about, and a correction takes the earlier label
    back. So every report becomes a change of its terminal's totals at the
    time it arrives, and a message sees the sum of the changes before it.
    """
    log = read_table(spark, tables, "txn_messages", spread_small=False).where(F.col("key").isNotNull())
    messages = msg.distinct_messages(log.select(*MESSAGE_KEY, terminal(F.col("key")).alias("terminal"), "timestamp"))
    changes = labels.label_changes(read_table(spark, tables, "txn_outcomes", spread_small=False))
    sent = messages.select(
        "terminal", F.unix_micros("timestamp").alias("at"), F.struct(*MESSAGE_KEY, "timestamp").alias("message"), F.lit(0).alias("known"), F.lit(0).alias("frauds")
    )
    reported = messages.drop("timestamp").join(changes, list(MESSAGE_KEY)).select(
        "terminal", F.unix_micros("reported_at").alias("at"), F.lit(None).alias("message"), "known", "frauds"
    )
    bucket = F.floor(F.col("at") / F.lit(SCAN_BUCKET_SECONDS * 1_000_000))
    seen = totals_before(sent.unionByName(reported), ["terminal"], "at", ["known", "frauds"], bucket).where(F.col("message").isNotNull())
    known, frauds = F.col("known_before"), F.col("frauds_before")
    return seen.select(
        *[f"message.{c}" for c in MESSAGE_KEY], "terminal", "message.timestamp",
        known.alias("known"), frauds.alias("known_frauds"), F.when(known > 0, frauds / known).alias("fraud_share"),
    )


def fraud_losses_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, how many frauds the alerts caught and how many slipped through, in payments and in money.

    A payment may have been sent several times: valid messages with equal key
    and payload are one payment, on the day of the first. Its label is the last
    one reported for any of them. An invalid message is a payment of its own.
    """
    scored = msg.classify_and_score(msg.parse_messages(read_table(spark, tables, "txn_messages")), frozen_forest(spark, tables))
    sent = scored.select(
        *MESSAGE_KEY, "timestamp", "key", F.sha2("value", 256).alias("payload"), "valid", "prediction", "Amount",
        F.when(~F.col("valid"), F.struct(*MESSAGE_KEY)).alias("alone"),
    )
    known = labels.latest_labels(read_table(spark, tables, "txn_outcomes", spread_small=False))
    payments = sent.join(known, list(MESSAGE_KEY), "left").groupBy("key", "payload", "alone").agg(
        F.min(F.struct("partition", "offset", "timestamp")).alias("first"),
        F.max(F.when(F.col("fraud").isNotNull(), F.struct("reported_at", "fraud"))).alias("label"),
        F.max("prediction").alias("prediction"), F.max("Amount").alias("amount"),
    ).where(F.col("label.fraud") == 1)
    caught, missed = F.col("prediction") == 1.0, F.col("prediction") == 0.0
    return payments.groupBy(day_utc(F.col("first.timestamp")).alias("day")).agg(
        F.count("*").alias("frauds"), F.count_if(caught).alias("caught"), F.count_if(missed).alias("missed"),
        F.count_if(F.col("prediction").isNull()).alias("unscored"),
        F.coalesce(F.sum(F.when(caught, F.col("amount"))), F.lit(0.0)).alias("caught_amount"),
        F.coalesce(F.sum(F.when(missed, F.col("amount"))), F.lit(0.0)).alias("missed_amount"),
    )


def calibrate_fraud_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid message's fraud probability, and the share of frauds that the labels reported so far show at that score."""
    scored = scored_log(spark, tables, distinct=True).where("valid").select(*MESSAGE_KEY, "fraud_probability")
    known = labels.latest_labels(read_table(spark, tables, "txn_outcomes", spread_small=False)).drop("reported_at")
    ensure_checkpoint_dir(spark)
    ranked = scored.withColumn("_score", forest_fn.tie_key(F.col("fraud_probability"))).join(known, list(MESSAGE_KEY), "left").checkpoint()
    return calibrate(ranked, "_score", "fraud").select(*MESSAGE_KEY, "fraud_probability", "calibrated")


def retrain_if_better(train: DataFrame, later: DataFrame, current: forest_fn.Forest, path: str) -> dict:
    """Fit a forest on ``train``, compare it with ``current`` on the ``later`` messages, and save it at ``path`` if it is better.

    Returns both exact AUCs and whether the new forest was saved. Nothing is
    fitted on messages of one class, and an AUC over one class is None.
    """

    def auc(scored: DataFrame) -> float | None:
        ranked = scored.select(F.lit(0).alias("g"), forest_fn.tie_key(F.col("fraud_probability")).alias("score"), LABEL)
        rows = exact_auc(ranked, ["g"], label=LABEL).collect()
        return rows[0]["auc"] if rows else None

    frozen, new = auc(forest_fn.score(later, current)), None
    try:
        model = model_ops.fit_forest(train)
        new = auc(model_ops.score_with_model(model, model_ops.clamp_infinities(later, FEATURES)))
    except model_ops.SingleClassError:
        pass
    saved = frozen is not None and new is not None and new > frozen
    if saved:
        model_ops.save_model(model, path)
    return {"frozen_auc": frozen, "new_auc": new, "saved": saved}


def retrain_on_reported_outcomes(spark: SparkSession, tables: str, cutoff: datetime = RETRAIN_CUTOFF) -> DataFrame:
    """Retrain on the live messages that had a label by ``cutoff``; keep the new forest only if it ranks later messages better.

    Training sees what was known at the cut-off and no later correction. The
    later messages are judged by all that is known now.
    """
    parsed = drop_incomplete(msg.parse_messages(read_table(spark, tables, "txn_messages")), PAYLOAD_FIELDS)
    messages = msg.distinct_messages(parsed.select(*MESSAGE_KEY, "timestamp", *PAYLOAD_FIELDS))
    reports = read_table(spark, tables, "txn_outcomes", spread_small=False)
    turn = F.lit(cutoff)
    early = labels.latest_labels(reports, before=turn).withColumn("early", F.lit(True))
    now = labels.latest_labels(reports).withColumn("early", F.lit(False))
    # Each message takes one of the two labels, by its own time.
    known = early.unionByName(now)
    side = messages.withColumn("early", F.col("timestamp") < turn)
    ensure_checkpoint_dir(spark)
    labelled = side.join(known, [*MESSAGE_KEY, "early"]).select("early", *PAYLOAD_FIELDS, F.col("fraud").alias(LABEL)).checkpoint()
    counts = {r["early"]: r for r in labelled.groupBy("early").agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("frauds")).collect()}
    size = lambda early: (counts[early]["rows"], counts[early]["frauds"]) if early in counts else (0, 0)
    result = retrain_if_better(
        labelled.where("early"), labelled.where("not early"), frozen_forest(spark, tables), run_dir(spark, "retrained") + "/model"
    )
    schema = "train_rows long, train_frauds long, test_rows long, test_frauds long, frozen_auc double, new_auc double, saved boolean"
    return spark.createDataFrame([(*size(True), *size(False), result["frozen_auc"], result["new_auc"], result["saved"])], schema)


def follow_alert_labels(
    spark: SparkSession, log: LogLocation, outcomes: DataFrame, forest: forest_fn.Forest, alerts: VersionedTable, checkpoint: str
) -> None:
    """Keep ``alerts`` up to date: one row per alert with its hour and the label known for it so far.

    ``outcomes`` is a stream of reports. Alerts and reports meet in the state
    of their message, in whatever order they come. There is no watermark, as a
    label may be weeks late: the state holds one small row for each alert and
    each labelled message. Processes what is available, then stops; the next
    call goes on from the checkpoint.
    """
    flagged = alert_stream(read_log_stream(spark, log), forest)
    reports = labels.decided(outcomes)
    both = flagged.select(
        *MESSAGE_KEY, hour_utc(F.col("timestamp")).alias("hour"), F.lit(None).cast("struct<reported_at: timestamp, fraud: int>").alias("label")
    ).unionByName(reports.select(*MESSAGE_KEY, F.lit(None).cast("timestamp").alias("hour"), F.struct("reported_at", "fraud").alias("label")))
    state = both.groupBy(*MESSAGE_KEY).agg(F.min("hour").alias("hour"), F.max("label").alias("label"))
    changed = state.where(F.col("hour").isNotNull()).select(*MESSAGE_KEY, "hour", F.col("label.fraud").alias("fraud"))
    run_available(changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(alerts.writer()))


def hourly_precision(alerts: DataFrame) -> DataFrame:
    """Per hour the alerts, those with a label, the frauds among these, and their share."""
    labelled, frauds = F.count("fraud"), F.count_if(F.col("fraud") == 1)
    return alerts.groupBy("hour").agg(
        F.count("*").alias("alerts"), labelled.alias("labelled"), frauds.alias("frauds"), F.when(labelled > 0, frauds / labelled).alias("precision")
    )


def stream_alert_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each hour's alerts that proved to be fraud, from the streams of messages and of reported labels."""
    root = run_dir(spark, "alert-precision")
    alerts = VersionedTable(f"{root}/alerts", MESSAGE_KEY)
    outcomes = read_stream(spark, table_path(tables, "txn_outcomes"))
    follow_alert_labels(spark, table_log(tables), outcomes, frozen_forest(spark, tables), alerts, f"{root}/_checkpoint")
    return hourly_precision(alerts.read(spark))


FRAUD_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", decode(key) AS terminal, timestamp FROM txn_messages WHERE key IS NOT NULL),
r AS (
  SELECT topic, partition, "offset", reported_at, max((Class = 1)::INTEGER) AS fraud
  FROM txn_outcomes WHERE Class IS NOT NULL GROUP BY topic, partition, "offset", reported_at),
l AS (SELECT *, lead(reported_at) OVER (PARTITION BY topic, partition, "offset" ORDER BY reported_at) AS replaced_at FROM r),
k AS (SELECT m.terminal, l.reported_at, l.replaced_at, l.fraud FROM l JOIN m USING (topic, partition, "offset"))
SELECT m.topic, m.partition, m."offset", m.terminal, m.timestamp, count(k.fraud) AS known,
       coalesce(sum(k.fraud), 0)::BIGINT AS known_frauds, avg(k.fraud) AS fraud_share
FROM m LEFT JOIN k ON k.terminal = m.terminal AND k.reported_at < m.timestamp AND (k.replaced_at IS NULL OR k.replaced_at >= m.timestamp)
GROUP BY m.topic, m.partition, m."offset", m.terminal, m.timestamp
"""

"""Reports over the raw message log (``txn_messages``) and its frozen-forest scores.

Batch queries; each reads the log and, where scores are needed, the forest
node table.  Hot terminals and partitions are handled by partial aggregation
(counts are combined before the shuffle) or by bucketed ordered scans.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.payload import AMOUNT_MISSING, AMOUNT_NAN, NO_VALUE, PAYLOAD_FIELDS, UNPARSED, fill_features, terminal
from cardwatch.functions.timebins import day_utc, epoch_seconds, hour_utc, minute_utc, tumbling_start
from cardwatch.operators import messages as msg
from cardwatch.operators.cleaning import drop_incomplete
from cardwatch.operators.neighbours import nearest_points
from cardwatch.operators.ordered import previous_in_order, running_totals
from cardwatch.operators.topk import top_k_per_group
from cardwatch.functions import forest as forest_fn
from cardwatch.plans.forest_reports import frozen_forest
from cardwatch.session import ensure_checkpoint_dir
from cardwatch.sources.tables import read_table
from cardwatch.spec import LABEL, MESSAGE_KEY, V_COLUMNS

SESSION_GAP_SECONDS = 30 * 60
# Look-back of the terminal velocity features.
VELOCITY_WINDOW_SECONDS = 60 * 60
# Width of the time ranges a terminal's messages are split into for ordered scans.
SCAN_BUCKET_SECONDS = 600
# Offsets per range when scanning a partition's offsets in order.
OFFSET_BUCKET = 1 << 20


def log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "txn_messages")


def parsed_log(spark: SparkSession, tables: str) -> DataFrame:
    return msg.parse_messages(log(spark, tables))


def scored_log(spark: SparkSession, tables: str, distinct: bool = False) -> DataFrame:
    """Every message (optionally one per topic/partition/offset) with valid flag and scores."""
    scored = msg.classify_and_score(parsed_log(spark, tables), frozen_forest(spark, tables))
    # Copies are equal rows, so they can go last, when only the columns in use are left to shuffle.
    return msg.distinct_messages(scored.drop("value")) if distinct else scored


# Parsing -------------------------------------------------------------------

def parse_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Every message's payload parsed into the 30 transaction fields; nothing dropped."""
    return parsed_log(spark, tables).select("topic", "partition", "offset", *PAYLOAD_FIELDS)


def fill_missing_features(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed payloads with null / NaN V values set to 0.0; Time and Amount untouched."""
    return fill_features(parsed_log(spark, tables)).select("topic", "partition", "offset", *PAYLOAD_FIELDS)


def payload_validity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and distinct offsets per partition, hour and payload outcome."""
    rows = msg.with_outcome(parsed_log(spark, tables))
    return rows.groupBy("partition", hour_utc(F.col("timestamp")).alias("hour"), "outcome").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("offset").alias("distinct_offsets")
    )


def _census_rows(batches):
    """Top-level keys of each JSON-object payload, and whether each key's value is a number."""
    for pdf in batches:
        names, numbers = [], []
        for value in pdf["value"]:
            if value is None:
                continue
            try:
                obj = json.loads(bytes(value).decode("utf-8"))
            except (UnicodeDecodeError, ValueError):
                continue
            if not isinstance(obj, dict):
                continue
            for k, v in obj.items():
                names.append(k)
                numbers.append(isinstance(v, (int, float)) and not isinstance(v, bool))
        yield pd.DataFrame({"key_name": pd.Series(names, dtype="object"), "is_number": pd.Series(numbers, dtype="bool")})


def payload_key_census(spark: SparkSession, tables: str) -> DataFrame:
    """Per top-level JSON key as written: messages carrying it, expected or not, non-number values.

    Spark's JSON functions either normalise keys or reject the bare NaN /
    Infinity tokens producers send, so each task parses its Arrow batch with
    Python's JSON reader (which keeps keys verbatim and reads those tokens as
    numbers); counting happens in Spark with partial aggregation.
    """
    keys = log(spark, tables).select("value").mapInPandas(_census_rows, "key_name string, is_number boolean")
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("is_number"), 1)).alias("non_number"),
    ).select(
        "key_name", "messages", F.col("key_name").isin(*PAYLOAD_FIELDS).alias("expected"), "non_number"
    )


# Log structure -------------------------------------------------------------

def dedupe_retried_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct (key, value): the earliest (partition, offset) copy and the copy count."""
    first = F.min(F.struct("partition", "offset", "topic", "timestamp"))
    grouped = log(spark, tables).groupBy("key", "value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("_first.topic").alias("topic"),
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
        "key",
        "value",
        F.col("_first.timestamp").alias("timestamp"),
        "copies",
    )


def offset_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Missing offset ranges between consecutive distinct offsets of each partition."""
    offsets = log(spark, tables).select("topic", "partition", "offset").distinct()
    prev = previous_in_order(
        offsets, ["topic", "partition"], "offset", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))
    )
    gaps = prev.where(F.col("prev_offset").isNotNull() & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select(
        "topic",
        "partition",
        F.col("prev_offset").alias("after_offset"),
        F.col("offset").alias("before_offset"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def partition_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition and hour: messages, distinct offsets, offset range and payload bytes."""
    return log(spark, tables).groupBy("partition", hour_utc(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
    )


def top_terminals_by_volume(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k terminals sending the most messages and their share of all messages."""
    raw = log(spark, tables)
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("key").isNotNull()).groupBy(terminal(F.col("key")).alias("terminal")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    top = counts.orderBy(F.col("messages").desc(), F.col("terminal").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("terminal").asc())).cast("int")
    )
    return ranked.select("rank", "terminal", "messages", (F.col("messages") / total).alias("share"))


def late_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour: how far payload event time lags message time."""
    rows = parsed_log(spark, tables)
    t = F.col("Time")
    finite = t.isNotNull() & ~F.isnan(t) & (F.abs(t) != F.lit(math.inf))
    lag = epoch_seconds(F.col("timestamp")) - t
    return rows.where(finite).withColumn("lag", lag).groupBy(hour_utc(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag") > 60, 1)).alias("late_1m"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("late_1d"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
        F.max("lag").alias("max_lag_seconds"),
    )


def terminal_sessions(spark: SparkSession, tables: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per terminal: runs of messages with no gap over ``gap_seconds``.

    The scan is split by terminal and ten-minute range, so the hot terminal is
    spread over many tasks; session starts are carried across ranges through
    a small per-range summary.
    """
    rows = msg.distinct_messages(parsed_log(spark, tables).where(F.col("key").isNotNull()).drop("value"))
    rows = rows.select(
        terminal(F.col("key")).alias("terminal"), "timestamp", "partition", "offset", "Amount"
    )
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(SCAN_BUCKET_SECONDS * 1_000_000))
    prev = previous_in_order(rows, ["terminal"], "timestamp", bucket, carry=["partition", "offset"])
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    starts = prev.withColumn(
        "_start", F.when(F.col("prev_timestamp").isNull() | (gap > gap_seconds * 1_000_000), F.col("timestamp"))
    )
    starts = starts.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy("terminal", "_bucket").orderBy("timestamp", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = starts.withColumn("_local_start", F.max("_start").over(in_bucket))
    last_start = starts.groupBy("terminal", "_bucket").agg(F.max("_start").alias("_bucket_start"))
    earlier = Window.partitionBy("terminal").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.select("terminal", "_bucket", F.max("_bucket_start").over(earlier).alias("_carried"))
    sessions = local.join(carried, ["terminal", "_bucket"]).withColumn(
        "session_start", F.coalesce("_local_start", "_carried")
    )
    amount = F.when(F.col("Amount").isNotNull() & ~F.isnan("Amount"), F.col("Amount")).otherwise(F.lit(0.0))
    return sessions.groupBy("terminal", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(amount).alias("amount_total"),
    )


def terminal_velocity_features(spark: SparkSession, tables: str, window_seconds: int = VELOCITY_WINDOW_SECONDS) -> DataFrame:
    """Per valid message of a known terminal: the terminal's valid messages and their amount total
    over the preceding ``window_seconds`` of message time, [t - window, t], the message itself and
    messages at the same instant included.

    These are the usual velocity features of fraud scoring.  A window frame
    would put a whole window of one terminal's traffic into one task, so the
    features are differences of running totals instead: the total up to and
    including t minus the total strictly before t - window.  Both come from
    one ordered scan per terminal (``running_totals``), which cuts a hot
    terminal into balanced time ranges; a zero-valued probe row at each
    t - window gives the second total.  Counts are exact.  Infinite amounts
    are counted apart from the finite sum, so they never cancel: a window
    holding +inf (or -inf) sums to it, and one holding both is NaN.  The
    parsed rows (envelope, terminal and amount only) and the totals are
    checkpointed, so the log is parsed and scanned in order once.
    """
    width = window_seconds * 1_000_000
    rows = msg.distinct_messages(msg.valid_messages(parsed_log(spark, tables)).where(F.col("key").isNotNull()).drop("value"))
    rows = rows.select(
        "topic", "partition", "offset", terminal(F.col("key")).alias("terminal"), "timestamp", "Amount",
        F.unix_micros("timestamp").alias("_t"),
    )
    # Parsed once: the rows feed the totals, the probes and the final join.
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint()
    amount = F.col("Amount")
    finite_amount = F.when(F.abs(amount) != F.lit(math.inf), amount).otherwise(F.lit(0.0))
    points = rows.select(
        "terminal", "_t", F.lit(1).alias("n"), finite_amount.alias("a"),
        (amount == F.lit(math.inf)).cast("int").alias("up"), (amount == F.lit(-math.inf)).cast("int").alias("down"),
    )
    probes = rows.select(
        "terminal", (F.col("_t") - F.lit(width)).alias("_t"), F.lit(0).alias("n"), F.lit(0.0).alias("a"),
        F.lit(0).alias("up"), F.lit(0).alias("down"),
    )
    values = ["n", "a", "up", "down"]
    per_instant = points.unionByName(probes).groupBy("terminal", "_t").agg(
        F.sum("n").cast("long").alias("n"), F.sum("a").alias("a"),
        F.sum("up").cast("long").alias("up"), F.sum("down").cast("long").alias("down"),
    )
    stretch = F.floor(F.col("_t") / F.lit(SCAN_BUCKET_SECONDS * 1_000_000))
    totals = running_totals(per_instant, ["terminal"], "_t", values, bucket=stretch).checkpoint()
    upto = totals.select("terminal", "_t", *[(F.col(f"{v}_before") + F.col(v)).alias(f"_{v}_upto") for v in values])
    lower = totals.select(
        "terminal", F.col("_t").alias("_from"), *[F.col(f"{v}_before").alias(f"_{v}_lower") for v in values]
    )
    joined = rows.join(upto, ["terminal", "_t"]).withColumn("_from", F.col("_t") - F.lit(width)).join(
        lower, ["terminal", "_from"]
    )
    up = F.col("_up_upto") - F.col("_up_lower")
    down = F.col("_down_upto") - F.col("_down_lower")
    total = (
        F.when((up > 0) & (down > 0), F.lit(math.nan))
        .when(up > 0, F.lit(math.inf))
        .when(down > 0, F.lit(-math.inf))
        .otherwise(F.col("_a_upto") - F.col("_a_lower"))
    )
    return joined.select(
        "topic", "partition", "offset", "terminal", "timestamp", "Amount",
        (F.col("_n_upto") - F.col("_n_lower")).alias("txn_count_window"), total.alias("amount_sum_window"),
    )


def distinct_terminals_per_hour_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct terminals per hour (HyperLogLog++, about 1% standard error)."""
    return log(spark, tables).groupBy(hour_utc(F.col("timestamp")).alias("hour")).agg(
        F.approx_count_distinct("key", 0.01).alias("terminals")
    )


def amount_quantiles_per_hour_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of finite valid amounts per hour."""
    rows = parsed_log(spark, tables)
    a = F.col("Amount")
    finite = a.isNotNull() & ~F.isnan(a) & (F.abs(a) != F.lit(math.inf))
    q = F.percentile_approx(a, [0.5, 0.9, 0.99], 10_000)
    agg = rows.where(finite).groupBy(hour_utc(F.col("timestamp")).alias("hour")).agg(q.alias("_q"))
    return agg.select("hour", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# Scores --------------------------------------------------------------------

def score_drift_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly mean fraud probability and alert share of valid messages."""
    rows = scored_log(spark, tables).where(F.col("valid"))
    return rows.groupBy(hour_utc(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("valid"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.avg(F.col("prediction")).alias("alert_share"),
    )


def alert_rate_by_terminal(spark: SparkSession, tables: str) -> DataFrame:
    """Per terminal (null key as one row): messages, valid, alerts, alert share, top probability."""
    rows = scored_log(spark, tables, distinct=True)
    agg = rows.groupBy(terminal(F.col("key")).alias("terminal")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("alerts"),
        F.max("fraud_probability").alias("max_probability"),
    )
    return agg.select(
        "terminal", "messages", "valid", "alerts",
        F.when(F.col("valid") > 0, F.col("alerts") / F.col("valid")).alias("alert_share"),
        "max_probability",
    )


def terminal_alert_bursts(spark: SparkSession, tables: str, min_alerts: int = 3) -> DataFrame:
    """Terminals with at least ``min_alerts`` alerts in one ten-minute window."""
    rows = scored_log(spark, tables, distinct=True).where(F.col("key").isNotNull() & (F.col("prediction") == 1.0))
    agg = rows.groupBy(
        terminal(F.col("key")).alias("terminal"), tumbling_start(F.col("timestamp"), 600).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("alerts"), F.sum("Amount").alias("alert_amount"))
    return agg.where(F.col("alerts") >= min_alerts)


def threshold_for_alert_budget(spark: SparkSession, tables: str, budgets=(0.001, 0.005, 0.01, 0.02)) -> DataFrame:
    """Per alert budget: the lowest probability cut-off whose alerts stay within budget x valid."""
    rows = scored_log(spark, tables, distinct=True).where(F.col("valid"))
    per_p = rows.groupBy(F.lit(0).alias("g"), F.col("fraud_probability").alias("t")).agg(F.count(F.lit(1)).alias("c"))
    # The ordered scan reads the counts several times; the messages behind them are scored once.
    ensure_checkpoint_dir(spark)
    per_p = per_p.checkpoint()
    valid = per_p.select(F.coalesce(F.sum("c"), F.lit(0))).scalar()
    cum = running_totals(per_p, ["g"], "t", ["c"])
    at_or_above = cum.select("t", (F.col("c_total") - F.col("c_before")).alias("ge"))
    asked = spark.createDataFrame([(float(b),) for b in budgets], "budget double")
    fits = at_or_above.withColumn("budget", F.explode(F.array(*[F.lit(float(b)) for b in budgets])))
    fits = fits.withColumn("_valid", valid).where(F.col("ge") <= F.col("budget") * F.col("_valid"))
    best = fits.groupBy("budget").agg(F.min(F.struct("t", "ge")).alias("_best"))
    return asked.join(best, "budget", "left").select(
        "budget",
        F.col("_best.t").alias("threshold"),
        F.coalesce(F.col("_best.ge"), F.lit(0)).cast("long").alias("alerts"),
        valid.cast("long").alias("valid"),
    )


def top_risk_messages(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The k valid messages with the highest fraud probability."""
    rows = scored_log(spark, tables, distinct=True).where(F.col("valid"))
    order = [forest_fn.tie_key(F.col("fraud_probability")).desc(), F.col("partition").asc(), F.col("offset").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partition", "offset", terminal(F.col("key")).alias("terminal"), "Amount", "fraud_probability",
    )


def largest_alert_amounts_per_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per UTC day, the k largest-amount alerts."""
    rows = scored_log(spark, tables, distinct=True).where(F.col("prediction") == 1.0)
    rows = rows.withColumn("day", day_utc(F.col("timestamp")))
    order = [F.col("Amount").desc(), F.col("partition").asc(), F.col("offset").asc()]
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(64))
    ranked = top_k_per_group(rows, ["day"], order, k, salt)
    return ranked.select(
        "day", F.col("rank").cast("int").alias("rank"), "partition", "offset",
        terminal(F.col("key")).alias("terminal"), "Amount", "fraud_probability",
    )


def leaf_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """For each valid message and tree: the leaf reached, its depth and fraud fraction.

    Scoring yields one leaf id per tree (a JVM expression); leaf details come
    from the forest's leaf table, whose size is bounded by the forest limit,
    so it is broadcast.
    """
    forest = frozen_forest(spark, tables)
    leaves = spark.createDataFrame(
        forest.leaf_rows(), "pos int, tree_id int, leaf_id int, depth int, leaf_fraud double"
    )
    rows = fill_features(msg.valid_messages(parsed_log(spark, tables)))
    reached = forest_fn.leaf_ids(rows, forest).select("partition", "offset", F.posexplode("leaf_ids").alias("pos", "leaf_id"))
    joined = reached.join(F.broadcast(leaves), ["pos", "leaf_id"])
    return joined.select("partition", "offset", "tree_id", "leaf_id", "depth", "leaf_fraud")


def explain_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """For each alert, how much every feature raised or lowered its fraud probability."""
    forest = frozen_forest(spark, tables)
    scored = msg.scored_messages(log(spark, tables), forest).where(F.col("prediction") == 1.0)
    # Alerts are few: their payloads are shuffled and read once more, rather than 29 columns kept for every message.
    payloads = msg.distinct_messages(scored.select(*MESSAGE_KEY, "value"))
    alerts = fill_features(msg.parse_messages(payloads)).drop("value")
    return forest_fn.explain(alerts, forest).select(*MESSAGE_KEY, "feature", "value", "contribution")


def similar_known_frauds(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """For each alert, the k labelled frauds whose components are nearest to the alert's, as cases to compare it with.

    Frauds with equal components are one case. Rows with an infinite component have no distance and are left out.
    """
    finite = F.forall(F.array(*V_COLUMNS), lambda x: F.abs(x) != F.lit(math.inf))
    scored = msg.scored_messages(log(spark, tables), frozen_forest(spark, tables)).where(F.col("prediction") == 1.0)
    # Alerts are few. Without the cut, Catalyst derives a filter from every mix of parsed and filled components.
    ensure_checkpoint_dir(spark)
    alerts = msg.distinct_messages(scored.select(*MESSAGE_KEY, *V_COLUMNS)).checkpoint().where(finite)
    frauds = drop_incomplete(read_table(spark, tables, "labelled_txns")).where((F.col(LABEL) == 1) & finite)
    cases = frauds.groupBy(*V_COLUMNS).agg(F.min("row_id").alias("row_id"))
    return nearest_points(alerts, MESSAGE_KEY, cases, "row_id", V_COLUMNS, k)


# DuckDB SQL over the same tables, stating what the structural reports return.
DEDUPE_RETRIED_MESSAGES_SQL = """
WITH g AS (
  SELECT *, count(*) OVER (PARTITION BY key, value) AS copies,
         row_number() OVER (PARTITION BY key, value ORDER BY partition, "offset") AS rn
  FROM txn_messages)
SELECT topic, partition, "offset", key, value, timestamp, copies FROM g WHERE rn = 1
"""

OFFSET_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset" FROM txn_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM d)
SELECT topic, partition, prev AS after_offset, "offset" AS before_offset, "offset" - prev - 1 AS missing
FROM p WHERE prev IS NOT NULL AND "offset" - prev > 1
"""

PARTITION_THROUGHPUT_SQL = """
SELECT partition, date_trunc('hour', timestamp) AS hour, count(*) AS messages,
       count(DISTINCT "offset") AS distinct_offsets, min("offset") AS min_offset, max("offset") AS max_offset,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM txn_messages GROUP BY partition, hour
"""

TOP_TERMINALS_BY_VOLUME_SQL = """
WITH c AS (SELECT decode(key) AS terminal, count(*) AS messages FROM txn_messages WHERE key IS NOT NULL GROUP BY key),
r AS (SELECT *, row_number() OVER (ORDER BY messages DESC, terminal) AS rank FROM c)
SELECT rank::INTEGER AS rank, terminal, messages, messages::DOUBLE / (SELECT count(*) FROM txn_messages) AS share
FROM r WHERE rank <= 20
"""

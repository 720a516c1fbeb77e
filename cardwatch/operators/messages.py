"""From raw log messages to scored transactions.

The same functions serve a bounded table and a stream: parse once, classify
each message, fill missing V values, score with a forest.  All narrow
transformations, so a scoring plan has no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import forest as forest_fn
from cardwatch.functions.payload import PAYLOAD_FIELDS, fill_features, is_scorable, outcome, with_payload
from cardwatch.spec import MESSAGE_KEY

SCORE_COLUMNS = ("topic", "partition", "offset", "Time", "Amount", "fraud_probability", "prediction")


def parse_messages(log: DataFrame) -> DataFrame:
    """Message envelope plus the 30 parsed payload fields; one row per message."""
    return with_payload(log)


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Append ``outcome``: no_value, unparsed, amount_nan, amount_missing or valid."""
    fields = [F.col(name) for name in PAYLOAD_FIELDS]
    return parsed.withColumn("outcome", outcome(F.col("value"), F.col("Amount"), fields))


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_scorable(F.col("Amount")))


def invalid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(~is_scorable(F.col("Amount")))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Unscorable messages with their raw bytes and the reason."""
    return with_outcome(invalid_messages(parsed)).select(
        "topic", "partition", "offset", "timestamp", "value", F.col("outcome").alias("reason")
    )


def score_parsed(parsed: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """Valid messages, V values filled, scored by the forest.  Keeps all columns."""
    return forest_fn.score(fill_features(valid_messages(parsed)), forest)


def scored_messages(log: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """Scores for every valid message: envelope, parsed fields, probability, prediction."""
    return score_parsed(parse_messages(log), forest)


def classify_and_score(parsed: DataFrame, forest: forest_fn.Forest) -> DataFrame:
    """Every message with ``valid``; valid ones also get a probability and a prediction.

    Invalid messages keep null scores, so one pass serves reports that count
    all messages next to alerts.
    """
    valid = is_scorable(F.col("Amount"))
    filled = fill_features(parsed.withColumn("valid", valid))
    scored = forest_fn.score(filled, forest)
    return scored.withColumns(
        {
            "fraud_probability": F.when(F.col("valid"), F.col("fraud_probability")),
            "prediction": F.when(F.col("valid"), F.col("prediction")),
        }
    )


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset); exact repeats removed."""
    return log.dropDuplicates(list(MESSAGE_KEY))

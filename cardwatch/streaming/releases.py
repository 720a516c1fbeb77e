"""Scoring a running stream with successive releases of the forest, without stopping it.

Releases lie in one folder, each with the time from which it is in force. Every
micro-batch looks for new ones. The time at which a message was sent decides
which release scores it, so a replay of old messages gives their old scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions import forest as forest_fn
from cardwatch.functions.payload import fill_features
from cardwatch.operators import messages as msg
from cardwatch.sources.log import LogLocation, read_log_stream
from cardwatch.spec import FEATURES, MESSAGE_KEY
from cardwatch.streaming.scoring import SinkPaths, parquet_sink, quarantine_stream

COLUMNS = (*MESSAGE_KEY, "release", "fraud_probability", "prediction")


@dataclass(frozen=True)
class Release:
    number: int
    start: int | None  # microseconds since 1970, UTC
    forest: forest_fn.Forest


class ReleaseFolder:
    """Published forests. Each is read once and kept; a published one never changes."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._known: dict[int, Release] = {}

    def publish(self, nodes: DataFrame, number: int, start: datetime | None) -> None:
        """Put the forest with these ``nodes`` in force from ``start`` on (None: from the beginning).

        Publish it before ``start``. A number can be used once. The forest is
        checked first, and appears as one file, so a running stream sees all of it or nothing.
        """
        forest_fn.load_forest(nodes)
        rows = nodes.select("treeID", "nodeData", F.lit(start).cast("timestamp").alias("start"))
        rows.coalesce(1).write.parquet(f"{self.path}/release={number}")

    def read(self, spark: SparkSession) -> list[Release]:
        """All releases by their start; of several with one start, the highest number is in force."""
        published = spark.read.parquet(self.path)
        for r in published.groupBy("release").agg(F.unix_micros(F.first("start")).alias("start")).collect():
            if r.release not in self._known:
                self._known[r.release] = Release(r.release, r.start, forest_fn.load_forest(published.where(F.col("release") == r.release)))
        return sorted(self._known.values(), key=lambda r: (r.start is not None, r.start or 0, r.number))


def score_by_release(log: DataFrame, releases: list[Release]) -> DataFrame:
    """``COLUMNS`` for every valid message, scored by the release in force at its timestamp.

    The first release also scores what was sent before it.
    """
    packed = [r.forest.packed() for r in releases]

    def probability(place: pd.Series, *columns: pd.Series) -> pd.Series:
        x, places = forest_fn.matrix(columns), place.to_numpy()
        out = np.zeros(len(x))
        for i in np.unique(places):
            rows = places == i
            out[rows] = forest_fn.leaf_share_sums(packed[i], x[rows]) / len(packed[i]["feature"])
        return pd.Series(out)

    later = F.array(*[F.lit(r.start) for r in releases[1:]]).cast("array<long>")
    place = F.size(F.filter(later, lambda start: start <= F.unix_micros("timestamp")))
    rows = fill_features(msg.valid_messages(msg.parse_messages(log))).withColumn("_place", place)
    scored = rows.withColumn("fraud_probability", F.pandas_udf(probability, "double")("_place", *forest_fn.feature_columns(FEATURES)))
    number = F.get(F.array(*[F.lit(r.number) for r in releases]), F.col("_place")).cast("int")
    return scored.select(*MESSAGE_KEY, number.alias("release"), "fraud_probability", forest_fn.prediction(F.col("fraud_probability")).alias("prediction"))


def release_writers(
    spark: SparkSession, log: LogLocation, releases: ReleaseFolder, scores: SinkPaths, quarantine: SinkPaths
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Writers that append the scores of valid messages to ``scores``, and invalid messages to ``quarantine``.

    Each micro-batch of scores has its own folder there. One that a stop cut short is
    written again as a whole after the restart, so no row is lost or repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        score_by_release(batch, releases.read(batch.sparkSession)).write.mode("overwrite").parquet(f"{scores.path}/batch={batch_id}")

    scored = read_log_stream(spark, log).writeStream.option("checkpointLocation", scores.checkpoint).foreachBatch(write)
    return scored, parquet_sink(quarantine_stream(read_log_stream(spark, log)), quarantine)


def read_release_scores(spark: SparkSession, scores: SinkPaths) -> DataFrame:
    return spark.read.parquet(scores.path).select(*COLUMNS)

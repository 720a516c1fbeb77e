"""Streaming jobs: laws between the stream, batch and sink forms of scoring."""

import math
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardwatch.functions.timebins import minute_utc
from cardwatch.plans import log_reports as lr
from cardwatch.plans import stream_jobs as sj
from cardwatch.plans.forest_reports import frozen_forest
from cardwatch.sources import tables as sources
from cardwatch.sources.log import ArchivedLog, KafkaLog, read_log_batch, read_log_stream, table_log
from cardwatch.streaming import runner, scoring
from cardwatch.streaming.runner import committed_batches, run_available
from cardwatch.streaming.scoring import SCORE_COLUMNS, SinkPaths
from cardwatch.streaming.upsert import VersionedTable


def key_of(row, columns):
    out = []
    for c in columns:
        v = row[c]
        out.append(("nan",) if isinstance(v, float) and math.isnan(v) else v)
    return tuple(out)


def bag(df, columns):
    return Counter(key_of(r, columns) for r in df.select(*columns).collect())


def test_stream_scores_equal_batch_backfill(spark, tables):
    stream = bag(sj.score_message_stream(spark, tables), SCORE_COLUMNS)
    backfill = bag(sj.backfill_scores_batch(spark, tables), SCORE_COLUMNS)
    assert stream == backfill
    valid = lr.scored_log(spark, tables).where(F.col("valid"))
    assert stream == bag(valid, SCORE_COLUMNS)


def test_scores_and_quarantine_cover_every_row(spark, tables):
    ident = ["topic", "partition", "offset"]
    scored = bag(sj.score_message_stream(spark, tables), ident)
    bad = bag(sj.quarantine_invalid_payloads(spark, tables), ident)
    everything = bag(lr.log(spark, tables), ident)
    assert scored + bad == everything


def test_alert_stream_is_scores_with_prediction_one(spark, tables):
    ident = ["topic", "partition", "offset", "Time", "Amount", "fraud_probability"]
    alerts = bag(sj.fraud_alert_stream(spark, tables), ident)
    scored = sj.score_message_stream(spark, tables).where(F.col("prediction") == 1.0)
    assert alerts == bag(scored, ident)
    assert all(r.fraud_probability > 0.5 for r in sj.fraud_alert_stream(spark, tables).collect())


def test_upsert_sink_keeps_one_row_per_message(spark, tables):
    table = sj.idempotent_score_sink(spark, tables)
    got = bag(table, SCORE_COLUMNS)
    assert max(Counter(k[:3] for k in got.elements()).values()) == 1
    want = set(bag(sj.score_message_stream(spark, tables), SCORE_COLUMNS))
    assert set(got) == want and sum(got.values()) == len(want)


def test_minute_windows_equal_batch_counts(spark, tables):
    got = {r.window_start: (r.messages, r.valid, r.alerts, round(r.alert_amount, 6))
           for r in sj.alerts_per_minute(spark, tables).collect()}
    rows = lr.scored_log(spark, tables)
    want = {}
    for r in rows.select(minute_utc(F.col("timestamp")).alias("m"), "valid", "prediction", "Amount").collect():
        m, v, a, amt = want.get(r.m, (0, 0, 0, 0.0))
        alert = r.prediction == 1.0
        want[r.m] = (m + 1, v + (1 if r.valid else 0), a + (1 if alert else 0), amt + (r.Amount if alert else 0.0))
    assert got == {k: (m, v, a, round(amt, 6)) for k, (m, v, a, amt) in want.items()}


def test_minute_windows_do_not_depend_on_batches(spark, tables, tmp_path):
    lr.log(spark, tables).repartition(5).write.parquet(str(tmp_path / "txn_messages.parquet"))
    log = ArchivedLog(str(tmp_path / "txn_messages.parquet"), max_files_per_trigger=1)
    table = VersionedTable(str(tmp_path / "windows"), ["window_start"])
    forest = frozen_forest(spark, tables)
    query = run_available(scoring.minute_window_writer(spark, log, forest, table, str(tmp_path / "checkpoint")))
    assert committed_batches(query) >= 5
    assert table.read(spark).agg(F.sum("messages")).first()[0] == lr.log(spark, tables).count()


def test_event_time_windows_account_for_every_message(spark, small_tables, tmp_path):
    """One batch counts all in their windows; many batches count some as late, never none. One far-off time closes nothing."""
    messages, forest = lr.log(spark, small_tables), frozen_forest(spark, small_tables)
    far = messages.limit(1).withColumn("value", F.encode(F.lit('{"Time": 9e10, "Amount": 1.0}'), "UTF-8"))  # made up for the test
    messages.unionByName(far).repartition(6).write.parquet(str(tmp_path / "log"))
    per_window, unplaced = Counter(), 0
    for r in lr.scored_log(spark, small_tables).select("Time", F.unix_micros("timestamp").alias("sent")).collect():
        usable = r.Time is not None and math.isfinite(r.Time) and r.Time * 1e6 <= r.sent + 3600e6
        if usable:
            per_window[int(r.Time // 600 * 600)] += 1
        unplaced += not usable
    late = []
    for files in (None, 1):
        got = sj.count_event_times(spark, ArchivedLog(str(tmp_path / "log"), max_files_per_trigger=files), forest, str(tmp_path / f"run-{files}"))
        rows = {r.start: r for r in got.select("*", F.unix_seconds("window_start").alias("start")).collect()}
        assert rows[None].late == unplaced + 1 and rows.pop(None).messages == 0
        assert {k: r.messages + r.late for k, r in rows.items()} == per_window
        assert all(r.late >= 0 and r.alerts <= r.valid <= r.messages for r in rows.values())
        late.append(sum(r.late for r in rows.values()))
    assert late[0] == 0 < late[1]


@pytest.mark.parametrize("quiet_rounds", [0, 5])
def test_scoring_runs_until_interrupted(spark, small_tables, tmp_path, quiet_rounds):
    """Messages arrive in portions while the job runs; two interrupts, one of them in the middle of the work."""
    folder, messages = str(tmp_path / "log"), lr.log(spark, small_tables)
    scores, bad = SinkPaths.under(str(tmp_path), "scores"), SinkPaths.under(str(tmp_path), "bad")
    portions = iter(range(1, 4))

    def arrive(number):
        messages.where(F.pmod("offset", F.lit(4)) == number).write.mode("append").parquet(folder)

    def feed(queries):
        for _ in range(quiet_rounds):
            runner.short_wait(queries)
            assert all(q.isActive for q in queries)
        number = next(portions, None)
        if number is None:
            raise KeyboardInterrupt
        arrive(number)

    def finish(queries):
        for q in queries:
            q.processAllAvailable()
        raise KeyboardInterrupt

    arrive(0)
    log, forest = ArchivedLog(folder, max_files_per_trigger=1), frozen_forest(spark, small_tables)
    for wait in (feed, finish):
        sj.score_live_log(spark, log, forest, scores, bad, "0 seconds", wait)
    key = ["topic", "partition", "offset"]
    got = sj.message_outcomes(spark, scores, bad)
    assert bag(got, key) == bag(messages, key)
    scored = lr.scored_log(spark, small_tables).where("valid")
    assert bag(got.where("outcome = 'scored'"), [*key, "fraud_probability", "prediction"]) == bag(scored, [*key, "fraud_probability", "prediction"])


def test_failed_query_ends_the_run_with_its_error(spark, small_tables, tmp_path):
    log, forest = table_log(small_tables), frozen_forest(spark, small_tables)
    stream = scoring.fail_fast_scores(read_log_stream(spark, log), forest)
    with pytest.raises(StreamingQueryException, match="cannot be scored"):
        runner.run_until_interrupted([scoring.parquet_sink(stream, SinkPaths.under(str(tmp_path), "scores"))], "0 seconds")


def test_log_stored_as_a_folder_of_files(spark, small_tables, tmp_path):
    messages = spark.read.parquet(f"{small_tables}/txn_messages.parquet")
    messages.repartition(3).write.parquet(str(tmp_path / "txn_messages.parquet"))
    spark.read.parquet(f"{small_tables}/forest_nodes.parquet").write.parquet(str(tmp_path / "forest_nodes.parquet"))
    for job, columns in ((sj.score_message_stream, SCORE_COLUMNS), (sj.backfill_scores_batch, SCORE_COLUMNS), (sj.quarantine_invalid_payloads, ["offset", "reason"])):
        assert bag(job(spark, str(tmp_path)), columns) == bag(job(spark, small_tables), columns)


class Recorder:
    """Takes the place of a Spark reader or writer and notes what it is told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, name, value):
        self.told[name] = value
        return self

    def load(self):
        return self

    def select(self, *columns):
        self.told["columns"] = columns
        return self


def test_spread_tasks_hold_a_bounded_number_of_messages(spark, small_tables, tmp_path, monkeypatch):
    folder = str(tmp_path / "log")
    log = read_log_batch(spark, table_log(small_tables), spread_small=False)
    log.coalesce(1).write.parquet(folder)
    cores, messages = spark.sparkContext.defaultParallelism, log.count()
    monkeypatch.setattr(sources, "SPREAD_ROWS", most := messages // (5 * cores))
    spread = read_log_batch(spark, ArchivedLog(folder))
    assert spread.rdd.getNumPartitions() >= messages / most and spread.count() == messages
    tasks = []
    run_available(read_log_stream(spark, ArchivedLog(folder)).writeStream.foreachBatch(lambda batch, _: tasks.append(batch.rdd.getNumPartitions())))
    assert tasks == [math.ceil(messages / most)]


def test_broker_topic_options():
    """No broker is needed to see what the Kafka reader is asked for."""
    reader = Recorder()
    session = SimpleNamespace(readStream=reader, read=reader, sparkContext=SimpleNamespace(defaultParallelism=8))
    read_log_stream(session, KafkaLog("host:9092", "payments", max_offsets_per_trigger=500))
    assert reader.told == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "payments", "startingOffsets": "earliest",
        "failOnDataLoss": "false", "maxOffsetsPerTrigger": 500, "minPartitions": 8,
        "columns": ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"),
    }
    read_log_batch(session, KafkaLog("host:9092", "payments", fail_on_data_loss=True))
    assert reader.told["endingOffsets"] == "latest" and reader.told["failOnDataLoss"] == "true"


def test_load_test_measures_from_creation_to_sink(spark, small_tables):
    rows = sj.load_test_scoring_stream(spark, small_tables, batches=3).collect()
    per_second = -(-lr.log(spark, small_tables).count() // 3)
    assert rows and all(r.input_rows % per_second == 0 and r.rows_per_second > 0 for r in rows)
    # A batch of n seconds of traffic waits for its last second before it starts.
    assert all(r.latency_ms >= r.write_ms + 900 * (r.input_rows // per_second - 1) for r in rows)
    assert all(r.latency_ms < 60_000 for r in rows)


def test_load_test_makes_as_much_traffic_as_the_log_holds_however_slow_the_job(spark, small_tables):
    rows = sj.load_test_scoring_stream(spark, small_tables, batches=4).collect()
    per_second = -(-lr.log(spark, small_tables).count() // 4)
    assert [(r.batch_id, r.input_rows) for r in rows] == [(i, per_second) for i in range(4)]
    assert all(r.latency_ms >= 1000 + r.write_ms for r in rows)


def test_fail_fast_stops_on_invalid_payload(spark, tables):
    row = sj.score_stream_fail_fast(spark, tables).collect()[0]
    assert row.failed and "cannot be scored" in row.error


def test_publish_transactions_round_trip(spark, tables):
    cols = ["row_id", "Time", *[f"V{i}" for i in range(1, 29)], "Amount"]
    back = bag(sj.publish_transactions(spark, tables), cols)
    want = bag(spark.read.parquet(f"{tables}/labelled_txns.parquet"), cols)
    assert back == want


def test_published_alerts_are_distinct_alerts(spark, tables):
    alerts = sj.publish_alert_messages(spark, tables).collect()
    ids = [r.alert_id for r in alerts]
    assert len(ids) == len(set(ids))
    scored = sj.score_message_stream(spark, tables).where(F.col("prediction") == 1.0)
    assert set(ids) == {f"{r.topic}:{r.partition}:{r.offset}" for r in scored.collect()}


def test_console_sink_prints_every_score_once(spark, small_tables, tmp_path):
    console_sink = scoring.console_sink
    scored = scoring.score_stream(read_log_stream(spark, table_log(small_tables)), frozen_forest(spark, small_tables))
    checkpoint = str(tmp_path / "console-checkpoint")
    query = run_available(console_sink(scored.select("offset", "prediction"), checkpoint, rows_per_batch=1_000_000))
    assert query.exception() is None
    printed = sum(p["numInputRows"] for p in query.recentProgress)
    assert printed == spark.read.parquet(f"{small_tables}/txn_messages.parquet").count()
    again = run_available(console_sink(scored.select("offset", "prediction"), checkpoint))
    assert sum(p["numInputRows"] for p in again.recentProgress) == 0

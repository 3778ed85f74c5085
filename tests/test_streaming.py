"""The streaming queries equal the batch jobs, across micro-batches, stops and restarts."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerlens.operators import fraud
from ledgerlens.sources import messages as codec
from ledgerlens.sources.schemas import ACTIVITY_SCHEMA, ALERT_SCHEMA, DETECTION_SCHEMA
from ledgerlens.sources.sinks import create_batch_table
from ledgerlens.sources.topic import read_topic_stream
from ledgerlens.streaming import jobs, monitor
from ledgerlens.streaming import pipeline as P
from support import assert_same_rows, data_dir


def write_segments(spark, records, folder, segments):
    """Write topic records as several files, one per offset range, in offset order."""
    ordered = sorted(records, key=lambda r: (r[1], r[0]))
    size = -(-len(ordered) // segments)
    for i in range(segments):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, "kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                         "value binary").coalesce(1).write.parquet(f"{folder}/seg={i:04d}")
            os.utime(folder)


@pytest.fixture(scope="module")
def topic_records(spark):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "txn_messages.parquet"))
    return [tuple(r) for r in raw.collect()]


def batch_expectations(spark, records):
    raw = spark.createDataFrame(records, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary")
    tx = codec.valid_transactions(codec.parse_messages(raw))
    return tx, fraud.account_daily_activity(tx), fraud.fraud_detections(tx)


def run_pipeline(spark, topic_folder, out):
    tx = P.valid_stream(read_topic_stream(spark, folder=f"{topic_folder}/*", max_files_per_batch=2))
    P.await_all(jobs.start_pipeline(tx, out))


def test_pipeline_resumes_after_stop(spark, topic_records):
    base = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    topic_folder, out = f"{base}/topic", f"{base}/out"
    half = len(topic_records) // 2
    by_offset = sorted(topic_records, key=lambda r: (r[1], r[0]))
    write_segments(spark, by_offset[:half], topic_folder, 3)
    run_pipeline(spark, topic_folder, out)
    first_counts = {r.sink: r.row_count for r in jobs.pipeline_counts(spark, out).collect()}
    assert first_counts["transactions"] > 0
    # More records arrive; the restarted queries pick up only the new files.
    spark.createDataFrame(by_offset[half:], "kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                            "value binary").coalesce(1).write.parquet(f"{topic_folder}/seg=9999")
    run_pipeline(spark, topic_folder, out)
    tx, activity, detections = batch_expectations(spark, topic_records)
    counts = {r.sink: r.row_count for r in jobs.pipeline_counts(spark, out).collect()}
    assert counts == {"transactions": tx.count(), "account_daily_activity": activity.count(),
                      "fraud_detections": detections.count()}
    assert_same_rows([tuple(r) for r in P.read_activity(spark, f"{out}/monitor").collect()],
                     [tuple(r) for r in activity.collect()])
    stored = P.read_ingested(spark, f"{out}/transactions")
    assert_same_rows([tuple(r) for r in stored.collect()],
                     [tuple(r) for r in tx.drop("kafka_partition", "kafka_offset").collect()])
    outbox = P.read_outbox(spark, f"{out}/monitor").collect()
    alerted = {r.sender_account_id for r in outbox}
    assert alerted == {r.sender_account_id for r in detections.collect()}
    by_account = {}
    for r in outbox:
        by_account.setdefault(r.sender_account_id, []).append(r.detected_at)
    for times in by_account.values():
        times.sort()
        assert all(b - a >= dt.timedelta(hours=24) for a, b in zip(times, times[1:]))


def test_running_totals_match_batch_over_many_batches(spark, topic_records):
    base = tempfile.mkdtemp(prefix="ledgerlens-totals-")
    write_segments(spark, topic_records, f"{base}/topic", 5)
    tx = P.valid_stream(read_topic_stream(spark, folder=f"{base}/topic/*", max_files_per_batch=1))
    P.running_totals(tx, f"{base}/totals", f"{base}/ck", flag=True).awaitTermination()
    _, activity, _ = batch_expectations(spark, topic_records)
    assert_same_rows([tuple(r) for r in P.read_latest_totals(spark, f"{base}/totals", flag=True).collect()],
                     [tuple(r) for r in activity.collect()])


def timeline_topic(spark, folder, rows):
    """One record per file, in event order: one row per micro-batch."""
    for i, (t, amount) in enumerate(rows):
        body = {"transaction_id": f"t{i}", "timestamp": t, "sender_account_id": "AC1", "amount": amount}
        spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), json.dumps(body).encode())],
                              "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary"
                              ).coalesce(1).write.parquet(f"{folder}/seg={i:04d}")


def test_monitor_one_row_per_batch_equals_batch_rules(spark):
    base = tempfile.mkdtemp(prefix="ledgerlens-monitor-")
    rows = [("2024-01-01T20:00:00", 10.0), ("2024-01-01T22:00:00", 10.0), ("2024-01-01T23:00:00", 10.0),
            ("2024-01-02T10:00:00", 10000.01), ("2024-01-02T23:00:00", 1.0),
            ("2024-01-03T09:00:00", 20000.0), ("2024-01-04T09:00:00", 12345.5),
            ("2024-01-05T12:00:00", 10000.0)]
    timeline_topic(spark, f"{base}/topic", rows)
    tx = P.valid_stream(read_topic_stream(spark, folder=f"{base}/topic/*", max_files_per_batch=1))
    P.monitor(tx, f"{base}/m", f"{base}/ck").awaitTermination()
    det = sorted(r.detected_at for r in P.read_detections(spark, f"{base}/m").collect())
    alerts = sorted(r.detected_at for r in P.read_outbox(spark, f"{base}/m").collect())
    assert det == [dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 3, 9),
                   dt.datetime(2024, 1, 4, 9)]
    assert alerts == [dt.datetime(2024, 1, 1, 22), dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 4, 9)]
    # A late row for the first day revises its totals but not its detection.
    late = {"transaction_id": "late", "timestamp": "2024-01-01T05:00:00", "sender_account_id": "AC1",
            "amount": 5.0}
    spark.createDataFrame([(0, 99, dt.datetime(2024, 1, 6), json.dumps(late).encode())],
                          "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary"
                          ).coalesce(1).write.parquet(f"{base}/topic/seg=9999")
    tx = P.valid_stream(read_topic_stream(spark, folder=f"{base}/topic/*", max_files_per_batch=1))
    P.monitor(tx, f"{base}/m", f"{base}/ck").awaitTermination()
    day1 = [r for r in P.read_activity(spark, f"{base}/m").collect() if r.transaction_date == dt.date(2024, 1, 1)]
    assert (day1[0].daily_transaction_count, day1[0].daily_transaction_amount) == (4, Decimal("35.00"))
    assert len(P.read_detections(spark, f"{base}/m").collect()) == 4


def test_lateness_drops_rows_behind_watermark(spark):
    base = tempfile.mkdtemp(prefix="ledgerlens-late-")
    # Spark drops rows behind the watermark of the previous micro-batch, so the
    # late row comes two batches after the row that moved the watermark past its day.
    rows = [("2024-01-01T20:00:00", 10.0), ("2024-01-02T22:00:00", 10.0),
            ("2024-01-03T08:00:00", 10.0), ("2024-01-01T05:00:00", 5.0)]
    timeline_topic(spark, f"{base}/topic", rows)
    tx = P.valid_stream(read_topic_stream(spark, folder=f"{base}/topic/*", max_files_per_batch=1))
    P.running_totals(tx, f"{base}/t", f"{base}/ck", lateness=dt.timedelta(hours=1)).awaitTermination()
    got = {r.transaction_date: r.daily_transaction_count for r in P.read_latest_totals(spark, f"{base}/t").collect()}
    assert got == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 1, dt.date(2024, 1, 3): 1}


def test_monitor_with_lateness_drops_late_rows(spark):
    base = tempfile.mkdtemp(prefix="ledgerlens-mlate-")
    rows = [("2024-01-01T20:00:00", 10.0), ("2024-01-02T22:00:00", 10.0),
            ("2024-01-03T08:00:00", 10.0), ("2024-01-01T05:00:00", 5.0)]
    timeline_topic(spark, f"{base}/topic", rows)
    tx = P.valid_stream(read_topic_stream(spark, folder=f"{base}/topic/*", max_files_per_batch=1))
    P.monitor(tx, f"{base}/m", f"{base}/ck", lateness=dt.timedelta(hours=1)).awaitTermination()
    got = {r.transaction_date: r.daily_transaction_count for r in P.read_activity(spark, f"{base}/m").collect()}
    assert got == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 1, dt.date(2024, 1, 3): 1}
    assert P.read_detections(spark, f"{base}/m").count() == 0


def test_monitor_replays_a_batch_without_change_and_forgets_old_alerts(spark):
    """A batch that runs again writes what it wrote; alert times count for 48 hours at most."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-replay-")
    tables = monitor.monitor_tables(folder)
    for name, schema in (("activity", ACTIVITY_SCHEMA), ("detections", DETECTION_SCHEMA), ("outbox", ALERT_SCHEMA)):
        create_batch_table(spark, tables[name], schema)

    def run(batch_id, *rows):
        totals = spark.createDataFrame(
            [(a, t.date(), n, Decimal(amount), t) for a, t, n, amount in rows],
            "sender_account_id string, transaction_date date, daily_transaction_count long, "
            f"daily_transaction_amount decimal(20,2), {monitor.LATEST_TIME} timestamp")
        monitor.monitor_batch(totals, batch_id, folder, max_count=1, max_amount=Decimal(10000),
                              cooldown=dt.timedelta(hours=72))

    def stored():
        return [sorted(tuple(r) for r in read(spark, folder).collect())
                for read in (P.read_activity, P.read_detections, P.read_outbox)]

    run(0, ("A", dt.datetime(2024, 1, 1, 10), 2, "5.00"), ("B", dt.datetime(2024, 1, 1, 9), 1, "5.00"))
    second = [("A", dt.datetime(2024, 1, 1, 11), 3, "6.00"), ("A", dt.datetime(2024, 1, 3, 9), 2, "1.00"),
              ("B", dt.datetime(2024, 1, 1, 12), 2, "7.00")]
    run(1, *second)
    once = stored()
    assert [(r[0], r[4]) for r in once[1]] == [("A", dt.datetime(2024, 1, 1, 10)), ("A", dt.datetime(2024, 1, 3, 9)),
                                               ("B", dt.datetime(2024, 1, 1, 12))]
    assert [(r[0], r[1].day) for r in once[2]] == [("A", 1), ("B", 1)]  # 47 hours after A's alert is too soon
    run(1, *second)
    assert stored() == once
    run(2)
    assert stored() == once
    run(3, ("A", dt.datetime(2024, 1, 4, 10), 2, "1.00"))  # three days on, the alert is forgotten
    assert [(r[0], r[1].day) for r in stored()[2]] == [("A", 1), ("A", 4), ("B", 1)]


@pytest.mark.parametrize("job", [jobs.ingest_transaction_stream, jobs.stream_account_activity,
                                 jobs.stream_fraud_detections, jobs.monitor_fraud_stream])
def test_jobs_resume_in_their_folder(spark, topic_records, job):
    """A job called again with its folder takes only what has come since."""
    base = tempfile.mkdtemp(prefix="ledgerlens-resume-")
    topic = f"{base}/txn_messages.parquet"
    columns = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary"
    records = topic_records[:2000]
    spark.createDataFrame(records[:1000], columns).coalesce(1).write.parquet(topic)
    first = job(spark, base, folder=f"{base}/run").count()
    spark.createDataFrame(records[1000:], columns).coalesce(1).write.mode("append").parquet(topic)
    resumed = job(spark, base, folder=f"{base}/run")
    assert resumed.count() > first
    tx, activity, detections = batch_expectations(spark, records)
    if job is jobs.monitor_fraud_stream:
        alerted = {r.sender_account_id for r in resumed.collect()}
        assert alerted == {r.sender_account_id for r in detections.collect()}
    else:
        expected = {jobs.ingest_transaction_stream: tx, jobs.stream_account_activity: activity}.get(job, detections)
        assert resumed.count() == expected.count()


def test_state_on_disk_survives_a_restart(spark, topic_records):
    """With the disk-based state store, totals go on from the checkpoint and its files say which store it is."""
    base = tempfile.mkdtemp(prefix="ledgerlens-state-")
    columns = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary"
    for part in (topic_records[:500], topic_records[500:1000]):
        spark.createDataFrame(part, columns).coalesce(1).write.mode("append").parquet(f"{base}/txn_messages.parquet")
        totals = jobs.stream_daily_totals(spark, base, folder=f"{base}/run")
    _, activity, _ = batch_expectations(spark, topic_records[:1000])
    assert_same_rows([tuple(r) for r in totals.collect()], [tuple(r) for r in activity.drop("is_fraud").collect()])
    state = [name for _, _, files in os.walk(f"{base}/run/checkpoints/totals/state") for name in files]
    assert any(name.endswith(".changelog") for name in state)


def test_a_failing_query_stops_the_other(spark):
    """A sink that fails ends the pipeline with its error and leaves no query running."""
    base = tempfile.mkdtemp(prefix="ledgerlens-fail-")
    rates = spark.readStream.format("rate").load()

    def fail(batch, batch_id):
        raise ValueError("sink is full")

    healthy = rates.writeStream.format("noop").option("checkpointLocation", f"{base}/a").start()
    failing = rates.writeStream.foreachBatch(fail).option("checkpointLocation", f"{base}/b").start()
    with pytest.raises(Exception, match="sink is full"):
        P.await_all([healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_pipeline_ignores_failures_of_other_streams(spark, topic_records):
    """Neither an earlier failed stream nor one that fails meanwhile stops a healthy pipeline."""
    base = tempfile.mkdtemp(prefix="ledgerlens-others-")
    rates = spark.readStream.format("rate").load()

    def fail(batch, batch_id):
        raise ValueError("not your stream")

    earlier = rates.writeStream.foreachBatch(fail).option("checkpointLocation", f"{base}/a").start()
    with pytest.raises(Exception, match="not your stream"):
        earlier.awaitTermination()
    rates.writeStream.foreachBatch(fail).option("checkpointLocation", f"{base}/b").start()
    write_segments(spark, topic_records[:200], f"{base}/topic", 2)
    run_pipeline(spark, f"{base}/topic", f"{base}/out")
    assert jobs.pipeline_counts(spark, f"{base}/out").where("row_count > 0").count() == 3

"""The topic source skips no record, and the batch fraud jobs write once."""

import datetime as dt
import json
import os
import uuid

from ledgerlens.plans import fraud as plans
from ledgerlens.session import fresh_folder
from ledgerlens.sources.schemas import TOPIC_SCHEMA
from ledgerlens.sources.topic import kafka_source_options, read_topic_stream


def put(spark, folder, rows):
    """Made-up topic records (sender, time, amount) as one Parquet file in ``folder``."""
    records = [(0, i, dt.datetime(2024, 1, 1), bytearray(json.dumps(
        {"transaction_id": f"T{i}", "timestamp": time, "sender_account_id": sender, "amount": amount}).encode()))
        for i, (sender, time, amount) in enumerate(rows)]
    spark.createDataFrame(records, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_kafka_options_start_at_the_beginning_and_may_be_overridden():
    options = kafka_source_options({"subscribe": "t"}, 500)
    assert options == {"startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "500",
                       "subscribe": "t"}
    assert kafka_source_options({"startingOffsets": "latest"}, 5)["startingOffsets"] == "latest"


def test_a_late_file_with_an_old_date_is_read(spark):
    base = fresh_folder(spark, "late").removeprefix("file:")
    topic, out = f"{base}/topic", f"{base}/out"

    def run():
        stream = read_topic_stream(spark, folder=topic)
        (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        return spark.read.parquet(out).count()

    put(spark, topic, [("A", "2024-01-01T10:00:00", 1.0)])
    assert run() == 1
    seen = set(os.listdir(topic))
    put(spark, topic, [("A", "2024-01-01T11:00:00", 1.0)])
    for name in set(os.listdir(topic)) - seen:
        os.utime(f"{topic}/{name}", (1_000_000_000, 1_000_000_000))
    assert run() == 2


def test_batch_fraud_jobs_without_rows_or_breaches(spark):
    root = fresh_folder(spark, "quiet")
    put(spark, f"{root}/txn_messages.parquet", [])
    assert plans.account_daily_activity(spark, root).count() == 0
    put(spark, f"{root}/txn_messages.parquet", [("A", "2024-01-01T10:00:00", 1.0)])
    assert plans.account_daily_activity(spark, root).count() == 1
    assert plans.fraud_detections(spark, root).count() == 0
    assert plans.fraud_alerts(spark, root).count() == 0


def test_a_second_run_leaves_recorded_detections_and_alerts(spark):
    root = fresh_folder(spark, "again")
    kept = {name: fresh_folder(spark, f"{name}-{uuid.uuid4().hex}") for name in ("detections", "outbox")}
    jobs = {"detections": plans.fraud_detections, "outbox": plans.fraud_alerts}
    put(spark, f"{root}/txn_messages.parquet", [("A", "2024-01-01T10:00:00", 1.0), ("A", "2024-01-01T12:00:00", 1.0)])
    before = {name: job(spark, root, kept[name]).collect() for name, job in jobs.items()}
    assert [row.detected_at.hour for rows in before.values() for row in rows] == [12, 12]
    put(spark, f"{root}/txn_messages.parquet", [("A", "2024-01-01T11:00:00", 1.0), ("B", "2024-01-01T11:00:00", 20000.0)])
    for name, job in jobs.items():
        after = job(spark, root, kept[name]).collect()
        assert {row for row in after if row.sender_account_id == "A"} == set(before[name])
        assert len(after) == 2

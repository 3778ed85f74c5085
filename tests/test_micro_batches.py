"""Streaming jobs take small topic files together, so that micro-batches follow the records."""

import os

import pytest

from ledgerlens.plans import inputs
from ledgerlens.streaming import jobs, monitor
from support import data_dir
from test_topic_source import put

JOBS = {
    "monitor_fraud_stream": jobs.monitor_fraud_stream,
    "nightly_stream_and_reports": lambda spark, root, folder: jobs.run_nightly(
        spark, jobs.topic_stream(spark, root), inputs.accounts(spark, data_dir("sf0.001")),
        inputs.customers(spark, data_dir("sf0.001")), folder),
    "run_streaming_jobs": jobs.run_streaming_jobs,
    "stream_fraud_detections": jobs.stream_fraud_detections,
    "stream_account_activity": jobs.stream_account_activity,
    "stream_daily_totals": jobs.stream_daily_totals,
    "stream_daily_totals_lateness": jobs.stream_daily_totals_lateness,
    "current_transactions": jobs.current_transactions,
}


def micro_batches(folder):
    """How many micro-batches each stream of a run took records in."""
    return {name: len([f for f in os.listdir(f"{folder}/checkpoints/{name}/sources/0") if f.isdigit()])
            for name in os.listdir(f"{folder}/checkpoints")}


@pytest.mark.parametrize("name", JOBS)
def test_small_files_share_a_micro_batch(spark, tmp_path, name):
    for day in (1, 2, 3):
        put(spark, f"{tmp_path}/txn_messages.parquet", [("A", f"2024-01-0{day}T10:00:00", 20000.0)])
    assert JOBS[name](spark, str(tmp_path), folder=f"{tmp_path}/run").count() > 0
    assert set(micro_batches(f"{tmp_path}/run").values()) == {1}


def test_a_micro_batch_is_bounded_by_size(spark, tmp_path):
    for day in (1, 2, 3):
        put(spark, f"{tmp_path}/txn_messages.parquet", [("A", f"2024-01-0{day}T10:00:00", 1.0)])
    tx = jobs.topic_stream(spark, str(tmp_path), max_bytes_per_batch=1)
    jobs.P.await_all(jobs.start_pipeline(tx, f"{tmp_path}/run"))
    assert micro_batches(f"{tmp_path}/run") == {"transactions": 3, "monitor": 3}


def test_alerts_of_a_small_micro_batch_share_a_file(spark, tmp_path):
    put(spark, f"{tmp_path}/txn_messages.parquet", [(f"A{i}", "2024-01-01T10:00:00", 20000.0) for i in range(50)])
    assert jobs.monitor_fraud_stream(spark, str(tmp_path), folder=f"{tmp_path}/run").count() == 50
    written = os.listdir(monitor.monitor_tables(f"{tmp_path}/run/tables")["outbox"] + "/batch_id=0")
    assert len([f for f in written if f.endswith(".parquet")]) == 1

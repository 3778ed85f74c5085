"""Merging the streams' small files changes nothing that readers, restarts or replays see."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from ledgerlens.sources import sinks
from ledgerlens.sources.schemas import ACTIVITY_SCHEMA, FACT_SCHEMA
from ledgerlens.streaming import jobs, monitor
from ledgerlens.streaming import pipeline as P
from support import data_dir

SCHEMA = "k string, v long, transaction_date date"
DAY = dt.date(2025, 1, 1)


@pytest.fixture
def table(spark):
    """Five small batches over two days."""
    path = tempfile.mkdtemp(prefix="ledgerlens-compact-")
    for batch_id in range(5):
        rows = [(f"k{i}", 10 * batch_id + i, DAY + dt.timedelta(days=i % 2)) for i in range(4)]
        sinks.write_batch_partition(spark.createDataFrame(rows, SCHEMA), path, batch_id)
    return path


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_readers_see_the_same_rows_in_fewer_files(spark, table, schema):
    earlier_reader = sinks.read_batches(spark, table, schema)
    before = rows(earlier_reader)
    assert sinks.stored_size(spark, table, schema).files >= 5
    assert sinks.compact(spark, table, schema)
    assert rows(earlier_reader) == rows(sinks.read_batches(spark, table, schema)) == before
    assert sinks.stored_size(spark, table, schema) [:2] == (20, 1)
    assert not sinks.compact(spark, table, schema)


def test_large_tables_get_files_of_neighbouring_dates(spark, table, schema, monkeypatch):
    monkeypatch.setattr(sinks, "MERGED_FILE_BYTES", sinks.stored_size(spark, table, schema).bytes // 2)
    sinks.compact(spark, table, schema)
    assert sinks.stored_size(spark, table, schema)[:2] == (20, 2)


def test_a_batch_replayed_after_its_merge_changes_nothing(spark, table, schema):
    before = rows(sinks.read_batches(spark, table, schema))
    sinks.compact(spark, table, schema)
    sinks.write_batch_partition(spark.createDataFrame([("k0", 40, DAY)], SCHEMA), table, 4)
    assert rows(sinks.read_batches(spark, table, schema)) == before
    sinks.write_batch_partition(spark.createDataFrame([("new", 50, DAY)], SCHEMA), table, 5)
    assert rows(sinks.read_batches(spark, table, schema)) == sorted([*before, ("new", 50, DAY, 5)])


def test_a_merge_that_stops_halfway_leaves_the_table_right(spark, table, schema, monkeypatch):
    before = rows(sinks.read_batches(spark, table, schema))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the merged files are written, their entry isn't
        patch.setattr(spark, "createDataFrame", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            sinks.compact(spark, table, schema)
    assert rows(sinks.read_batches(spark, table, schema)) == before
    assert sinks.compact(spark, table, schema)
    assert rows(sinks.read_batches(spark, table, schema)) == before


def test_latest_totals_are_found_without_sorting_the_table(spark, capsys):
    path = tempfile.mkdtemp(prefix="ledgerlens-latest-")
    for batch_id, total in enumerate((Decimal("5.00"), None)):
        totals = spark.createDataFrame([("A", DAY, batch_id + 1, total, False)], ACTIVITY_SCHEMA)
        sinks.write_batch_partition(totals, path, batch_id)
    latest = P.read_latest_totals(spark, path, flag=True)
    assert rows(latest) == [("A", DAY, 2, None, False)]
    latest.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_streams_resume_after_their_tables_are_compacted(spark):
    """Compacting between two runs gives the same tables, and account-days lose their replaced totals."""
    records = spark.read.parquet(f"{data_dir('sf0.001')}/txn_messages.parquet")
    bases = [tempfile.mkdtemp(prefix="ledgerlens-resume-") for _ in range(2)]
    for half in ("kafka_offset % 2 = 0", "kafka_offset % 2 = 1"):
        for base in bases:
            records.where(half).coalesce(1).write.mode("append").parquet(f"{base}/txn_messages.parquet")
            P.await_all(jobs.start_pipeline(jobs.topic_stream(spark, base), f"{base}/run"))
        merged = P.compact_tables(spark, f"{bases[0]}/run/transactions", f"{bases[0]}/run/monitor")
        assert merged == ["transactions", "activity", "detections", "outbox"]
    plain, compacted = [[rows(read(spark, f"{base}/run/monitor")) for read in (P.read_activity, P.read_detections, P.read_outbox)]
                        for base in reversed(bases)]
    assert compacted == plain
    transactions = [P.read_ingested(spark, f"{base}/run/transactions") for base in bases]
    assert transactions[0].exceptAll(transactions[1]).isEmpty() and transactions[0].count() == transactions[1].count()
    activity = monitor.monitor_tables(f"{bases[0]}/run/monitor")["activity"]
    assert sinks.stored_size(spark, activity, ACTIVITY_SCHEMA).rows == len(compacted[0])
    assert sinks.stored_size(spark, f"{bases[0]}/run/transactions", FACT_SCHEMA).files == 1

"""Runnable streaming jobs over a folder of tables.

Each job reads the ``txn_messages`` table of ``root`` as the topic stream,
runs its streaming queries until the available records are processed
(``availableNow``), and returns the resulting table as a batch DataFrame. Tables
and checkpoints go to ``folder``: another call with the same one resumes after the
records processed so far. Without it, each call starts anew in a fresh folder
under the session's checkpoint root.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.reports import refresh_reports
from ledgerlens.session import fresh_folder, keep_stream_state_on_disk, pin_utc
from ledgerlens.sources.tables import MESSAGES
from ledgerlens.sources.topic import read_topic_stream
from ledgerlens.streaming import current
from ledgerlens.streaming import pipeline as P

DEFAULT_LATENESS = timedelta(hours=1)
# Topic files that one micro-batch takes. Each micro-batch has fixed costs for its state and tables.
BATCH_BYTES = 256 << 20


def topic_glob(root: str, name: str = MESSAGES) -> str:
    """The table ``name`` of ``root`` as a path the file stream source accepts.

    A file stream source needs a folder or a glob; the one-letter class
    matches exactly ``<name>.parquet`` whether it is a file or a folder.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def raw_stream(spark: SparkSession, root: str, max_bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The records of the topic table, as a stream."""
    pin_utc(spark)
    keep_stream_state_on_disk(spark)
    return read_topic_stream(spark, folder=topic_glob(root), max_bytes_per_batch=max_bytes_per_batch)


def topic_stream(spark: SparkSession, root: str, max_bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Valid transactions of the topic table, as a stream."""
    return P.valid_stream(raw_stream(spark, root, max_bytes_per_batch))


def ingest_transaction_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the topic into the Parquet fact table; return the stored rows."""
    tx = topic_stream(spark, root)
    run = folder or fresh_folder(spark, "ingest")
    P.ingest(tx, f"{run}/transactions", f"{run}/checkpoints/transactions").awaitTermination()
    return P.read_ingested(spark, f"{run}/transactions")


def current_transactions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the topic into a table that holds each transaction once, in its latest delivered version."""
    raw = raw_stream(spark, root)
    run = folder or fresh_folder(spark, "current")
    current.keep_current(raw, f"{run}/current", f"{run}/checkpoints/current").awaitTermination()
    return current.read_current(spark, f"{run}/current")


def _totals(spark: SparkSession, root: str, folder: str | None, *, flag: bool = False,
            lateness: timedelta | None = None) -> DataFrame:
    tx = topic_stream(spark, root)
    run = folder or fresh_folder(spark, "totals")
    P.running_totals(tx, f"{run}/totals", f"{run}/checkpoints/totals", flag=flag,
                     lateness=lateness).awaitTermination()
    return P.read_latest_totals(spark, f"{run}/totals", flag=flag)


def stream_daily_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running count and sum per sender and day; the last update of each account-day."""
    return _totals(spark, root, folder)


def stream_account_activity(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The activity table after the stream: latest totals and fraud flag per account-day."""
    return _totals(spark, root, folder, flag=True)


def stream_daily_totals_lateness(spark: SparkSession, root: str,
                                 lateness: timedelta = DEFAULT_LATENESS,
                                 folder: str | None = None) -> DataFrame:
    """Daily totals with a lateness limit: rows behind the watermark are dropped."""
    return _totals(spark, root, folder, lateness=lateness)


def _monitor(spark: SparkSession, root: str, folder: str | None) -> str:
    tx = topic_stream(spark, root)
    run = folder or fresh_folder(spark, "monitor")
    P.monitor(tx, f"{run}/tables", f"{run}/checkpoints/monitor").awaitTermination()
    return f"{run}/tables"


def stream_fraud_detections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The detections table after the stream: each account-day once, when its breach is first seen."""
    return P.read_detections(spark, _monitor(spark, root, folder))


def monitor_fraud_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The alert outbox after the stream: rate-limited alerts for first detections."""
    return P.read_outbox(spark, _monitor(spark, root, folder))


def start_pipeline(tx: DataFrame, folder: str, trigger: dict | None = None) -> list:
    """Start ingest and the fraud monitor from one source definition, each with its own checkpoint.

    Calling it again with the same ``folder`` resumes both from their checkpoints.
    """
    return [
        P.ingest(tx, f"{folder}/transactions", f"{folder}/checkpoints/transactions", trigger,
                 name=None),
        P.monitor(tx, f"{folder}/monitor", f"{folder}/checkpoints/monitor", trigger=trigger,
                  name=None),
    ]


def pipeline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sink: stored transactions, account-days of activity, detections."""
    parts = [
        P.read_ingested(spark, f"{folder}/transactions").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("transactions").alias("sink"), "row_count"),
        P.read_activity(spark, f"{folder}/monitor").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("account_daily_activity").alias("sink"), "row_count"),
        P.read_detections(spark, f"{folder}/monitor").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("fraud_detections").alias("sink"), "row_count"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_streaming_jobs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run ingest and fraud monitoring over the topic until it is processed; count each sink."""
    tx = topic_stream(spark, root)
    run = folder or fresh_folder(spark, "pipeline")
    P.await_all(start_pipeline(tx, run))
    return pipeline_counts(spark, run)


def run_nightly(spark: SparkSession, tx: DataFrame, accounts: DataFrame, customers: DataFrame, folder: str) -> DataFrame:
    """Take what the topic stream ``tx`` has brought since the last run, then refresh all nine reports.

    Ingest and the fraud monitor resume from their checkpoints under ``folder``; the
    reports are computed from all transactions stored so far and replace those of the
    last run. Returns one row per table: its name, its number of rows and the sum of its
    amounts, NULL if it has none.
    """
    pin_utc(spark)
    P.await_all(start_pipeline(tx, folder))
    stored = P.read_ingested(spark, f"{folder}/transactions")
    reports = refresh_reports(stored.drop("transaction_date"), accounts, customers, folder=f"{folder}/reports")
    tables = {"transactions": stored, "account_daily_activity": P.read_activity(spark, f"{folder}/monitor"),
              "fraud_detections": P.read_detections(spark, f"{folder}/monitor"),
              **{name: spark.read.parquet(f"{folder}/reports/{name}") for name in reports}}
    return reduce(DataFrame.unionByName, [_size(name, table) for name, table in tables.items()])


def _size(name: str, table: DataFrame) -> DataFrame:
    amounts = [c for c in ("amount", "daily_transaction_amount", "total_amount", "monthly_volume") if c in table.columns]
    total = F.sum(amounts[0]) if amounts else F.lit(None)
    return table.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(20,2)").alias("total_amount")).select(
        F.lit(name).alias("table_name"), "row_count", "total_amount")

"""Streaming queries over the transaction topic.

``ingest`` appends valid transactions to a Parquet table; ``running_totals``
keeps per account-day totals (optionally with a lateness limit);
``monitor`` watches these totals for fraud. Every query has its own
checkpoint, writes idempotently per micro-batch, and resumes from its
checkpoint after a stop.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.operators import fraud
from ledgerlens.sources import messages as codec
from ledgerlens.sources.schemas import (ACTIVITY_SCHEMA, ALERT_SCHEMA, DETECTION_SCHEMA, FACT_SCHEMA,
                                        TOTALS_SCHEMA)
from ledgerlens.sources.sinks import (BATCH_COLUMN, compact, create_batch_table, latest_per_key, read_batches,
                                      write_batch_partition)
from ledgerlens.streaming import monitor as mon

AVAILABLE_NOW = {"availableNow": True}

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
TOTAL_COLUMNS = ["daily_transaction_count", "daily_transaction_amount"]


def valid_stream(raw: DataFrame) -> DataFrame:
    """Parsed, validated transactions of a topic stream; bad records are dropped silently."""
    return codec.valid_transactions(codec.parse_messages(raw))


def start_query(writer: DataStreamWriter, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a stream that takes what is available and ends, unless ``trigger`` says otherwise."""
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def ingest(tx: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
           name: str | None = None) -> StreamingQuery:
    """Append valid transactions with their date to a batch-keyed Parquet table.

    Each micro-batch has its own partition, which a replay writes again, so a restart
    neither loses nor repeats a record. ``compact`` merges them into one file per date.
    """
    create_batch_table(tx.sparkSession, path, FACT_SCHEMA)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)

    writer = tx.select(*FACT_COLUMNS).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return start_query(writer, trigger, name)


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested table as a batch DataFrame."""
    return read_batches(spark, path, FACT_SCHEMA).select(*FACT_COLUMNS)


def day_totals(tx: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Running count, total and latest event time per sender and day of a stream.

    Without ``lateness`` any late row revises its day and the state keeps every
    day. With it, the watermark trails the latest event time by that much, older
    rows are dropped and finished days leave the state (days are UTC-aligned
    one-day windows).
    """
    if lateness is None:
        keyed = tx.groupBy("sender_account_id", "transaction_date")
    else:
        keyed = (tx.withWatermark("timestamp", f"{int(lateness.total_seconds())} seconds")
                 .groupBy("sender_account_id", F.window("timestamp", "1 day").alias("w")))
    totals = keyed.agg(F.count(F.lit(1)).alias("daily_transaction_count"),
                       F.sum("amount").alias("daily_transaction_amount"),
                       F.max("timestamp").alias(mon.LATEST_TIME))
    day = "transaction_date" if lateness is None else F.to_date("w.start").alias("transaction_date")
    return totals.select("sender_account_id", day, *TOTAL_COLUMNS, mon.LATEST_TIME)


def running_totals(tx: DataFrame, path: str, checkpoint: str, *, flag: bool = False,
                   lateness: timedelta | None = None, max_count: int = fraud.DEFAULT_MAX_COUNT,
                   max_amount: Decimal = fraud.DEFAULT_MAX_AMOUNT, trigger: dict | None = None,
                   name: str | None = None) -> StreamingQuery:
    """Running count and sum per sender and day; each micro-batch upserts the changed days.

    Update mode emits only the account-days a batch changed; each batch's
    rows land in its own partition of the table at ``path``, so a replayed
    batch overwrites itself. ``lateness`` limits late rows as in ``day_totals``.
    """
    totals = day_totals(tx, lateness)
    if flag:
        totals = fraud.flag_days(totals, max_count, max_amount)
    schema = ACTIVITY_SCHEMA if flag else TOTALS_SCHEMA
    spark = tx.sparkSession
    create_batch_table(spark, path, schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.select(*schema.fieldNames()), path, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return start_query(writer, trigger, name)


def read_latest_totals(spark: SparkSession, path: str, flag: bool = False) -> DataFrame:
    """Each account-day's latest totals (and flag) from an upserted totals table."""
    schema = ACTIVITY_SCHEMA if flag else TOTALS_SCHEMA
    values = [c for c in schema.fieldNames() if c not in fraud.DAY_KEY]
    return latest_per_key(read_batches(spark, path, schema), fraud.DAY_KEY, values)


def monitor(tx: DataFrame, folder: str, checkpoint: str, *, max_count: int = fraud.DEFAULT_MAX_COUNT,
            max_amount: Decimal = fraud.DEFAULT_MAX_AMOUNT,
            cooldown: timedelta = fraud.DEFAULT_COOLDOWN, lateness: timedelta | None = None,
            processing_clock: bool = False, trigger: dict | None = None,
            name: str | None = None) -> StreamingQuery:
    """Run the fraud monitor; write activity upserts, detections and the alert outbox.

    ``folder`` and ``checkpoint`` belong together: a restart takes both, since
    batches are numbered by the checkpoint.
    """
    spark = tx.sparkSession
    tables = mon.monitor_tables(folder)
    create_batch_table(spark, tables["activity"], ACTIVITY_SCHEMA)
    create_batch_table(spark, tables["detections"], DETECTION_SCHEMA)
    create_batch_table(spark, tables["outbox"], ALERT_SCHEMA)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        mon.monitor_batch(batch, batch_id, folder, max_count=max_count, max_amount=max_amount,
                          cooldown=cooldown, processing_clock=processing_clock, session=spark)

    writer = (day_totals(tx, lateness).writeStream.outputMode("update").foreachBatch(deliver)
              .option("checkpointLocation", checkpoint))
    return start_query(writer, trigger, name)


def read_activity(spark: SparkSession, folder: str) -> DataFrame:
    return read_latest_totals(spark, mon.monitor_tables(folder)["activity"], flag=True)


def read_detections(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, mon.monitor_tables(folder)["detections"], DETECTION_SCHEMA).select(
        *DETECTION_SCHEMA.fieldNames())


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, mon.monitor_tables(folder)["outbox"], ALERT_SCHEMA).select(
        *ALERT_SCHEMA.fieldNames())


def compact_tables(spark: SparkSession, transactions: str, monitor_folder: str) -> list[str]:
    """Merge the small files of the pipeline's four tables; returns those that had new batches.

    Of the activity table only each account-day's latest totals stay. Streams may run
    meanwhile or resume afterwards.
    """
    tables = {"transactions": transactions, **mon.monitor_tables(monitor_folder)}
    schemas = {"transactions": FACT_SCHEMA, "activity": ACTIVITY_SCHEMA, "detections": DETECTION_SCHEMA, "outbox": ALERT_SCHEMA}
    values = [c for c in ACTIVITY_SCHEMA.fieldNames() if c not in fraud.DAY_KEY]

    def latest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, fraud.DAY_KEY, [*values, BATCH_COLUMN])

    merges = {"activity": latest}
    return [name for name, path in tables.items()
            if compact(spark, path, schemas[name], **{"merge": merges[name]} if name in merges else {})]


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error.

    Only the given queries are watched: other streams of the session may fail or
    go on without any effect here.
    """
    waiting = list(queries)
    try:
        while waiting:
            waiting = [q for q in waiting if not q.awaitTermination(poll_seconds)]
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise

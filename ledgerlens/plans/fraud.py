"""Batch fraud jobs over the topic records and the state of an earlier run."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import fraud
from ledgerlens.plans import inputs
from ledgerlens.session import fresh_folder
from ledgerlens.sources import messages as codec
from ledgerlens.sources.schemas import ACTIVITY_SCHEMA, ALERT_SCHEMA, DETECTION_SCHEMA
from ledgerlens.sources.sinks import (latest_per_key, open_batch_table, read_batches,
                                      write_batch_partition)

ACTIVITY_COLUMNS = ["daily_transaction_count", "daily_transaction_amount", "is_fraud"]

# Limits of the ledger backfill job: more than 3 transactions, or more than
# 50,000.00, in one day.
BACKFILL_MAX_COUNT = 3
BACKFILL_MAX_AMOUNT = Decimal("50000.00")


def topic_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions of the topic, repeated payloads included."""
    return codec.valid_transactions(codec.parse_messages(inputs.messages(spark, root)))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return fraud.daily_totals(topic_transactions(spark, root))


def upsert_activity(changed: DataFrame, path: str, batch_id: int) -> None:
    """Write the changed account-days of one batch to the activity table."""
    write_batch_partition(changed.select(*fraud.DAY_KEY, *ACTIVITY_COLUMNS), path, batch_id)


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """The activity table: each account-day's latest totals and flag."""
    return latest_per_key(read_batches(spark, path, ACTIVITY_SCHEMA), fraud.DAY_KEY, ACTIVITY_COLUMNS)


def account_daily_activity(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily totals and fraud flag of every account-day, upserted into the activity table."""
    inputs.start(spark)
    path = folder or fresh_folder(spark, "activity")
    _, batch_id = open_batch_table(spark, path, ACTIVITY_SCHEMA)
    upsert_activity(fraud.account_daily_activity(topic_transactions(spark, root)), path, batch_id)
    return read_activity(spark, path)


def ledger_fraud_flags_custom_limits(spark: SparkSession, root: str) -> DataFrame:
    """Backfill daily fraud flags over the source ledger with limits of 3 and 50,000.00."""
    inputs.start(spark)
    return fraud.account_daily_activity(inputs.valid_ledger(spark, root), BACKFILL_MAX_COUNT,
                                        BACKFILL_MAX_AMOUNT)


def fraud_limit_choices(spark: SparkSession, root: str) -> DataFrame:
    """Detected days and accounts and alert messages over the ledger, for twelve pairs of daily limits."""
    inputs.start(spark)
    return fraud.limit_choices(inputs.valid_ledger(spark, root))


def record_detections(detections: DataFrame, path: str, batch_id: int,
                      known: DataFrame | None = None) -> None:
    """Append detections not yet recorded; a recorded account-day is never rewritten."""
    new = detections if known is None else fraud.new_detections(detections, known)
    write_batch_partition(new.select(*fraud.DETECTION_COLUMNS), path, batch_id)


def fraud_detections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """First breach of each account-day, written once to the detections table.

    Another run into the same ``folder`` adds new account-days only.
    """
    inputs.start(spark)
    path = folder or fresh_folder(spark, "detections")
    known, batch_id = open_batch_table(spark, path, DETECTION_SCHEMA)
    record_detections(fraud.fraud_detections(topic_transactions(spark, root)), path, batch_id, known)
    return read_batches(spark, path, DETECTION_SCHEMA).select(*fraud.DETECTION_COLUMNS)


def new_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections whose account-day the earlier run has not recorded."""
    inputs.start(spark)
    return fraud.new_detections(fraud.fraud_detections(topic_transactions(spark, root)),
                                inputs.detection_state(spark, root))


def write_outbox(alerts: DataFrame, path: str, batch_id: int) -> None:
    """Hand alerts over for delivery: the batch's partition of the append-only outbox."""
    write_batch_partition(alerts.select(*fraud.ALERT_COLUMNS), path, batch_id)


def fraud_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Alert messages for first detections, at most one per account per 24 hours.

    Another run into the same ``folder`` keeps the alerts sent so far and counts
    the cooldown from the latest of each account.
    """
    inputs.start(spark)
    path = folder or fresh_folder(spark, "outbox")
    sent, batch_id = open_batch_table(spark, path, ALERT_SCHEMA)
    detections = fraud.new_detections(fraud.fraud_detections(topic_transactions(spark, root)), sent)
    last = sent.groupBy(F.col("sender_account_id").alias("account_id")).agg(
        F.max("detected_at").alias("last_notified_at"))
    write_outbox(fraud.cooldown_alerts(detections, last_alerts=last), path, batch_id)
    return read_batches(spark, path, ALERT_SCHEMA).select(*fraud.ALERT_COLUMNS)


def fraud_alerts_resume(spark: SparkSession, root: str) -> DataFrame:
    """Alerts after a restart, honouring the earlier run's detections and alert times."""
    inputs.start(spark)
    detections = fraud.new_detections(fraud.fraud_detections(topic_transactions(spark, root)),
                                      inputs.detection_state(spark, root))
    return fraud.cooldown_alerts(detections, last_alerts=inputs.notify_state(spark, root))


def alert_text(spark: SparkSession, root: str) -> DataFrame:
    """The alert message of each detection stored by the earlier run."""
    inputs.start(spark)
    return fraud.with_alert_text(inputs.detection_state(spark, root)).select(
        "sender_account_id", "transaction_date", "message")


def fraud_alerts_processing_clock(spark: SparkSession, root: str) -> DataFrame:
    """Detections and cooldown timed by the wall clock at processing time."""
    inputs.start(spark)
    return fraud.cooldown_alerts(fraud.processing_clock_detections(topic_transactions(spark, root)))

"""Input tables of the jobs, read from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import pin_utc
from ledgerlens.sources import tables
from ledgerlens.sources.messages import valid_transactions


def start(spark: SparkSession) -> None:
    pin_utc(spark)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The source ledger, all 13 columns, unfiltered."""
    return tables.read_ledger(spark, root)


def valid_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with an id, a timestamp, a sender and an amount; repeats kept."""
    return valid_transactions(ledger(spark, root))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_named(spark, root, tables.MESSAGES)


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_accounts(spark, root)


def customers(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_customers(spark, root)


def detection_state(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_named(spark, root, tables.DETECTION_STATE)


def notify_state(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_named(spark, root, tables.NOTIFY_STATE)

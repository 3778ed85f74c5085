"""Scans of the ledger and dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import LEDGER_COLUMNS

LEDGER = "bank_transactions"
MESSAGES = "txn_messages"
ACCOUNTS = "bank_accounts"
CUSTOMERS = "bank_customers"
DETECTION_STATE = "detection_state"
NOTIFY_STATE = "notify_state"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan one Parquet table; filters and column choices reach the scan."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The 13 ledger columns of the source transaction table."""
    return read_named(spark, root, LEDGER).select(*LEDGER_COLUMNS)


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, ACCOUNTS)


def read_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, CUSTOMERS)


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              fetch_size: int = 10_000, **options) -> DataFrame:
    """Extract a whole SQL table over JDBC, split into parallel range reads.

    Credentials and the driver class come in ``options``; none are built in.
    With a partition column and bounds, each task reads one slice of the key
    range, so extraction scales with the cluster instead of one connection.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.options(**options).load()


def table_counts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Row counts of both dimensions, every row included (duplicates, NULLs).

    Counting a Parquet table reads only file footers, so this doubles as a
    cheap check that both tables are readable before the reports run.
    """
    acc = accounts.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("accounts").alias("table_name"), "row_count")
    cus = customers.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("customers").alias("table_name"), "row_count")
    return acc.unionByName(cus)

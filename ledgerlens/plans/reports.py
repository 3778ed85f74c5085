"""Daily report jobs over the ledger and dimension tables in a folder."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import register_functions
from ledgerlens.operators import joins, reports
from ledgerlens.plans import inputs
from ledgerlens.session import fresh_folder
from ledgerlens.sources.schemas import LEDGER_COLUMNS
from ledgerlens.sources.sinks import write_report
from ledgerlens.sources.tables import table_counts

# Report tables written by the daily refresh, in run order.
REPORT_TABLES = {
    "top_customers": "insight_top_customers",
    "customer_segments": "customer_segments_analysis",
    "customer_activity": "customer_activity_patterns",
    "account_balances": "account_balance_trends",
    "account_monthly": "account_monthly_activity",
    "device_usage": "device_usage_analysis",
    "product_location": "product_location_analysis",
    "transaction_flow": "transaction_flow_patterns",
    "time_of_day": "time_based_analysis",
}


def dimension_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the account and customer tables, every row included."""
    inputs.start(spark)
    return table_counts(inputs.accounts(spark, root), inputs.customers(spark, root))


def account_owners(spark: SparkSession, root: str) -> DataFrame:
    """Each account row with its owner's name."""
    inputs.start(spark)
    return joins.account_owners(inputs.accounts(spark, root), inputs.customers(spark, root))


def enriched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid ledger rows with their account and customer attributes."""
    inputs.start(spark)
    e = joins.enrich(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                     inputs.customers(spark, root))
    return e.select(*LEDGER_COLUMNS, "account_id", "customer_id", "full_name", "income",
                    "customer_segment")


def income_category(spark: SparkSession, root: str) -> DataFrame:
    """Each customer row's income band, through the SQL function ``income_category``."""
    inputs.start(spark)
    register_functions(spark)
    return inputs.customers(spark, root).select(
        "id", "income", F.expr("income_category(income)").alias("income_category"))


def transaction_gaps(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.transaction_gaps(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                                    inputs.customers(spark, root))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.running_balance(inputs.valid_ledger(spark, root), inputs.accounts(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.top_customers(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                                 inputs.customers(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.customer_segments(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                                     inputs.customers(spark, root))


def reconcile_customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Why customer reports and the ledger disagree, per sender account."""
    inputs.start(spark)
    return reports.customer_total_differences(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                                              inputs.customers(spark, root))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.customer_activity(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                                     inputs.customers(spark, root))


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.account_balances(inputs.valid_ledger(spark, root), inputs.accounts(spark, root))


def account_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.account_balances(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                                    balance="last")


def account_monthly(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.account_monthly(inputs.valid_ledger(spark, root))


def account_monthly_mode_device(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.account_monthly(inputs.valid_ledger(spark, root), primary="mode")


def device_usage(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.device_usage(inputs.valid_ledger(spark, root))


def product_location(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.product_location(inputs.valid_ledger(spark, root))


def transaction_flow(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.transaction_flow(inputs.valid_ledger(spark, root))


def time_of_day(spark: SparkSession, root: str) -> DataFrame:
    inputs.start(spark)
    return reports.time_of_day(inputs.valid_ledger(spark, root))


def build_reports(tx: DataFrame, accounts: DataFrame, customers: DataFrame,
                  broadcast_bytes: int | None = joins.DEFAULT_BROADCAST_BYTES) -> dict[str, DataFrame]:
    """All nine reports over the same inputs, keyed by report name."""
    return {
        "top_customers": reports.top_customers(tx, accounts, customers, broadcast_bytes=broadcast_bytes),
        "customer_segments": reports.customer_segments(tx, accounts, customers,
                                                       broadcast_bytes=broadcast_bytes),
        "customer_activity": reports.customer_activity(tx, accounts, customers,
                                                       broadcast_bytes=broadcast_bytes),
        "account_balances": reports.account_balances(tx, accounts, broadcast_bytes=broadcast_bytes),
        "account_monthly": reports.account_monthly(tx),
        "device_usage": reports.device_usage(tx),
        "product_location": reports.product_location(tx),
        "transaction_flow": reports.transaction_flow(tx),
        "time_of_day": reports.time_of_day(tx),
    }


def _write_with_retry(df: DataFrame, table: str, retries: int, delay: float, **sink) -> str:
    for attempt in range(retries + 1):
        try:
            write_report(df, table, **sink)
            return table
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay)
    return table


def refresh_reports(tx: DataFrame, accounts: DataFrame, customers: DataFrame, *,
                    folder: str | None = None, jdbc_url: str | None = None,
                    jdbc_options: dict | None = None, retries: int = 1,
                    retry_delay_seconds: float = 0.6, parallelism: int = 4,
                    broadcast_bytes: int = joins.DEFAULT_BROADCAST_BYTES) -> list[str]:
    """Recompute all nine reports from full history and replace each report table.

    The dimension counts run first, as a readability check, and the joined
    dimensions are measured once to decide broadcast for every report. The
    reports are independent jobs, so up to ``parallelism`` are written at
    once and share the cluster. A failing report is retried ``retries``
    times; if it still fails, the refresh fails.
    """
    counts = table_counts(accounts, customers).collect()
    if len(counts) != 2:
        raise RuntimeError("dimension tables are not readable")
    owners = joins.account_owners(accounts, customers, customer_columns=joins.ENRICHED_CUSTOMER_COLUMNS)
    # Joins broadcast both sides on this decision, so each must fit by itself.
    names = customers.select("id", *joins.ENRICHED_CUSTOMER_COLUMNS)
    decision = joins.broadcast_decision(names, broadcast_bytes) and joins.broadcast_decision(owners, broadcast_bytes)
    built = build_reports(tx, accounts, customers, broadcast_bytes=decision)
    sink = {"jdbc_url": jdbc_url, "folder": folder, "options": jdbc_options}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(_write_with_retry, df, REPORT_TABLES[name], retries,
                               retry_delay_seconds, **sink) for name, df in built.items()]
        return [f.result() for f in futures]


def refresh_daily_reports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily entry point: replace the nine report tables; one row per table with its row count.

    Without ``folder`` the tables go to a fresh folder under the session's
    checkpoint root.
    """
    inputs.start(spark)
    out = folder or fresh_folder(spark, "reports")
    tables = refresh_reports(inputs.valid_ledger(spark, root), inputs.accounts(spark, root),
                             inputs.customers(spark, root), folder=out)
    parts = [spark.read.parquet(f"{out}/{t}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("report_table"), "row_count") for t in tables]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result

"""Jobs over payments between accounts: suspicious ones, and statements of all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import payments, statements
from ledgerlens.plans import inputs


def circular_payments(spark: SparkSession, root: str) -> DataFrame:
    """Money that goes round: loops of two or three accounts, each with its payments and what came back at most."""
    inputs.start(spark)
    return payments.circular_payments(inputs.valid_ledger(spark, root))


def unusual_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments far above what their account sent in the 30 days before."""
    inputs.start(spark)
    return payments.unusual_payments(inputs.valid_ledger(spark, root))


def trace_flagged_money(spark: SparkSession, root: str) -> DataFrame:
    """Every account that money from accounts with a recorded fraud detection may have reached."""
    inputs.start(spark)
    flagged = inputs.detection_state(spark, root).select(
        F.col("sender_account_id").alias("account_id"), F.col("detected_at").alias("flagged_at"))
    return payments.trace_money(inputs.valid_ledger(spark, root), flagged)


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statements of every account: balances, money in and out, and fees."""
    inputs.start(spark)
    return statements.account_statements(inputs.valid_ledger(spark, root))

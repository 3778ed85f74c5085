"""Monthly account statements with both sides of every payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import null_as_zero, signed_amount

MONEY = "decimal(20,2)"


def monthly_entries(tx: DataFrame) -> DataFrame:
    """Entries, money in and out, and fees of each account and month that has entries.

    A row is an entry for its sender, who pays the fee, and with the opposite sign for
    its receiver. Both are summed before the shuffle, so a busy account is no hot key.
    """
    amount = signed_amount(F.col("transaction_type"), F.col("amount"))
    sent = F.struct(F.col("sender_account_id").alias("account_id"), amount.alias("amount"),
                    null_as_zero(F.col("transaction_fee")).alias("fee"))
    received = F.struct(F.col("receiver_account_id").alias("account_id"), (-amount).alias("amount"),
                        F.lit(0).cast("decimal(10,2)").alias("fee"))
    entries = tx.select(F.trunc("timestamp", "month").alias("month"), F.inline(F.array(sent, received)))
    return (entries.where("account_id is not null").groupBy("account_id", "month")
            .agg(F.count("*").alias("entries"), F.sum(F.greatest("amount", F.lit(0))).alias("money_in"),
                 F.sum(-F.least("amount", F.lit(0))).alias("money_out"), F.sum("fee").alias("fees")))


def account_statements(tx: DataFrame) -> DataFrame:
    """One statement per account and month, from its first entry to the last month of ``tx``.

    Months without entries carry the balance on. Balances start at 0. An account's window
    holds one row per month with entries, however many entries there are.
    """
    own = Window.partitionBy("account_id").orderBy("month")
    last = tx.agg(F.trunc(F.max("timestamp"), "month")).scalar()
    active = monthly_entries(tx).withColumns({
        "closing_balance": F.sum(F.col("money_in") - F.col("money_out") - F.col("fees")).over(own).cast(MONEY),
        "until": F.coalesce(F.add_months(F.lead("month").over(own), -1), last)})
    spread = active.withColumn("of_month", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    quiet = F.col("of_month") > F.col("month")
    money = {name: F.when(quiet, 0).otherwise(F.col(name)).cast(MONEY) for name in ("money_in", "money_out", "fees")}
    opening = F.col("closing_balance") - money["money_in"] + money["money_out"] + money["fees"]
    return spread.select(
        "account_id", F.col("of_month").alias("month"), opening.cast(MONEY).alias("opening_balance"),
        F.when(quiet, 0).otherwise(F.col("entries")).cast("long").alias("entries"),
        *[column.alias(name) for name, column in money.items()], "closing_balance")

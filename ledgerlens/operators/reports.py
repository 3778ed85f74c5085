"""The nine daily reports over validated transactions and the dimensions.

Every report is a declarative plan: Spark pushes the column choice into the
Parquet scan, pre-aggregates before each shuffle, and no report evaluates
Python per row. ``tx`` is the validated ledger (13 columns, id, timestamp,
sender and amount never NULL); ``accounts`` and ``customers`` are the raw
dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import exact_mean, frequency_tier, income_category, signed_amount
from ledgerlens.operators.joins import DEFAULT_BROADCAST_BYTES, attach_accounts, enrich
from ledgerlens.operators.sequences import (DEFAULT_BUCKET_SECONDS, bucketed_totals, running_total,
                                            seconds_since_previous)

DEFAULT_TOP_K = 10
DEFAULT_MEDIAN_ACCURACY = 10_000

# Inclusive hour bands of the time-of-day report.
BUSINESS_HOURS = (9, 17)
EVENING_HOURS = (18, 23)
EARLY_MORNING_HOURS = (0, 8)


def _n():
    return F.count(F.lit(1))


def top_customers(tx: DataFrame, accounts: DataFrame, customers: DataFrame, k: int = DEFAULT_TOP_K,
                  broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The ``k`` customers who sent the largest total amount, ranked 1..k.

    Unknown senders and ownerless accounts pool into the NULL customer, which
    can take a place. Ties go by ``customer_id`` then ``full_name``, NULL last.
    The ledger is summed per sender before it meets the dimensions. Planned as a
    top-k: each task keeps only its own best ``k`` groups.
    """
    sent = tx.groupBy("sender_account_id").agg(F.sum("amount").alias("amount"))
    e = enrich(sent, accounts, customers, broadcast_bytes, customer_columns=("full_name",))
    totals = e.groupBy("customer_id", "full_name").agg(
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
    order = [F.col("total_amount").desc(), F.col("customer_id").asc_nulls_last(),
             F.col("full_name").asc_nulls_last()]
    best = totals.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "customer_id", "full_name", "total_amount", "rank")


def customer_segments(tx: DataFrame, accounts: DataFrame, customers: DataFrame,
                      accuracy: int = DEFAULT_MEDIAN_ACCURACY,
                      broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per customer, income band and segment: count, total, mean, median, tier.

    The median is ``percentile_approx`` - always one of the group's amounts,
    never interpolated - whose sketch merges across tasks, so a huge customer
    is summarised without gathering its rows.
    """
    e = enrich(tx.select("sender_account_id", "amount"), accounts, customers, broadcast_bytes)
    e = e.withColumn("income_category", income_category(F.col("income")))
    agg = e.groupBy("customer_id", "full_name", "income_category", "customer_segment").agg(
        _n().alias("total_transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_transaction_amount"),
        F.percentile_approx("amount", 0.5, accuracy).alias("median_transaction_amount"),
    )
    return agg.withColumn("transaction_frequency", frequency_tier(F.col("total_transactions")))


def transaction_gaps(tx: DataFrame, accounts: DataFrame, customers: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every enriched transaction with the seconds since the customer's previous one.

    The customer's rows across all accounts are ordered by time; NULL
    customers pool into one timeline. The first row of a customer has NULL.
    """
    e = enrich(tx.select("transaction_id", "sender_account_id", "timestamp"), accounts, customers,
               broadcast_bytes, customer_columns=())
    g = seconds_since_previous(e, "customer_id", "timestamp", "gap_seconds", bucket_seconds)
    return g.select("transaction_id", "customer_id", "timestamp", "gap_seconds")


def customer_activity(tx: DataFrame, accounts: DataFrame, customers: DataFrame,
                      broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per customer: mean hour, mean gap between transactions, first and last time, count, total.

    The gaps of a timeline add up to its last second less its first, so no row
    needs its predecessor and the ledger is summed per sender before the joins.
    Where a customer id has several names, each transaction counts for every name:
    the first name, in order, carries the gaps and the others' are 0.
    """
    sent = tx.groupBy("sender_account_id").agg(
        F.sum(F.hour("timestamp")).alias("hours"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"), _n().alias("n"), F.sum("amount").alias("amount"))
    e = enrich(sent, accounts, customers, broadcast_bytes, customer_columns=("full_name",))
    per = e.groupBy("customer_id", "full_name").agg(
        F.sum("hours").alias("hours"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("n").alias("n"), F.sum("amount").cast("decimal(20,2)").alias("amount"))
    names = Window.partitionBy("customer_id").orderBy(F.col("full_name").asc_nulls_last())
    per = per.withColumn("name_order", F.row_number().over(names))
    span = F.unix_seconds("last") - F.unix_seconds("first")
    return per.select(
        "customer_id", "full_name",
        (F.col("hours") / F.col("n")).alias("avg_activity_hour"),
        F.when(F.col("name_order") > 1, F.lit(0.0)).when(F.col("n") > 1, span / (F.col("n") - 1))
        .alias("avg_time_between_transactions"),
        F.col("first").alias("first_transaction_time"), F.col("last").alias("last_transaction_time"),
        F.col("n").alias("total_transactions"), F.col("amount").alias("total_amount"))


def running_balance(tx: DataFrame, accounts: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each transaction joined to its account, with the account's running balance.

    Signed amounts (+ for exactly ``CREDIT``, - otherwise) are summed over the
    account's rows at or before the row's time; equal times share one value.
    Fees are ignored and the receiver is never credited.
    """
    j = attach_accounts(tx.select("transaction_id", "transaction_type", "sender_account_id",
                                  "timestamp", "amount"),
                        accounts.select("account_id"), broadcast_bytes)
    j = j.withColumn("signed_amount", signed_amount(F.col("transaction_type"), F.col("amount")))
    r = running_total(j, "account_id", "timestamp", F.col("signed_amount"), "running_balance",
                      bucket_seconds)
    return r.select("transaction_id", "account_id", "timestamp", "signed_amount", "running_balance")


def account_balances(tx: DataFrame, accounts: DataFrame, balance: str = "first",
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per account: a current balance, the high, low and mean running balance, last update.

    ``balance="first"`` reports the running balance at the account's earliest
    time (the opening value); ``balance="last"`` the closing balance, which is
    the sum of all its signed amounts.
    """
    if balance not in ("first", "last"):
        raise ValueError("balance must be 'first' or 'last'")
    # An account row that occurs n times repeats each of its transactions n times.
    owned = accounts.where("account_id is not null").groupBy("account_id").agg(_n().alias("copies"))
    j = attach_accounts(tx.select("transaction_type", "sender_account_id", "timestamp", "amount"),
                        owned, broadcast_bytes)
    j = j.select("account_id", "timestamp", F.coalesce("copies", F.lit(1)).alias("copies"),
                 signed_amount(F.col("transaction_type"), F.col("amount")).alias("signed"))
    b = bucketed_totals(j, "account_id", "timestamp", F.col("signed") * F.col("copies"), F.col("copies"),
                        bucket_seconds)
    money = "decimal(20,2)"
    current = F.min_by(F.col("before") + F.col("first"), "bucket") if balance == "first" else F.sum("total")
    mean = exact_mean(F.sum(F.col("before") * F.col("n") + F.col("weighted")), F.sum("n"))
    return b.groupBy("account_id").agg(
        current.cast(money).alias("current_balance"),
        F.max(F.col("before") + F.col("high")).cast(money).alias("highest_balance"),
        F.min(F.col("before") + F.col("low")).cast(money).alias("lowest_balance"),
        mean.cast("decimal(24,6)").alias("avg_balance"),
        F.max("last").alias("last_updated"),
    )


def customer_total_differences(tx: DataFrame, accounts: DataFrame, customers: DataFrame,
                               broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Per sender account, how often customer reports count its money, and why.

    A repeated account row or customer id repeats every transaction that it meets in a
    join. ``copies`` is that number for one account, worked out on the dimensions alone;
    the joined ledger is never built. ``status`` is the first that applies: ``unknown
    account``, ``unknown owner``, ``counted repeatedly`` or ``ok``.
    """
    owners = customers.groupBy(F.col("id").alias("customer_id")).agg(_n().alias("rows"))
    known = (accounts.where("account_id is not null").join(owners, "customer_id", "left")
             .groupBy("account_id").agg(F.sum(F.coalesce("rows", F.lit(1))).alias("copies"), F.count("rows").alias("owners")))
    sent = tx.groupBy("sender_account_id").agg(_n().alias("transactions"), F.sum("amount").alias("amount"))
    joined = attach_accounts(sent, known, broadcast_bytes)
    copies = F.coalesce("copies", F.lit(1))
    status = (F.when(F.col("account_id").isNull(), "unknown account").when(F.col("owners") == 0, "unknown owner")
              .when(copies > 1, "counted repeatedly").otherwise("ok"))
    return joined.select("sender_account_id", status.alias("status"), "transactions", "amount", copies.alias("copies"),
                         (F.col("amount") * copies).cast("decimal(20,2)").alias("reported_amount"))


def account_monthly(tx: DataFrame, primary: str = "first") -> DataFrame:
    """Per sender account and calendar month: count, volume, type diversity, devices.

    ``primary="first"`` takes the device of the month's earliest row (by time,
    then id), NULL included; ``primary="mode"`` the most used device, ties to
    the smallest text. Both are mergeable aggregates, so no month is gathered
    into one place.
    """
    if primary == "first":
        device = F.min_by("device_type", F.struct("timestamp", "transaction_id"))
    elif primary == "mode":
        device = F.mode("device_type", deterministic=True)
    else:
        raise ValueError("primary must be 'first' or 'mode'")
    m = tx.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp")})
    return m.groupBy("sender_account_id", "year", "month").agg(
        _n().alias("monthly_transactions"),
        F.sum("amount").alias("monthly_volume"),
        F.count_distinct("transaction_type").alias("transaction_type_diversity"),
        device.alias("primary_device"),
        F.count("device_type").alias("device_usage_count"),
    )


def device_usage(tx: DataFrame) -> DataFrame:
    """Per sender account and device type: count, total and last use."""
    return tx.groupBy("sender_account_id", "device_type").agg(
        _n().alias("transactions_count"),
        F.sum("amount").alias("total_amount"),
        F.max("timestamp").alias("last_used"),
    )


def product_location(tx: DataFrame) -> DataFrame:
    """Per product and location: count, total and mean amount, distinct sender accounts, last time.

    Only rows naming a product count; the filter reaches the Parquet scan.
    Totals use ``amount``, not ``product_amount``.
    """
    return tx.where(F.col("product_name").isNotNull()).groupBy("product_name", "location").agg(
        _n().alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count_distinct("sender_account_id").alias("unique_customers"),
        F.max("timestamp").alias("last_transaction_time"),
    )


def transaction_flow(tx: DataFrame) -> DataFrame:
    """Per hour of day, day of week (Sunday is 1) and type: count, total, latest event time."""
    f = tx.withColumns({"hour": F.hour("timestamp"), "day_of_week": F.dayofweek("timestamp")})
    return (f.groupBy("hour", "day_of_week", "transaction_type").agg(
        _n().alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.max("timestamp").alias("last_analyzed"),
    ).orderBy("day_of_week", "hour"))


def _band_mean(hour, band):
    lo, hi = band
    return F.avg(F.when(hour.between(lo, hi), F.col("amount")).otherwise(F.lit(0)))


def time_of_day(tx: DataFrame) -> DataFrame:
    """Per sender account, its mean amount split into business, evening and early-morning parts.

    Each part averages over all the account's rows, counting rows outside the
    band as zero, so the three parts add up to the overall mean.
    """
    hour = F.hour("timestamp")
    return tx.groupBy("sender_account_id").agg(
        _band_mean(hour, BUSINESS_HOURS).alias("avg_business_hour_amount"),
        _band_mean(hour, EVENING_HOURS).alias("avg_evening_amount"),
        _band_mean(hour, EARLY_MORNING_HOURS).alias("avg_early_morning_amount"),
        F.max("timestamp").alias("last_transaction_time"),
    )

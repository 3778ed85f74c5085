"""Daily fraud rules: totals per account-day, flags, first detections, alerts.

The rule flags an account-day whose transaction count exceeds ``max_count``
or whose total exceeds ``max_amount`` (both strict). A day is *detected* at
the first row, in time order, after which its running count or running total
breaches a limit; a detection is recorded once and never revised. Alerts
are sent for new detections unless the account's last emitted alert is less
than the cooldown earlier; a suppressed detection is not retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import alert_text

# Default daily limits of the fraud rule: more than one transaction, or more
# than 10,000.00 in one UTC day, per sender account.
DEFAULT_MAX_COUNT = 1
DEFAULT_MAX_AMOUNT = Decimal("10000.00")
DEFAULT_COOLDOWN = timedelta(hours=24)
# How long an alert time is remembered by the streaming monitor.
ALERT_MEMORY = timedelta(hours=48)

# Daily limits to choose from.
CHOICE_COUNTS = (1, 3, 5, 10)
CHOICE_AMOUNTS = (Decimal(5000), Decimal(10000), Decimal(50000))

DAY_KEY = ["sender_account_id", "transaction_date"]
DETECTION_COLUMNS = ["sender_account_id", "transaction_date", "daily_count", "daily_amount",
                     "detected_at"]
ALERT_COLUMNS = DETECTION_COLUMNS + ["message"]


def with_transaction_date(tx: DataFrame) -> DataFrame:
    """Add the UTC calendar day of ``timestamp`` unless it is already there."""
    if "transaction_date" in tx.columns:
        return tx
    return tx.withColumn("transaction_date", F.to_date("timestamp"))


def daily_totals(tx: DataFrame) -> DataFrame:
    """Count and total of each sender account's transactions per day.

    Every row counts, repeated payloads included; negative amounts reduce the
    total. Partial aggregation runs before the shuffle, so a busy account is
    summed across many tasks.
    """
    return with_transaction_date(tx).groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("daily_transaction_count"),
        F.sum("amount").alias("daily_transaction_amount"),
    )


def breaches(count: Column, amount: Column, max_count: int, max_amount: Decimal) -> Column:
    """True when ``count > max_count`` or ``amount > max_amount``."""
    return (count > F.lit(max_count)) | (amount > F.lit(Decimal(max_amount)))


def flag_days(daily: DataFrame, max_count: int = DEFAULT_MAX_COUNT,
              max_amount: Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    """Add ``is_fraud`` to daily totals."""
    return daily.withColumn("is_fraud", breaches(F.col("daily_transaction_count"),
                                                 F.col("daily_transaction_amount"),
                                                 max_count, max_amount))


def account_daily_activity(tx: DataFrame, max_count: int = DEFAULT_MAX_COUNT,
                           max_amount: Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    """Totals and fraud flag of every account-day, flagged or not."""
    return flag_days(daily_totals(tx), max_count, max_amount)


def fraud_detections(tx: DataFrame, max_count: int = DEFAULT_MAX_COUNT,
                     max_amount: Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    """Each breaching account-day once, with its running totals and time at the first breach.

    The breach can only come at one of a day's first ``max_count + 1`` rows,
    because the count limit is passed at row ``max_count + 1``. Only those
    rows are kept per day - Spark trims each task's rows to them before the
    shuffle - so even an account with millions of rows a day sends a handful
    of rows per task. Rows are ordered by time, then id.
    """
    k = max_count + 1
    day = Window.partitionBy(*DAY_KEY).orderBy("timestamp", "transaction_id")
    head = (with_transaction_date(tx)
            .select(*DAY_KEY, "timestamp", "transaction_id", "amount")
            .withColumn("daily_count", F.row_number().over(day).cast("long"))
            .where(F.col("daily_count") <= k))
    running = head.withColumn(
        "daily_amount",
        F.sum("amount").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hit = running.where(breaches(F.col("daily_count"), F.col("daily_amount"), max_count, max_amount))
    first = hit.groupBy(*DAY_KEY).agg(
        F.min_by(F.struct("daily_count", "daily_amount", F.col("timestamp").alias("detected_at")),
                 F.col("daily_count")).alias("d"))
    return first.select(*DAY_KEY, "d.daily_count", "d.daily_amount", "d.detected_at")


def limit_choices(tx: DataFrame, max_counts: Sequence[int] = CHOICE_COUNTS,
                  max_amounts: Sequence[Decimal] = CHOICE_AMOUNTS,
                  cooldown: timedelta = DEFAULT_COOLDOWN) -> DataFrame:
    """What each pair of daily limits would give: detected days and accounts, and alerts sent.

    All pairs share one pass. Under the highest count limit a day is detected by its
    row ``max(max_counts) + 1`` at the latest, so only that many rows per day are kept,
    as in ``fraud_detections``; each pair then takes the earliest one that breaches it.
    Rows are ordered by time, then id, then from the largest amount.
    """
    day = Window.partitionBy(*DAY_KEY).orderBy("timestamp", "transaction_id", F.desc("amount"))
    head = (with_transaction_date(tx).select(*DAY_KEY, "timestamp", "transaction_id", "amount")
            .withColumn("n", F.row_number().over(day)).where(F.col("n") <= max(max_counts) + 1))
    running = head.withColumn("total", F.sum("amount").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pairs = [(count, Decimal(amount)) for count in max_counts for amount in max_amounts]
    days = running.groupBy(*DAY_KEY).agg(*[
        F.min(F.when(breaches(F.col("n"), F.col("total"), *pair), F.col("timestamp"))).alias(f"pair_{i}")
        for i, pair in enumerate(pairs)])
    choices = F.array(*[F.struct(F.lit(count).alias("max_count"), F.lit(amount).cast("decimal(10,2)").alias("max_amount"),
                                 F.col(f"pair_{i}").alias("detected_at")) for i, (count, amount) in enumerate(pairs)])
    accounts = (days.select("sender_account_id", F.inline(choices))
                .groupBy("max_count", "max_amount", "sender_account_id")
                .agg(F.array_sort(F.collect_list("detected_at")).alias("times")))
    found = accounts.groupBy("max_count", "max_amount").agg(
        F.sum(F.size("times")).alias("detected_days"),
        F.count_if(F.size("times") > 0).alias("detected_accounts"),
        F.sum(alert_count(F.col("times"), cooldown)).alias("alerts"))
    # Every pair has its row, also over an empty ledger.
    every = tx.sparkSession.createDataFrame(pairs, "max_count int, max_amount decimal(10,2)")
    return every.join(found, ["max_count", "max_amount"], "left").fillna(0)


def alert_count(times: Column, cooldown: timedelta) -> Column:
    """How many of an account's detections, given by ascending times, alert under the cooldown."""
    micros = F.lit(cooldown // timedelta(microseconds=1))

    def step(state: Column, time: Column) -> Column:
        due = state["last"].isNull() | (F.unix_micros(time) - state["last"] >= micros)
        return F.when(due, F.struct(F.unix_micros(time).alias("last"), (state["sent"] + 1).alias("sent"))).otherwise(state)

    start = F.struct(F.lit(None).cast("long").alias("last"), F.lit(0).alias("sent"))
    return F.aggregate(times, start, step)["sent"]


def new_detections(detections: DataFrame, known: DataFrame) -> DataFrame:
    """Detections whose account-day is not already recorded in ``known``."""
    return detections.join(known.select(*DAY_KEY), DAY_KEY, "left_anti")


def processing_clock_detections(tx: DataFrame, max_count: int = DEFAULT_MAX_COUNT,
                                max_amount: Decimal = DEFAULT_MAX_AMOUNT) -> DataFrame:
    """Detections timed by the wall clock when processed, as a one-batch run sees them.

    Every flagged day is detected now, with the totals processed so far - in
    one batch, the day's full totals.
    """
    flagged = account_daily_activity(tx, max_count, max_amount).where("is_fraud")
    return flagged.select(
        *DAY_KEY,
        F.col("daily_transaction_count").alias("daily_count"),
        F.col("daily_transaction_amount").alias("daily_amount"),
        F.current_timestamp().alias("detected_at"),
    )


def with_alert_text(df: DataFrame, count: str = "daily_count", amount: str = "daily_amount") -> DataFrame:
    return df.withColumn("message", alert_text(F.col("sender_account_id"), F.col("transaction_date"),
                                               F.col(count), F.col(amount)))


def cooldown_alerts(detections: DataFrame, cooldown: timedelta = DEFAULT_COOLDOWN,
                    last_alerts: DataFrame | None = None) -> DataFrame:
    """The detections that alert, each with its message.

    Per account, detections are taken in order of ``detected_at`` then date.
    One alerts when the account has no earlier alert or its last alert is at
    least ``cooldown`` older (exactly the cooldown alerts). The rule is a
    recurrence on the last *emitted* alert, so it is folded over the
    account's detections with ``aggregate``; an account has at most one
    detection per day, so the folded list is bounded by the days in the data,
    not by its row count. ``last_alerts`` (``account_id``,
    ``last_notified_at``) seeds earlier alert times.
    """
    micros = int(cooldown.total_seconds() * 1_000_000)
    per = detections.groupBy("sender_account_id").agg(F.array_sort(F.collect_list(F.struct(
        "detected_at", "transaction_date", "daily_count", "daily_amount"))).alias("ds"))
    if last_alerts is not None:
        seed = last_alerts.select(F.col("account_id").alias("sender_account_id"),
                                  F.col("last_notified_at").alias("seed"))
        per = per.join(seed, "sender_account_id", "left")
    else:
        per = per.withColumn("seed", F.lit(None).cast("timestamp"))

    def step(acc, d):
        due = acc["last"].isNull() | (
            F.unix_micros(d["detected_at"]) - F.unix_micros(acc["last"]) >= F.lit(micros))
        return F.when(due, F.struct(d["detected_at"].alias("last"),
                                    F.array_append(acc["out"], d).alias("out"))).otherwise(acc)

    start = F.struct(F.col("seed").alias("last"), F.filter("ds", lambda x: F.lit(False)).alias("out"))
    folded = per.select("sender_account_id", F.explode(F.aggregate("ds", start, step)["out"]).alias("a"))
    alerts = folded.select("sender_account_id", "a.transaction_date", "a.daily_count",
                           "a.daily_amount", "a.detected_at")
    return with_alert_text(alerts).select(*ALERT_COLUMNS)

"""Payments between accounts: money that goes round, and payments out of the ordinary.

A payment is a ledger row with an id, a time, a sender and an amount above zero;
repeats count as payments of their own.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import exact_mean
from ledgerlens.operators.sequences import DEFAULT_BUCKET_SECONDS, trailing_totals
from ledgerlens.sources.sinks import stored

# A payment is unusual if it is more than 10 times the mean of at least 5 payments
# that the account sent in the 30 days before.
HISTORY_SPAN = timedelta(days=30)
MIN_HISTORY = 5
UNUSUAL_TIMES = 10


def transfers(tx: DataFrame) -> DataFrame:
    """Payments that reach another account."""
    return tx.where((F.col("amount") > 0) & (F.col("receiver_account_id") != F.col("sender_account_id")))


def payment_steps(tx: DataFrame) -> DataFrame:
    """All payments from one account to another as one row: count, total, first and last time."""
    return transfers(tx).groupBy(F.col("sender_account_id").alias("payer"), F.col("receiver_account_id").alias("payee")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def _along(*steps: str) -> list:
    """What a chain of joined steps has in common: payments, least total, first and last time."""
    def over(combine, column):
        return combine(*[F.col(f"{step}.{column}") for step in steps]).alias(column)

    payments = sum((F.col(f"{step}.payments") for step in steps[1:]), F.col(f"{steps[0]}.payments"))
    return [payments.alias("payments"), over(F.least, "total"), over(F.least, "first"), over(F.greatest, "last")]


def ranked_steps(steps: DataFrame) -> DataFrame:
    """Add ``upward``: whether the payee has more partners than the payer, by id among equals."""
    partners = stored(steps.select(F.explode(F.array("payer", "payee")).alias("account"))
                      .groupBy("account").agg(F.count(F.lit(1)).alias("partners")), "payment-partners")
    ranked = steps
    for side in ("payer", "payee"):
        ranked = ranked.join(partners.select(F.col("account").alias(side), F.col("partners").alias(f"{side}_partners")), side)
    upward = F.struct("payer_partners", "payer") < F.struct("payee_partners", "payee")
    return ranked.select(*steps.columns, upward.alias("upward"))


def circular_payments(tx: DataFrame) -> DataFrame:
    """Loops of two or three accounts in which each paid the next and the last paid the first.

    Payments are summed per account pair first. A loop of three is looked for only from
    its least connected account: of the pairs around an account, those that lead to a
    better connected one are joined. An account then has at most about the square root
    of twice the number of pairs to combine, and one that deals with nearly all others has
    almost none, so no task combines all partners of a busy account.
    """
    steps = stored(payment_steps(tx), "payment-steps")
    ranked = stored(ranked_steps(steps), "payment-ranks")

    two = (steps.alias("a").join(steps.alias("b"), (F.col("a.payer") == F.col("b.payee")) & (F.col("a.payee") == F.col("b.payer"))
                                 & (F.col("a.payer") < F.col("a.payee")))
           .select(F.col("a.payer").alias("account_1"), F.col("a.payee").alias("account_2"),
                   F.lit(None).cast("string").alias("account_3"), *_along("a", "b")))

    # x pays y, z pays x, and both y and z are better connected than x; then y must pay z.
    out, back = ranked.where("upward").alias("out"), ranked.where("not upward").alias("back")
    open_loops = (out.join(back, F.col("out.payer") == F.col("back.payee")).where("out.payee <> back.payer")
                  .select(F.col("out.payer").alias("x"), F.col("out.payee").alias("y"), F.col("back.payer").alias("z"),
                          *_along("out", "back")).alias("open"))
    closed = open_loops.join(steps.alias("last"), (F.col("y") == F.col("last.payer")) & (F.col("z") == F.col("last.payee")))
    least = F.least("x", "y", "z")
    turned = (F.when(F.col("x") == least, F.array("x", "y", "z")).when(F.col("y") == least, F.array("y", "z", "x"))
              .otherwise(F.array("z", "x", "y")))
    three = closed.select(turned.alias("loop"), *_along("open", "last")).select(
        *[F.col("loop")[i].alias(f"account_{i + 1}") for i in range(3)], "payments", "total", "first", "last")

    return two.union(three).select(
        "account_1", "account_2", "account_3", "payments", F.col("total").cast("decimal(20,2)").alias("returned_amount"),
        F.col("first").alias("first_payment_at"), F.col("last").alias("last_payment_at"))


def unusual_payments(tx: DataFrame, span: timedelta = HISTORY_SPAN, min_history: int = MIN_HISTORY,
                     times: int = UNUSUAL_TIMES, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Payments of more than ``times`` the mean that their account sent in the ``span`` before.

    The history of a payment are the account's payments before its own time, at most
    ``span`` earlier; with fewer than ``min_history`` of them nothing is unusual. The
    comparison multiplies instead of dividing, so it is exact.
    """
    paid = tx.where("amount > 0").select("transaction_id", "sender_account_id", "timestamp", "amount")
    known = trailing_totals(paid, "sender_account_id", "timestamp", F.col("amount"), span, "_count", "_total", bucket_seconds)
    total = F.col("_total").cast("decimal(24,2)")
    unusual = (F.col("_count") >= min_history) & (
        F.col("amount") * F.col("_count").cast("decimal(18,0)") > total * F.lit(times))
    return known.where(unusual).select(
        "transaction_id", "sender_account_id", "timestamp", "amount", F.col("_count").alias("history_count"),
        exact_mean(total, F.col("_count")).cast("decimal(14,6)").alias("history_average"))


def trace_money(tx: DataFrame, flagged: DataFrame) -> DataFrame:
    """Accounts that money from flagged accounts may have reached, over any number of payments.

    ``flagged`` has ``account_id`` and ``flagged_at``. Payments of a flagged account count
    from that time on, those of an account that was reached only after it was.

    Each pass follows the payments that the pass before opened up: those of accounts
    reached for the first time, or earlier than known. A payment is followed once, so all
    passes together combine no more rows than there are payments. The accounts known after
    each pass are written, and the next one starts from there.
    """
    paid = stored(transfers(tx).select(
        F.col("sender_account_id").alias("payer"), F.col("receiver_account_id").alias("payee"),
        F.unix_micros("timestamp").alias("at"), "amount"), "traceable-payments")
    # An account's payments are traced from the microsecond "since"; those from "before" on were followed already.
    known = stored(flagged.dropna().groupBy("account_id").agg(F.unix_micros(F.min("flagged_at")).alias("since")).select(
        "account_id", "since", F.lit(None).cast("long").alias("before"), F.lit(None).cast("int").alias("away")), "traced")
    away = 0
    moved = F.col("before").isNull() | (F.col("since") < F.col("before"))
    while not known.where(moved).isEmpty():
        away += 1
        opened = known.where(moved).select("account_id", "since", "before")
        reached = (paid.join(opened, (F.col("payer") == F.col("account_id")) & (F.col("at") >= F.col("since"))
                             & (F.col("before").isNull() | (F.col("at") < F.col("before"))))
                   .groupBy(F.col("payee").alias("account_id")).agg((F.min("at") + 1).alias("reached")))
        known = stored(known.join(reached, "account_id", "full").select(
            "account_id", F.least("since", "reached").alias("since"), F.col("since").alias("before"),
            F.coalesce("away", F.when(F.col("reached").isNotNull(), away)).alias("away")), "traced")

    traced = (paid.join(known.select("account_id", "since"), (F.col("payer") == F.col("account_id")) & (F.col("at") >= F.col("since")))
              .groupBy("payee").agg(F.min("at").alias("first"), F.count("*").alias("traced_payments"),
                                    F.sum("amount").cast("decimal(20,2)").alias("traced_amount")))
    return traced.join(known.select("account_id", "away"), F.col("payee") == F.col("account_id")).select(
        "account_id", F.col("away").alias("payments_away"), F.timestamp_micros("first").alias("first_reached_at"),
        "traced_payments", "traced_amount")

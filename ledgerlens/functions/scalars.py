"""Scalar column expressions.

All are built from Spark's native functions so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Income bands of the customer segment report: below 20,000 is Low, below
# 70,000 is Medium, anything above is High; a missing income is Unknown.
INCOME_LOW_BELOW = Decimal("20000")
INCOME_MEDIUM_BELOW = Decimal("70000")

# Transaction frequency tiers: more than 100 transactions is High, more than 50
# is Medium, otherwise Low.
FREQUENCY_HIGH_ABOVE = 100
FREQUENCY_MEDIUM_ABOVE = 50

# Alert heading, as sent to the fraud channel.
ALERT_HEADING = "🚨 Fraud Alert 🚨"


def iso_timestamp(ts: Column) -> Column:
    """ISO-8601 text in the session zone, without a zone suffix.

    Seconds precision, followed by ``.ffffff`` only when the microseconds are
    not zero.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def zero_as_null(money: Column) -> Column:
    """NULL for zero money, as the message encoder writes it."""
    return F.when(money != 0, money)


def null_as_zero(money: Column) -> Column:
    return F.coalesce(money, F.lit(0))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded once, half away from zero, to 6 places; ``total`` is money in cents.

    A decimal division rounds at its own scale and a cast then rounds again. Here the
    whole cents and what is left of them are divided as whole numbers.
    """
    whole, n = "decimal(38,0)", count.cast("decimal(20,0)")
    cents = (F.abs(total).cast("decimal(35,2)") * 100).cast(whole)
    left = cents % n
    quotient = ((cents - left) / n).cast(whole)
    twice = (left * 20_000).cast("decimal(30,0)") + n
    millionths = ((twice - twice % (n * 2)) / (n * 2)).cast("decimal(12,0)")
    mean = quotient.cast("decimal(32,0)") * F.lit(Decimal("0.01")) + millionths * F.lit(Decimal("0.000001"))
    return F.when(total < 0, -mean).otherwise(mean)


def signed_amount(transaction_type: Column, amount: Column) -> Column:
    """``+amount`` for exactly ``CREDIT``; ``-amount`` for anything else.

    The comparison is exact: ``credit`` or `` CREDIT`` count as debits, and a
    NULL type too.
    """
    return F.when(transaction_type == F.lit("CREDIT"), amount).otherwise(-amount)


def frequency_tier(count: Column) -> Column:
    """``High`` above 100 transactions, ``Medium`` above 50, else ``Low``."""
    return (F.when(count > FREQUENCY_HIGH_ABOVE, F.lit("High"))
            .when(count > FREQUENCY_MEDIUM_ABOVE, F.lit("Medium"))
            .otherwise(F.lit("Low")))


def income_category(income: Column) -> Column:
    """``Unknown`` for NULL, ``Low`` below 20,000, ``Medium`` below 70,000, else ``High``."""
    return (F.when(income.isNull(), F.lit("Unknown"))
            .when(income < F.lit(INCOME_LOW_BELOW), F.lit("Low"))
            .when(income < F.lit(INCOME_MEDIUM_BELOW), F.lit("Medium"))
            .otherwise(F.lit("High")))


INCOME_CATEGORY_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION income_category(income DECIMAL(38, 2)) "
    "RETURNS STRING RETURN CASE WHEN income IS NULL THEN 'Unknown' "
    "WHEN income < 20000 THEN 'Low' WHEN income < 70000 THEN 'Medium' ELSE 'High' END"
)


def register_functions(spark: SparkSession) -> None:
    """Make ``income_category`` callable by name from SQL, as a SQL function.

    A SQL function is inlined by the optimizer, so unlike a Python UDF it
    never leaves the JVM.
    """
    spark.sql(INCOME_CATEGORY_SQL)


def money_text(amount: Column) -> Column:
    """Money with comma thousands and two decimals, half up: ``12,345.50``."""
    return F.format_number(F.round(amount, 2), 2)


def alert_text(account: Column, date: Column, count: Column, amount: Column) -> Column:
    """The five-line fraud alert for one account-day."""
    return F.concat_ws(
        "\n",
        F.lit(ALERT_HEADING),
        F.concat(F.lit("Account: "), account),
        F.concat(F.lit("Date: "), F.date_format(date, "yyyy-MM-dd")),
        F.concat(F.lit("Daily Transactions: "), count.cast("string")),
        F.concat(F.lit("Daily Amount: $"), money_text(amount)),
    )

"""Dimension joins with a measured broadcast decision.

A dimension is broadcast only after its size has been measured and found
under a bound; otherwise the join is left to a shuffle join, where adaptive
execution can still split skewed partitions (a hot sender account, or the
pool of unmatched rows) and switch to broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Passed as ``broadcast_bytes``: the side was measured by the caller and fits.
BROADCAST = -1

_FIXED_WIDTH = {
    T.LongType: 8, T.IntegerType: 4, T.DoubleType: 8, T.TimestampType: 8, T.DateType: 4,
    T.BooleanType: 1, T.ShortType: 2, T.ByteType: 1, T.FloatType: 4,
}


def measured_bytes(df: DataFrame) -> int:
    """An upper-bound estimate of ``df``'s in-memory size, by one aggregate pass.

    Text is measured by its UTF-8 length, so long names count in full; fixed
    width columns count their width; every row carries a 16-byte overhead.
    """
    parts = [F.lit(16)]
    for field in df.schema.fields:
        dt = field.dataType
        if isinstance(dt, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8)
        elif isinstance(dt, T.DecimalType):
            parts.append(F.lit(16))
        else:
            parts.append(F.lit(next((w for k, w in _FIXED_WIDTH.items() if isinstance(dt, k)), 32)))
    row = parts[0]
    for p in parts[1:]:
        row = row + p
    total = df.agg(F.sum(row.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``max_bytes``.

    ``max_bytes=None`` or ``0`` skips the measurement and leaves the choice to
    Spark's own size statistics and adaptive execution. ``BROADCAST`` marks a
    side whose size the caller has already measured and found small.
    """
    if max_bytes == BROADCAST:
        return F.broadcast(df)
    if not max_bytes:
        return df
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def broadcast_decision(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> int | None:
    """Measure ``df`` once and return the ``broadcast_bytes`` to pass on.

    ``BROADCAST`` when it fits, else ``None`` (shuffle join, adaptive execution
    may still switch at run time), so several joins share one measurement.
    """
    return BROADCAST if measured_bytes(df) <= max_bytes else None


def account_owners(accounts: DataFrame, customers: DataFrame,
                   broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
                   customer_columns: tuple[str, ...] = ("full_name",)) -> DataFrame:
    """Each account row with its owner's attributes (left join on ``customer_id = id``).

    An account without an owner row, or with a NULL owner, keeps one row with
    NULL attributes; repeated rows on either side repeat the output.
    """
    cust = customers.select(F.col("id").alias("_owner_id"), *customer_columns)
    cust = broadcast_if_small(cust, broadcast_bytes)
    acc = accounts.select("account_id", "customer_id")
    joined = acc.join(cust, acc["customer_id"] == cust["_owner_id"], "left")
    return joined.select("account_id", "customer_id", *customer_columns)


def attach_accounts(tx: DataFrame, owners: DataFrame,
                    broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Left join transactions to account rows on ``sender_account_id = account_id``.

    Unknown senders keep one row with NULL account columns. The fact side is
    never broadcast; the account side only after its size is measured.
    """
    owners = broadcast_if_small(owners, broadcast_bytes)
    return tx.join(owners, tx["sender_account_id"] == owners["account_id"], "left")


ENRICHED_CUSTOMER_COLUMNS = ("full_name", "income", "customer_segment")


def enrich(tx: DataFrame, accounts: DataFrame, customers: DataFrame,
           broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
           customer_columns: tuple[str, ...] = ENRICHED_CUSTOMER_COLUMNS) -> DataFrame:
    """Transactions with their account and the account owner's attributes.

    Transaction -> account -> customer, both left joins. The two dimensions
    are joined to each other first, so the large transaction table passes
    through a single join; left joins associate, so the rows are the same.
    """
    owners = account_owners(accounts, customers, broadcast_bytes, customer_columns)
    return attach_accounts(tx, owners, broadcast_bytes)

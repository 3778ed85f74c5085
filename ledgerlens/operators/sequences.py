"""Per-key running totals and gaps that stay balanced under key skew.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so
a single account holding a large share of the ledger would serialise the job.
These operators split each key's timeline into fixed time buckets: rows are
ordered only within a (key, bucket) window, and a small per-bucket summary -
one row per key and active bucket - carries what came before the bucket.
The summary of even the hottest key has at most one row per bucket of its
time span, however many rows the key has.

NULL keys form one group of their own, as in ``partitionBy``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 60

_FLAG, _FILL, _BUCKET = "_seq_key_null", "_seq_key", "_seq_bucket"


def _with_group_columns(df: DataFrame, key: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Add a NULL-safe key (flag and filled value) and the time bucket."""
    fill = F.lit("") if dict(df.dtypes)[key] == "string" else F.lit(0).cast(dict(df.dtypes)[key])
    return df.withColumns({
        _FLAG: F.col(key).isNull(),
        _FILL: F.coalesce(F.col(key), fill),
        _BUCKET: F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)),
    })


def _bucket_window(ts: str):
    return Window.partitionBy(_FLAG, _FILL, _BUCKET).orderBy(F.col(ts))


def _summary_window():
    return Window.partitionBy(_FLAG, _FILL).orderBy(_BUCKET)


def running_total(df: DataFrame, key: str, ts: str, value: Column, out: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows at or before each row's time.

    Rows with equal ``ts`` share one value, as with a RANGE frame. The sum is
    exact for decimals.
    """
    g = _with_group_columns(df, key, ts, bucket_seconds).withColumn("_seq_v", value)
    inside = g.withColumn("_seq_in", F.sum("_seq_v").over(
        _bucket_window(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    # Summarising the windowed rows, not ``g``, lets the aggregate reuse the window's partitioning.
    summary = (inside.groupBy(_FLAG, _FILL, _BUCKET).agg(F.sum("_seq_v").alias("_seq_total"))
               .withColumn("_seq_before", F.sum("_seq_total").over(
                   _summary_window().rowsBetween(Window.unboundedPreceding, -1)))
               .select(_FLAG, _FILL, _BUCKET, "_seq_before"))
    joined = inside.join(summary, [_FLAG, _FILL, _BUCKET], "left")
    result_type = df.select(F.sum(value).alias("t")).schema["t"].dataType
    total = (F.coalesce(F.col("_seq_before"), F.lit(0)) + F.col("_seq_in")).cast(result_type)
    return joined.withColumn(out, total).drop(_FLAG, _FILL, _BUCKET, "_seq_v", "_seq_in", "_seq_before")


def bucketed_totals(df: DataFrame, key: str, ts: str, value: Column, weight: Column,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each (key, bucket)'s part of the key's running total, as one row.

    ``before`` is the total of all earlier buckets. Within the bucket, ``first``,
    ``high`` and ``low`` are the running total at its first time and its extremes,
    ``weighted`` the sum over rows of ``weight`` times it, ``n`` the sum of weights,
    ``total`` the sum of ``value`` and ``last`` the latest time.
    """
    g = _with_group_columns(df, key, ts, bucket_seconds).withColumns({"_seq_v": value, "_seq_w": weight})
    inside = g.withColumn("_seq_in", F.sum("_seq_v").over(
        _bucket_window(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = inside.groupBy(_FLAG, _FILL, _BUCKET).agg(
        F.first(key).alias(key), F.sum("_seq_v").alias("total"), F.min_by("_seq_in", ts).alias("first"),
        F.max("_seq_in").alias("high"), F.min("_seq_in").alias("low"),
        F.sum(F.col("_seq_in") * F.col("_seq_w")).alias("weighted"), F.sum("_seq_w").alias("n"),
        F.max(ts).alias("last"))
    before = F.sum("total").over(_summary_window().rowsBetween(Window.unboundedPreceding, -1))
    return (buckets.withColumn("before", F.coalesce(before, F.lit(0))).withColumnRenamed(_BUCKET, "bucket")
            .drop(_FLAG, _FILL))


def trailing_totals(df: DataFrame, key: str, ts: str, value: Column, span: timedelta, count_out: str,
                    total_out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add count and sum of ``value`` over the key's rows before each row's time, at most ``span`` earlier.

    Rows at the same time are not in each other's totals; a row exactly ``span`` earlier
    is. Each row enters its key's totals at its own time and leaves them ``span`` later,
    so a sliding window is a running total over entries and leavings, which buckets keep
    balanced. A row without any row before it gets 0 and 0.
    """
    micros = F.unix_micros(ts)
    later = micros + F.lit(span // timedelta(microseconds=1))
    moves = df.withColumn("_seq_v", value).select("*", F.inline(F.array(
        F.struct(micros.alias("_seq_at"), F.lit(1).alias("_seq_sign")),
        F.struct(later.alias("_seq_at"), F.lit(-1).alias("_seq_sign"))))).withColumns({
            "_seq_v": F.col("_seq_v") * F.col("_seq_sign"),
            "_seq_moment": F.timestamp_micros("_seq_at")})
    g = _with_group_columns(moves, key, "_seq_moment", bucket_seconds)
    earlier = Window.partitionBy(_FLAG, _FILL, _BUCKET).orderBy("_seq_at").rangeBetween(Window.unboundedPreceding, -1)
    inside = g.withColumns({"_seq_in_n": F.sum("_seq_sign").over(earlier), "_seq_in_v": F.sum("_seq_v").over(earlier)})
    before = _summary_window().rowsBetween(Window.unboundedPreceding, -1)
    summary = (inside.groupBy(_FLAG, _FILL, _BUCKET).agg(F.sum("_seq_sign").alias("n"), F.sum("_seq_v").alias("v"))
               .select(_FLAG, _FILL, _BUCKET, F.sum("n").over(before).alias("_seq_n"), F.sum("v").over(before).alias("_seq_t")))
    joined = inside.where("_seq_sign = 1").join(summary, [_FLAG, _FILL, _BUCKET], "left")
    result_type = df.select(F.sum(value).alias("t")).schema["t"].dataType

    def total(*parts: str) -> Column:
        first, second = (F.coalesce(part, F.lit(0)) for part in parts)
        return first + second

    return joined.select(*df.columns, total("_seq_n", "_seq_in_n").alias(count_out),
                         total("_seq_t", "_seq_in_v").cast(result_type).alias(total_out))


def seconds_since_previous(df: DataFrame, key: str, ts: str, out: str,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: whole epoch seconds since the key's previous row, NULL for the first.

    Fractions are dropped before subtracting. Among rows tied on ``ts`` one
    holds the gap to the latest earlier time and the others 0.
    """
    g = _with_group_columns(df, key, ts, bucket_seconds).withColumn("_seq_s", F.unix_seconds(F.col(ts)))
    inside = g.withColumn("_seq_prev", F.lag("_seq_s").over(_bucket_window(ts)))
    summary = (inside.groupBy(_FLAG, _FILL, _BUCKET).agg(F.max("_seq_s").alias("_seq_last"))
               .withColumn("_seq_before", F.lag("_seq_last").over(_summary_window()))
               .select(_FLAG, _FILL, _BUCKET, "_seq_before"))
    joined = inside.join(summary, [_FLAG, _FILL, _BUCKET], "left")
    gap = F.col("_seq_s") - F.coalesce(F.col("_seq_prev"), F.col("_seq_before"))
    return joined.withColumn(out, gap).drop(_FLAG, _FILL, _BUCKET, "_seq_s", "_seq_prev", "_seq_before")

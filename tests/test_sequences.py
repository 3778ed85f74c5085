"""Bucketed running totals and gaps equal plain per-key windows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.sequences import running_total, seconds_since_previous


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    start = dt.datetime(2024, 12, 31, 23, 0)
    data = []
    for i in range(3000):
        # One key holds about half of the rows; NULL is a key of its own.
        key = "HOT" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        t = start + dt.timedelta(seconds=rnd.randrange(0, 7200), microseconds=rnd.choice([0, 250_000]))
        data.append((f"r{i}", key, t, Decimal(rnd.randrange(-5000, 5000)) / 100))
    # Exact ties on time within a key.
    data += [("tie1", "a", start, Decimal("1.00")), ("tie2", "a", start, Decimal("2.00"))]
    return spark.createDataFrame(data, "id string, k string, ts timestamp, v decimal(10,2)")


@pytest.mark.parametrize("bucket", [1, 60, 3600])
def test_running_total_equals_range_window(rows, bucket):
    w = Window.partitionBy("k").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expected = {r.id: r.s for r in rows.select("id", F.sum("v").over(w).alias("s")).collect()}
    got = {r.id: r.s for r in running_total(rows, "k", "ts", F.col("v"), "s", bucket).collect()}
    assert got == expected


@pytest.mark.parametrize("bucket", [1, 60, 3600])
def test_gaps_equal_lag_window(rows, bucket):
    w = Window.partitionBy("k").orderBy("ts")
    sec = F.unix_seconds("ts")
    expected = rows.select("k", "ts", (sec - F.lag(sec).over(w)).alias("g"))
    got = seconds_since_previous(rows, "k", "ts", "g", bucket).select("k", "ts", "g")

    def groups(df):
        out = {}
        for r in df.collect():
            out.setdefault((r.k, r.ts), []).append(r.g)
        return {key: sorted(v, key=lambda x: (x is not None, x)) for key, v in out.items()}

    assert groups(got) == groups(expected)

"""Payment loops and unusual payments equal brute force over small invented ledgers."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.payments import circular_payments, payment_steps, ranked_steps, trace_money, unusual_payments

START = dt.datetime(2024, 12, 1)
SCHEMA = ("transaction_id string, timestamp timestamp, sender_account_id string, receiver_account_id string, "
          "amount decimal(10,2)")


def hub_ledger(accounts=60):
    """One account pays everyone and is paid by half of them; the others pay at random."""
    rnd = random.Random(3)
    pairs = [("HUB", f"A{i}") for i in range(accounts)] + [(f"A{i}", "HUB") for i in range(0, accounts, 2)]
    pairs += [(f"A{rnd.randrange(accounts)}", f"A{rnd.randrange(accounts)}") for _ in range(4 * accounts)]
    pairs += pairs[:20] + [("A1", None), ("a1", "A1"), ("", "A1"), ("A1", "")]
    return [(f"t{i}", START + dt.timedelta(minutes=rnd.randrange(9999)), a, b, Decimal(rnd.randrange(-100, 9999)) / 100)
            for i, (a, b) in enumerate(pairs)]


def brute_force_loops(rows):
    paid = defaultdict(list)
    for _, at, a, b, amount in rows:
        if b is not None and a != b and amount > 0:
            paid[a, b].append((at, amount))
    ids = sorted({x for pair in paid for x in pair})
    found = set()
    for size in (2, 3):
        for loop in permutations(ids, size):
            steps = [paid.get(pair) for pair in zip(loop, loop[1:] + loop[:1])]
            if loop[0] == min(loop) and all(steps):
                times = [at for step in steps for at, _ in step]
                found.add((*loop, *[None] * (3 - size), len(times), min(sum(x for _, x in step) for step in steps),
                           min(times), max(times)))
    return found


def test_loops_equal_brute_force_around_a_hub(spark):
    rows = hub_ledger()
    got = [tuple(r) for r in circular_payments(spark.createDataFrame(rows, SCHEMA)).collect()]
    expected = brute_force_loops(rows)
    assert len(got) == len(expected) > 50 and set(got) == expected


def test_a_hub_has_no_pairs_to_combine(spark):
    """Its partners look for the loops that they share with it."""
    steps = ranked_steps(payment_steps(spark.createDataFrame(hub_ledger(), SCHEMA)))
    upward = F.when(F.col("upward"), F.col("payer")).otherwise(F.col("payee")).alias("searching")
    searching = {r.searching: r["count"] for r in steps.groupBy(upward).count().collect()}
    assert "HUB" not in searching and max(searching.values()) <= (2 * steps.count()) ** 0.5


def ledger_of_one_sender_and_others():
    rnd = random.Random(5)
    rows = [(f"t{i}", START + dt.timedelta(hours=rnd.randrange(24 * 90)), rnd.choice(["HOT", "HOT", "b", "c"]), None,
             Decimal(rnd.choice([1, 10, 100, 100, 900, 5000, -20, 0])) * Decimal("1.01")) for i in range(600)]
    # Exactly 10 times the mean is not unusual, and a cent more is; a payment 30 days back still counts.
    rows += [(f"e{i}", START + dt.timedelta(days=i), "edge", None, Decimal("0.01")) for i in range(5)]
    rows += [("at", START + dt.timedelta(days=30), "edge", None, Decimal("0.10")),
             ("above", START + dt.timedelta(days=30), "edge", None, Decimal("0.11")),
             ("few", START + dt.timedelta(days=30, microseconds=1), "edge2", None, Decimal("99.00"))]
    return rows


def brute_force_unusual(rows):
    found = []
    for number, at, sender, _, amount in rows:
        history = [x for _, t, s, _, x in rows if s == sender and x > 0 and at - dt.timedelta(days=30) <= t < at]
        if amount > 0 and len(history) >= 5 and amount * len(history) > 10 * sum(history):
            mean = (sum(history) / len(history)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            found.append((number, sender, at, amount, len(history), mean))
    return sorted(found)


@pytest.mark.parametrize("bucket_seconds", [60, 86_400, 10**9])
def test_unusual_payments_equal_brute_force(spark, bucket_seconds):
    rows = ledger_of_one_sender_and_others()
    got = unusual_payments(spark.createDataFrame(rows, SCHEMA), bucket_seconds=bucket_seconds).collect()
    expected = brute_force_unusual(rows)
    assert sorted(map(tuple, got)) == expected
    assert {"above"} == {r[0] for r in expected if r[1] == "edge"}


def test_unusual_payments_keep_to_scale(spark):
    tx = spark.createDataFrame(ledger_of_one_sender_and_others(), SCHEMA)
    scaled = tx.withColumn("amount", (F.col("amount") * 7).cast("decimal(10,2)"))
    assert ({r.transaction_id for r in unusual_payments(tx).collect()}
            == {r.transaction_id for r in unusual_payments(scaled).collect()})


def brute_force_trace(rows, flags):
    """Follow single payments until nothing new is traced; then count the hops level by level."""
    paid = [(a, b, at, amount) for _, at, a, b, amount in rows if b is not None and a != b and amount > 0]
    level = {i for i, (a, _, at, _) in enumerate(paid) if a in flags and flags[a] <= at}
    traced, away, hops = set(level), {}, 1
    while level:
        for i in level:
            away.setdefault(paid[i][1], hops)
        level = {j for i in level for j, (a, _, at, _) in enumerate(paid) if a == paid[i][1] and at > paid[i][2]} - traced
        traced |= level
        hops += 1
    found = {}
    for i in traced:
        _, b, at, amount = paid[i]
        first, count, total = found.get(b, (at, 0, 0))
        found[b] = min(first, at), count + 1, total + amount
    return {b: (away[b], *rest) for b, rest in found.items()}


def traced_rows(spark, rows, flags):
    flagged = spark.createDataFrame(list(flags.items()), "account_id string, flagged_at timestamp")
    return {row[0]: tuple(row[1:]) for row in trace_money(spark.createDataFrame(rows, SCHEMA), flagged).collect()}


def test_traced_money_equals_brute_force(spark):
    rows = [(i, at.replace(hour=0, minute=0), a, b, amount) for i, at, a, b, amount in hub_ledger(120) if "HUB" not in (a, b)]
    flags = {"A3": START + dt.timedelta(days=2), "A7": START, "absent": START}
    found = traced_rows(spark, rows, flags)
    assert found == brute_force_trace(rows, flags) and max(away for away, *_ in found.values()) > 2
    assert found.keys() >= traced_rows(spark, rows, {"A7": START}).keys()


def test_long_chains_are_followed_and_equal_times_end_them(spark):
    minute = dt.timedelta(minutes=1)
    rows = [(f"t{i}", START + i * minute, f"B{i}", f"B{i + 1}", Decimal(1)) for i in range(9)]
    rows += [("same", START + 8 * minute, "B9", "C", Decimal(1)), ("back", START + 20 * minute, "B9", "B0", Decimal(2))]
    found = traced_rows(spark, rows, {"B0": START})
    assert {b: away for b, (away, *_) in found.items()} == {**{f"B{i}": i for i in range(1, 10)}, "B0": 10}
    assert traced_rows(spark, rows, {}) == {}

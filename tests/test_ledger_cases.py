"""Hand-checked cases on a 12-row ledger with boundary values, ties and unknown owners."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.scalars import frequency_tier
from ledgerlens.operators import fraud, joins, reports
from ledgerlens.plans import fraud as plans
from ledgerlens.plans import inputs
from ledgerlens.sources.schemas import LEDGER_SCHEMA
from support import data_dir

D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s)


LEDGER = [
    ("t01", "2024-01-07 08:59:59", "CREDIT", "A1", "100.00", "mobile", "L1", None),
    ("t02", "2024-01-07 09:00:00", "DEBIT", "A1", "30.00", "web", "L1", "book"),
    ("t03", "2024-01-07 09:00:00", "credit", "A1", "20.00", "web", "L1", "book"),
    ("t04", "2024-01-08 17:59:59", None, "A1", "10.00", None, "L1", None),
    ("t05", "2024-01-08 18:00:00", "DEBIT", "A2", "40.00", None, "L1", "book"),
    ("t06", "2023-12-31 23:59:59", "DEBIT", "A3", "10000.00", "atm", None, "book"),
    ("t07", "2024-01-01 00:00:00", "CREDIT", "A3", "10000.01", "atm", "L2", None),
    ("t08", "2024-01-01 12:00:00", "DEBIT", "A4", "5.00", "web", "L2", "pen"),
    ("t09", "2024-01-01 12:00:00", "DEBIT", "A5", "5.00", "web", "L2", "pen"),
    ("t10", "2024-01-02 12:00:00", "DEBIT", "A6", "7.00", "web", "L2", None),
    ("t11", "2024-01-02 13:00:00", "DEBIT", "AX", "1.00", "web", "L2", None),
    ("t12", "2024-01-02 14:00:00", "DEBIT", "AY", "2.00", "web", "L2", None),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, ts(t), ty, s, None, D(a), None, None, dv, loc, p, None, None)
            for i, t, ty, s, a, dv, loc, p in LEDGER]
    tx = spark.createDataFrame(rows, LEDGER_SCHEMA)
    customers = spark.createDataFrame(
        [(1, "Ada", D("19999.99"), "retail"), (2, "Ben", D("20000.00"), "retail"),
         (3, "Cy", D("70000.00"), "premium"), (4, "Di", None, "retail"),
         (5, "Eve", D("69999.99"), "retail")],
        "id bigint, full_name string, income decimal(12,2), customer_segment string")
    accounts = spark.createDataFrame(
        [("A1", 1), ("A2", 1), ("A3", 2), ("A4", 3), ("A5", 4), ("A6", 9)],
        "account_id string, customer_id bigint")
    return tx, accounts, customers


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_top_customers_pools_unknown_senders(tables):
    rows = reports.top_customers(*tables).collect()
    assert [(r.customer_id, r.total_amount, r.rank) for r in rows] == [
        (2, D("20000.01"), 1), (1, D("200.00"), 2), (9, D("7.00"), 3), (3, D("5.00"), 4),
        (4, D("5.00"), 5), (None, D("3.00"), 6)]
    assert rows[2].full_name is None


def test_customer_segments_bands_and_median(tables):
    rows = by(reports.customer_segments(*tables).collect(), "customer_id")
    assert rows[(1,)].income_category == "Low" and rows[(1,)].total_transactions == 5
    assert rows[(1,)].avg_transaction_amount == D("40.000000")
    assert rows[(1,)].median_transaction_amount == D("30.00")
    assert rows[(2,)].income_category == "Medium"
    assert rows[(2,)].avg_transaction_amount == D("10000.005000")
    assert rows[(2,)].median_transaction_amount == D("10000.00")
    assert rows[(3,)].income_category == "High"
    assert {rows[(k,)].income_category for k in (4, 9, None)} == {"Unknown"}
    assert (5,) not in rows


def test_customer_activity_hours_and_gaps(tables):
    rows = by(reports.customer_activity(*tables).collect(), "customer_id")
    assert rows[(1,)].avg_activity_hour == pytest.approx(12.2)
    assert rows[(1,)].avg_time_between_transactions == pytest.approx(29700.25)
    assert rows[(2,)].avg_activity_hour == pytest.approx(11.5)
    assert rows[(2,)].avg_time_between_transactions == pytest.approx(1.0)
    assert rows[(None,)].avg_time_between_transactions == pytest.approx(3600.0)
    assert rows[(3,)].avg_time_between_transactions is None


def test_account_balances_first_and_last(tables):
    tx, accounts, _ = tables
    first = by(reports.account_balances(tx, accounts).collect(), "account_id")
    last = by(reports.account_balances(tx, accounts, balance="last").collect(), "account_id")
    a1 = first[("A1",)]
    assert (a1.current_balance, a1.highest_balance, a1.lowest_balance) == (D("100.00"), D("100.00"), D("40.00"))
    assert a1.avg_balance == D("60.000000")
    assert last[("A1",)].current_balance == D("40.00")
    assert first[("A3",)].current_balance == D("-10000.00")
    assert last[("A3",)].current_balance == D("0.01")
    assert first[(None,)].current_balance == D("-1.00")
    assert last[(None,)].current_balance == D("-3.00")


def test_account_monthly_first_and_mode_device(tables):
    tx = tables[0]
    first = by(reports.account_monthly(tx).collect(), "sender_account_id", "year", "month")
    mode = by(reports.account_monthly(tx, primary="mode").collect(), "sender_account_id", "year", "month")
    a1 = first[("A1", 2024, 1)]
    assert (a1.monthly_transactions, a1.monthly_volume, a1.transaction_type_diversity) == (4, D("160.00"), 3)
    assert a1.primary_device == "mobile" and a1.device_usage_count == 3
    assert mode[("A1", 2024, 1)].primary_device == "web"
    assert first[("A2", 2024, 1)].primary_device is None
    assert first[("A2", 2024, 1)].device_usage_count == 0
    assert ("A3", 2023, 12) in first and ("A3", 2024, 1) in first
    assert len(first) == 9


def test_device_product_flow_and_time_of_day(tables):
    tx = tables[0]
    dev = by(reports.device_usage(tx).collect(), "sender_account_id", "device_type")
    assert (dev[("A1", "mobile")].transactions_count, dev[("A1", "web")].total_amount) == (1, D("50.00"))
    assert dev[("A1", None)].total_amount == D("10.00")
    prod = by(reports.product_location(tx).collect(), "product_name", "location")
    assert len(prod) == 3
    assert (prod[("book", "L1")].transaction_count, prod[("book", "L1")].unique_customers) == (3, 2)
    assert prod[("book", None)].total_amount == D("10000.00")
    flow = reports.transaction_flow(tx).collect()
    assert len(flow) == 11
    assert [(r.day_of_week, r.hour) for r in flow] == sorted((r.day_of_week, r.hour) for r in flow)
    sunday9 = {r.transaction_type for r in flow if (r.day_of_week, r.hour) == (1, 9)}
    assert sunday9 == {"DEBIT", "credit"}
    tod = by(reports.time_of_day(tx).collect(), "sender_account_id")
    a1 = tod[("A1",)]
    assert (a1.avg_business_hour_amount, a1.avg_evening_amount, a1.avg_early_morning_amount) == (
        D("15.000000"), D("0.000000"), D("25.000000"))
    assert tod[("A3",)].avg_early_morning_amount == D("5000.005000")


def test_daily_flags_and_first_detections(tables):
    tx = tables[0]
    act = by(fraud.account_daily_activity(tx).collect(), "sender_account_id", "transaction_date")
    assert len(act) == 10
    a1 = act[("A1", dt.date(2024, 1, 7))]
    assert (a1.daily_transaction_count, a1.daily_transaction_amount, a1.is_fraud) == (3, D("150.00"), True)
    assert act[("A3", dt.date(2023, 12, 31))].is_fraud is False
    det = sorted(fraud.fraud_detections(tx).collect())
    assert [(r.sender_account_id, r.detected_at, r.daily_count, r.daily_amount) for r in det] == [
        ("A1", ts("2024-01-07 09:00:00"), 2, D("130.00")),
        ("A3", ts("2024-01-01 00:00:00"), 1, D("10000.01")),
    ]


def test_frequency_tier_boundaries(spark):
    df = spark.createDataFrame([(50,), (51,), (100,), (101,)], "n long")
    assert [r.t for r in df.select(frequency_tier(F.col("n")).alias("t")).collect()] == [
        "Low", "Medium", "Medium", "High"]


def test_mean_balance_is_rounded_once(spark):
    """0.01 over 113 rows is 0.0000885 to 8 places, which a second rounding would raise."""
    rows = [(f"t{i}", "CREDIT", "A1", ts("2024-01-01") + dt.timedelta(minutes=i), D("0.01") if i == 112 else D(0))
            for i in range(113)]
    tx = spark.createDataFrame(rows, "transaction_id string, transaction_type string, sender_account_id string, "
                                     "timestamp timestamp, amount decimal(10,2)")
    accounts = spark.createDataFrame([("A1", 1)], "account_id string, customer_id bigint")
    assert [r.avg_balance for r in reports.account_balances(tx, accounts).collect()] == [D("0.000088")]


def test_reconciled_totals_explain_the_reports(tables, spark):
    """Copies add up to the enriched rows and the customer report's total."""
    tx, accounts, customers = tables
    accounts = accounts.union(accounts.where("account_id in ('A1', 'A6')"))
    customers = customers.union(customers.where("id in (1, 2)"))
    rows = reports.customer_total_differences(tx, accounts, customers).collect()
    assert {(r.sender_account_id, r.status, r.copies) for r in rows} == {
        ("A1", "counted repeatedly", 4), ("A2", "counted repeatedly", 2), ("A3", "counted repeatedly", 2), ("A4", "ok", 1),
        ("A5", "ok", 1), ("A6", "unknown owner", 2), ("AX", "unknown account", 1), ("AY", "unknown account", 1)}
    assert sum(r.transactions * r.copies for r in rows) == joins.enrich(tx, accounts, customers).count()
    reported = reports.customer_segments(tx, accounts, customers).agg(F.sum("total_amount")).first()[0]
    assert sum(r.reported_amount for r in rows) == reported


def brute_force_choice(rows, max_count, max_amount):
    days, found = {}, {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], -r[3])):
        key = r[0], r[1].date()
        count, total = days.get(key, (0, 0))
        days[key] = count, total = count + 1, total + r[3]
        if (count > max_count or total > max_amount) and key not in found:
            found[key] = r[1]
    alerts, last = 0, {}
    for (account, _), at in sorted(found.items(), key=lambda x: x[1]):
        if account not in last or at - last[account] >= dt.timedelta(hours=24):
            alerts, last[account] = alerts + 1, at
    return len(found), len({account for account, _ in found}), alerts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_limit_choices_equal_one_run_each(spark, folder):
    got = {(r.max_count, int(r.max_amount)): tuple(r)[2:] for r in plans.fraud_limit_choices(spark, data_dir(folder)).collect()}
    rows = [tuple(r) for r in inputs.valid_ledger(spark, data_dir(folder)).select(
        "sender_account_id", "timestamp", "transaction_id", "amount").collect()]
    assert got == {(n, m): brute_force_choice(rows, n, m) for n in (1, 3, 5, 10) for m in (5000, 10000, 50000)}
    for (n, m), (days, accounts, _) in got.items():  # raising a limit never detects more
        assert all(days <= d and accounts <= a for (x, y), (d, a, _) in got.items() if x <= n and y <= m)

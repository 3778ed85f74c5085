"""Physical plans: filters reach the scan, no Python in the reports, skew-safe shapes."""

import pytest
from support import data_dir

from ledgerlens.operators import fraud
from ledgerlens.plans import fraud as fraud_jobs
from ledgerlens.plans import reports


def plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


REPORTS = ["top_customers", "customer_segments", "customer_activity", "account_balances",
           "account_monthly", "device_usage", "product_location", "transaction_flow", "time_of_day"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, root, capsys, name):
    text = plan(getattr(reports, name)(spark, root), capsys)
    assert "Python" not in text and "ArrowEval" not in text


def test_product_filter_reaches_the_scan(spark, root, capsys):
    text = plan(reports.product_location(spark, root), capsys)
    assert "IsNotNull(product_name)" in text.split("PushedFilters")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, root, capsys):
    text = plan(reports.device_usage(spark, root), capsys)
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "transaction_message" not in read and "location" not in read


def test_top_customers_is_a_top_k(spark, root, capsys):
    assert "TakeOrderedAndProject" in plan(reports.top_customers(spark, root), capsys)


def test_first_breach_trims_rows_before_the_shuffle(spark, root, capsys):
    df = fraud.fraud_detections(fraud_jobs.topic_transactions(spark, root))
    text = plan(df, capsys)
    tree = text.split("\n\n")[0]
    partial = tree.index("WindowGroupLimit", tree.index("Exchange"))
    assert partial > 0 and "Partial" in text


def test_running_balance_orders_rows_within_buckets(spark, root, capsys):
    text = plan(reports.running_balance(spark, root), capsys)
    assert "_seq_bucket" in text
    windows = [line for line in text.splitlines() if line.startswith("Arguments: [sum(_seq_v")]
    assert windows and "_seq_bucket" in windows[0]

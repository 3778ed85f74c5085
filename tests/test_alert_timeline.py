"""One account's detections through the cooldown, in batch and as a stream."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import fraud
from ledgerlens.sources.schemas import LEDGER_SCHEMA

# (time, amount, new detection, alert) for one account, one row at a time.
TIMELINE = [
    ("2024-01-01 20:00:00", "10.00", False, False),
    ("2024-01-01 22:00:00", "10.00", True, True),
    ("2024-01-01 23:00:00", "10.00", False, False),
    ("2024-01-02 10:00:00", "10000.01", True, False),
    ("2024-01-02 23:00:00", "1.00", False, False),
    ("2024-01-03 09:00:00", "20000.00", True, True),
    ("2024-01-04 09:00:00", "12345.50", True, True),
    ("2024-01-05 12:00:00", "10000.00", False, False),
]


def ledger(spark, rows=TIMELINE):
    data = [(f"t{i}", dt.datetime.fromisoformat(t), "DEBIT", "AC1", None, Decimal(a), None, None,
             None, None, None, None, None) for i, (t, a, _, _) in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def test_detections_follow_first_breach(spark):
    det = sorted(fraud.fraud_detections(ledger(spark)).collect(), key=lambda r: r.detected_at)
    expected = [dt.datetime.fromisoformat(t) for t, _, d, _ in TIMELINE if d]
    assert [r.detected_at for r in det] == expected
    assert (det[0].daily_count, det[0].daily_amount) == (2, Decimal("20.00"))


def test_cooldown_alerts(spark):
    alerts = fraud.cooldown_alerts(fraud.fraud_detections(ledger(spark))).collect()
    expected = [dt.datetime.fromisoformat(t) for t, _, _, a in TIMELINE if a]
    assert sorted(r.detected_at for r in alerts) == expected
    last = max(alerts, key=lambda r: r.detected_at)
    assert last.message == ("🚨 Fraud Alert 🚨\nAccount: AC1\nDate: 2024-01-04\n"
                            "Daily Transactions: 1\nDaily Amount: $12,345.50")


def test_seeded_last_alert_suppresses(spark):
    seed = spark.createDataFrame([("AC1", dt.datetime(2024, 1, 1, 12))],
                                 "account_id string, last_notified_at timestamp")
    alerts = fraud.cooldown_alerts(fraud.fraud_detections(ledger(spark)), last_alerts=seed).collect()
    # 22:00 is 10 h after the seeded alert; 01-02 10:00 is 22 h after it.
    assert sorted(r.detected_at for r in alerts) == [
        dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 4, 9)]


def test_negative_amount_text(spark):
    df = spark.createDataFrame([("AC9", dt.date(2024, 2, 1), 3, Decimal("-5.00"))],
                               "sender_account_id string, transaction_date date, daily_count long, "
                               "daily_amount decimal(20,2)")
    msg = fraud.with_alert_text(df).first().message
    assert msg.endswith("Daily Amount: $-5.00")

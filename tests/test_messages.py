"""Message codec cases: each message changes one thing in an otherwise valid one."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerlens.sources import messages as codec
from ledgerlens.sources.schemas import LEDGER_SCHEMA

BASE = {
    "transaction_id": "TX1", "timestamp": "2024-01-01T10:00:00", "transaction_type": "DEBIT",
    "sender_account_id": "AC1", "receiver_account_id": None, "amount": 12.5,
    "transaction_fee": None, "subtype": "pos", "device_type": "web", "location": "Ñuñoa 🚀",
    "product_name": None, "product_amount": None, "transaction_message": "  padded  ",
}


def message(**change):
    body = dict(BASE)
    for k, v in change.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()

CASES = [
    ("numeric id", message(transaction_id=7), {"transaction_id": "7"}),
    ("three decimals", message(amount=1.005), {"amount": Decimal("1.01")}),
    ("amount as text", message(amount="12.50"), {"amount": Decimal("12.50")}),
    ("zero amount", message(amount=0), {"amount": Decimal("0.00")}),
    ("negative amount", message(amount=-5), {"amount": Decimal("-5.00")}),
    ("empty id", message(transaction_id=""), {"transaction_id": ""}),
    ("extra field", message(channel="x"), {"transaction_id": "TX1"}),
    ("zone offset", message(timestamp="2024-01-01T23:30:00-02:00"),
     {"timestamp": dt.datetime(2024, 1, 2, 1, 30), "transaction_date": dt.date(2024, 1, 2)}),
    ("date only", message(timestamp="2024-01-01"), {"timestamp": dt.datetime(2024, 1, 1)}),
    ("unicode and spaces", message(), {"location": "Ñuñoa 🚀", "transaction_message": "  padded  "}),
]

DROPPED = [
    ("junk timestamp", message(timestamp="junk"), "timestamp"),
    ("impossible date", message(timestamp="2024-13-45T99:00:00"), "timestamp"),
    ("amount not a number", message(amount="abc"), "amount"),
    ("amount overflows", message(amount=100000000.0), "amount"),
    ("missing sender", message(sender_account_id=_DROP), "sender_account_id"),
    ("null id", message(transaction_id=None), "transaction_id"),
    ("field in another case", message(amount=_DROP, Amount=1.0), "amount"),
    ("truncated", message()[:30], "transaction_id"),
    ("top-level array", "[" + message() + "]", "transaction_id"),
    ("empty payload", "", "transaction_id"),
]


def topic(spark, payloads):
    rows = [(0, i, dt.datetime(2024, 1, 1), p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary")


def test_kept_messages(spark):
    raw = topic(spark, [c[1] for c in CASES])
    kept = {r.kafka_offset: r for r in codec.valid_transactions(codec.parse_messages(raw)).collect()}
    assert len(kept) == len(CASES)
    for i, (name, _, expect) in enumerate(CASES):
        for col, value in expect.items():
            assert kept[i][col] == value, name


def test_dropped_messages_with_reason(spark):
    raw = topic(spark, [c[1] for c in DROPPED] + [message()])
    parsed = codec.parse_messages(raw)
    assert parsed.count() == len(DROPPED) + 1
    kept = codec.valid_transactions(parsed).collect()
    assert [r.kafka_offset for r in kept] == [len(DROPPED)]
    rejected = {r.kafka_offset: r for r in codec.rejected_messages(raw).collect()}
    assert len(rejected) == len(DROPPED)
    for i, (name, payload, reason) in enumerate(DROPPED):
        assert rejected[i].reason == reason, name
        assert rejected[i].payload == payload


def test_repeated_payload_is_kept_twice(spark):
    raw = topic(spark, [message(), message()])
    assert codec.valid_transactions(codec.parse_messages(raw)).count() == 2


def test_encode_writes_every_field_and_iso_time(spark):
    rows = [("A", dt.datetime(2024, 1, 1, 10, 0, 0), "CREDIT", "AC1", None, Decimal("0.00"),
             Decimal("1.50"), None, None, "Zürich", None, Decimal("0.00"), None),
            ("B", dt.datetime(2024, 1, 1, 10, 0, 0, 120), "credit", "AC1", None, Decimal("-3.00"),
             None, None, None, None, None, None, None)]
    tx = spark.createDataFrame(rows, LEDGER_SCHEMA)
    out = [json.loads(r.value) for r in codec.encode_messages(tx).collect()]
    assert all(set(o) == set(BASE) for o in out)
    assert out[0]["timestamp"] == "2024-01-01T10:00:00"
    assert out[1]["timestamp"] == "2024-01-01T10:00:00.000120"
    assert out[0]["amount"] is None and out[0]["product_amount"] is None
    assert out[0]["transaction_fee"] == 1.5 and out[0]["location"] == "Zürich"
    assert out[1]["amount"] == -3.0 and out[1]["transaction_type"] == "credit"


def test_round_trip_returns_input_rows(spark):
    rows = [("A", dt.datetime(2024, 1, 1, 10, 0, 0, 5), " CREDIT", "AC1", "AC2", Decimal("12.34"),
             Decimal("0.00"), "pos", "Mobile", "Łódź", "pen", Decimal("3.10"), "🙂 hi"),
            ("B", dt.datetime(2024, 1, 1, 11), "DEBIT", "AC1", None, Decimal("0.00"),
             None, None, None, None, None, None, None),
            (None, dt.datetime(2024, 1, 1, 12), "DEBIT", "AC1", None, Decimal("1.00"),
             None, None, None, None, None, None, None)]
    tx = spark.createDataFrame(rows, LEDGER_SCHEMA)
    back = codec.valid_transactions(codec.decode_messages(codec.encode_messages(tx))).collect()
    assert len(back) == 1
    r = back[0]
    assert (r.transaction_id, r.timestamp, r.transaction_type, r.amount) == (
        "A", dt.datetime(2024, 1, 1, 10, 0, 0, 5), " CREDIT", Decimal("12.34"))
    assert r.transaction_fee is None and r.product_amount == Decimal("3.10")
    assert (r.location, r.transaction_message, r.transaction_date) == ("Łódź", "🙂 hi", dt.date(2024, 1, 1))


@pytest.mark.parametrize("text,expected", [("2024-01-01T00:00:00Z", dt.datetime(2024, 1, 1)),
                                           ("31/12/2024 10:00", None), ("", None)])
def test_timestamp_text(spark, text, expected):
    raw = topic(spark, [message(timestamp=text)])
    assert codec.parse_messages(raw).select("timestamp").first()[0] == expected


NOT_ONE_OBJECT = [message() + " junk", message() + message(), message() + "," + message(), message() + "]",
                  message().replace('"', "'"), "[]", "5"]


def test_payloads_that_are_not_exactly_one_object(spark):
    raw = topic(spark, NOT_ONE_OBJECT)
    parsed = codec.parse_messages(raw).collect()
    assert len(parsed) == len(NOT_ONE_OBJECT)
    assert all(r.transaction_id is None and r.amount is None for r in parsed)
    assert {r.reason for r in codec.rejected_messages(raw).collect()} == {"transaction_id"}


@pytest.mark.parametrize("text", ["10:00:00", "2024", "2024-01", "T10:00"])
def test_timestamps_need_a_full_date(spark, text):
    assert codec.parse_messages(topic(spark, [message(timestamp=text)])).first().timestamp is None

"""Fixed schemas of the transaction ledger and its wire format."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# The 13 ledger fields in wire and table order, with their stored types.
LEDGER_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("transaction_type", T.StringType()),
    ("sender_account_id", T.StringType()),
    ("receiver_account_id", T.StringType()),
    ("amount", MONEY),
    ("transaction_fee", MONEY),
    ("subtype", T.StringType()),
    ("device_type", T.StringType()),
    ("location", T.StringType()),
    ("product_name", T.StringType()),
    ("product_amount", MONEY),
    ("transaction_message", T.StringType()),
]

LEDGER_COLUMNS = [name for name, _ in LEDGER_FIELDS]
MONEY_COLUMNS = [name for name, dtype in LEDGER_FIELDS if dtype == MONEY]

# Fields a transaction must carry to be kept, in the order they are checked.
REQUIRED_COLUMNS = ["transaction_id", "timestamp", "sender_account_id", "amount"]

LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEDGER_FIELDS])

FACT_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("transaction_date", T.DateType(), True)])

# Topic records as stored or read: partition, offset, append time and payload.
TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("kafka_ts", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Batch-keyed tables of the fraud jobs.
TOTALS_SCHEMA = T.StructType([
    T.StructField("sender_account_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("daily_transaction_count", T.LongType()),
    T.StructField("daily_transaction_amount", T.DecimalType(20, 2)),
])
ACTIVITY_SCHEMA = T.StructType(TOTALS_SCHEMA.fields + [T.StructField("is_fraud", T.BooleanType())])
DETECTION_SCHEMA = T.StructType([
    T.StructField("sender_account_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("daily_count", T.LongType()),
    T.StructField("daily_amount", T.DecimalType(20, 2)),
    T.StructField("detected_at", T.TimestampType()),
])
ALERT_SCHEMA = T.StructType(DETECTION_SCHEMA.fields + [T.StructField("message", T.StringType())])

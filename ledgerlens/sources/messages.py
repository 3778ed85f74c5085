"""JSON message codec: ledger rows to topic payloads and back.

A message is one flat JSON object with the 13 ledger fields. Decoding is
permissive: a payload that is not one JSON object yields NULL fields, and a
field that cannot be read as its type yields NULL, so a bad record never stops
a job. Validation then keeps rows with an id, a timestamp, a sender and an
amount.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.scalars import iso_timestamp, zero_as_null
from ledgerlens.sources.schemas import LEDGER_COLUMNS, MONEY, MONEY_COLUMNS, REQUIRED_COLUMNS

TOPIC_KEY = ["kafka_partition", "kafka_offset"]
FULL_DATE = r"^\s*\d{4,6}-\d{1,2}-\d{1,2}"


def payload_text(value: Column) -> Column:
    """The payload bytes decoded as UTF-8 text."""
    return value.cast("string")


def typed_field(text: Column, name: str) -> Column:
    """One typed ledger column from the field's JSON text.

    Money is rounded half up to cents; text that is not a number, or a value
    with more than 8 integer digits, becomes NULL. Timestamps honour a zone
    offset, read zone-less text in the session zone (UTC for the jobs) and take
    a date alone as midnight; unreadable text, and a time or year without a
    full date, becomes NULL.
    """
    if name == "timestamp":
        return F.when(text.rlike(FULL_DATE), text.try_cast("timestamp")).alias(name)
    if name in MONEY_COLUMNS:
        return text.try_cast(MONEY).alias(name)
    return text.alias(name)


def typed_fields() -> list[Column]:
    """All 13 typed ledger columns from the wire text columns, in ledger order."""
    return [typed_field(F.col(name), name) for name in LEDGER_COLUMNS]


def wire_fields(text: Column, columns: list[str] = LEDGER_COLUMNS) -> Column:
    """Fields of a JSON object as text columns named after them; one row per payload.

    A number keeps its spelling (``7`` becomes ``"7"``), a string is unescaped,
    JSON null or a missing field gives NULL. A payload that is not exactly one
    JSON object gives NULL for every field. Field names match exactly. The payload
    is read as the only element of an array, so anything after the object makes it
    unreadable; the array is parsed once and bound to the filter's variable.
    """
    schema = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in columns]))
    one = F.when(F.rtrim(text).endswith("}"), F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(one, schema, {"allowSingleQuotes": "false"})
    return F.inline_outer(F.flatten(F.filter(F.array(parsed), lambda rows: F.size(rows) == 1)))


def parse_messages(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every topic record as typed transaction columns; nothing is dropped.

    ``raw`` carries ``kafka_partition``, ``kafka_offset`` and a binary
    ``value``. The output keeps the two position columns and those named in
    ``keep``, the 13 ledger fields and the UTC ``transaction_date``.
    """
    wire = raw.select(*TOPIC_KEY, *keep, wire_fields(payload_text(F.col("value"))))
    typed = wire.select(*TOPIC_KEY, *keep, *typed_fields())
    return typed.withColumn("transaction_date", F.to_date("timestamp"))


def is_valid() -> Column:
    """True when every required field is present."""
    cond = F.lit(True)
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_transactions(parsed: DataFrame) -> DataFrame:
    """Rows carrying an id, a readable timestamp, a sender and an amount.

    Empty ids, zero and negative amounts and repeated payloads are kept.
    """
    return parsed.where(is_valid())


def rejection_reason() -> Column:
    """The first required field that is missing or unreadable, else NULL."""
    reason = None
    for name in REQUIRED_COLUMNS:
        reason = (F.when(F.col(name).isNull(), F.lit(name)) if reason is None
                  else reason.when(F.col(name).isNull(), F.lit(name)))
    return reason


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Topic records that validation drops, with the first failed field.

    Together with ``valid_transactions`` this partitions the topic.
    """
    wire = raw.select(*TOPIC_KEY, payload_text(F.col("value")).alias("payload"))
    wire = wire.select(*TOPIC_KEY, "payload", wire_fields(F.col("payload"), REQUIRED_COLUMNS))
    checks = wire.select(*TOPIC_KEY, "payload",
                         *[typed_field(F.col(name), name) for name in REQUIRED_COLUMNS])
    return (checks.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .select(*TOPIC_KEY, "reason", "payload"))


def encode_messages(tx: DataFrame, zero_money_as_null: bool = True) -> DataFrame:
    """One JSON message per ledger row, in a single ``value`` text column.

    Every field is written, NULL as an explicit null. The timestamp is ISO
    text in UTC without a zone, with microseconds only when they are not zero.
    Money is a JSON number; zero money is written as null by default
    (``zero_money_as_null``), so a zero-amount row is lost on ingest.
    """
    fields = []
    for name in LEDGER_COLUMNS:
        col = F.col(name)
        if name == "timestamp":
            col = iso_timestamp(col)
        elif name in MONEY_COLUMNS and zero_money_as_null:
            col = zero_as_null(col)
        fields.append(col.alias(name))
    return tx.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed ledger columns plus ``transaction_date`` from text messages."""
    wire = messages.select(wire_fields(F.col("value").cast("string")))
    return wire.select(*typed_fields()).withColumn("transaction_date", F.to_date("timestamp"))

"""Message codec jobs: parse and validate the topic, publish the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import feed
from ledgerlens.plans import inputs
from ledgerlens.session import fresh_folder
from ledgerlens.sources import messages as codec
from ledgerlens.sources.topic import publish_messages, read_published


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record as typed columns, nothing dropped."""
    inputs.start(spark)
    return codec.parse_messages(inputs.messages(spark, root))


def valid_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that carry an id, a readable timestamp, a sender and an amount."""
    inputs.start(spark)
    return codec.valid_transactions(codec.parse_messages(inputs.messages(spark, root)))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that validation drops, with the first failed field."""
    inputs.start(spark)
    return codec.rejected_messages(inputs.messages(spark, root))


def message_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The ledger sent through the JSON encoding and the stream validation."""
    inputs.start(spark)
    encoded = codec.encode_messages(inputs.ledger(spark, root))
    return codec.valid_transactions(codec.decode_messages(encoded))


def publish_transaction_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish every ledger row as one JSON message; return the published messages.

    Offline, the topic is a folder of text files (one message per line) under
    the checkpoint root, or ``folder`` when given.
    """
    inputs.start(spark)
    out = folder or fresh_folder(spark, "feed")
    publish_messages(codec.encode_messages(inputs.ledger(spark, root)), folder=out)
    return read_published(spark, out)


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Lost, rejected, repeated and late topic records by partition and hour."""
    inputs.start(spark)
    return feed.feed_health(inputs.messages(spark, root))

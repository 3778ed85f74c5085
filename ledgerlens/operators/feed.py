"""Health of the transaction topic: what a stream over it passes over in silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.messages import is_valid, parse_messages

#: Offsets of one topic partition that a task puts in order.
OFFSETS = 1_000_000


def lost_offsets(raw: DataFrame, offsets: int = OFFSETS) -> DataFrame:
    """Missing offsets before each record, summed by partition and ``hour`` of the record after the gap.

    Records are put in order within blocks of offsets; one row per block then finds the
    gaps between blocks, so a topic of few partitions still uses many tasks.
    """
    placed = raw.select("kafka_partition", "kafka_offset", F.date_trunc("hour", "kafka_ts").alias("hour"),
                        F.floor(F.col("kafka_offset") / offsets).alias("block"))
    within = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset")
    between = Window.partitionBy("kafka_partition").orderBy("block")
    inside = placed.select("kafka_partition", "hour",
                           (F.col("kafka_offset") - F.lag("kafka_offset").over(within) - 1).alias("lost"))
    blocks = placed.groupBy("kafka_partition", "block").agg(
        F.min(F.struct("kafka_offset", "hour")).alias("first"), F.max("kafka_offset").alias("last"))
    across = blocks.select("kafka_partition", "first.hour",
                           (F.col("first.kafka_offset") - F.lag("last").over(between) - 1).alias("lost"))
    return inside.union(across).where("lost > 0").groupBy("kafka_partition", "hour").agg(F.sum("lost").alias("lost"))


def first_deliveries(raw: DataFrame) -> DataFrame:
    """How many payloads arrived for the first time, by partition and ``hour``; payloads are compared by SHA-256."""
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("first")
    return (raw.groupBy(F.unhex(F.sha2("value", 256)).alias("payload")).agg(first)
            .groupBy("first.kafka_partition", F.date_trunc("hour", "first.kafka_ts").alias("hour"))
            .agg(F.count("*").alias("new")))


def feed_health(raw: DataFrame, offsets: int = OFFSETS) -> DataFrame:
    """Lost, rejected, repeated and late records by topic partition and hour of arrival.

    ``late`` records change a day that was over when they arrived; a record may count in
    several columns. Each part is summed by itself, and the sums are put together.
    """
    parsed = parse_messages(raw, keep=["kafka_ts"])
    delay = F.unix_seconds("kafka_ts") - F.unix_seconds("timestamp")
    read = parsed.groupBy("kafka_partition", F.date_trunc("hour", "kafka_ts").alias("hour")).agg(
        F.count("*").alias("records"), F.count_if(~is_valid()).alias("rejected"),
        F.count_if(is_valid() & (F.col("transaction_date") < F.to_date("kafka_ts"))).alias("late"),
        F.max(F.when(is_valid(), delay)).alias("longest_delay_seconds"))
    key = ["kafka_partition", "hour"]
    return (read.join(lost_offsets(raw, offsets), key, "left").join(first_deliveries(raw), key, "left")
            .select(*key, "records", F.coalesce("lost", F.lit(0)).alias("lost"), "rejected",
                    (F.col("records") - F.coalesce("new", F.lit(0))).alias("repeated"), "late", "longest_delay_seconds"))

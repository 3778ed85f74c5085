"""Each transaction once, in its latest delivered version.

A feed that is sent again repeats transactions, with the same or corrected content. Every
micro-batch adds one row per id that it delivered: the id's latest version in it and how
often and when it came. Rows of one id combine to a row of the same form, in any grouping,
so readers and compaction merge them and no stream state is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import messages as codec
from ledgerlens.sources.schemas import FACT_SCHEMA
from ledgerlens.sources.sinks import (BATCH_COLUMN, compact, create_batch_table, read_batches,
                                      write_batch_partition)
from ledgerlens.streaming.pipeline import start_query

DELIVERIES = [T.StructField("deliveries", T.LongType()), T.StructField("first_delivered_at", T.TimestampType()),
              T.StructField("last_delivered_at", T.TimestampType())]
CURRENT_COLUMNS = [f.name for f in FACT_SCHEMA.fields + DELIVERIES]
# Versions are ordered by append time, then partition and offset.
VERSION_SCHEMA = T.StructType(FACT_SCHEMA.fields + DELIVERIES + [
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())])


def delivered_versions(raw: DataFrame) -> DataFrame:
    """Valid topic records as versions, each delivered once."""
    parsed = codec.valid_transactions(codec.parse_messages(raw, keep=["kafka_ts"]))
    return parsed.withColumns({"deliveries": F.lit(1).cast("long"), "first_delivered_at": F.col("kafka_ts"),
                               "last_delivered_at": F.col("kafka_ts")}).select(*VERSION_SCHEMA.fieldNames())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Combine the rows of each id: its latest version whole, all deliveries counted."""
    combined = {"deliveries": F.sum, "first_delivered_at": F.min, "last_delivered_at": F.max, BATCH_COLUMN: F.max}
    record = [c for c in versions.columns if c != "transaction_id" and c not in combined]
    latest = F.max_by(F.struct(*record), F.struct("last_delivered_at", "kafka_partition", "kafka_offset"))
    rows = versions.groupBy("transaction_id").agg(
        latest.alias("latest"), *[how(c).alias(c) for c, how in combined.items() if c in versions.columns])
    return rows.select("transaction_id", "latest.*", *[c for c in combined if c in versions.columns])


def keep_current(raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``path`` up to date with the topic stream ``raw``.

    A replayed micro-batch writes its own partition again, so it counts once.
    """
    create_batch_table(raw.sparkSession, path, VERSION_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(latest_versions(batch), path, batch_id)

    writer = delivered_versions(raw).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return start_query(writer, trigger)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table's transactions, one row per id."""
    return latest_versions(read_batches(spark, path, VERSION_SCHEMA)).select(*CURRENT_COLUMNS)


def compact_current(spark: SparkSession, path: str) -> bool:
    """Merge the table's batches and leave out replaced versions."""
    return compact(spark, path, VERSION_SCHEMA, latest_versions)

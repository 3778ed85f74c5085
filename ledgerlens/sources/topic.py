"""The transaction topic: publishing messages and reading records back.

With Kafka options the topic is a Kafka topic; offline it is a folder, which
Structured Streaming reads file by file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import TOPIC_SCHEMA

# The file source ignores files much older than the newest one it has seen, unless told this.
ANY_AGE = "36500d"


def publish_messages(messages: DataFrame, *, kafka_options: Mapping[str, str] | None = None,
                     folder: str | None = None) -> None:
    """Write one record per message, with no key.

    ``kafka_options`` must name the servers and topic (``kafka.bootstrap.servers``
    and ``topic``); without them the messages are written as text lines to
    ``folder``. Messages never contain a raw newline: JSON escapes it.
    """
    if kafka_options:
        messages.select(F.col("value").cast("string")).write.format("kafka").options(
            **dict(kafka_options)).save()
    elif folder:
        messages.select("value").write.mode("errorifexists").text(folder)
    else:
        raise ValueError("give kafka_options or folder")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published to a folder, as one ``value`` text column."""
    return spark.read.text(folder)


def kafka_records(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the topic record columns."""
    return df.select(F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts"), "value")


def kafka_source_options(given: Mapping[str, str], max_records_per_batch: int) -> dict[str, str]:
    """Source options that lose no record, overridden by the caller's."""
    return {"startingOffsets": "earliest", "failOnDataLoss": "true",
            "maxOffsetsPerTrigger": str(max_records_per_batch), **given}


def read_topic_stream(spark: SparkSession, *, kafka_options: Mapping[str, str] | None = None,
                      folder: str | None = None, max_records_per_batch: int = 1_000_000,
                      max_files_per_batch: int = 1, max_bytes_per_batch: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame of (kafka_partition, kafka_offset, kafka_ts, value).

    From Kafka, a first run starts at the topic's beginning, each micro-batch
    takes at most ``max_records_per_batch`` offsets and lost offsets fail the
    query; ``kafka_options`` may say otherwise. Offline, the folder holds
    Parquet files of topic records, however old, and each micro-batch takes
    ``max_files_per_batch`` files, or with ``max_bytes_per_batch`` as many files as
    hold that much together, at least one. The latter keeps the number of micro-batches
    in proportion to the records, however small the files are.
    """
    if kafka_options:
        options = kafka_source_options(kafka_options, max_records_per_batch)
        return kafka_records(spark.readStream.format("kafka").options(**options).load())
    if not folder:
        raise ValueError("give kafka_options or folder")
    limit = (("maxFilesPerTrigger", max_files_per_batch) if max_bytes_per_batch is None
             else ("maxBytesPerTrigger", max_bytes_per_batch))
    return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", ANY_AGE)
            .option(limit[0], str(limit[1])).parquet(folder))

"""Sinks: report tables, batch-keyed append tables and their latest view.

Streaming and batch writers both write one partition per batch id with
dynamic partition overwrite, so a replayed batch replaces its own output
instead of adding to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import fresh_folder

BATCH_COLUMN = "batch_id"
# Folders inside a batch-keyed table; Spark skips names with an underscore when it reads the table's batches.
MERGED, MERGES = "_merged", "_merges"
MERGED_FILE_BYTES = 64 << 20
MERGE_SCHEMA = T.StructType([T.StructField("folder", T.StringType()), T.StructField("through", T.LongType())])


def write_report(df: DataFrame, table: str, *, jdbc_url: str | None = None,
                 folder: str | None = None, options: Mapping[str, str] | None = None) -> None:
    """Replace a report table with ``df``.

    With ``jdbc_url`` the table is replaced in that SQL database (credentials
    and driver in ``options``); with ``folder`` it is written as Parquet at
    ``folder/table``, replacing earlier contents.
    """
    if jdbc_url:
        (df.write.format("jdbc").option("url", jdbc_url).option("dbtable", table)
         .options(**dict(options or {})).mode("overwrite").save())
    elif folder:
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{table}")
    else:
        raise ValueError("give jdbc_url or folder")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of the table at ``path``, replacing only it."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch-keyed table with their ``batch_id``; an empty table reads as no rows.

    Batches that ``compact`` has merged are read from the merged files, later ones from
    their own. What a reader sees is fixed when it calls this.
    """
    fields = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    merge = _last_merge(spark, path)
    batches = spark.read.schema(fields).parquet(path)
    if merge is None:
        return batches
    merged = spark.read.schema(fields).parquet(f"{path}/{MERGED}/{merge.folder}")
    return merged.unionByName(batches.where(F.col(BATCH_COLUMN) > merge.through))


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame | None:
    """What one batch wrote, from its own files, also after a merge; None if it wrote nothing."""
    return _read_if_there(spark, f"{path}/{BATCH_COLUMN}={int(batch_id)}", schema)


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _last_merge(spark: SparkSession, path: str) -> Row | None:
    """The latest complete merge of a table: its folder and the last batch in it."""
    merges = _read_if_there(spark, f"{path}/{MERGES}", MERGE_SCHEMA)
    return None if merges is None else merges.orderBy(F.desc("through")).first()


def compact(spark: SparkSession, path: str, schema: T.StructType,
            merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
    """Merge the files of all batches so far into few large ones; False if there was nothing new.

    ``merge`` may drop versions that later ones replace; it keeps the schema and
    ``batch_id``. Files hold about ``MERGED_FILE_BYTES`` and, where the table has it,
    neighbouring ``transaction_date`` values, so that a date filter skips the others by
    their statistics. The merge counts from the moment its entry in the list of merges
    appears, so one that stops halfway changes nothing, and a batch that is replayed
    afterwards is already covered. Old files stay for readers that began earlier; a
    retention job may delete the partitions of merged batches.
    """
    done, rows = _last_merge(spark, path), read_batches(spark, path, schema)
    through = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None or (done is not None and through <= done.through):
        return False
    size, folder = stored_size(spark, path, schema), uuid.uuid4().hex
    merged = merge(rows).select(*schema.fieldNames(), BATCH_COLUMN)
    order = [c for c in ("transaction_date",) if c in merged.columns]
    # The hash divides a date that needs several files.
    merged = merged.repartitionByRange(min(size.files, -(-size.bytes // MERGED_FILE_BYTES)), *order, F.xxhash64(*merged.columns))
    merged.sortWithinPartitions(*order, BATCH_COLUMN).write.parquet(f"{path}/{MERGED}/{folder}")
    entry = spark.createDataFrame([(folder, through)], MERGE_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{MERGES}")
    return True


class StoredSize(NamedTuple):
    """What a reader of a table goes through: rows, replaced versions included, and files."""

    rows: int
    files: int
    bytes: int


def stored_size(spark: SparkSession, path: str, schema: T.StructType) -> StoredSize:
    """Measure the current files of a batch-keyed table."""
    blocks = read_batches(spark, path, schema).groupBy(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("start"),
        F.input_file_block_length().alias("bytes")).count()
    return StoredSize(*blocks.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_distinct("file"),
                                  F.coalesce(F.sum("bytes"), F.lit(0))).first())


def open_batch_table(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, int]:
    """The rows a batch-keyed table holds so far and the id of its next batch; made if missing."""
    create_batch_table(spark, path, schema)
    rows = read_batches(spark, path, schema)
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.drop(BATCH_COLUMN), 0 if last is None else last + 1


def latest_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The row of the highest batch id per key: an upsert table read back.

    ``max_by`` merges across tasks, so no key's history is gathered whole. Each column
    has its own: over numbers, flags and dates Spark then hashes the keys, where a
    struct of them would make it sort all rows. ``batch_id`` may be among the ``columns``
    to keep.
    """
    return df.groupBy(*key).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in columns])


def create_batch_table(spark: SparkSession, path: str, schema) -> None:
    """Create an empty batch-keyed table at ``path`` so readers find it before the first write."""
    empty = spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
    empty.write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Steps that read it several times then compute it once, and start from files that
    outlive any executor.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

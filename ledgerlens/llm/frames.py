"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import broadcast

from ledgerlens.session import fresh_folder

#: Text that a Python worker takes apart at a time, and rows that it adds columns to.
CHUNK_BYTES, CHUNK_ROWS = 1 << 20, 500
#: Rows of ids that may be broadcast, about 100 MB in each executor.
BROADCAST_IDS = 5_000_000


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]],
                added: T.StructType) -> DataFrame:
    """Append the columns ``compute`` returns for each Arrow batch.

    ``compute`` sees every column of ``df``; an existing column with the name of
    an added one is replaced in the result.
    """
    taken = {field.name.lower() for field in added}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in taken]
    schema = T.StructType([df.schema[i] for i in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(begin, CHUNK_ROWS)
                new = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + new, names=schema.fieldNames())

    return df.mapInArrow(run, schema)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string column holding about ``limit`` bytes each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield column.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(column):
        yield column.slice(start)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that outlive any executor, and an input
    that several of them read is computed once.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def sent_if_small(ids: DataFrame) -> DataFrame:
    """Mark a stored list of ids for broadcast if it is short enough.

    Texts joined with it then stay where they are; a longer list is joined by a shuffle.
    """
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

"""Shuffle rows into shard files in two passes, with DataFrame functions only.

The first pass draws a bucket that fits in memory for each row and writes the rows with
it; the second shuffles each bucket and writes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored
from ledgerlens.session import fresh_folder

#: Bytes of text that a bucket should hold.
BUCKET_BYTES = 16 << 20
#: Buckets whose offsets may be broadcast; beyond it they are joined by a shuffle.
BROADCAST_BUCKETS = 100_000


def text_bytes(text: Column) -> Column:
    """Size of a text in UTF-8, 0 for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard that wins the key's draw; with one more shard, keys move only into that one."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("shard"))
             for i in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def shuffle_into_shards(df: DataFrame, folder: str, shards: int, key_column: str = "doc_id",
                        text_column: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to ``folder``, one subfolder per shard, and read them back.

    Adds ``shard`` and ``slot``, the row's place in its shard, without gaps from 0;
    columns with these names are replaced. The key alone decides the shard, so a
    growing corpus keeps its shards; rows with equal or null keys share one. The
    order is drawn anew in each run and fixed by what is written.
    """
    kept = df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in ("shard", "slot")])
    key, text = F.col(f"`{key_column}`"), F.col(f"`{text_column}`")
    shard = shard_of(key, shards, seed).alias("shard")
    sizes = dict(kept.groupBy(shard).agg(F.sum(text_bytes(text) + 64)).collect())
    buckets = [sizes.get(i, 0) // bucket_bytes + 1 for i in range(shards)]
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")
    # Written once, as another run over the input could draw other buckets than those that were counted.
    scattered = stored(kept.select(shard, row).select(
        "shard", F.floor(F.rand(seed) * F.array(*map(F.lit, buckets))[F.col("shard")]).alias("bucket"), "row"), "buckets")

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (scattered.groupBy("shard", "bucket").count()
               .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    if sum(buckets) <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)

    shuffled = (scattered.groupBy("shard", "bucket")
                .agg(F.shuffle(F.collect_list("row"), seed).alias("rows"))
                .join(offsets, ["shard", "bucket"])
                .select("shard", "offset", F.posexplode("rows").alias("position", "row"))
                .select("row.*", (F.col("offset") + F.col("position")).alias("slot"), "shard"))
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(shuffled.schema).parquet(folder)


def shard_table(df: DataFrame, shards: int, **options) -> DataFrame:
    """Shuffle ``df`` into shards in a new shared folder."""
    return shuffle_into_shards(df, fresh_folder(df.sparkSession, "shards"), shards, **options)

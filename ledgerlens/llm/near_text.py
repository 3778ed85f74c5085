"""Near-duplicate documents by word shingles, with every link confirmed on full sets.

Each document's shingle set gets a fast similarity sketch: in every round all
shingles are thrown into hashed bins, a bin keeps the smallest value of the first
round that reached it, and from round ``coordinates`` on each round serves one bin,
so no coordinate stays empty. Bands of coordinates are hashed to buckets. All
members of a bucket form the *family* of its smallest id, and families are linked
in blocks of bounded size by exact set overlap, so a group of any size costs work
in proportion to its documents and to those that its main part does not absorb.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.frames import chunks, sent_if_small, stored
from ledgerlens.llm.words import grams, mix, words

#: 40 bands of 6: a pair at similarity 0.8 misses every bucket with probability 5e-6.
BANDS, BAND_WIDTH = 40, 6
#: Shingles that one linking task holds at a time.
BLOCK_SHINGLES = 1_000_000
_SEEDS = np.random.default_rng(11).integers(1, 2**63, 4096, dtype=np.uint64)


def sketch(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty array of distinct 64-bit hashes."""
    bins = np.full(coordinates, np.iinfo(np.uint64).max, dtype=np.uint64)
    at_once = max(1, 2 * coordinates // len(shingles))
    for begin in range(0, coordinates, at_once):
        rounds = np.arange(begin, min(begin + at_once, coordinates))
        thrown = mix(shingles[None, :] ^ _SEEDS[rounds][:, None])
        place = (thrown >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)
        value = (rounds.astype(np.uint64)[:, None] << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, place.ravel().astype(np.intp), value.ravel())
        if bins.max() >> np.uint64(32) < coordinates:
            return bins
    for i in np.flatnonzero(bins == np.iinfo(np.uint64).max):
        value = mix(shingles ^ _SEEDS[coordinates + i]).min() >> np.uint64(32)
        bins[i] = np.uint64(coordinates + i) << np.uint64(32) | value
    return bins


def _bands(shingles: np.ndarray) -> np.ndarray:
    rows = sketch(shingles, BANDS * BAND_WIDTH).reshape(BANDS, BAND_WIDTH)
    key = _SEEDS[:BANDS].copy()
    for i in range(BAND_WIDTH):
        key = mix(key * np.uint64(31) + rows[:, i])
    return key.view(np.int64)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    for part in chunks(texts):
        found = grams(words(part), size)
        edges = np.searchsorted(found.row, np.arange(len(part) + 1))
        for i in range(len(part)):
            values = np.sort(found.hash[edges[i]:edges[i + 1]])
            yield values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def signatures(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_id`` (a digest of the whole set) and ``bands`` per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for values in _shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(values))
                digests.append(hashlib.blake2b(values, digest_size=16).digest() if len(values) else None)
                bands.append(_bands(values) if len(values) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "set_id", "bands"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, "id long, n_shingles long, set_id binary, bands array<long>"))


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                sets = [values.view(np.int64) for values in _shingle_sets(part.column(1), shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


class _Groups:
    """Union-find over the rows of one block."""

    def __init__(self, labels: np.ndarray):
        _, first, inverse = np.unique(labels, return_index=True, return_inverse=True)
        self.root = first[inverse]

    def join(self, i: int, others: np.ndarray) -> np.ndarray:
        """Merge row ``i`` with ``others``; returns one row for each group that was separate."""
        roots, first = np.unique(self.root[others], return_index=True)
        new = roots != self.root[i]
        self.root[np.isin(self.root, roots[new])] = self.root[i]
        return others[first[new]]


def _link_block(ids: np.ndarray, labels: np.ndarray, asks: np.ndarray, values: np.ndarray,
                sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the rows of a block into the same groups as all its links would.

    Row 0, the family's head, is compared with every row first. Then each row that
    asks and is not yet in the head's group is compared with every row.
    """
    groups, links = _Groups(labels), []
    _, codes = np.unique(values, return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    mark = np.zeros(len(values) + 1, dtype=np.int32)
    for i in range(len(ids)):
        if i and (not asks[i] or groups.root[i] == groups.root[0]):
            continue
        own = codes[starts[i]:ends[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts)
        mark[own] = 0
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))
        links += [(int(ids[i]), int(ids[j])) for j in groups.join(i, near)]
    return links


def _link_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Spanning links of each block; rows are ``family, block, part, id, label, asks, shingles``."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        table = table.take(pa.array(np.lexsort((ids, table["family"].to_numpy() != ids))))
        shingles = table["shingles"].combine_chunks()
        links = _link_block(table["id"].to_numpy(), table["label"].to_numpy(), table["asks"].to_numpy(),
                            shingles.flatten().to_numpy(), np.diff(shingles.offsets.to_numpy()), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return blocks.groupBy("family", "block", "part").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable
    over links, one row per input row. A text of fewer words than a shingle counts as one shingle; null
    and blank texts, and rows without an id, link with nothing. Other columns are
    not read.
    """
    signed = stored(signatures(docs, id_column, text_column, shingle_words), "signatures")
    distinct = (signed.where("n_shingles > 0 and id is not null").groupBy("set_id")
                .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    buckets = distinct.select("id", "n", F.explode("bands").alias("bucket"))
    heads = (buckets.groupBy("bucket").agg(F.min("id").alias("family"), F.count("*").alias("members"))
             .where("members > 1").drop("members"))
    members = stored(buckets.join(heads, "bucket").select("family", "id", "n").distinct(), "families")
    shapes = (members.groupBy("family").agg(F.sum("n").alias("total"), F.count("*").alias("members"))
              .select("family", F.ceil(F.col("total") / block_shingles).alias("blocks")))
    texts = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
             .join(sent_if_small(members.select("id").distinct()), "id", "left_semi"))
    sets = stored(_sets(texts, shingle_words), "shingles")

    placed = members.join(shapes, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    heads_everywhere = (placed.where("id = family and blocks > 1")
                        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                        .select("family", "block", "id"))
    first = (placed.select("family", "block", "id").union(heads_everywhere).distinct()
             .select("family", "block", F.lit(0).alias("part"), "id", F.col("id").alias("label"),
                     F.lit(True).alias("asks")))
    links = stored(_link_blocks(first.join(sets, "id"), percent), "links")
    groups = components(links)
    split = placed.where("blocks > 1")
    if not split.isEmpty():
        groups = components(links.union(_link_across(split, sets, groups, percent, block_shingles)))

    labels = distinct.select("set_id", "id").join(groups, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component_id"))
    return (signed.join(labels, "set_id", "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id")))


def _link_across(placed: DataFrame, sets: DataFrame, groups: DataFrame, percent: int,
                 block_shingles: int) -> DataFrame:
    """Links between blocks of one family, for members outside its head's group.

    Those members are compared with every block of their family. They come in parts
    of bounded size too, so no task grows with the family.
    """
    labelled = (placed.join(groups, "id", "left")
                .withColumn("label", F.coalesce("component", "id")).drop("component"))
    heads = labelled.where("id = family").select("family", F.col("label").alias("head_label"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = labelled.join(heads, "family").where("label <> head_label").drop("head_label")
    parts = asking.groupBy("family").agg(F.ceil(F.sum("n") / block_shingles).alias("parts"))
    asking = (asking.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
              .withColumn("block", every_block))
    asked = (labelled.union(labelled.where("id = family").withColumn("block", every_block))
             .join(parts, "family")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    rows = [side.select("family", "block", "part", "id", "label", F.lit(asks).alias("asks"))
            for side, asks in ((asking, True), (asked, False))]
    once = rows[0].union(rows[1]).groupBy("family", "block", "part", "id", "label").agg(F.max("asks").alias("asks"))
    return _link_blocks(once.join(sets, "id"), percent)

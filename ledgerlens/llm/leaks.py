"""Find training documents that hold passages of benchmark items, edited copies too.

A passage that scores high enough shares a least number of word pairs with its item, so
it has at least one of any selection that leaves out fewer than that. The rarest pairs of
each item are selected. A document that shares one becomes a candidate, and the words
around the shared pairs are aligned with the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import chunks, stored
from ledgerlens.llm.words import PUNCTUATION, grams, words

#: Words of a seed; items that one matching word is enough for have single words as seeds.
SEED_WORDS = 2
#: Benchmark n-grams that are sent to every task; with more, all n-grams are joined instead.
SENT_GRAMS = 2_000_000
#: Pairs aligned at once.
ALIGNED = 256


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of pairs of word-hash rows: 1 for a match, -1 for a change or gap.

    Rows are padded with 0 (items) and 1 (passages), which match nothing.
    """
    place = np.arange(1, passages.shape[1] + 1, dtype=np.int32)
    above = np.zeros((len(items), passages.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(items), dtype=np.int32)
    for column in range(items.shape[1]):
        step = np.where(items[:, column, None] == passages, 1, -1)
        row = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] - 1), 0)
        above[:, 1:] = np.maximum.accumulate(row + place, axis=1) - place  # gaps along the passage
        best = np.maximum(best, above.max(axis=1))
    return best


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    table = np.full((len(rows), max(map(len, rows))), fill, dtype=np.int64)
    for line, row in zip(table, rows, strict=True):
        line[:len(row)] = row
    return table


def _item_words(items: DataFrame, least_score: float) -> DataFrame:
    """``item``, its word hashes and its seeds in order, the words of a seed, and how many seeds find every copy.

    ``m`` more matches than edits stand in at most one run more than there are edits, so they
    share ``m`` words and ``m - 1`` pairs with the item. Either way, ``words - m + 1`` seeds hold a shared one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = words(batch.column(1), PUNCTUATION)
            pairs = grams(found, SEED_WORDS)
            edges = np.searchsorted(pairs.row, np.arange(batch.num_rows + 1))
            lengths = np.diff(found.first)
            least = np.maximum(np.ceil(least_score * lengths - 1e-9).astype(np.int64), 1)
            own = [found.hash[a:b].view(np.int64) for a, b in zip(found.first, found.first[1:])]
            seeds = [pairs.hash[a:b].view(np.int64) if m > 1 else single
                     for a, b, m, single in zip(edges, edges[1:], least, own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64())),
                 pa.array(np.where(least > 1, SEED_WORDS, 1)), pa.array(lengths - least + 1)],
                names=["item", "item_words", "seeds", "seed_words", "needed"])

    return items.mapInArrow(run, "item long, item_words array<long>, seeds array<long>, seed_words long, needed long")


def _hits(texts: pa.Array, sizes: list[int], wanted: np.ndarray | None):
    """Words of a column, and the rows, places and hashes of its n-grams that are wanted (all, if null)."""
    found = words(texts, PUNCTUATION)
    rows, places, hashes = [], [], []
    for size in sizes:
        seeds = grams(found, size)
        keep = slice(None)
        if wanted is not None:
            at = np.minimum(np.searchsorted(wanted, seeds.hash), len(wanted) - 1)
            keep = wanted[at] == seeds.hash
        rows.append(seeds.row[keep])
        places.append(seeds.word[keep])
        hashes.append(seeds.hash[keep])
    rows, places, hashes = map(np.concatenate, (rows, places, hashes))
    order = np.lexsort((places, rows))
    return found, rows[order], places[order], hashes[order]


def _wanted(seeds: DataFrame) -> np.ndarray | None:
    """The distinct hashes in order, if they are few enough to send to every task."""
    distinct = seeds.select("seed").distinct()
    if distinct.count() > SENT_GRAMS:
        return None
    return np.sort(distinct.toArrow()["seed"].to_numpy().view(np.uint64))


def _frequencies(docs: DataFrame, sizes: list[int], wanted: np.ndarray | None) -> DataFrame:
    """``seed`` and the number of times it stands in the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                values, counts = np.unique(_hits(part, sizes, wanted)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                                 names=["seed", "times"])

    return docs.mapInArrow(run, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times"))


def _passages(docs: DataFrame, sizes: list[int], wanted: np.ndarray | None, reach: int) -> DataFrame:
    """The stretches of words within ``reach`` of a wanted n-gram, with the n-grams in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch.column(1)):
                found, rows, places, hashes = _hits(part, sizes, wanted)
                ids = batch.column(0).slice(at, len(part))
                at += len(part)
                if not len(rows):
                    continue
                new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(places, prepend=0) > 2 * reach))
                ends = np.append(new[1:], len(rows))
                first, last = found.first[rows[new]], found.first[rows[new] + 1]
                begin = np.maximum(first + places[new] - reach, first)
                end = np.minimum(first + places[ends - 1] + SEED_WORDS + reach, last)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows[new])), pa.array(begin - first),
                     pa.array([np.unique(hashes[a:b]).view(np.int64) for a, b in zip(new, ends)], pa.list_(pa.int64())),
                     pa.array([found.hash[a:b].view(np.int64) for a, b in zip(begin, end)], pa.list_(pa.int64()))],
                    names=["doc", "begin", "seeds", "passage"])

    return docs.mapInArrow(run, "doc long, begin long, seeds array<long>, passage array<long>")


def _aligned(pairs: DataFrame) -> DataFrame:
    """``doc``, ``item`` and the share of the item's words that the alignment keeps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(3).offsets.to_numpy())
            order = np.argsort(lengths, kind="stable")  # so that rows padded together are of like length
            step = max(1, min(ALIGNED, (1 << 22) // max(1, int(lengths.max(initial=1)))))
            for begin in range(0, batch.num_rows, step):
                part = batch.take(pa.array(order[begin:begin + step]))
                item, passage = ([row.values.to_numpy() for row in part.column(i)] for i in (2, 3))
                score = align(_padded(item, 0), _padded(passage, 1)) / np.array([len(row) for row in item])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score)],
                                                 names=["doc", "item", "score"])

    return pairs.select("doc", "item", "item_words", "passage").mapInArrow(run, "doc long, item long, score double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", least_score: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: ``doc``, ``item``, ``score``.

    The score is that of the best local alignment by words, divided by the item's
    length: 1 for an exact copy. Case and punctuation don't count. Null and empty
    texts and rows without an id take part in no pair.
    """
    def texts(df: DataFrame, key: str, text: str) -> DataFrame:
        return (df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
                .where("id is not null and text is not null"))

    docs = texts(docs, id_column, text_column)
    items = stored(_item_words(texts(benchmark, item_column, item_text_column), least_score)
                   .where("size(seeds) > 0"), "items")
    sizes, longest = items.agg(F.collect_set("seed_words"), F.max(F.size("item_words"))).first()
    if not sizes:
        return docs.select(F.col("id").alias("doc"), F.col("id").alias("item"), F.lit(0.0).alias("score")).limit(0)
    reach = ceil(longest * (2 - min(max(least_score, 0), 1)))  # a copy with as many words put in as the score allows
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("place", "seed"))
    counted = seeds.join(_frequencies(docs, sorted(sizes), _wanted(seeds)), "seed", "left")
    rarest = F.row_number().over(Window.partitionBy("item").orderBy(F.coalesce("times", F.lit(0)), "place"))
    seeds = stored(counted.withColumn("rank", rarest).where("rank <= needed").select("item", "seed").distinct(), "seeds")

    passages = stored(_passages(docs, sorted(sizes), _wanted(seeds), reach), "passages")
    pairs = (passages.select("doc", "begin", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .select("doc", "begin", "item").distinct())
    found = _aligned(pairs.join(passages.drop("seeds"), ["doc", "begin"]).join(items.select("item", "item_words"), "item"))
    return found.groupBy("doc", "item").agg(F.max("score").alias("score")).where(F.col("score") >= least_score)

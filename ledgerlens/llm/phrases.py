"""Phrases whose words stand together far more often than chance, from whole texts.

Words get ids by frequency, and a phrase of two words is a pair of ids. Pairs fall into
square tiles of the id plane: a tile with many pairs is counted by direct addressing, the
others as sorted coordinates. Frequent pairs are ranked in turn, and two of them that
overlap are a pair again: a phrase one word longer. Each pass over the texts leaves out
what cannot be part of a frequent phrase, and shuffles only packed counts.

Only the most frequent ``RANKED`` entries of a level are sent to the tasks. Where there
are more, the others keep their 62-bit names as ids and are counted all the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import add_columns, chunks, stored
from ledgerlens.llm.packing import packed, unpacked
from ledgerlens.llm.words import mix, words

#: Entries of a level that get ranks: 16 MB in each task.
RANKED = 1 << 20
#: Side of a tile, and the pairs from which counting it directly is worth its 8 MB.
TILE, DENSE = 1 << 10, 1 << 17
#: Ids that a task counts at a time.
BUFFER = 1 << 20
#: Pairs whose counts one group adds up, at most, and the least number of groups.
GROUP_PAIRS, GROUPS = 1 << 21, 64

BREAK = -1
_NAMED = np.int64(1 << 62)
_BASE = np.uint64(0x9E3779B97F4A7C15)
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
SEPARATORS = PIECE_ENDS.copy()
SEPARATORS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _named(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as names, which are larger than any rank."""
    return (values.view(np.int64) & (_NAMED - 1)) | _NAMED


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _named(mix(left.view(np.uint64) * _BASE + right.view(np.uint64)))


class Ranks:
    """The ids of a level's entries, given by name from the most frequent one on."""

    def __init__(self, names: np.ndarray, complete: bool):
        self.names, self.complete = names, complete
        self.rank = np.argsort(names)
        self.sorted = names[self.rank]

    def ids(self, names: np.ndarray) -> np.ndarray:
        """Ranks; for other names a break if every frequent entry has a rank, else the name."""
        if not len(self.names):
            return np.full(len(names), BREAK) if self.complete else names
        at = np.minimum(np.searchsorted(self.sorted, names), len(self.names) - 1)
        return np.where(self.sorted[at] == names, self.rank[at], BREAK if self.complete else names)

    def named(self, ids: np.ndarray) -> np.ndarray:
        if not len(self.names):
            return ids
        return np.where(ids < len(self.names), self.names[np.minimum(ids, len(self.names) - 1)], ids)


@lru_cache(maxsize=64)
def _language_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def word_names(texts: pa.Array, langs: list[str]) -> tuple:
    """The words of each text, their names within the text's language, and whether a piece ends before each."""
    found = words(texts, SEPARATORS)
    salt = np.array([_language_hash(lang) for lang in langs], dtype=np.uint64)
    ends = np.concatenate(([0], np.cumsum(PIECE_ENDS[found.data])))
    first = np.ones(len(found.row), dtype=bool)
    first[1:] = (np.diff(found.row) > 0) | (ends[found.start[1:]] > ends[found.end[:-1]])
    return found, _named(mix(found.hash ^ salt[found.row])), first


def count_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left id, right id and count of all neighbours without a break between them."""
    both = (ids[:-1] >= 0) & (ids[1:] >= 0)
    left, right = ids[:-1][both], ids[1:][both]
    side = RANKED // TILE
    ranked = (left < RANKED) & (right < RANKED)
    tile = np.where(ranked, (left // TILE) * side + right // TILE, side * side)
    found = []
    for dense in np.flatnonzero(np.bincount(tile, minlength=side * side + 1)[:-1] >= DENSE).tolist():
        inside = tile == dense
        row, column = divmod(dense, side)
        counts = np.bincount((left[inside] - row * TILE) * TILE + right[inside] - column * TILE)
        cell = np.flatnonzero(counts)
        found.append((cell // TILE + row * TILE, cell % TILE + column * TILE, counts[cell]))
        left, right, tile = left[~inside], right[~inside], tile[~inside]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.ones(len(left), dtype=bool)
    new[1:] = (np.diff(left) != 0) | (np.diff(right) != 0)
    at = np.flatnonzero(new)
    found.append((left[at], right[at], np.diff(np.append(at, len(left)))))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _squeezed(ids: np.ndarray) -> np.ndarray:
    """Leave out breaks beside breaks, and ids without a neighbour."""
    alone = np.concatenate(([True], ids[:-1] < 0)) & np.concatenate((ids[1:] < 0, [True]))
    ids = np.where(alone, BREAK, ids)
    return ids[np.concatenate(([True], (ids[1:] >= 0) | (ids[:-1] >= 0)))]


def _pair_counts(levels: list[Ranks], groups: int) -> Callable:
    """Count the pairs of the last level's ids, and pack them by the group that adds them up."""
    def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
        left, right, n = count_pairs(np.concatenate([x for part in parts for x in (part, [BREAK])]))
        group = pair_names(left, right) % groups
        order = np.lexsort((left, group))
        left, right, n, group = left[order], right[order], n[order], group[order]
        cuts = np.flatnonzero(np.diff(group, prepend=BREAK, append=groups))
        spans = list(zip(cuts.tolist(), cuts[1:].tolist()))
        return pa.RecordBatch.from_arrays(
            [pa.array(group[cuts[:-1]]), pa.array(np.diff(cuts)),
             pa.array([packed(left[i:j], right[i:j], n[i:j]) for i, j in spans], pa.binary())],
            names=["part", "length", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                parts.append(encoded(texts, batch.column(0).slice(at, len(texts)).to_pylist(), levels))
                at, size = at + len(texts), size + len(parts[-1])
                if size >= BUFFER:
                    yield flush(parts)
                    parts, size = [], 0
        if size:
            yield flush(parts)

    return count


def encoded(texts: pa.Array, langs: list[str], levels: list[Ranks]) -> np.ndarray:
    """All phrases of as many words as there are levels, as ids in text order with breaks between pieces."""
    _, names, first = word_names(texts, langs)
    ids = _squeezed(np.insert(levels[0].ids(names), np.append(np.flatnonzero(first), len(names)), BREAK))
    for shorter, ranks in zip(levels, levels[1:]):
        both = (ids[:-1] >= 0) & (ids[1:] >= 0)
        pairs = np.full(len(ids), BREAK)
        pairs[:-1][both] = ranks.ids(pair_names(shorter.named(ids[:-1][both]), shorter.named(ids[1:][both])))
        ids = _squeezed(pairs)
    return ids


def _added_up(ranks: Ranks, least: int) -> Callable:
    """The frequent pairs of one group, by name."""
    def add(table: pa.Table) -> pa.Table:
        parts = zip(table["counts"], table["length"].to_pylist())
        left, right, n = np.concatenate([unpacked(data.as_py(), length) for data, length in parts], axis=1)
        order = np.lexsort((right, left))
        left, right, n = left[order], right[order], n[order]
        first = np.flatnonzero(np.append(True, (np.diff(left) != 0) | (np.diff(right) != 0)))
        n = np.add.reduceat(n, first)
        first, n = first[n >= least], n[n >= least]
        left, right = ranks.named(left[first]), ranks.named(right[first])
        return pa.table([pair_names(left, right), left, right, n], names=["name", "left_name", "right_name", "n"])

    return add


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in chunks(batch.column(1)):
            langs = batch.column(0).slice(at, len(texts)).to_pylist()
            at += len(texts)
            found, names, _ = word_names(texts, langs)
            _, first, n = np.unique(names, return_index=True, return_counts=True)
            data = _LOWER[found.data].tobytes()
            spans = zip(found.start[first].tolist(), found.end[first].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in found.row[first].tolist()], pa.string()),
                 pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string()), pa.array(n)],
                names=["lang", "phrase", "n"])


def _name_words(batch: pa.RecordBatch) -> list[pa.Array]:
    return [pa.array(word_names(batch.column(1), batch.column(0).to_pylist())[1])]


def _ranks(level: DataFrame) -> Ranks:
    """Rank a level's most frequent entries; the number that reaches the driver is bounded."""
    names = level.orderBy(F.desc("n"), "name").select("name").limit(RANKED).toArrow().column(0).to_numpy()
    return Ranks(names, len(names) == level.count())


def mine_phrases(df: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 5,
                 least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how much more often they occur than by chance.

    A-Z count as a-z. Punctuation and line ends divide a text into pieces, spaces and tabs
    divide these into words, and a phrase lies within one piece. ``a`` counts all its
    occurrences, at least ``least``, and ``n`` all words of the language. Cut in two parts that
    occur ``l`` and ``r`` times, its score is ``1000 a n / (l r)`` without the fraction; the
    lowest-scoring cut counts, the first among equals. A phrase that only occurs within
    a longer one is left out. A null language is ``und``; null and empty texts have no words.
    """
    lang = F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und")).alias("lang")
    texts = df.select(lang, F.col(f"`{text_column}`").cast("string").alias("text"))
    counted = stored(texts.mapInArrow(_word_counts, "lang string, phrase string, n long")
                     .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("words"))
    groups = max(GROUPS, (counted.agg(F.sum("n")).first()[0] or 0) // GROUP_PAIRS)
    # ``firsts`` and ``lasts`` hold how often the first and the last 1, 2, ... words of an entry occur.
    level = add_columns(counted.where(F.col("n") >= least), _name_words, T.StructType([T.StructField("name", T.LongType())]))
    level = stored(level.withColumns({"firsts": F.array("n"), "lasts": F.array("n")}), "phrases-1")
    ranks, levels, within = [_ranks(level)], [], []
    for size in range(2, longest + 1):
        pairs = texts.mapInArrow(_pair_counts(ranks, groups), "part long, length long, counts binary")
        frequent = pairs.groupBy("part").applyInArrow(_added_up(ranks[-1], least),
                                                      "name long, left_name long, right_name long, n long")
        longer = stored(_joined(frequent, level), f"phrases-{size}")
        levels.append(longer.drop("left_name", "right_name"))
        within += [longer.where(F.col("n") == F.element_at(parts, size - 1)).select(F.col(side).alias("name"))
                   for side, parts in (("left_name", "firsts"), ("right_name", "lasts"))]
        level = longer
        ranks.append(_ranks(longer))

    phrases = reduce(DataFrame.union, levels).join(reduce(DataFrame.union, within).distinct(), "name", "left_anti")
    scored = phrases.join(totals, "lang").withColumn("cut", _lowest_cut())
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                    F.col("words").alias("n"), "cut.score"))


def _joined(pairs: DataFrame, level: DataFrame) -> DataFrame:
    """Frequent pairs of overlapping entries as entries one word longer."""
    left = level.select(F.col("name").alias("left_name"), "lang", F.col("phrase").alias("start"), "firsts")
    right = level.select(F.col("name").alias("right_name"), F.substring_index("phrase", " ", -1).alias("word"), "lasts")
    return pairs.join(left, "left_name").join(right, "right_name").select(
        "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "name", "n", F.array_append("firsts", F.col("n")).alias("firsts"),
        F.array_append("lasts", F.col("n")).alias("lasts"), "left_name", "right_name")


def _lowest_cut() -> Column:
    """The cut with the lowest score; products are decimals, as they may need more than 64 bits."""
    whole = "decimal(19,0)"

    def cut(k: Column) -> Column:
        l, r = F.element_at("firsts", k), F.element_at("lasts", F.size("lasts") - k)
        above = F.col("n").cast(whole) * F.col("words").cast(whole) * F.lit(1000)
        below = l.cast(whole) * r.cast(whole)
        score = ((above - above % below) / below).cast("long")
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("firsts") - 1), cut))

"""Match the tokens of two tokenizers: a byte-level one (A) and a sentencepiece model (B).

Both libraries say which part of the text a token covers. Where a token covers whole
characters this gives its end in bytes. Tokens inside a multibyte character, byte-fallback
pieces and marks for spaces are placed between these cuts by their decoded bytes. Byte
offsets where tokens of both end divide a text into groups, and two tokens are linked
where their bytes overlap.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerlens.llm.frames import add_columns, chunks, stored
from ledgerlens.llm.packing import packed, unpacked

SPACE = "▁"
#: Texts of about this size share a block, whose links are looked up together.
BLOCK_BYTES, ROW_BYTES = 16 << 20, 64
#: Words after which a Python worker forgets them all and starts anew, at about 300 bytes each.
REMEMBERED = 600_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens(NamedTuple):
    """Tokens of several texts, one after the other."""

    ids: np.ndarray
    ends: np.ndarray  # in bytes, counted from the first text's start
    first: np.ndarray  # each text's first token, and the total at the end

    def of(self, kept: np.ndarray, sizes: np.ndarray) -> Tokens:
        """The same tokens without the texts that aren't ``kept``."""
        counts = np.diff(self.first)
        dropped = np.cumsum(np.where(kept, 0, sizes))
        inside = np.repeat(kept, counts)
        return Tokens(self.ids[inside], (self.ends - np.repeat(dropped, counts))[inside],
                      np.concatenate(([0], np.cumsum(counts[kept]))))


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray, first: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where tokens of ``sizes`` bytes end, given the spans that their library reports for them.

    A span as long as its token is a sure cut. The others follow the last such cut, or the
    begin of their text, by their sizes. ``first`` is each text's first token.
    """
    counts = np.diff(first)
    total = np.append(0, np.cumsum(sizes))
    begin, text_first = np.repeat(begins, counts), np.repeat(first[:-1], counts)
    sure = np.maximum.accumulate(np.where(ends - starts == sizes, np.arange(1, len(sizes) + 1), 0))
    known = sure > text_first
    return np.where(known, np.append(0, ends)[sure], begin) + total[1:] - total[np.where(known, sure, text_first)]


class Aligner:
    """Both tokenizers and the bytes that each of their ids decodes to."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = byte_characters()
        added = {token["id"]: token["content"] for token in json.loads(vocabulary).get("added_tokens") or ()}
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [added[i].encode() if i in added else bytes(map(byte_of.__getitem__, entry)) for i, entry in enumerate(entries)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        fallback = re.compile("<0x([0-9A-F]{2})>").fullmatch
        self.b_bytes = [bytes.fromhex(fallback(piece)[1]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Where no token can reach across a single space, a text divides into words that are encoded once.
        first = json.loads(vocabulary).get("pre_tokenizer") or {}
        apart = (first.get("type") == "ByteLevel" and first.get("use_regex", True) and not json.loads(vocabulary).get("normalizer")
                 and not any(SPACE in piece.lstrip(SPACE) for piece in pieces))
        self.words = re.compile(rf"(?<=[^\s{SPACE}]) (?=[^\s{SPACE}])" if apart else r"(?!)").split
        self.known: Words | None = None
        # Each id as text, followed by one of four marks.
        ids = range(max(len(entries), len(pieces)))
        self.written = np.array([[f"{i}{mark}" for i in ids] for mark in (",", "|", ";", "")], dtype=object)

    def remembered(self) -> Words:
        """The words that this worker knows, unless they have become too many."""
        if self.known is None or len(self.known.number) > REMEMBERED:
            self.known = Words(self)
        return self.known

    def a_tokens(self, texts: list[str], data: list[bytes]) -> Tokens:
        encoded = self.a.encode_batch(texts, add_special_tokens=False)
        ids = [found.ids for found in encoded]
        first = np.cumsum([0, *map(len, ids)])
        ids = np.fromiter(chain.from_iterable(ids), np.int64, first[-1])
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(found.offsets for found in encoded)), np.int64, 2 * first[-1])
        # From characters of each text to bytes of all texts.
        joined = np.frombuffer(b"".join(data), np.uint8)
        begins = np.append(np.flatnonzero(joined & 0xC0 != 0x80), len(joined))
        before = np.cumsum([0, *map(len, texts)])[:-1]
        spans = begins[spans.reshape(-1, 2) + np.repeat(before, np.diff(first))[:, None]]
        return Tokens(ids, byte_ends(spans[:, 0], spans[:, 1], self.a_sizes[ids], first, begins[before]), first)

    def b_tokens(self, texts: list[str], data: list[bytes]) -> Tokens:
        encoded = [found.pieces for found in self.b.encode([text[1:] for text in texts], return_type="proto", num_threads=1)]
        first = np.cumsum([0, *map(len, encoded)])
        ids = np.array([piece.id for pieces in encoded for piece in pieces], dtype=np.int64)
        begins = np.cumsum([0, *map(len, data)])[:-1]
        ends = np.array([piece.end for pieces in encoded for piece in pieces], dtype=np.int64)
        ends += np.repeat(begins, np.diff(first)) + 1  # each text has a space before it
        return Tokens(ids, byte_ends(np.append(0, ends)[:-1], ends, self.b_sizes[ids], first, begins), first)

    def align(self, texts: list[str | None]) -> Alignment:
        """Align all texts; those that either tokenizer changes have no tokens."""
        spaced = [" " + (text or "") for text in texts]
        data = [text.encode() for text in spaced]
        both = [tokens(spaced, data) for tokens in (self.a_tokens, self.b_tokens)]
        kept = np.array([len(raw) > 1 for raw in data])
        sizes = np.array(list(map(len, data)), dtype=np.int64)
        raw = np.frombuffer(b"".join(data), np.uint8)
        for tokens, known, lengths in zip(both, (self.a_bytes, self.b_bytes), (self.a_sizes, self.b_sizes), strict=True):
            kept &= np.diff(np.append(0, np.cumsum(lengths[tokens.ids]))[tokens.first]) == sizes
            ids = tokens.ids[np.repeat(kept, np.diff(tokens.first))].tolist()
            given_back = np.frombuffer(b"".join(map(known.__getitem__, ids)), np.uint8)
            differing = np.append(0, np.cumsum(given_back != raw[np.repeat(kept, sizes)]))
            kept[kept] = np.diff(differing[np.append(0, np.cumsum(sizes[kept]))]) == 0
        return Alignment(kept, np.cumsum(sizes[kept]), *(tokens.of(kept, sizes) for tokens in both))

    def groups(self, found: Alignment) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, by ids; empty without tokens."""
        a, b, common = found.a, found.b, found.common
        in_a, in_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
        through_a, through_b = np.searchsorted(a.ends, common) + 1, np.searchsorted(b.ends, common) + 1
        ids, marks = np.empty((2, len(a.ids) + len(b.ids)), dtype=np.int64)
        at_a = np.arange(len(a.ids)) + np.append(0, through_b)[in_a]
        at_b = np.arange(len(b.ids)) + through_a[in_b]
        ids[at_a], ids[at_b] = a.ids, b.ids
        marks[:] = 0
        marks[at_a[through_a - 1]] = 1
        marks[at_b[through_b - 1]] = 2
        last = (a.first + b.first)[1:]
        marks[last - 1] = 3
        written = self.written[marks, ids].tolist()
        texts = iter(["".join(written[i:j]) for i, j in zip(np.append(0, last).tolist(), last.tolist(), strict=False)])
        return [next(texts) if kept else "" for kept in found.kept.tolist()]


class Alignment(NamedTuple):
    """Aligned texts; ``text_ends`` and the tokens leave out texts without tokens."""

    kept: np.ndarray
    text_ends: np.ndarray
    a: Tokens
    b: Tokens

    @property
    def common(self) -> np.ndarray:
        """Where tokens of both end: one offset for each group."""
        return np.intersect1d(self.a.ends, self.b.ends, assume_unique=True)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, A id and B id of every link: each stretch between two ends lies in one token of either side."""
        ends = np.union1d(self.a.ends, self.b.ends)
        return (np.searchsorted(self.text_ends, ends), self.a.ids[np.searchsorted(self.a.ends, ends)],
                self.b.ids[np.searchsorted(self.b.ends, ends)])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Numbers of the texts with tokens, and 0 for the others."""
        result = np.zeros(len(self.kept), dtype=np.int64)
        result[self.kept] = values
        return result


@lru_cache(maxsize=1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """The worker's tokenizers, kept from batch to batch."""
    return Aligner(vocabulary, model)


def _read(vocabulary_path: str, model_path: str) -> tuple[str, bytes]:
    with open(vocabulary_path, encoding="utf-8") as vocabulary, open(model_path, "rb") as model:
        return vocabulary.read(), model.read()


def align_tokens(df: DataFrame, vocabulary_path: str, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``groups``: the ids of A and B that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``.

    A encodes the text with a space before it, as B does by itself; special tokens in a text
    are plain text. Null and empty texts, and those that either side doesn't give back
    byte by byte, have no groups. A column named ``groups`` is replaced.
    """
    files, at = _read(vocabulary_path, model_path), df.columns.index(text_column)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        both = aligner(*files)
        return [pa.array([groups for part in chunks(batch.column(at)) for groups in both.groups(both.align(part.to_pylist()))],
                         pa.string())]

    return add_columns(df, compute, T.StructType([T.StructField("groups", T.StringType())]))


ALIGNED = ("key {key}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "block long, pairs long, links binary")
COUNTED = "key {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def link_table(df: DataFrame, vocabulary_path: str, model_path: str, key_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """How the tokens of each text align, and how usual its links are in all texts.

    Returns for every row ``key``, the numbers of tokens, groups and links, ``groups_sha256``
    (of ``groups`` as in ``align_tokens``; empty without tokens), ``count_sum``, which adds up
    how often each link's pair of ids is linked in all texts, and ``n_best``, the links whose
    pair is the most frequent one of its B id. Keys may be null or repeated.

    A Python worker encodes a word once as long as it remembers it. The texts of a block are kept together with their links, and the
    counts that a block needs are brought to it, so neither all counts nor all links ever
    meet in one place.
    """
    files, key = _read(vocabulary_path, model_path), df.select(f"`{key_column}`").schema[0].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, size, part = aligner(*files), 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1)):
                yield _aligned(both.remembered(), batch.column(0).slice(at, len(texts)), texts.to_pylist(), part + size // BLOCK_BYTES)
                at, size = at + len(texts), size + texts.nbytes + ROW_BYTES * len(texts)

    texts = df.select(F.col(f"`{key_column}`").alias("key"), F.col(f"`{text_column}`").cast("string").alias("text"))
    aligned = stored(texts.mapInArrow(align, ALIGNED.format(key=key)), "aligned")
    needed = stored(aligned.where("pairs > 0").select("block", "pairs", "links").mapInArrow(
        _block_pairs, "block long, a long, b long, n long"), "block-pairs")
    counts = needed.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("best"))
    counts = stored(counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("best")).alias("is_best")), "link-counts")
    known = needed.select("block", "a", "b").join(counts, ["a", "b"])
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_counted, COUNTED.format(key=key))


class Words:
    """What is known of the words met so far: numbers of tokens and groups, groups as text, and links."""

    def __init__(self, both: Aligner):
        self.both = both
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((4, 0), dtype=np.int64)  # A tokens, B tokens, groups, and 1 if a tokenizer changes the word
        self.links = np.empty((2, 0), dtype=np.int64)

    def numbers(self, texts: list[str | None]) -> list[list[int]]:
        """Each text as numbers of its words, after aligning those that are new."""
        known, number = len(self.number), self.number
        split = [[number.setdefault(word, len(number)) for word in self.both.words(text)] if text else [] for text in texts]
        if len(number) > known:
            found = self.both.align(list(islice(number, known, None)))
            groups = np.diff(np.searchsorted(found.common, np.append(0, found.text_ends), side="right"))
            counts = [found.spread(x) for x in (np.diff(found.a.first), np.diff(found.b.first), groups)]
            self.counts = np.concatenate((self.counts, [*counts, ~found.kept]), axis=1)
            self.links = np.concatenate((self.links, found.links()[1:]), axis=1)
            self.groups += self.both.groups(found)
        return split


def _aligned(known: Words, keys: pa.Array, texts: list[str | None], block: int) -> pa.RecordBatch:
    """Put the texts together from their words, each of which is aligned once."""
    split = known.numbers(texts)
    word, ends = np.fromiter(chain.from_iterable(split), np.int64), np.cumsum([0, *map(len, split)])

    def added(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values[word]))[ends])

    n_a, n_b, n_groups, changed = known.counts
    whole = (added(changed) == 0) & (np.diff(ends) > 0)
    numbers = [np.where(whole, added(x), 0) for x in (n_a, n_b, n_groups, n_a + n_b - n_groups)]
    digests = [sha256(";".join(map(known.groups.__getitem__, words)).encode()).hexdigest() if kept else ""
               for words, kept in zip(split, whole.tolist(), strict=True)]

    # Links of all occurrences, as one number for text, A id and B id.
    a, b = known.links
    n_links = n_a + n_b - n_groups
    size = n_links[word]
    at = np.repeat(np.append(0, np.cumsum(n_links))[word] - np.append(0, np.cumsum(size))[:-1], size) + np.arange(size.sum())
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(ends)), size)
    links, times = np.unique((text << 42 | (a << 21 | b)[at])[whole[text]], return_counts=True)
    cuts = np.searchsorted(links, np.arange(len(texts) + 1) << 42).tolist()
    a, b = links >> 21 & 0x1FFFFF, links & 0x1FFFFF
    return pa.RecordBatch.from_arrays(
        [keys, *map(pa.array, numbers), pa.array(digests, pa.string()), pa.array(np.full(len(texts), block)), pa.array(np.diff(cuts)),
         pa.array([packed(a[i:j], b[i:j], times[i:j]) if i < j else b"" for i, j in zip(cuts, cuts[1:])], pa.binary())],
        names=["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "pairs", "links"])


def _all_links(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """A ids, B ids and counts of several rows, one after the other."""
    parts = [unpacked(data, n) for data, n in zip(rows["links"].to_pylist(), rows["pairs"].to_pylist(), strict=True) if n]
    return np.concatenate(parts, axis=1) if parts else np.empty((3, 0), dtype=np.int64)


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that each block has, added up."""
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        for block in np.unique(blocks).tolist():
            a, b, n = _all_links(batch.filter(pa.array(blocks == block)))
            pairs, at = np.unique(a << 32 | b, return_inverse=True)
            total = np.bincount(at, weights=n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.full(len(pairs), block), pairs >> 32, pairs & 0xFFFFFFFF, total)], names=["block", "a", "b", "n"])


def _counted(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Look up every link of one block's texts."""
    a, b, n = _all_links(rows)
    pairs = known["a"].to_numpy() << 32 | known["b"].to_numpy()
    order = np.argsort(pairs)
    at = order[np.searchsorted(pairs, a << 32 | b, sorter=order)]
    ends = np.append(0, np.cumsum(rows["pairs"].to_numpy()))

    def added(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(values * n))[ends]))

    best = added(known["is_best"].to_numpy().astype(np.int64)[at])
    total = added(known["count"].to_numpy()[at])
    names = [name.split()[0] for name in COUNTED.split(", ")]
    return pa.table([{"n_best": best, "count_sum": total}[name] if name in ("n_best", "count_sum") else rows[name] for name in names],
                    names=names)

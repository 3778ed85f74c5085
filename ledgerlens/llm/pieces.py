"""SentencePiece encoding with merge-type vocabularies, and decoding.

A text becomes words that begin with the space mark, and these become runs that no
piece of the vocabulary crosses. For each new run an agenda holds the adjacent symbol
pairs that form a piece, best score first and leftmost among equals, and merges until
none is left. Short runs merge side by side, one row of an array each; long ones and
those with characters outside the vocabulary keep a heap. The sentencepiece library
encodes the new words of each Arrow batch as a check, and decodes the ids.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.frames import add_columns, chunks

SPACE = "▁"
#: Words after which a Python worker forgets those it has not met since the last time.
REMEMBERED = 200_000
#: Runs that merge side by side, and characters that each may have.
ROWS, SHORT = 8_000, 32
#: New words that the library encodes as one text.
GROUP = 16


def cuts(pieces: Iterable[str]) -> tuple[str, str]:
    """Patterns for words, and for the runs within them, that leave every piece whole."""
    pieces = list(pieces)
    sides = {pair for piece in pieces for pair in zip(piece, piece[1:]) if SPACE not in pair}
    mixed = {c for pair in sides if pair[0].isalnum() != pair[1].isalnum() for c in pair if c.isalnum()}
    marks = "_" + re.escape("".join(sorted(mixed)))
    runs = rf"{SPACE}*[^\W{marks}{SPACE}]+|{SPACE}*(?:[{marks}]|[^\w{SPACE}])+|{SPACE}+"
    words, whole = rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)"
    fitting = [cut for cut in (runs, words, whole) if all(map(re.compile(cut).fullmatch, pieces))]
    return (words if words in fitting else whole), fitting[0]


#: The rank of two symbols that form no piece.
NEVER = np.iinfo(np.int32).max


class MergeTable:
    """Merges many runs at once; every character of theirs must be a piece."""

    def __init__(self, ids: dict[str, int], ranks: dict[str, float]):
        self.size = max(ids.values()) + 2
        self.characters = np.full(0x110000, -1, np.int32)
        pairs = {}
        for piece, number in ids.items():
            if len(piece) == 1 and piece != "\0":
                self.characters[ord(piece)] = number
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right + 1] = number
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.joined = np.array([*(pairs[key] for key in sorted(pairs)), -1], np.int32)
        self.ranks = np.full(self.size, NEVER, np.int32)  # the last one stands for "no piece", -1
        places = {rank: place for place, rank in enumerate(sorted(set(ranks.values())))}
        for piece, number in ids.items():
            self.ranks[number] = places[ranks[piece]]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two symbols form, or -1."""
        key = left.astype(np.int64) * self.size + right + 1
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.joined[at], -1)

    def merge(self, runs: list[str]) -> dict[str, bytes]:
        """The ids of the runs that consist of known characters."""
        width = max(map(len, runs))
        codes = np.array(runs, dtype=f"U{width}").view(np.uint32).reshape(-1, width)
        # One more column, always empty, is the neighbour of the first and the last symbol.
        symbols = np.pad(self.characters[codes], ((0, 0), (0, 1)), constant_values=-1)
        known = (symbols >= 0).sum(axis=1) == np.fromiter(map(len, runs), int, len(runs))
        after = np.tile(np.arange(1, width + 2), (len(runs), 1))
        before = after - 2
        formed = np.full_like(symbols, -1)
        formed[:, :-1] = self.join(symbols[:, :-1], symbols[:, 1:])
        agenda, rows = self.ranks[formed], np.flatnonzero(known)
        while len(rows):
            left = agenda[rows].argmin(axis=1)
            due = agenda[rows, left] < NEVER
            rows, left = rows[due], left[due]
            right, piece = after[rows, left], formed[rows, left]
            symbols[rows, left], symbols[rows, right], agenda[rows, right] = piece, -1, NEVER
            after[rows, left] = following = after[rows, right]
            before[rows, following] = left
            previous = before[rows, left]
            for at, pair in ((left, self.join(piece, symbols[rows, following])),
                             (previous, self.join(symbols[rows, previous], piece))):
                formed[rows, at], agenda[rows, at] = pair, self.ranks[pair]
        kept = symbols >= 0
        data = symbols[kept].tobytes()
        ends = (4 * kept.sum(axis=1).cumsum()).tolist()
        return {run: data[begin:end] for run, begin, end, fine in
                zip(runs, [0, *ends], ends, known.tolist(), strict=False) if fine}


class PieceEncoder:
    """A merge-type sentencepiece model given as the bytes of its file."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if not any(f(i) for f in special)}
        self.ranks = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.byte_fallback = all(map(self.library.is_byte, self.bytes))
        self.words, self.runs = (re.compile(cut).findall for cut in cuts(self.ids))
        self.unknown = self.library.unk_id()
        self.end = np.array([self.library.eos_id()], dtype=np.int32).tobytes()
        self.table = MergeTable(self.ids, self.ranks)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def merge(self, run: str) -> bytes:
        """Encode one run by merging its best-scored adjacent pair again and again."""
        rank, symbols, size = self.ranks, list(run), len(run)
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(map(add, run, run[1:])) if pair in rank]
        heapq.heapify(agenda)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right == size or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue  # one of the two has merged elsewhere since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            before[right] = left
            if right < size and (longer := pair + symbols[right]) in rank:
                heapq.heappush(agenda, (rank[longer], left, longer))
            if (left := before[left]) >= 0 and (longer := symbols[left] + pair) in rank:
                heapq.heappush(agenda, (rank[longer], left, longer))
        return self._numbered(filter(None, symbols))

    def _numbered(self, symbols: Iterable[str]) -> bytes:
        ids = array("i")
        for symbol in symbols:
            if (number := self.ids.get(symbol)) is not None:
                ids.append(number)
            elif self.byte_fallback:
                ids.extend(self.bytes[b] for b in symbol.encode())
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return ids.tobytes()

    def _merge_all(self, runs: set[str]) -> dict[str, bytes]:
        short, merged = sorted((run for run in runs if len(run) <= SHORT), key=len), {}
        for begin in range(0, len(short), ROWS):
            merged |= self.table.merge(short[begin:begin + ROWS])
        return merged | {run: self.merge(run) for run in runs.difference(merged)}

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not remembered, and compare them with the library's encoding."""
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {}
        new = words.difference(self.known)
        met = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in met)
        new = list(new - met)
        runs = list(map(self.runs, new))
        merged = self._merge_all(set().union(*runs))
        self.known.update((word, b"".join(map(merged.__getitem__, parts))) for word, parts in zip(new, runs, strict=True))
        checked, rest = [], []
        for word in new:
            (checked if word[0] == SPACE != word[-1] else rest).append(word)
        # Words that begin with a space mark stay apart when put together, so a few make one text to check.
        groups = [checked[i:i + GROUP] for i in range(0, len(checked), GROUP)]
        for group, expected in zip(groups, self._from_library(map("".join, groups)), strict=True):
            if b"".join(map(self.known.__getitem__, group)) != expected:
                rest += group
        rest = [word for word in rest if word != SPACE]  # alone it has no plain form
        for word, expected in zip(rest, self._from_library(rest), strict=True):
            if self.known[word] != expected:
                self.differing.add(word)
                self.known[word] = expected

    def _from_library(self, marked: Iterable[str]) -> list[bytes]:
        """The library's ids of texts in which space marks stand for spaces."""
        plain = [text.removeprefix(SPACE).replace(SPACE, " ") for text in marked]
        return [array("i", ids).tobytes() for ids in self.library.encode(plain, num_threads=1)]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Ids of each text as 32-bit integers with the end id, and whether both encoders agreed."""
        split = [self.words(text.replace(" ", SPACE)) for text in self.library.normalize(texts)]
        self._learn(set().union(*split))
        encoded = [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]
        return encoded, [not self.differing or self.differing.isdisjoint(words) for words in split]


@lru_cache(maxsize=2)
def encoder(model: bytes, remembered: int) -> PieceEncoder:
    """The worker's encoder, kept from batch to batch."""
    return PieceEncoder(model, remembered)


ADDED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())),
                      T.StructField("decoded", T.StringType()),
                      T.StructField("encoders_agree", T.BooleanType())])


def encode_pieces(df: DataFrame, model_path: str, text_column: str = "text",
                  remembered: int = REMEMBERED) -> DataFrame:
    """Add ``ids`` (with an end id), ``decoded`` and ``encoders_agree`` to every row, in place of columns of these names.

    Fewer ``remembered`` words take less memory and more time.

    A null text counts as empty and gives the end id alone. Where the agenda and the
    library ever differ, ``encoders_agree`` is false and ``ids`` are the library's.
    ``model_path`` is read once, on the driver.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    at = df.columns.index(text_column)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        pieces = encoder(model, remembered)
        encoded, agree, decoded = [], [], []
        for part in chunks(batch.column(at)):
            ids, same = pieces.encode([text or "" for text in part.to_pylist()])
            encoded += ids
            agree += same
            decoded += pieces.library.decode([np.frombuffer(x, np.int32).tolist() for x in ids], num_threads=1)
        ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
        return [ids, pa.array(decoded, pa.string()), pa.array(agree, pa.bool_())]

    return add_columns(df, compute, ADDED)

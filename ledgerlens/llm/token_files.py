"""Token files for training: one id array per file with Elias-Fano coded boundaries.

A file holds, in little-endian order:

* the magic ``TOKEF001``;
* six 64-bit numbers: documents, documents without a key, ids, bytes per id, the
  smallest key, and the length in bytes of the first list below;
* the ids of all documents, one after the other;
* where each document ends, as an Elias-Fano list;
* each key less the smallest one, as an Elias-Fano list.

Documents stand in ascending key order, those without a key first.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.frames import chunks, stored
from ledgerlens.session import fresh_folder

MAGIC = b"TOKEF001"
HEADER = struct.Struct("<6q")
#: Ids after which a writer starts its next file.
FILE_IDS = 4_000_000
#: Encoded words after which a Python worker forgets those it has not met since the last time.
REMEMBERED = 650_000
#: Marks that are encoded apart from a letter before them when a word ends with one.
ENDINGS = ".,;:!?"


class EliasFano(NamedTuple):
    """An ascending list of non-negative integers in about 2 + log2(range / length) bits each.

    The low bits of each value are packed. The high bits are ones in a bit map, the
    i-th at position ``high + i``; the position of every 256th one is kept.
    """

    length: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    jumps: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, n = values.astype(np.uint64), len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8), bitorder="little"),
                   np.packbits(bits, bitorder="little"), ones[::256].astype(np.uint32))

    def to_bytes(self) -> bytes:
        arrays = self.low, self.high, self.jumps
        return struct.pack("<4q", self.length, self.low_bits, len(self.low), len(self.high)) + b"".join(
            x.tobytes() for x in arrays)

    @classmethod
    def from_bytes(cls, data: memoryview) -> EliasFano:
        length, low_bits, low, high = struct.unpack_from("<4q", data)
        return cls(length, low_bits, np.frombuffer(data, np.uint8, low, 32),
                   np.frombuffer(data, np.uint8, high, 32 + low),
                   np.frombuffer(data, np.uint32, -(-length // 256), 32 + low + high))

    def select(self, i: int) -> int:
        """The i-th value, read from the few bytes around it."""
        one, left = int(self.jumps[i // 256]), i % 256
        byte = one // 8
        bits = np.unpackbits(self.high[byte:byte + 1], bitorder="little")
        bits[:one % 8] = 0
        while (ones := int(bits.sum())) <= left:
            left, byte = left - ones, byte + 1
            bits = np.unpackbits(self.high[byte:byte + 1], bitorder="little")
        value = (byte * 8 + int(np.flatnonzero(bits)[left]) - i) << self.low_bits
        for k in range(self.low_bits):
            at = i * self.low_bits + k
            value |= (int(self.low[at // 8]) >> at % 8 & 1) << k
        return value

    def values(self) -> np.ndarray:
        """Every value at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little")[:self.length * self.low_bits]
        low = bits.reshape(self.length, self.low_bits) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))
        return (ones - np.arange(self.length) << self.low_bits) + low


class TokenFile(NamedTuple):
    """The content of one file."""

    ids: np.ndarray
    ends: EliasFano
    keys: EliasFano
    first_key: int
    without_key: int

    def to_bytes(self) -> bytes:
        ends = self.ends.to_bytes()
        header = HEADER.pack(self.ends.length, self.without_key, len(self.ids), self.ids.itemsize,
                             self.first_key, len(ends))
        return MAGIC + header + self.ids.tobytes() + ends + self.keys.to_bytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenFile:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        _, without_key, count, width, first_key, size = HEADER.unpack_from(data, 8)
        begin = 8 + HEADER.size
        lists = begin + count * width
        view = memoryview(data)
        return cls(np.frombuffer(data, f"<u{width}", count, begin), EliasFano.from_bytes(view[lists:lists + size]),
                   EliasFano.from_bytes(view[lists + size:]), first_key, without_key)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


class WordEncoder:
    """Encodes texts with the tokenizers library, each word once as long as it is remembered.

    A byte-level vocabulary with the usual split pattern never joins text across a
    single space, a line break or an empty line that stands between two other
    characters, so there a text falls into independent words. Texts with other spacing
    and those that hold an added token, such as an end mark, are encoded in one go.
    """

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        split = json.loads(vocabulary)
        by_word = split.get("pre_tokenizer") or {}
        added = [token["content"] for token in split.get("added_tokens") or () if token["content"]]
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)").search
        self.by_word = (by_word.get("type") == "ByteLevel" and by_word.get("use_regex", True)
                        and not by_word.get("add_prefix_space") and not split.get("normalizer")
                        and not any(" " in token for token in added))  # words put together could spell such a token
        if self.by_word:  # each character of a byte-level token stands for one byte
            self.sizes = np.array([len(self.library.id_to_token(i) or "")
                                   for i in range(self.library.get_vocab_size())])
        self.endings = dict(zip(ENDINGS, self._encode(list(ENDINGS)), strict=True))
        line = self._encode(["\n"])[0]
        self.breaks = {"\0\0\n": line, "\0\0\n\n": line * 2}
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words that each follow a space as one text, and cut its ids by their bytes."""
        for begin in range(0, len(words), 20_000):
            part = words[begin:begin + 20_000]
            ids = np.frombuffer(self._encode([" " + " ".join(part)])[0], f"<u{self.width}")
            ends = np.cumsum([len(word.encode()) + 1 for word in part])
            cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
            data, at = ids.tobytes(), 0
            for cut in (cuts * self.width).tolist():
                yield data[at:cut]
                at = cut

    @staticmethod
    def _split(text: str) -> list[str]:
        """The words and line breaks of a text: words that no space comes before have a mark, line breaks two."""
        if not ("\r" in text or "\t" in text or "\n\n\n" in text):  # else they stay inside the words
            text = text.replace("\n", " \0\0\n \0").replace(" \0\0\n \0 \0\0\n \0", " \0\0\n\n \0")
        return ("\0" + text).split(" ")

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype=f"<u{self.width}").tobytes()
                for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        self.known.update(self.breaks)
        split = [None if self.added(text) else self._split(text) for text in texts]
        new = set().union(*filter(None, split)).difference(self.known)
        met = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in met)
        new -= met
        first = [word for word in new if word[:1] == "\0"]
        spaced = [word for word in new if not word or word[0].isspace() or word[-1].isspace()]
        new = new.difference(first, spaced)
        ended = [word for word in new if word[-1] in ENDINGS and word[-2:-1].isalpha()]
        new = list({word[:-1] for word in ended}.difference(self.known).union(new).difference(ended))
        self.known.update(zip(first, self._encode([word[1:] for word in first]), strict=True))
        self.known.update(zip(new, self._encode_words(new), strict=True))
        self.known.update((word, self.known[word[:-1]] + self.endings[word[-1]]) for word in ended)
        self.known.update(dict.fromkeys([*spaced, *(word for word in first if not word[1:] or word[1].isspace() or word[-1].isspace())]))
        return [self._joined(text, words) for text, words in zip(texts, split, strict=True)]

    def _joined(self, text: str, words: list[str] | None) -> bytes:
        if words and "\0" not in text:
            try:
                return b"".join(map(self.known.__getitem__, words))
            except TypeError:  # a word next to more white space
                pass
        return self._encode([text])[0]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder, kept from batch to batch."""
    return WordEncoder(vocabulary)


def write_token_files(df: DataFrame, folder: str, vocabulary_path: str, end_id: int, key_column: str = "doc_id",
                      text_column: str = "text", file_ids: int = FILE_IDS) -> DataFrame:
    """Encode every text, append ``end_id`` and write token files into ``folder``.

    Keys are integers; each file holds a range of them in ascending order. A null text is an empty one. Returns the
    list of files: ``file``, ``documents``, and ``start``, the number of ids in all
    files before it. ``folder`` is any address that Arrow's file systems open, the
    same on every executor. A task that runs twice writes the same file names with
    the same content, and a file appears only once it is complete.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        end = np.array([end_id], dtype=f"<u{words.width}").tobytes()
        part, number, keys, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:06d}.bin"
            _write(folder, name, _packed(keys, texts, words.width))
            return pa.RecordBatch.from_pydict({"file": [name], "documents": [len(keys)], "ids": [size]})

        for batch in batches:
            at = 0
            for column in chunks(batch.column(1)):
                texts += [x + end for x in words.encode([text or "" for text in column.to_pylist()])]
                keys += batch.column(0).slice(at, len(column)).to_pylist()
                at += len(column)
                size = sum(map(len, texts)) // words.width
                if size >= file_ids:
                    yield flush()
                    number, keys, texts, size = number + 1, [], [], 0
        if keys:
            yield flush()

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    ordered = (df.select(F.col(key_column).cast("long").alias("key"), F.col(text_column).cast("string").alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    files = stored(ordered.mapInArrow(write, "file string, documents long, ids long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "documents", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def _packed(keys: list[int | None], texts: list[bytes], width: int) -> bytes:
    known = np.array([key for key in keys if key is not None], dtype=np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(x) // width for x in texts])
    return TokenFile(np.frombuffer(b"".join(texts), f"<u{width}"), EliasFano.of(ends),
                     EliasFano.of(known.view(np.uint64) - np.uint64(first % 2**64)), first,
                     len(keys) - len(known)).to_bytes()


def _write(folder: str, name: str, content: bytes) -> None:
    system, path = fs.FileSystem.from_uri(folder)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as file:
        file.write(content)
    system.move(unfinished, f"{path}/{name}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``file``, ``key``, ``start`` in the file, ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(batch.column(i) for i in range(2)), strict=True):
                found = TokenFile.from_bytes(content.as_buffer().to_pybytes())
                ends = found.ends.values()
                starts = np.concatenate(([0], ends[:-1]))
                ids = found.ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                keys = [None] * found.without_key + [found.first_key + k for k in found.keys.values().tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py().rpartition("/")[2]] * len(ends), pa.string()), pa.array(keys, pa.int64()),
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["file", "key", "start", "n_tokens", "ids_crc32"])

    return (spark.read.format("binaryFile").load(folder).select("path", "content")
            .mapInArrow(read, "file string, key long, start long, n_tokens long, ids_crc32 long"))


def full_address(spark: SparkSession, folder: str) -> str:
    """The folder with its file system; one without any lies in the cluster's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = system.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def token_table(df: DataFrame, vocabulary_path: str, end_id: int, **columns: str) -> DataFrame:
    """Write ``df`` as token files in a new shared folder and read the documents back.

    ``start`` counts the ids of all documents before, over all files.
    """
    folder = full_address(df.sparkSession, fresh_folder(df.sparkSession, "tokens"))
    files = write_token_files(df, folder, vocabulary_path, end_id, **columns)
    documents = read_token_files(df.sparkSession, folder)
    return (documents.join(files.withColumnRenamed("start", "before"), "file")
            .select("key", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))

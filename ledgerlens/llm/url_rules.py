"""URL filter: host and path rules beside wildcard patterns, all matched in one pass.

Patterns are packed one after the other into a row of 64-bit words. One Shift-And
step per character advances every pattern of every URL in the batch at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import add_columns

ALLOW, BLOCK = "allow", "block"
#: Hosts blocked where no rule decides: gambling, pills, adult sites, link farms, trackers.
UNWANTED = ("*casino*", "*-bets.*", "*-bets-*", "*-pills*", "pills-*", "*.pills-*", "*spam-*", "adult-*", "*.adult-*",
            "ads-*", "*.ads-*", "ads.*", "*.ads.*")


class Pattern(NamedTuple):
    """``*`` matches within the host or one path part, ``**`` anything, ``?`` one character but ``/``."""

    glob: str
    verdict: str
    rule: str | None = None


def rule_patterns(rule: str, verdict: str) -> list[Pattern]:
    """A rule ``host/path`` fits that host and its subdomains where the URL's path starts with its path."""
    if not set(rule).isdisjoint("*?"):
        raise ValueError("a rule has no wildcards")
    return [Pattern(f"{rule}**", verdict, rule), Pattern(f"*.{rule}**", verdict, rule)]


class Automaton:
    """Bit masks of a list of patterns over UTF-8 bytes.

    Each pattern owns one bit for its start and one for each character. ``advance``
    has the bits that a byte may enter from the bit below, ``stay`` those that a
    wildcard behind them lets survive the byte.
    """

    def __init__(self, globs: Sequence[str]):
        advance: list[int] = [0] * 256
        stay: list[int] = [0] * 256
        start, self.last, size = 0, [], 0
        for glob in globs:
            start |= 1 << size
            text = glob.encode()
            i = 0
            while i < len(text):
                char = text[i]
                if char == ord("*"):
                    deep = text[i:i + 2] == b"**"
                    for byte in range(256):
                        if deep or byte != ord("/"):
                            stay[byte] |= 1 << size
                    i += 1 + deep
                    continue
                size += 1
                if char == ord("?"):  # a character's first byte enters, its further bytes stay
                    for byte in range(256):
                        if byte >> 6 == 2:
                            stay[byte] |= 1 << size
                        elif byte != ord("/"):
                            advance[byte] |= 1 << size
                else:
                    advance[char] |= 1 << size
                i += 1
            self.last.append(size)
            size += 1
        self.words = -(-max(size, 1) // 64)
        self.start, = self._rows([start])
        self.advance, self.stay = self._rows(advance), self._rows(stay)

    def _rows(self, masks: list[int]) -> np.ndarray:
        return np.frombuffer(b"".join(m.to_bytes(8 * self.words, "little") for m in masks),
                             np.uint64).reshape(len(masks), self.words)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """One row per text and one column per pattern: does the pattern fit the whole text?"""
        order = np.argsort([-len(text) for text in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        begin = np.cumsum(sizes) - sizes
        state = np.repeat(self.start[None, :], len(texts), axis=0)
        active = len(texts) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), "right")
        for i, n in enumerate(active):
            byte, now = data[begin[:n] + i], state[:n]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = shifted & self.advance[byte] | now & self.stay[byte]
        found = np.empty((len(texts), len(self.last)), dtype=bool)
        for column, bit in enumerate(self.last):
            found[order, column] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return found


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]], unwanted: Sequence[str] = UNWANTED,
               url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest fitting rule decides and is named in ``rule``. Without one, hosts
    that fit a pattern of ``unwanted`` are blocked and all others allowed. A URL that
    is null or has no ``://`` has an empty host and path and is allowed. Input
    columns with the names of the added ones are replaced.
    """
    patterns = [Pattern(f"{host}/**", BLOCK) for host in unwanted] + [Pattern(host, BLOCK) for host in unwanted]
    for rule, verdict in sorted(rules, key=lambda x: len(x[0])):
        patterns += rule_patterns(rule, verdict)
    automaton = Automaton([p.glob for p in patterns])
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(f"`{url_column}`").cast("string"), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = F.struct(F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()).alias("host"),
                     F.regexp_extract(url, parts, 2).alias("path"))
    df = df.withColumn("__parts", split)
    last_column = len(df.columns) - 1

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        host, path = (batch.column(last_column).field(i) for i in range(2))
        names = [a + b for a, b in zip(host.to_pylist(), path.to_pylist(), strict=True)]
        found = automaton.match([name.encode() for name in names])
        last = np.where(found.any(1), found.shape[1] - 1 - found[:, ::-1].argmax(1), -1)  # the strongest comes last
        return [host, path, pa.array([patterns[i].rule if i >= 0 else None for i in last], pa.string()),
                pa.array([patterns[i].verdict if i >= 0 else ALLOW for i in last], pa.string()), host]

    added = T.StructType([T.StructField(name, T.StringType()) for name in ("host", "path", "rule", "verdict", "__parts")])
    return add_columns(df, compute, added).drop("__parts")

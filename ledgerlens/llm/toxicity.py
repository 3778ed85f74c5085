"""Toxicity scores from a sparse logistic regression, trained with FTRL-proximal steps.

The features of a text are the hashes of its words, word starts, word pairs and pairs
with one word between. Each counts once. The L1 penalty leaves under a thousand weights,
which every scoring task receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import add_columns, chunks
from ledgerlens.llm.words import PUNCTUATION, mix, words

#: The feature space has 2 ** BITS places.
BITS = 20
#: Labelled rows that training takes at most, drawn by the hash of their id.
TRAINING_ROWS = 12_000


class Weights(NamedTuple):
    """The features with a weight, in order, and the weight of every text."""

    features: np.ndarray
    values: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of each word, word start, pair and skip-pair, repeats included."""
    found = words(texts, PUNCTUATION)
    data = np.concatenate((found.data, np.zeros(4, np.uint8)))
    upper = (data >= 65) & (data <= 90)
    data = np.where(upper, data + 32, data).astype(np.uint64)
    start = np.zeros(len(found.row), dtype=np.uint64)
    for k in range(4):
        start |= np.where(found.start + k < found.end, data[found.start + k], 0) << np.uint64(8 * k)
    rows, hashes = [found.row, found.row], [found.hash, mix(start + np.uint64(1))]
    for gap in (1, 2):
        same = found.row[gap:] == found.row[:-gap]
        rows.append(found.row[gap:][same])
        hashes.append(mix(found.hash[:-gap][same] * np.uint64(2 * gap + 1) + found.hash[gap:][same]))
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << BITS | features)
    return both >> BITS, both & (1 << BITS) - 1


def train(examples: list[np.ndarray], labels: np.ndarray, passes: int = 4, rate: float = 1.0, smoothing: float = 1.0,
          l1: float = 3.0, l2: float = 0.0) -> Weights:
    """FTRL-proximal logistic regression; the learning rate of each weight follows its own gradients."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    order = np.random.default_rng(3)

    def weigh(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((smoothing + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], 1 << BITS)  # the last weight is every text's
            weights = weigh(at)
            slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - labels[i]
            squares = n[at] + slope**2
            z[at] += slope - (np.sqrt(squares) - np.sqrt(n[at])) / rate * weights
            n[at] = squares
    every = weigh(np.arange((1 << BITS) + 1))
    kept = np.flatnonzero(every[:-1])
    return Weights(kept.astype(np.int32), every[kept].astype(np.float32), float(every[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", training_rows: int = TRAINING_ROWS) -> Weights:
    """Train on the texts of at most ``training_rows`` labels 0 and 1; other labels are left out.

    The labels are drawn before they meet the texts, so these stay where they are.
    Without any labelled text there is nothing to learn, which is an error: a model without
    weights would call every text as likely toxic as not.
    """
    drawn = (labels.where(F.col(label_column).isin(0, 1)).select(id_column, label_column)
             .orderBy(F.xxhash64(id_column), id_column).limit(training_rows))
    rows = (docs.select(id_column, text_column).join(F.broadcast(drawn), id_column)
            .select(text_column, label_column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: list[np.ndarray] = []
            for part in chunks(batch.column(0)):
                at, features = _distinct(*_features(part))
                lists += np.split(features.astype(np.int32), np.searchsorted(at, np.arange(1, len(part))))
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int32())), batch.column(1).cast(pa.int32())],
                                             names=["features", "label"])

    table = rows.mapInArrow(run, "features array<int>, label int").toArrow()
    if not len(table):
        raise ValueError("no text has a label 0 or 1 to train on")
    examples = [row.values.to_numpy() for row in table["features"]]
    return train(examples, table["label"].to_numpy())


def score_toxicity(df: DataFrame, weights: Weights, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1; null and empty texts get that of a text without words.

    An input column ``score`` is replaced.
    """
    at = df.columns.index(text_column)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[weights.features] = weights.values
        scores = []
        for part in chunks(batch.column(at)):
            rows, features = _features(part)
            telling = table[features] != 0
            rows, features = _distinct(rows[telling], features[telling])
            total = weights.bias + np.bincount(rows, table[features], len(part))
            scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return [pa.array(np.concatenate(scores) if scores else np.empty(0))]

    return add_columns(df, compute, T.StructType([T.StructField("score", T.DoubleType())]))

"""Mined phrases equal a plain count of every phrase, on small texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import phrases

LEAST = 4


def plain_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        within = {part for p, a in frequent.items() for part in (p[1:], p[:-1]) if count[part] == a}
        scored = []
        for p, a in frequent.items():
            cuts = [(1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in within:
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, words[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def corpus():
    rnd = random.Random(4)
    vocabulary = ["The", "the", "of", "New", "york", "city", "é", "É", "漢字", "x\x0b", "a.b", "end.", "so,", "\t", "'s", "über", "w w"]
    rows = [(rnd.choice(["en", "de", None, "und"]), " ".join(rnd.choices(vocabulary, k=rnd.randrange(40)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", "only once"), ("de", "ha " * 500), ("en", "good Morning dear all folks, " * 9)]


@pytest.mark.parametrize("ranked", [phrases.RANKED, 7])
def test_phrases_equal_a_plain_count(spark, monkeypatch, ranked):
    """Also where only a few entries of each level have ranks."""
    monkeypatch.setattr(phrases, "RANKED", ranked)
    rows = corpus()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as name")
    got = sorted(map(tuple, phrases.mine_phrases(docs, least=LEAST, top=60).collect()))
    expected = plain_phrases(rows, LEAST, 60)
    assert got == expected and len(expected) > 150


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    ids = np.random.default_rng(1).zipf(1.3, 20_000).clip(0, 3000) - 1
    ids[::50], ids[7::90] = phrases.BREAK, 1 << 62
    expected = Counter((a, b) for a, b in zip(ids.tolist(), ids[1:].tolist()) if a >= 0 and b >= 0)
    monkeypatch.setattr(phrases, "TILE", 64)
    for dense in (1, 300, 1 << 30):
        monkeypatch.setattr(phrases, "DENSE", dense)
        left, right, n = (x.tolist() for x in phrases.count_pairs(ids))
        assert len(set(zip(left, right))) == len(left) and dict(zip(zip(left, right), n)) == expected


@pytest.mark.parametrize("buffer", [phrases.BUFFER, 50])
def test_packed_counts_add_up(monkeypatch, buffer):
    """Pairs are counted alike whether a task hands on its counts once or often."""
    monkeypatch.setattr(phrases, "BUFFER", buffer)
    monkeypatch.setattr(phrases, "chunks", lambda column: (column.slice(i, 1) for i in range(len(column))))
    texts = [text for _, text in corpus()]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
    _, names, _ = phrases.word_names(batch.column(1), ["en"] * len(texts))
    ranks = phrases.Ranks(np.unique(names), True)
    handed_on = pa.Table.from_batches(phrases._pair_counts([ranks], 3)(iter([batch])))
    assert (len(handed_on) > 3) == (buffer == 50)
    found = phrases._added_up(ranks, 1)(handed_on)
    expected = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update(zip(words, words[1:]))
    assert sorted(found["n"].to_pylist()) == sorted(expected.values())


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(docs).collect() == []

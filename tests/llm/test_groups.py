"""Duplicate groups and benchmark leaks against brute force, on rows made up here."""

import numpy as np
import pytest

from ledgerlens.llm.components import components
from ledgerlens.llm.leaks import align, find_leaks
from ledgerlens.llm.near_text import near_duplicates
from ledgerlens.llm.near_vectors import near_vectors


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    while True:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not moved:
            return label


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    expected = smallest_reachable({i for pair in links for i in pair}, links)
    found = components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {row.id: row.component for row in found} == expected and len(found) == len(expected)


def edited(draw, text, share):
    return [word if draw.random() > share else f"w{draw.integers(1000)}" for word in text]


@pytest.mark.parametrize("block_shingles", [1_000_000, 2_000])
def test_near_duplicates_equal_brute_force(spark, block_shingles):
    draw = np.random.default_rng(1)
    bases = [[f"w{draw.integers(1000)}" for _ in range(80)] for _ in range(12)]
    rows = [" ".join(edited(draw, bases[0] if i % 3 else bases[i % 12], draw.random() / 8)) for i in range(240)]
    rows += [None, "", " \n", "one", "ONE", "one two", rows[5], rows[5]]
    sets = [frozenset(zip(w, w[1:])) or frozenset(w) for w in ((text or "").lower().split() for text in rows)]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    expected = smallest_reachable(range(len(rows)), links)
    df = spark.createDataFrame([*enumerate(rows), (None, "one")], "doc_id long, text string")
    found = near_duplicates(df, shingle_words=2, block_shingles=block_shingles).collect()
    assert {row.id: (row.n_shingles, row.component_id) for row in found if row.id is not None} == {
        i: (len(sets[i]), expected[i]) for i in range(len(rows))}
    assert len(found) == len(rows) + 1
    assert near_duplicates(df.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 16))
    points = [(centres[i % 30] + 0.07 * draw.standard_normal(16)).tolist() for i in range(300)]
    rows = [(i, point, i % 2) for i, point in enumerate(points)]
    rows += [(300, points[0], 0), (301, points[0], None), (302, None, 0), (303, [], 0), (304, [0.0] * 16, 0),
             (305, [float("nan")] * 16, 0), (306, [None] * 16, 0), (307, [1.0, 2.0], 0), (308, [2.0, 4.0], 0)]
    good = [r for r in rows if r[1] and r[2] is not None and r[0] not in (304, 305, 306)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in good}
    links = [(a[0], b[0]) for a in good for b in good if a[0] > b[0] and a[2] == b[2] and len(a[1]) == len(b[1])
             and unit[a[0]] @ unit[b[0]] >= 0.93]
    label = smallest_reachable([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {row.id: (row.n_links, row.component_id) for row in near_vectors(df, cell=20, block=16, recall=0.9999).collect()}
    assert found == {i: (sum(i in pair for pair in links), label[i]) for i, _, _ in rows}
    assert near_vectors(df.limit(0)).count() == 0


def test_both_ends_of_a_link_count_it(spark):
    rng = np.random.default_rng(8)
    first = rng.standard_normal((600, 16))
    first /= np.linalg.norm(first, axis=1)[:, None]
    aside = rng.standard_normal(first.shape)
    aside -= (aside * first).sum(1)[:, None] * first
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    second = 0.931 * first + np.sqrt(1 - 0.931**2) * aside
    df = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(np.concatenate((first, second)))],
                               "vec_id long, label string, embedding array<double>")
    links = {row.id: row.n_links for row in near_vectors(df, cell=10, recall=0.7).collect()}
    ends = [(links[i], links[i + 600]) for i in range(600)]
    assert all(a == b for a, b in ends) and sum(a for a, _ in ends) > 400


def test_very_large_and_small_components_link(spark):
    df = spark.createDataFrame([(0, "a", [1e200, 0.0]), (1, "a", [1e200, 1e190]), (2, "a", [1e-200, 0.0]),
                                (3, "a", [float("inf"), 0.0]), (4, "a", [float("nan"), 1.0]), (5, "a", [0.0, 0.0])],
                               "vec_id long, label string, embedding array<double>")
    found = {row.id: (row.n_links, row.component_id) for row in near_vectors(df).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (0, 4), 5: (0, 5)}


def test_leaks_of_exact_and_edited_items(spark):
    draw = np.random.default_rng(3)
    items = [[f"w{draw.integers(400)}" for _ in range(40)] for _ in range(6)]
    rows = [" ".join(f"w{draw.integers(400)}" for _ in range(300)) for _ in range(40)]
    rows[3] += " " + " ".join(items[0]).upper()
    rows[9] = " ".join(items[1][:20] + ["new"] + items[1][20:30] + ["x"] + items[1][31:]) + ". " + rows[9]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (90, None), (91, ""), (None, "a b c")],
                                      "item_id long, text string")
    df = spark.createDataFrame([*enumerate(rows), (90, None), (91, "")], "doc_id long, text string")
    assert {(row.doc, row.item) for row in find_leaks(df, benchmark).collect()} == {(3, 0), (9, 1)}
    assert find_leaks(df, benchmark.limit(0)).count() == find_leaks(df.limit(0), benchmark).count() == 0


def test_leaks_with_edits_all_over_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    items = [[f"w{draw.integers(300)}" for _ in range(length)] for length in (15, 20, 30, 30, 59, 3, 2, 1)]
    changed = [[f"new{i}" if i % 6 == 5 else word for i, word in enumerate(item)] for item in items]
    longer = [[part for i, word in enumerate(item) for part in ([word, f"put{i}"] if i % 2 else [word])] for item in items]
    rows = [[f"w{draw.integers(300)}" for _ in range(80)] for _ in range(30)] + [["none"], ["w1"]]
    rows += [rows[i][:40] + copy + rows[i][40:] for i, copy in enumerate(changed + longer)]
    rows += [edited(draw, items[i % 5], 0.2) for i in range(100)]
    number = {word: i for i, word in enumerate(sorted({word for row in rows + items for word in row}), 2)}
    expected = {}
    for i, row in enumerate(rows):
        for j, item in enumerate(items):
            score = align(*(np.array([[number[word] for word in part]]) for part in (item, row)))[0] / len(item)
            if score >= 0.5:
                expected[i, j] = score
    assert {(32 + j, j) for j in range(8)} | {(40 + j, j) for j in range(8)} <= expected.keys()
    tables = [spark.createDataFrame([(i, " ".join(row)) for i, row in enumerate(part)], f"{key} long, text string")
              for part, key in ((rows, "doc_id"), (items, "item_id"))]
    assert {(row.doc, row.item): row.score for row in find_leaks(*tables).collect()} == expected

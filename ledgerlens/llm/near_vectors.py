"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of the vector, form a product grid of cells. A
vector is stored in one cell and, as a query, visits the cells nearest to it: those
that hold a neighbour at exactly the similarity limit with the target probability.
Every pair that meets in a cell is checked by its exact cosine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.frames import stored

#: Vectors that fit the codebooks, drawn by the hash of their id.
SAMPLE = 20_000
#: Vectors of one label that a grid cell should hold, and that one task compares with as many others.
CELL, BLOCK = 256, 2048


class Grid(NamedTuple):
    """Codebooks of both halves, and the reach within which neighbours are looked for."""

    left: np.ndarray
    right: np.ndarray
    reach: float

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance from each vector's halves to each code's region."""
        half = self.left.shape[1]
        return _to_regions(vectors[:, :half], self.left), _to_regions(vectors[:, half:], self.right)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self.bounds(vectors)
        return left.argmin(1) * len(self.right) + right.argmin(1)

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Cells of each vector, nearest first, as far as the reach goes.

        The codes of each half are sorted once by distance. A left code takes its
        right codes in order until their sum leaves the reach, so no cell beyond
        the last wanted one is looked at.
        """
        found = []
        for left, right in zip(*self.bounds(vectors), strict=True):
            by_left, by_right = left.argsort(kind="stable"), right.argsort(kind="stable")
            by_left = by_left[:np.searchsorted(left[by_left], self.reach, "right")]
            counts = np.searchsorted(right[by_right], self.reach - left[by_left], "right")
            cells = np.concatenate([a * len(self.right) + by_right[:n]
                                    for a, n in zip(by_left, counts, strict=True)])
            found.append(cells[np.argsort((left[cells // len(self.right)] + right[cells % len(self.right)]),
                                          kind="stable")])
        return found


def _to_regions(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distance to the plane between each code and the point's nearest code."""
    square = (points**2).sum(1)[:, None] - 2 * points @ codes.T + (codes**2).sum(1)
    near = square.argmin(1)
    apart = np.sqrt(np.maximum(((codes[near][:, None, :] - codes[None]) ** 2).sum(2), 1e-30))
    gap = (square - square[np.arange(len(points)), near][:, None]) / (2 * apart)
    gap[np.arange(len(points)), near] = 0
    return np.maximum(gap, 0) ** 2


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres; an empty cluster keeps its last centre."""
    codes = points[rng.choice(len(points), size, replace=False)].copy()
    for _ in range(12):
        owner = ((codes**2).sum(1) - 2 * points @ codes.T).argmin(1)
        count = np.bincount(owner, minlength=size)
        total = np.zeros_like(codes)
        np.add.at(total, owner, points)
        codes[count > 0] = total[count > 0] / count[count > 0][:, None]
    return codes


def fit_grid(sample: np.ndarray, cells: float, cosine: float, recall: float) -> Grid:
    """Fit codebooks with about ``cells`` cells on unit vectors and set the reach for the target recall.

    The reach is measured, not assumed: sampled vectors are turned by random angles
    to just the cosine limit, and the reach covers the cells of all but
    ``1 - recall`` of them. Closer neighbours are found more surely.
    """
    rng = np.random.default_rng(5)
    half = sample.shape[1] // 2
    size = int(np.clip(np.sqrt(cells), 1, min(256, len(np.unique(sample, axis=0)))))
    grid = Grid(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng), 0.0)
    at = sample[rng.integers(0, len(sample), 5000)]
    aside = rng.standard_normal(at.shape)
    aside -= (aside * at).sum(1)[:, None] * at
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    cells = grid.home(cosine * at + np.sqrt(1 - cosine**2) * aside)
    left, right = grid.bounds(at)
    rows_ = np.arange(len(at))
    needed = left[rows_, cells // size] + right[rows_, cells % size]
    return grid._replace(reach=float(np.quantile(needed, recall)) + 1e-12)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision."""
    values = column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    # A power of two keeps every digit, and squares of very large or small components stay in range.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
    return values / np.linalg.norm(values, axis=1)[:, None]


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 label_column: str = "label", cosine: float = 0.93, recall: float = 0.995,
                 cell: int = CELL, block: int = BLOCK) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    Returns ``id``, ``n_links`` (other rows linked directly) and ``component_id``
    (the smallest id reachable over links), one row per input row. Vectors that are
    null, empty, zero or have null or non-finite components, and rows with a null
    label or id, link with nothing; vectors of different lengths never link.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    limit = F.lit(float("inf"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.coalesce(F.forall("vector", lambda x: F.coalesce(F.abs(x) < limit, F.lit(False))), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: F.abs(x) > 0), F.lit(False)))
    distinct = stored(rows.where(usable).groupBy("label", "vector")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    tallies, links = [], []
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        found = _compare(distinct.where(F.size("vector") == length), cosine, recall, cell, block)
        tallies.append(found.where("near is not null").groupBy("id").agg(F.sum("near").alias("near")))
        links.append(found.where("other is not null").select("id", "other"))
    classes = distinct.select("label", "vector", F.col("id").alias("class_id"), "copies")
    if links:
        near, linked = tallies[0], links[0]
        for tally, link in zip(tallies[1:], links[1:], strict=True):
            near, linked = near.union(tally), linked.union(link)
        classes = (classes.join(near.withColumnRenamed("id", "class_id"), "class_id", "left")
                   .join(components(linked).withColumnRenamed("id", "class_id"), "class_id", "left"))
    else:
        classes = classes.withColumns({"near": F.lit(0), "component": F.lit(0)})
    classes = classes.select("label", "vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"),
                             F.coalesce("component", "class_id").alias("component"))
    linked_rows = rows.where(usable).join(classes, ["label", "vector"]).select("id", "links", "component")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).alias("links"), F.col("id").alias("component"))
    return linked_rows.union(alone).select("id", F.col("links").cast("long").alias("n_links"),
                                           F.col("component").alias("component_id"))


def _compare(distinct: DataFrame, cosine: float, recall: float, cell: int, block: int) -> DataFrame:
    """For vectors of one length: counts of near rows (``near``) and spanning links (``other``)."""
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = (distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow())
    grid = fit_grid(_matrix(sample["vector"]), largest / cell, cosine, recall)

    def place(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = pa.Table.from_batches([batch.slice(begin, 512)])
                unit = _matrix(part["vector"])
                cells = grid.visits(unit)
                row = np.repeat(np.arange(len(unit)), [len(c) for c in cells])
                yield from (part.select(["id", "label", "copies", "vector"]).take(row)
                            .append_column("cell", pa.array(np.concatenate(cells)))
                            .append_column("home", pa.array(grid.home(unit)[row])).to_batches())

    placed = distinct.mapInArrow(place, "id long, label string, copies long, vector array<double>, cell long, home long")
    placed = stored(placed, "cells")
    blocks = (placed.groupBy("label", "cell")
              .agg(F.ceil(F.sum((F.col("cell") == F.col("home")).cast("int")) / block).alias("stores"),
                   F.ceil(F.count("*") / block).alias("asks")).where("stores > 0"))
    placed = placed.join(blocks, ["label", "cell"])
    spread = {name: (F.pmod(F.xxhash64("id", F.lit(name)), name), F.explode(F.sequence(F.lit(0), F.col(name) - 1)))
              for name in ("stores", "asks")}
    asking = placed.withColumn("ask", spread["asks"][0]).withColumn("store", spread["stores"][1])
    stored_rows = (placed.where("cell = home").withColumn("store", spread["stores"][0])
                   .withColumn("ask", spread["asks"][1]))
    keys, carried = ["label", "cell", "store", "ask"], ["id", "copies", "vector", "home"]
    met = (asking.select(*keys, *carried, F.lit(True).alias("asks"))
           .union(stored_rows.select(*keys, *carried, F.lit(False).alias("asks"))))

    def meet(table: pa.Table) -> pa.Table:
        ask, store = table.filter(table["asks"]), table.filter(pc.invert(table["asks"]))
        ids, others = ask["id"].to_numpy(), store["id"].to_numpy()
        copies, near, links = store["copies"].to_numpy(), [], []
        root, unasked = {}, np.zeros(len(others), np.int64)
        if len(ids) and len(others):
            stored_unit = _matrix(store["vector"])
            homes, own_copies = ask["home"].to_numpy(), ask["copies"].to_numpy()
            left, right = grid.bounds(stored_unit)
            for i, row in enumerate(_matrix(ask["vector"]) @ stored_unit.T >= cosine):
                row &= others != ids[i]
                near.append(int(copies[row].sum()))
                # Stored vectors that don't visit the asking one's home cell never ask for it: count it for them here.
                a, b = divmod(int(homes[i]), len(grid.right))
                unasked[row & (right[:, b] > grid.reach - left[:, a])] += own_copies[i]
                links += _joined(root, int(ids[i]), others[row].tolist())
        asked = [(int(i), int(n)) for i, n in [*zip(ids, near, strict=False), *zip(others, unasked, strict=True)] if n]
        return pa.table({"id": pa.array([i for i, _ in asked] + [i for i, _ in links], pa.int64()),
                         "near": pa.array([n for _, n in asked] + [None] * len(links), pa.int64()),
                         "other": pa.array([None] * len(asked) + [j for _, j in links], pa.int64())})

    return stored(met.groupBy(keys).applyInArrow(meet, "id long, near long, other long"), "near")


def _joined(root: dict[int, int], i: int, others: list[int]) -> list[tuple[int, int]]:
    """Links from ``i`` to those of ``others`` that it was not yet connected with."""
    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    links, own = [], find(i)
    for j in others:
        if (top := find(j)) != own:
            root[top] = own
            links.append((i, j))
    return links

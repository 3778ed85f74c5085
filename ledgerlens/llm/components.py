"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two columns of ids; direction, repeats and links of an id to
    itself don't matter, and rows with a null are ignored. Returns ``id`` and
    ``component`` for ids that have a link to another one. Each pass points
    larger neighbours, then smaller ones, at the smallest neighbour, so a
    component becomes a star in a number of passes that grows with the logarithm
    of its size. Only minima per id are aggregated, which Spark combines before
    the shuffle, so an id with very many links is no bottleneck.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        edges = stored(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest of its neighbours and itself."""
    nearest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("target"))
    return (edges.join(nearest, edges["low"] == nearest["node"], "left")
            .select("high", F.coalesce("target", "low").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of them."""
    nearest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("target"))
    joined = edges.join(nearest, edges["high"] == nearest["node"])
    return (joined.select(F.col("low").alias("high"), F.col("target").alias("low"))
            .union(nearest.select(F.col("node").alias("high"), F.col("target").alias("low")))
            .where("high > low").distinct())

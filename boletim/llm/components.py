"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir


def _towards_least(links: DataFrame, smaller: bool) -> DataFrame:
    """One star step over links ``(a, b)`` with ``a > b``: the neighbours of
    each node (the smaller ones and itself, or the larger ones) are linked to
    its least neighbour. Least neighbours are sums of partial minima and are
    joined back, so a node with very many links is not gathered in one task."""
    if smaller:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("x"), "m").union(least.select(F.col("a").alias("x"), "m"))
    else:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = links.select(F.col("b").alias("a"), F.col("a").alias("x")).join(least, "a").select("x", "m")
    return moved.where("x > m").select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node that it reaches) for every
    node of ``links``, a table of two long columns, that is not the least of
    its component. Links in both directions, repeated ones and links of a
    node to itself are allowed; a null end links nothing.

    Large and small star steps alternate until nothing changes, which takes a
    logarithmic number of rounds; each round is written to the shared folder."""
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, after = None, now.agg(state).first()
    while before != after:
        now = _towards_least(_towards_least(now, smaller=False), smaller=True).checkpoint()
        before, after = after, now.agg(state).first()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))

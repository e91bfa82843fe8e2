"""Mixing documents of overlapping sources to target weights.

Documents that belong to the same set of sources are interchangeable, so
they are summed up first: one row for each membership pattern. A min-cost
flow then routes words from patterns to the sources' quotas, where each
further repetition of a pattern costs more than the one before. At last each
pattern's words are drawn from its documents in the order of a seeded hash
of their ids, so that reruns take the same ones.

Only sums reach the driver: a row for each pattern, ``BUCKETS`` sums for each
in every step that narrows down where its draw ends, and the ``POOL`` ids or
fewer around that end. Their number does not grow with the documents.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir

# A document's place in the draw is a hash of this many bits.
PLACE_BITS = 50
BUCKET_BITS = 10
BUCKETS = 1 << BUCKET_BITS
# The last documents of a draw are chosen one by one from so many.
POOL = 2000


def quotas(sizes: Mapping[str | None, int], weights: tuple[int, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source: ``total`` times all words, shared by
    ``weights``, which repeat over the sources in code point order (null
    last). No source gives more than ``most`` times its own words; what that
    leaves over is shared among the others by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    left = total * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        unit = left / max(sum(weight[s] for s in open_), 1)
        above = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not above:
            return {s: full.get(s, unit * weight[s]) for s in names}
        for s in above:
            full[s] = most * sizes[s]
            left -= full[s]


def route(patterns: list[tuple[tuple, int]], wanted: Mapping[str | None, int], repeats: int) -> list[int]:
    """Words to take from each pattern, given as (its sources, its words).

    The flow is as large as the quotas and ``repeats`` rounds allow, and of
    such flows the one with the fewest repetitions: the n-th round of a
    pattern costs n a word. Only these first arcs have costs, so the cheapest
    path always starts at the lowest round that still reaches a quota, and
    opening the rounds one after another gives the minimum."""
    room = dict(wanted)
    members: dict[str | None, list[int]] = {}
    for i, (sources, _) in enumerate(patterns):
        for s in sources:
            members.setdefault(s, []).append(i)
    sent: dict[tuple[int, str | None], int] = {}
    taken = [0] * len(patterns)
    for _ in range(repeats):
        for start, (_, words) in enumerate(patterns):
            free = words
            while free > 0:
                # Breadth-first over patterns and sources; a full source is
                # left again through a pattern that already sends it words.
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "p":
                        steps = [("s", s) for s in patterns[at][0]]
                    elif room.get(at, 0) > 0:
                        end = node
                        break
                    else:
                        steps = [("p", i) for i in members[at] if sent.get((i, at), 0) > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [(b[1], a[1]) for a, b in zip(path[1::2], path[2::2], strict=False)]
                amount = min([free, room[end[1]], *(sent[x] for x in back)])
                for a, b in zip(path[::2], path[1::2], strict=True):
                    sent[a[1], b[1]] = sent.get((a[1], b[1]), 0) + amount
                for x in back:
                    sent[x] -= amount
                room[end[1]] -= amount
                free -= amount
                taken[start] += amount
    return taken


@dataclass
class Mix:
    """How often each document is taken. Documents of a pattern are taken
    ``rounds`` times, those placed before ``cut`` once more, and ``picks``
    has the places of single further ones."""

    cuts: DataFrame
    picks: DataFrame
    seed: int

    def copies(self, docs: DataFrame, sources: str = "sources", key: str = "doc_id") -> DataFrame:
        """``docs`` with the column ``copies``."""
        placed = place(docs, sources, key, self.seed)
        return (
            placed.join(F.broadcast(self.cuts), "_pattern_", "left")
            .join(F.broadcast(self.picks), ["_pattern_", "_place_"], "left")
            .withColumn("copies", F.coalesce(F.col("_rounds_") + (F.col("_place_") < F.col("_cut_")).cast("int") + F.coalesce(F.col("_picked_"), F.lit(0)), F.lit(0)))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "copies"], "copies")
        )


def place(docs: DataFrame, sources: str, key: str, seed: int) -> DataFrame:
    """``docs`` with each row's membership pattern and place in the draw."""
    return docs.withColumns(
        {
            "_pattern_": F.to_json(F.array_sort(F.array_distinct(F.coalesce(F.col(sources), F.array()))), {"ignoreNullFields": "false"}),
            "_place_": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 64 - PLACE_BITS),
        }
    )


def _rows(docs: DataFrame, at: dict[str, list[int]], width: int, by: int) -> list:
    """Sums of the documents in each pattern's range of places, which starts
    at ``at[pattern][0]`` and is ``width`` wide, for parts ``by`` wide."""
    ranges = docs.sparkSession.createDataFrame([(p, a[0]) for p, a in at.items()], "_pattern_ string, _from_ long")
    inside = docs.join(F.broadcast(ranges), "_pattern_").where(F.col("_place_").between(F.col("_from_"), F.col("_from_") + width - 1))
    part = (F.col("_place_") - F.col("_from_")) / by
    return inside.groupBy("_pattern_", F.floor(part).alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()


def _around(counts: list[int], at: int) -> tuple[int, int]:
    """The first and last part of a pool around part ``at``, of ``POOL``
    documents or so: the fewer documents the draw could choose from, the
    further a quota would be missed."""
    low = high = at
    found = counts[at]
    while found < POOL:
        side = min((i for i in (low - 1, high + 1) if 0 <= i < len(counts)), key=counts.__getitem__, default=None)
        if side is None or found + counts[side] > 2 * POOL:
            break
        found += counts[side]
        low, high = min(low, side), max(high, side)
    return low, high


def plan(docs: DataFrame, wanted: Mapping[str | None, float], sources: str = "sources", size: str = "size", key: str = "doc_id", repeats: int = 2, seed: int = 0) -> Mix:
    """The mix of ``docs`` that takes about ``wanted`` words of each source.

    ``sources`` is an array of the sources that a document belongs to; words
    of a document in several count for one of them each time it is taken. A
    document is taken at most ``repeats`` times, whole. Rows with one key are
    taken alike. A document without sources or with a null size is left out
    or counts as empty. A quota is missed by less than its smallest document
    that was passed over, or by what its documents lack."""
    spark = docs.sparkSession
    shared_dir(spark)
    placed = place(docs, sources, key, seed).select("_pattern_", "_place_", F.coalesce(F.col(size), F.lit(0)).alias("size")).checkpoint()
    totals = {r["_pattern_"]: r for r in placed.groupBy("_pattern_").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    names = sorted(totals)
    takes = route([(tuple(json.loads(p)), totals[p]["size"]) for p in names], {s: round(w) for s, w in wanted.items()}, repeats)
    rounds, at, count = {}, {}, {}
    for name, take in zip(names, takes, strict=True):
        rounds[name], rest = divmod(take, max(totals[name]["size"], 1))
        at[name], count[name] = [0, rest], totals[name]["n"]
    width = 1 << PLACE_BITS
    ends: dict[str, int] = {}
    pools: dict[str, tuple[int, int]] = {}
    while at:
        pools |= {p: (a[0], width) for p, a in at.items() if count[p] <= POOL or width == 1 or not a[1]}
        ends |= {p: at[p][1] for p in pools if p in at}
        at = {p: a for p, a in at.items() if p not in pools}
        if at:
            by = width // BUCKETS
            sums: dict[str, list] = {}
            for r in _rows(placed, at, width, by):
                sums.setdefault(r["_pattern_"], []).append(r)
            for p, a in list(at.items()):
                parts = sorted(sums[p], key=lambda r: r["part"])
                last = 0
                while parts[last]["size"] <= a[1]:
                    a[1] -= parts[last]["size"]
                    last += 1
                start = a[0]
                a[0] += parts[last]["part"] * by
                count[p] = parts[last]["n"]
                if count[p] <= POOL:
                    low, high = _around([r["n"] for r in parts], last)
                    pools[p] = start + parts[low]["part"] * by, (parts[high]["part"] - parts[low]["part"] + 1) * by
                    ends[p] = a[1] + sum(r["size"] for r in parts[low:last])
                    del at[p]
            width = by
    picks = []
    for p, (start, wide) in pools.items():
        rest = ends[p]
        if rest:
            inside = placed.where((F.col("_pattern_") == p) & F.col("_place_").between(start, start + wide - 1))
            for r in sorted(inside.groupBy("_place_").agg(F.sum("size").alias("size")).collect()):
                if r["size"] <= rest:
                    rest -= r["size"]
                    picks.append((p, r["_place_"], 1))
    return Mix(
        spark.createDataFrame([(p, rounds[p], pools[p][0]) for p in names], "_pattern_ string, _rounds_ int, _cut_ long"),
        spark.createDataFrame(picks, "_pattern_ string, _place_ long, _picked_ int"),
        seed,
    )

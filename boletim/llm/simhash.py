"""Near-duplicate documents by SimHash and vantage-point partitions.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the text's word sequences. Documents are near duplicates when
their fingerprints differ in few bits, or when a chain of such links joins
them. Equal fingerprints are one point from the start.

To link points within ``distance`` bits, the bits are cut into one more band
than that: two such points agree in at least one band, so points are sharded
by the bits of each band. A shard that holds more than a task's share is a
vantage-point tree over several tasks: its points are split by their Hamming
distance to a vantage point, and by the triangle inequality only parts whose
distances differ by no more than ``distance`` overlap and are compared. The
parts are again searched in order of distance to a vantage point. Each search
gives a spanning forest of its links, not every pair.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm.arrow import map_texts, ship_library
from boletim.llm.components import components

SEED = 42
# The fewest points of a shard that are worth splitting.
LEAST_SPLIT = 1000
# Rows of a distance matrix that is computed at once.
ROWS = 256


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Hashes of all sequences of ``words`` words, A to Z in lower case. A
    text with fewer words is one sequence; without any it has none."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(tokens)) - 1
    digest = xxhash.xxh64_digest
    parts = zip(starts[: len(tokens) - last].tolist(), ends[last:].tolist(), strict=True)
    return np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in parts]), np.uint8).view(">u8")


def simhash(hashes: np.ndarray) -> int:
    """The majority of each bit, as a signed 64-bit integer."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), words: int = 4) -> DataFrame:
    """``keep`` columns of every row with ``fingerprint``, a long. Texts that
    are null or have no words have the fingerprint zero."""

    def make():
        return lambda texts: [pa.array([simhash(shingle_hashes(t, words)) for t in texts], pa.int64())]

    return map_texts(docs, text, keep, "fingerprint long", make)


def forest(ids: np.ndarray, points: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all points within ``distance`` bits of each other,
    directly or through other points, as a spanning forest."""
    far = np.bitwise_count(points ^ points[0]).astype(np.int16)
    order = np.argsort(far, kind="stable")
    ids, points, far = ids[order], points[order], far[order]
    linked = np.zeros(len(points), bool)
    for start in range(0, len(points), ROWS):
        some = points[start : start + ROWS]
        # Beyond these the distances to the vantage point differ too much.
        end = np.searchsorted(far, far[start + len(some) - 1] + distance, "right")
        near = np.bitwise_count(some[:, None] ^ points[None, start:end]) <= distance
        near[np.arange(len(some)), np.arange(len(some))] = False
        linked[start : start + ROWS] |= near.any(1)
        linked[start:end] |= near.any(0)
    ids, points = ids[linked], points[linked]
    links: list[tuple[int, int]] = []
    queue: list[tuple[int, np.uint64]] = []
    while len(points):
        if not queue:
            queue.append((int(ids[0]), points[0]))
            ids, points = ids[1:], points[1:]
        at, point = queue.pop()
        near = np.bitwise_count(points ^ point) <= distance
        if near.any():
            found = ids[near].tolist()
            links += [(at, other) for other in found]
            queue += zip(found, points[near], strict=True)
            ids, points = ids[~near], points[~near]
    return links


def _parts(rings: list, share: int, distance: int) -> list[tuple[int, int, int, int, list[int]]]:
    """For each ring ``(shard, far, n)`` of the large shards, split into parts
    of about ``share`` points: (shard, far, number of parts, part, the cells
    it is compared in). Every two parts within reach share a cell."""
    parts: dict[int, list[tuple[int, int, int]]] = {}
    for r in rings:
        split = -(-r["n"] // share)
        parts.setdefault(r["shard"], []).extend((r["far"], split, i) for i in range(split))
    cells: dict[tuple, list[int]] = {}
    number = 0
    for shard, own in sorted(parts.items()):
        for a, b in combinations_with_replacement(sorted(own), 2):
            if b[0] - a[0] <= distance:
                number -= 1  # shards have positive numbers
                for part in {a, b}:
                    cells.setdefault((shard, *part), []).append(number)
    return [(*key, found) for key, found in cells.items()]


def links(points: DataFrame, distance: int = 4, key: str = "first", fingerprint: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` between the keys of distinct fingerprints that connect
    all those within ``distance`` bits."""
    spark = points.sparkSession
    ship_library(spark)
    shared_dir(spark)
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    bands = F.array(*[F.lit(i << 48) + F.shiftrightunsigned(F.shiftleft(fingerprint, 64 - high), 64 - high + low) for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))])
    sharded = points.select(F.col(key).alias("id"), F.col(fingerprint).alias("point"), F.explode(bands).alias("shard"))
    sizes = sharded.groupBy("shard").agg(F.count("*").alias("n"), F.min("point").alias("vantage")).where("n > 1").checkpoint()
    total = sizes.agg(F.sum("n")).first()[0] or 0
    share = max(LEAST_SPLIT, total // int(spark.conf.get("spark.sql.shuffle.partitions")))
    # A shard above a task's share: there are fewer of them than tasks.
    large = F.broadcast(sizes.where(F.col("n") > share).select("shard", "vantage"))
    placed = sharded.join(large, "shard", "left").withColumn("far", F.bit_count(F.col("point").bitwiseXOR(F.col("vantage"))))
    rings = placed.where("far is not null").groupBy("shard", "far").agg(F.count("*").alias("n")).collect()
    table = spark.createDataFrame(_parts(rings, share, distance), "shard long, far int, split int, part int, cells array<long>")
    splits = F.broadcast(table.select("shard", "far", "split").distinct())
    parts = placed.join(splits, ["shard", "far"], "left").withColumn("part", F.pmod(F.xxhash64("point"), F.col("split")).cast("int"))
    celled = parts.join(F.broadcast(table.drop("split")), ["shard", "far", "part"], "left")
    cells = celled.select("id", "point", F.explode(F.coalesce("cells", F.array("shard"))).alias("cell"))

    def search(batches):
        held = None
        for batch in batches:
            ids, found, cell = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if held is not None:
                ids, found, cell = (np.concatenate(x) for x in zip(held, (ids, found, cell), strict=True))
            starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.zeros(1, int)
            held = ids[starts[-1] :], found[starts[-1] :], cell[starts[-1] :]  # it may go on in the next batch
            yield from linked(ids, found, starts)
        if held is not None:
            yield from linked(held[0], held[1], np.array([0, len(held[0])]))

    def linked(ids, found, starts):
        found = found.view(np.uint64)
        pairs = [pair for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > 1 for pair in forest(ids[a:b], found[a:b], distance)]
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], names=["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4, distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest key that the row reaches over
    fingerprints within ``distance`` bits, its own included. Keys are integers;
    rows that repeat a key are linked where their texts are alike. Null and
    empty texts, and those without words, are alike."""
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, text, (key,), words).checkpoint()
    points = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    joined = components(links(points, distance)).withColumnRenamed("node", "first")
    named = points.join(joined, "first", "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")

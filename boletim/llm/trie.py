"""Prefix trie of conversations, with what sharing equal beginnings saves.

A node stands for the first turns of at least one conversation. The turns,
sorted by conversation, are dealt into shards of bounded size. Each shard
keeps vertical bitmaps: for every turn at a position, the set of its
conversations that have it there. Going down from a node, the intersections
of its own set with the bitmaps of the next position are its children. Equal
nodes of several shards are then added up. A conversation longer than a shard
goes on in the next ones, from the hash of the turns before.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm.arrow import ship_library
from boletim.llm.ordering import numbered
from boletim.operators.joins import sized_broadcast

# Turns in a shard; its bitmaps take up to 2 KB for each of them.
SHARD_TURNS = 16_384

_NODE = "struct<depth: bigint, a: bigint, b: bigint>"
_LOCAL = f"node {_NODE}, parent {_NODE}, conv_id bigint, n_convs bigint, n_bytes bigint, ends array<bigint>"


def _bits(members: int) -> np.ndarray:
    """Numbers of the bits that are set, in ascending order."""
    raw = np.frombuffer(members.to_bytes((members.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def shard_nodes(turns: pa.Table) -> pa.Table:
    """Nodes of one shard. A node's key holds its depth and the combined
    hashes of its turns; ``ends`` lists the conversations that end there."""
    turns = turns.sort_by("line")
    conv, place, size, a, b, n_bytes, start_a, start_b = (turns.column(c).to_numpy() for c in ("conv_id", "place", "size", "a", "b", "n_bytes", "start_a", "start_b"))
    firsts = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))  # row of each conversation's first turn here
    postings, stops, finals = defaultdict(int), defaultdict(int), defaultdict(int)
    for bit, (row, end) in enumerate(zip(firsts, [*firsts[1:], len(conv)], strict=True)):
        for turn in zip(place[row:end].tolist(), a[row:end].tolist(), b[row:end].tolist(), strict=True):
            postings[turn] |= 1 << bit
        stops[int(place[end - 1])] |= 1 << bit
        if place[end - 1] == size[end - 1] - 1:
            finals[int(place[end - 1])] |= 1 << bit
    # Only the first conversation of a shard can have begun in an earlier one.
    goes_on = int(place[0] > 0)
    open_nodes = [((1 << len(firsts)) - 1 - goes_on, None)]
    if goes_on:
        open_nodes.append((1, (int(place[0]) - 1, int(start_a[0]), int(start_b[0]))))
    found = []
    while open_nodes:
        members, parent = open_nodes.pop()
        depth, above_a, above_b = (parent[0] + 1, *parent[1:]) if parent else (0, 0, 0)
        while members:
            bit = (members & -members).bit_length() - 1
            row = int(firsts[bit]) + depth - int(place[firsts[bit]])
            turn = depth, int(a[row]), int(b[row])
            child = members & postings[turn]
            members ^= child
            node = depth, above_a ^ turn[1], above_b ^ turn[2]
            ends = conv[firsts[_bits(child & finals[depth])]]
            found.append((node, parent, int(conv[row]), child.bit_count(), int(n_bytes[row]), ends))
            if further := child & ~stops[depth]:
                open_nodes.append((further, node))
    keys = pa.struct([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
    nodes, parents, convs, counts, sizes, ends = zip(*found, strict=True)
    as_keys = [pa.array([k and dict(zip(("depth", "a", "b"), k, strict=True)) for k in part], keys) for part in (nodes, parents)]
    numbers = [pa.array(part, pa.int64()) for part in (convs, counts, sizes)]
    return pa.table([*as_keys, *numbers, pa.array(ends, pa.list_(pa.int64()))], names=["node", "parent", "conv_id", "n_convs", "n_bytes", "ends"])


def _shards(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns with their place (the textless root's is 0), their hashes and
    their shard. A conversation's first turn in a shard has the combined
    hashes of the turns in earlier shards."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")]
    named = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("after"), "turn", *hashes, F.octet_length(text).cast("long").alias("n_bytes"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where("conv_id is not null").distinct().select("conv_id", F.lit(0).alias("after"), F.lit(None).alias("turn"), *[F.lit(0).alias(c) for c in ("a", "b", "n_bytes")])
    placed = numbered(named.union(roots), "conv_id", [F.col("after"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")])
    mixed = [F.when(F.col("place") > 0, F.xxhash64("place", c)).otherwise(0).alias(c) for c in ("a", "b")]
    rows = placed.select("conv_id", "place", "size", *mixed, "n_bytes", "stretch", F.floor(F.col("line") / SHARD_TURNS).alias("shard"), "line")
    parts = rows.groupBy("conv_id", "stretch", "shard").agg(F.min("place").alias("place"), F.count("*").alias("n"), F.max("size").alias("size"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    cut = parts.where("n < size").selectExpr(
        "conv_id", "place",
        *[f"bit_xor({c}) over (partition by conv_id order by place rows between unbounded preceding and 1 preceding) as start_{c}" for c in ("a", "b")],
    )  # at most two for each shard
    return rows.join(sized_broadcast(cut.where("place > 0")), ["conv_id", "place"], "left").fillna(0, ["start_a", "start_b"])


def _subtree_sums(shared: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved`` of each node summed over its subtree. Each
    round adds what nodes twice as far below have gathered so far."""
    now, distance = shared.checkpoint(), 1
    deepest = now.agg(F.max("node.depth")).first()[0] or 0
    while distance <= deepest:
        gained = now.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("n_leaves").alias("_leaves_"), F.sum("saved").alias("_saved_"))
        above = now.select(F.col("node").alias("up"), F.col("up").alias("_up_"))
        now = (
            now.join(gained, "node", "left")
            .join(above, "up", "left")
            .select(
                "node",
                F.col("_up_").alias("up"),
                (F.col("n_leaves") + F.coalesce("_leaves_", F.lit(0))).alias("n_leaves"),
                (F.col("saved") + F.coalesce("_saved_", F.lit(0))).alias("saved"),
            )
            .checkpoint()
        )
        distance *= 2
    return now.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), and the conversations that end at each.

    A node has its key ``node``, the least ``conv_id`` of its conversations,
    its ``depth`` in turns (0: the root, without text), ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, itself included) and ``saved``: the bytes
    of text that its subtree need not hold again, as every node holds its last
    turn once for all its conversations. The ends are rows of ``node`` and
    ``ends``, an ascending list of ids; a node may have several, whose ids
    do not overlap.

    Turns follow each other by ``turn``, null first; those with equal numbers
    have an order that depends on their content only. A null role or text
    counts as empty. Turns without ``conv_id`` belong to no conversation.
    ``conversations`` may name further ids, whose conversations have no turns.
    No conversations give no nodes."""
    spark = turns.sparkSession
    shared_dir(spark)
    ship_library(spark)
    local = _shards(turns, conversations).groupBy("stretch", "shard").applyInArrow(shard_nodes, _LOCAL).checkpoint()
    nodes = local.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("n_bytes").alias("n_bytes")).checkpoint()
    # Below a node with one conversation there is one path, which saves nothing.
    alone = F.col("n_convs") == 1
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.count(F.when(alone, 1)).alias("_paths_"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("_paths_"))
    shared = counted.where(~alone).select("node", F.col("parent").alias("up"), leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = counted.join(_subtree_sums(shared), "node", "left").join(parents, "parent", "left").select(
        "node",
        "conv_id",
        F.col("node.depth").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved"),
    )
    return full, local.where(F.size("ends") > 0).select("node", "ends")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        done = []
        for node, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids = ",".join(map(str, ends)).encode()
            if node == now:
                digest.update(b"," + ids)
                continue
            if now:
                done.append((now, digest.hexdigest()))
            now, digest = node, hashlib.sha256(ids)
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], batch.schema[0].type), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema[0].type), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids, joined by commas in ascending order. The
    lists of a node are read one after the other and never held together."""
    ship_library(ends.sparkSession)
    ordered = ends.repartition("node").sortWithinPartitions("node", F.col("ends")[0])
    return ordered.mapInArrow(_list_digests, f"node {_NODE}, ends_sha256 string")

"""Merkle manifest of a data set: a tree of SHA-256 digests over its rows.

Every group of rows has a tree of its own, and the groups' roots are the
leaves of one more tree, whose root stands for the whole data set. With its
proof, the sibling digests on its way to the root, each row can be checked
without the others.

Proofs are found by pointer jumping. Each node starts with its own sibling
and points to its parent. Joining the nodes with themselves appends to each
one the siblings that its target holds and doubles the distance to the next
target, so a tree of a billion rows takes five joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm.ordering import numbered
from boletim.operators.joins import sized_broadcast

# Levels of a tree that are built at a time, over blocks of 2**8 nodes.
BLOCK_LEVELS = 8
# Most nodes that are sent to all executors for a join; up to 10 MB.
FEW_NODES = 10_000


def record_digest(*values: Column) -> Column:
    """Digest of a record. Each value counts as ``-`` when null, else as its
    length in bytes, a colon and its text, so no two records look alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels_above(size: Column) -> Column:
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _above(nodes: Column) -> Column:
    """Digests of consecutive pairs; a last single one counts by itself."""
    pairs = F.slice(F.sequence(F.lit(0), F.size(nodes)), 1, F.floor((F.size(nodes) + 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``tree``, ``height``, ``place``, ``sibling``) below the roots of
    ``leaves`` (``tree``, ``place``, ``size``, ``digest``), and the roots."""
    now, base, nodes = leaves, 0, None
    while True:
        steps = F.least(_levels_above(F.col("size")), F.lit(BLOCK_LEVELS))
        blocks = (
            now.groupBy("tree", "size", F.shiftright("place", BLOCK_LEVELS).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).digest.alias("digests"))
            .withColumn("steps", steps)
            .withColumn("levels", F.aggregate(
                F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), F.col("steps")),
                F.array("digests"),
                lambda levels, _: F.concat(levels, F.array(_above(F.element_at(levels, -1)))),
            ))
            .drop("digests")
            .checkpoint()
        )
        found = (
            blocks.select("tree", "block", F.posexplode(F.slice("levels", F.lit(1), F.col("steps"))).alias("step", "digests"))
            .select("tree", "block", "step", "digests", F.posexplode("digests").alias("i", "_"))
            .select(
                "tree",
                (F.col("step") + base).alias("height"),
                (F.expr("shiftleft(block, {} - step)".format(BLOCK_LEVELS)) + F.col("i")).alias("place"),
                F.coalesce(F.unhex(F.get("digests", F.col("i").bitwiseXOR(1))), F.lit(b"")).alias("sibling"),
            )
        )
        nodes = found if nodes is None else nodes.union(found)
        left = F.ceil(F.col("size") / F.expr("shiftleft(1L, steps)"))
        now = blocks.select("tree", F.col("block").alias("place"), left.cast("long").alias("size"), F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        base += BLOCK_LEVELS
        if now.where("size > 1").isEmpty():
            return nodes, now.select("tree", F.col("digest").alias("top"))


def _proofs(rows: DataFrame, group: str, order: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """``rows`` (``row``, ``digest`` and ``group``) with their ``place`` in
    the group's tree and ``siblings`` up to its root, and the roots."""
    leaves = numbered(rows, group, order).withColumnRenamed(group, "tree").select("row", "tree", "place", "size", "digest")
    nodes, roots = _build(leaves.select("tree", "place", "size", "digest"))
    first = nodes.select(F.col("tree").alias("_tree_"), F.col("place").alias("_place_"), "height", "sibling")
    same = F.col("tree").eqNullSafe(F.col("_tree_")) & (F.col("place") == F.col("_place_"))
    started = leaves.join(first.where("height = 0"), same, "left").select("row", "tree", "place", F.lit(0).alias("height"), "sibling")
    inner = nodes.where("height > 0").select(F.lit(None).cast(rows.schema["row"].dataType).alias("row"), "tree", "place", "height", "sibling")
    now = started.union(inner).select("row", "tree", "place", "height", F.when(F.col("sibling").isNull(), F.array().cast("array<binary>")).otherwise(F.array("sibling")).alias("siblings")).checkpoint()
    top, distance = now.agg(F.max("height")).first()[0] or 0, 1
    while distance <= top:
        far = now.where(F.col("height") % (2 * distance) == distance).select(
            F.col("tree").alias("_tree_"), F.col("place").alias("_place_"), (F.col("height") - distance).alias("_height_"), F.col("siblings").alias("_more_")
        )
        target = F.col("tree").eqNullSafe(F.col("_tree_")) & (F.shiftright("place", distance) == F.col("_place_")) & (F.col("height") == F.col("_height_"))
        joined = now.where(F.col("height") % (2 * distance) == 0).join(sized_broadcast(far, FEW_NODES), target, "left")
        more = F.coalesce("_more_", F.array().cast("array<binary>"))
        now = joined.select("row", "tree", "place", "height", F.concat("siblings", more).alias("siblings")).checkpoint()
        distance *= 2
    return now.where("height = 0").select("row", "tree", "place", "siblings"), roots


def manifest(rows: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """Each row with its proof, as ``row`` (all columns of ``rows``),
    ``subroot`` and ``root`` in lowercase hex, ``siblings``, the digests from
    the row up to the root in binary, and ``place``, whose bit i tells that
    sibling i stands on the left. An empty sibling marks a node that is alone.

    ``digest`` names the column with the rows' own digests. A group's rows
    are leaves in the order of the ``order`` columns, then of their digests,
    null first; the groups follow each other in their own order. A null group
    is a group. Repeated rows are leaves of their own, next to each other."""
    shared_dir(rows.sparkSession)
    packed = rows.select(F.struct("*").alias("row"), F.col(digest).alias("digest"), F.col(group).alias("group"))
    leaves, subroots = _proofs(packed, "group", [F.col(f"row.`{c}`").asc_nulls_first() for c in order] + [F.col("digest")])
    groups = subroots.select(F.struct("tree").alias("row"), F.col("top").alias("digest"), F.lit(0).alias("whole"))
    tops, root = _proofs(groups, "whole", [F.col("row.tree").asc_nulls_first()])
    above = tops.select(F.col("row.tree").alias("_group_"), F.col("place").alias("_above_"), F.col("siblings").alias("_more_"))
    above = above.join(subroots, F.col("tree").eqNullSafe(F.col("_group_"))).select("_group_", "_above_", "_more_", F.col("top").alias("subroot"))
    whole = root.first()  # one row, or none for an empty table
    return leaves.join(sized_broadcast(above, FEW_NODES), F.col("tree").eqNullSafe(F.col("_group_"))).select(
        "row",
        "subroot",
        F.lit(whole and whole["top"]).cast("string").alias("root"),
        F.concat("siblings", "_more_").alias("siblings"),
        (F.col("place") + F.call_function("shiftleft", F.col("_above_"), F.size("siblings"))).alias("place"),
    )


def proof_text(siblings: Column) -> Column:
    """The siblings' digests as one lowercase hex text."""
    return F.array_join(F.transform(siblings, lambda s: F.lower(F.hex(s))), "")


def folded_root(digest: Column, siblings: Column, place: Column) -> Column:
    """The root that follows from a row's ``digest`` and its proof."""

    def fold(state: Column, sibling: Column) -> Column:
        beside = F.lower(F.hex(sibling))
        pair = F.when(state["place"] % 2 == 1, F.concat(beside, state["digest"])).otherwise(F.concat(state["digest"], beside))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(state["place"], 1).alias("place"))

    return F.aggregate(siblings, F.struct(digest.alias("digest"), place.alias("place")), fold)["digest"]

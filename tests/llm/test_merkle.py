"""Manifests equal a tree that is built digest by digest."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boletim.llm import merkle


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of each leaf; an empty one where it is alone."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, i in zip(proofs, at):
            proof.append(leaves[i ^ 1] if i ^ 1 < len(leaves) else "")
        at = [i // 2 for i in at]
        leaves = [sha(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], proofs


@pytest.mark.parametrize("block_levels", [2, 8])
def test_manifest_equals_a_direct_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    sizes = {None: 3, "": 1, "b": 37, "a": 8, "é": 2}
    rows = [(i * 7 % 101, group, f"text {i % 5}") for group, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None), (None, "a", None), (4, "a", "again")]  # no id, twice; an id that "a" may hold already
    df = spark.createDataFrame(rows, "row long, digest string, root string")  # names that the operator uses itself
    df = df.withColumn("own", merkle.record_digest(F.col("row"), F.col("root")))
    got = merkle.manifest(df, "own", group="digest", order=["row"])
    checked = got.select(
        "row.*", F.col("subroot"), got.root.alias("whole"), merkle.proof_text(F.col("siblings")).alias("proof"),
        merkle.folded_root(F.col("row.own"), F.col("siblings"), F.col("place")).alias("folded"),
        merkle.folded_root(F.lit(sha("other")), F.col("siblings"), F.col("place")).alias("tampered"),
    ).collect()
    groups = defaultdict(list)
    for row, group, text in rows:
        own = sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row, text)])
        groups[group].append((row is not None, row or 0, own))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: tree([own for *_, own in sorted(groups[g])]) for g in names}
    root, above = tree([below[g][0] for g in names])
    want = [
        (g, own, below[g][0], root, "".join(proof + above[names.index(g)]))
        for g in names
        for (*_, own), proof in zip(sorted(groups[g]), below[g][1])
    ]
    key = lambda r: tuple(x or "" for x in r)
    assert sorted([(r.digest, r.own, r.subroot, r.whole, r.proof) for r in checked], key=key) == sorted(want, key=key)
    assert {r.folded for r in checked} == {root} and root not in {r.tampered for r in checked}


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    df = spark.createDataFrame([(1, "g", "ab")], "id long, lang string, leaf string")
    got = merkle.manifest(df, "leaf", group="lang", order=["id"])
    assert [(r.subroot, r.root, r.siblings, r.place) for r in got.collect()] == [("ab", "ab", [], 0)]
    assert merkle.manifest(df.limit(0), "leaf", group="lang", order=["id"]).collect() == []

"""Exact search for the largest inner products, by vector length.

Vectors are grouped into buckets of similar length. A few of the longest give
every query a score that its results must reach. In each bucket that score,
divided by the lengths of the query and of the bucket's longest vector, is a
bound on the cosine. Above 1 the bucket is skipped. A high bound is used on
single coordinates: a vector that is so close to the query's direction has
nearly its coordinates too. A lower one only excludes vectors that are too
short. What is left is verified by its inner products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.llm.arrow import ship_library

# Longest vectors that give the first bound on the scores.
STARTERS = 512
# The fewest vectors of a block, and queries that meet a block at a time.
BLOCK = 2048
QUERIES = 2048
# The cosine bound from which coordinates exclude more than they cost.
HIGH_COSINE = 0.8
# Coordinates of the query that are looked at, largest first.
COORDINATES = 3
# Bounds are widened by this share, far above the rounding of doubles.
SLACK = 1e-9
# Coordinates of directions are compared with this tolerance.
ROUNDING = 1e-7


def quantized(vector: Column, steps: int = 256) -> Column:
    """``vector`` in whole steps of 1/``steps``, rounded down; null if it or a
    component is null or not finite."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v * steps)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products, by fast floating-point ones where these are
    exact."""
    most = int(np.abs(vectors).max(initial=0)) * int(np.abs(query).max(initial=0)) * vectors.shape[1]
    return vectors @ query if most >= 2**53 else (vectors.astype(float) @ query.astype(float)).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def search_block(ids: np.ndarray, vectors: np.ndarray, queries: list[tuple[int, np.ndarray, float]], k: int):
    """The best ``k`` of a block for each query ``(id, vector, least score)``
    that reach its least score: query id, vector ids, scores."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    unit = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
    exact = vectors.astype(float) if np.abs(vectors).max(initial=0) ** 2 * vectors.shape[1] < 2**53 else None
    for query_id, query, least in queries:
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        reach = length * (lengths[0] if len(lengths) else 0)
        if reach < least * (1 - SLACK):
            continue
        if least <= 0 or reach == 0:
            some = np.arange(len(ids))
        else:
            cosine = least / reach * (1 - SLACK)
            # Long enough vectors stand at the front.
            some = np.arange(np.searchsorted(-lengths, -least / length * (1 - SLACK), "right"))
            if cosine >= HIGH_COSINE:
                direction = query / length
                for c in np.argsort(-np.abs(direction))[:COORDINATES]:
                    # The angle to the axis differs by no more than the angle to the query.
                    angle, most = np.arccos(np.clip(direction[c], -1, 1)), np.arccos(min(cosine, 1))
                    low, high = np.cos(min(angle + most, np.pi)), np.cos(max(angle - most, 0))
                    x = unit[c][some]
                    some = some[(x >= low - ROUNDING) & (x <= high + ROUNDING)]
        some = some[ids[some] != query_id]
        if len(some):
            fits = exact is not None and np.abs(query).max(initial=0) * np.abs(exact).max(initial=0) * len(query) < 2**53
            scores = (exact[some] @ query.astype(float)).astype(np.int64) if fits else _products(vectors[some], query)
            top = _best(ids[some], scores, k)
            top = top[scores[top] >= least]
            yield query_id, ids[some][top], scores[top]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row with ``is_query``, the ``k`` other rows with the largest
    inner product: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    ``vector`` is an array of longs; rows where it is null take no part.
    Shorter vectors count as if they ended in zeros. Equal scores go to the
    smaller key; a query has fewer rows where there are fewer others. Rows
    that repeat a key count as one vector with themselves, not as others."""
    spark = vectors.sparkSession
    ship_library(spark)
    shared_dir(spark)
    length = F.sqrt(F.aggregate(F.col(vector), F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    rows = vectors.where(F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("v"), length.alias("length"), F.coalesce(is_query, F.lit(False)).alias("query")).checkpoint()
    facts = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.sum(F.col("query").cast("int")).alias("queries")).first()
    n, width = facts["n"], facts["width"] or 0
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // BLOCK))
    starters = rows.orderBy(F.desc("length"), "id").limit(STARTERS).select("id", "v").toArrow()
    first = spark.sparkContext.broadcast((starters.column(0).to_numpy(), _matrix(starters.column(1), width)))

    def bound(batches):
        ids, known = first.value
        for batch in batches:
            found = _matrix(batch.column(1), width)
            least = []
            for i, query in zip(batch.column(0).to_pylist(), found, strict=True):
                scores = np.unique(ids[ids != i], return_index=True)[1]
                scores = np.sort(_products(known[ids != i][scores], query))
                least.append(float(scores[-k]) if len(scores) >= k else float("-inf"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], names=["id", "v", "least"])

    groups = -(-(facts["queries"] or 1) // QUERIES)
    queries = rows.where("query").select("id", "v").mapInArrow(bound, "id long, v array<long>, least double")
    queries = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    # Buckets of similar length with about as many vectors each; a length that
    # very many vectors share is dealt over blocks by a hash of the key.
    cuts = sorted(set(rows.approxQuantile("length", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("length"))) if cuts else F.lit(0)
    bucketed = rows.select("id", "v", bucket.alias("bucket"))
    sizes = [(r["bucket"], -(-r["n"] // max(BLOCK, n // parts))) for r in bucketed.groupBy("bucket").agg(F.count("*").alias("n")).collect()]
    blocks = F.broadcast(spark.createDataFrame(sizes, "bucket int, split long"))  # a row for each bucket
    left = bucketed.join(blocks, "bucket").select("id", "v", "bucket", F.pmod(F.xxhash64("id"), F.col("split")).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    pairs = F.broadcast(spark.createDataFrame([(b, i) for b, split in sizes for i in range(split)], "bucket int, part long"))
    right = queries.join(pairs)  # every block meets every group of queries

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        if not block.num_rows or not group.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        wanted = zip(group.column("id").to_pylist(), _matrix(group.column("v"), width), group.column("least").to_pylist(), strict=True)
        found = list(search_block(block.column("id").to_numpy(), _matrix(block.column("v"), width), list(wanted), k))
        own = np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(f[j] for f in found)]) for j in (1, 2))
        return pa.table({"query_id": own, "id": ids, "score": scores})

    cell = ["bucket", "part", "group"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, "query_id long, id long, score long")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("order"), F.col("id")))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias(key), (-F.col("b.order")).alias("score"))

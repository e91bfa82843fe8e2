"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (courses, subjects, classes, the assessment calendar)
# have a few thousand rows. Anything up to this many rows is shipped to
# every executor; beyond it the join falls back to a shuffle, where AQE
# can still split skewed keys.
BROADCAST_ROW_LIMIT = 200_000

# Set on a frame whose size was already checked, so projections of the
# same frame taken for several joins are not counted again: the frame without
# its hint, and whether it is small.
_CHECKED = "_boletim_size_checked"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows. A plain count (partial
    counts per task, Parquet footers where possible) is much cheaper than
    a limited one, which funnels rows through a single partition; on a
    large frame it costs one scan, which the join would read anyway."""
    return df.count() <= limit


def counts_at_most(frames: dict[str, DataFrame], limit: int = BROADCAST_ROW_LIMIT) -> dict[str, bool]:
    """For each named frame, whether it has at most ``limit`` rows. The
    counts are independent jobs, submitted together so the scheduler runs
    them side by side."""
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(row_count_at_most, df, limit) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def checked(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked as size-checked: with a broadcast hint when ``small``,
    as a plain (shuffle-joined) frame otherwise."""
    out = F.broadcast(df) if small else df.select("*")
    setattr(out, _CHECKED, (df, small))
    return out


def copies_per_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How many rows of a dimension have each combination of ``keys``, in
    column ``name``, size-checked like the dimension. A small one is counted in
    one task, as its broadcast gathers it anyway."""
    rows, small = getattr(sized_broadcast(df), _CHECKED)
    rows = rows.select(*keys)
    counts = (rows.coalesce(1) if small else rows).groupBy(*keys).agg(F.count("*").alias(name))
    return checked(counts, small)


# Left rows with a NULL join key are spread over this many hash values.
NULL_KEY_SPREAD = 4096


def left_join_keyed(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Left outer join on one id column, safe when many left rows have a
    NULL key. Such rows can never match, yet a shuffle join would send them
    all to the one task that owns the NULL hash. Here their join key is a
    hash of the row (spread over ``NULL_KEY_SPREAD`` values) and a second
    key column marks them, so they are shuffled evenly and still match
    nothing; the left side is read once. With ``right_key`` the join is on
    ``left[left_key] == right[right_key]`` and both columns are kept."""
    same = right_key is None or right_key == left_key
    right_key = left_key if same else right_key
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(NULL_KEY_SPREAD))
    lhs = left.withColumns(
        {"_jk": F.coalesce(F.col(left_key), spread.cast(left.schema[left_key].dataType)), "_jnull": F.col(left_key).isNull()}
    )
    rhs = right.withColumns({"_rk": F.col(right_key), "_rnull": F.lit(False)})
    if same:
        rhs = rhs.drop(right_key)
    cond = (lhs["_jk"] == rhs["_rk"]) & (lhs["_jnull"] == rhs["_rnull"])
    return lhs.join(rhs, cond, "left").drop("_jk", "_jnull", "_rk", "_rnull")


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is proven to be at most
    ``limit``; otherwise ``df`` unchanged, to be joined by a shuffle. A
    frame already checked is returned as it is. The broadcast hint
    survives later projections and filters, so callers check a dimension
    once and project it per join."""
    if getattr(df, _CHECKED, None):
        return df
    return checked(df, row_count_at_most(df, limit))

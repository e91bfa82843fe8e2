"""Places of rows in the order of their group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.operators.joins import sized_broadcast


def numbered(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``rows`` sorted by ``group`` (null first, also a group) and ``order``,
    with ``place`` in the group, from 0, the group's ``size``, and the
    ``stretch`` and ``line`` where the row stands in the sorted whole.

    The rows are sorted into stretches, one for each task, and stored. Only
    the number of each group's rows in each stretch is added up, so a group
    may be larger than any task could hold."""
    shared_dir(rows.sparkSession)
    row = F.monotonically_increasing_id()  # stretch and line in one number
    stored = rows.orderBy(F.col(group).asc_nulls_first(), *order).withColumn("_at_", row).checkpoint()
    stretch, line = F.shiftright("_at_", 33), F.col("_at_").bitwiseAND((1 << 33) - 1)
    lines = stored.withColumns({"stretch": stretch, "line": line}).drop("_at_")
    parts = lines.groupBy(F.col("stretch").alias("_stretch_"), F.col(group).alias("_group_")).agg(F.min("line").alias("_first_"), F.count("*").alias("_rows_"))
    across = Window.partitionBy("_group_")
    before = F.coalesce(F.sum("_rows_").over(across.orderBy("_stretch_").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sized_broadcast(parts.select("_stretch_", "_group_", (before - F.col("_first_")).alias("_shift_"), F.sum("_rows_").over(across).alias("size")))
    here = (F.col("stretch") == F.col("_stretch_")) & F.col(group).eqNullSafe(F.col("_group_"))
    return lines.join(starts, here).select(*rows.columns, (F.col("line") + F.col("_shift_")).alias("place"), "size", "stretch", "line")

"""Strict parsing of the text values that spreadsheet and seed exports carry.

Every function returns a column expression. Strict variants raise a
Spark error on bad input, so a job that writes their result fails
before anything is committed instead of storing a NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def cast_int_strict(c: Column | str, name: str = "value") -> Column:
    """Whole number stated by the text. NULL, blank or non-integer text
    raises an error naming the offending value."""
    col = _col(c)
    parsed = F.when(col.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(col).try_cast("long"))
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{name}: not an integer: "), F.coalesce(col, F.lit("NULL")))),
    ).otherwise(parsed).cast("long")


def blank_to_zero(c: Column | str, name: str = "value") -> Column:
    """Integer stated by the text; NULL or blank becomes 0. Other text
    that is not an integer raises an error."""
    col = _col(c)
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(0).cast("long")).otherwise(
        cast_int_strict(col, name)
    )


def parse_iso_date(c: Column | str, name: str = "date") -> Column:
    """``yyyy-MM-dd`` text to a date. NULL or blank gives NULL; any other
    text that is not a real calendar date (2022-02-30) raises an error."""
    col = _blank_to_null(_col(c))
    parsed = F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd")
    )
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{name}: not a yyyy-MM-dd date: "), col)),
    ).otherwise(parsed).cast("date")


def parse_mixed_date(c: Column | str, name: str = "date") -> Column:
    """Seed birth dates: ``yyyy-MM-dd`` or compact ``yyyyMMdd``. NULL or
    blank gives NULL; any other text raises an error."""
    col = _blank_to_null(_col(c))
    iso = F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
    compact = F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))
    parsed = F.coalesce(iso, compact)
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{name}: not a yyyy-MM-dd or yyyyMMdd date: "), col)),
    ).otherwise(parsed).cast("date")


def split_expand(df: DataFrame, column: str, names: list[str], sep: str = ";") -> DataFrame:
    """Split one packed text column into ``names``. A missing trailing
    piece is NULL; an empty piece is the empty string."""
    parts = F.split(F.col(column), sep, -1)
    return df.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace headers by position; a width mismatch is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)

"""Age rule expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default labels and bounds of the valid-age rule.
AGE_MIN = 18
AGE_MAX = 90
YES = "sim"
NO = "não"


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The run date as a literal; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def age_years(birth: Column | str, as_of: str | dt.date | None = None) -> Column:
    """Days since birth divided by 365.25, rounded down. This is not the
    calendar age: at 2025-01-01 a birth on 2007-01-01 gives 18 but
    2007-01-02 gives 17."""
    b = F.col(birth) if isinstance(birth, str) else birth
    return F.floor(F.datediff(as_of_date(as_of), b) / F.lit(365.25)).cast("long")


def age_valid(age: Column, low: int = AGE_MIN, high: int = AGE_MAX) -> Column:
    """Boolean: age within the inclusive bounds; NULL is not valid."""
    return F.coalesce(age.between(low, high), F.lit(False))


def age_flag(age: Column, low: int = AGE_MIN, high: int = AGE_MAX) -> Column:
    """'sim' for a valid age, 'não' otherwise, NULL included."""
    return F.when(age_valid(age, low, high), F.lit(YES)).otherwise(F.lit(NO))

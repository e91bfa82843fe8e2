"""Column expressions: text cleaning, strict casts and the age rule."""

from boletim.functions.casts import (
    blank_to_zero,
    cast_int_strict,
    parse_iso_date,
    parse_mixed_date,
    rename_positional,
    split_expand,
)
from boletim.functions.dates import age_flag, age_valid, age_years, as_of_date
from boletim.functions.text import (
    ascii_fold,
    clean_string_columns,
    clean_text,
    name_key,
    strip_symbols,
)

__all__ = [
    "age_flag",
    "age_valid",
    "age_years",
    "as_of_date",
    "ascii_fold",
    "blank_to_zero",
    "cast_int_strict",
    "clean_string_columns",
    "clean_text",
    "name_key",
    "parse_iso_date",
    "parse_mixed_date",
    "rename_positional",
    "split_expand",
    "strip_symbols",
]

"""Text cleaning as JVM-side column expressions.

The silver step folds text to ASCII through the Unicode NFKD
decomposition and then keeps only letters, digits and white space.
Spark has no ``normalize`` function, so the fold is expressed with
built-ins: a ``translate`` for code points whose ASCII residue is one
character, a map lookup for the few whose residue is longer (``ﬁ`` ->
``fi``, ``½`` -> ``12``), and a regular expression that deletes every
non-ASCII character left. The lookup tables are derived once per
process from :mod:`unicodedata`, so they follow the Unicode version of
the running Python.

Folding one code point at a time equals folding the whole string: the
only characters NFKD reorders are combining marks, which are never
ASCII and are deleted anyway.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Python's ``str.isspace`` sees it: TAB, LF, VT, FF,
# CR, the four information separators (U+001C to U+001F) and SPACE.
_WHITESPACE_CLASS = "\\x09-\\x0D\\x1C-\\x20"

# Everything that is not an ASCII letter, digit or white space.
SYMBOL_PATTERN = f"[^A-Za-z0-9{_WHITESPACE_CLASS}]"
NON_ASCII_PATTERN = "[^\\x00-\\x7F]"
_SYMBOL_RE = re.compile(SYMBOL_PATTERN)


def _ascii_residue(ch: str) -> str:
    return unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")


@functools.lru_cache(maxsize=1)
def _residues() -> tuple[tuple[str, str], ...]:
    """Every non-ASCII code point whose NFKD form keeps some ASCII."""
    out = []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        residue = _ascii_residue(ch)
        if residue:
            out.append((ch, residue))
    return tuple(out)


@functools.lru_cache(maxsize=2)
def _fold_tables(strip_symbols: bool) -> tuple[str, str, dict[str, str]]:
    """(from, to, expansions) for every non-ASCII code point that leaves
    something behind. Code points that leave nothing are not listed: the
    final non-ASCII deletion removes them."""
    src: list[str] = []
    dst: list[str] = []
    expansions: dict[str, str] = {}
    for ch, residue in _residues():
        if strip_symbols:
            residue = _SYMBOL_RE.sub("", residue)
        if not residue:
            continue
        if len(residue) == 1:
            src.append(ch)
            dst.append(residue)
        else:
            expansions[ch] = residue
    return "".join(src), "".join(dst), expansions


def _char_class(chars) -> str:
    return "[" + "".join(re.escape(c) if c in "\\^]-[" else c for c in sorted(chars)) + "]"


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@functools.lru_cache(maxsize=2)
def _expansion_map_sql(strip_symbols: bool) -> str:
    """The multi-character expansions as one SQL map literal, so the map
    reaches the JVM in a single call and folds to a constant."""
    items = sorted(_fold_tables(strip_symbols)[2].items())
    keys = ", ".join(_sql_string(k) for k, _ in items)
    values = ", ".join(_sql_string(v) for _, v in items)
    return f"map_from_arrays(array({keys}), array({values}))"


def _fold(c: Column, strip_symbols: bool) -> Column:
    src, dst, expansions = _fold_tables(strip_symbols)
    translated = F.translate(c, src, dst)
    # Only strings holding a multi-character source pay for the lookup.
    lookup = F.expr(_expansion_map_sql(strip_symbols))
    pieces = F.regexp_extract_all(translated, F.lit("(?s)[\\x00-\\x7F]+|."), 0)
    expanded = F.array_join(
        F.transform(pieces, lambda p: F.coalesce(F.element_at(lookup, p), p)), ""
    )
    with_expansions = F.when(
        translated.rlike(_char_class(expansions)), expanded
    ).otherwise(translated)
    folded = F.regexp_replace(with_expansions, NON_ASCII_PATTERN, "")
    # Pure ASCII text skips the whole fold.
    return F.when(c.rlike(NON_ASCII_PATTERN), folded).otherwise(c)


def ascii_fold(c: Column | str) -> Column:
    """NFKD decomposition with every non-ASCII character deleted.
    Punctuation, digits, blanks and case are kept: 'Cálculo II: Fotônica'
    gives 'Calculo II: Fotonica', 'ﬁ' gives 'fi', '½' gives '12'."""
    return _fold(F.col(c) if isinstance(c, str) else c, strip_symbols=False)


def strip_symbols(c: Column | str) -> Column:
    """Delete everything but ASCII letters, digits and white space, with
    no folding: 'Ação' gives 'Ao', 'T1/1' gives 'T11'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, SYMBOL_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """The silver cleaning: fold to ASCII, then strip symbols. No trim and
    no case change; NULL stays NULL. 'Saúde / Bem-estar' gives
    'Saude  Bemestar', 'Straße' gives 'Strae'."""
    col = F.col(c) if isinstance(c, str) else c
    return strip_symbols(_fold(col, strip_symbols=True))


def clean_string_columns(df, columns=None):
    """Apply :func:`clean_text` to the given columns, or to every string
    column; other types pass through."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not columns:
        return df
    return df.withColumns({name: clean_text(F.col(name)) for name in columns})


def name_key(c: Column | str) -> Column:
    """Matching key for person names: cleaned text, trimmed, inner runs of
    white space reduced to one space, lower-cased."""
    cleaned = clean_text(c)
    collapsed = F.regexp_replace(cleaned, f"[{_WHITESPACE_CLASS}]+", " ")
    return F.lower(F.trim(collapsed))

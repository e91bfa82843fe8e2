"""Fingerprints of texts from closed syncmers.

A window of three words is an anchor when the least hash among its words
stands at its first or last one. In scripts without spaces each character
counts as a word. Texts of few words also have anchors from their characters,
so that half of a short text still has several. Whether a window is chosen
depends on its own words only, not on what surrounds it, so a passage keeps its
anchors wherever it is copied. A fingerprint lists the hashes of a text's
anchors in text order. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts of fewer words have anchors from strings of GRAM characters, too.
SHORT = 32
GRAM = 4
_SPACE = r"[\x20\x09-\x0D]"
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
_BETWEEN = rf"{_SPACE}+|(?<={_UNSPACED})(?!{_SPACE})|(?<!{_SPACE})(?={_UNSPACED})"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and however
    deep inside array functions it is used."""
    return F.transform(F.array(value), use)[0]


def _short(value: Column) -> Column:
    """The upper 32 bits of a hash."""
    return F.shiftrightunsigned(value, 32)


def anchors(text: Column) -> Column:
    """Hashes (32 bits each) of the anchors of a text, in text order; those
    from characters follow the others.

    A null text counts as empty. A text that has no anchor, as one of few
    words, has the hash of the whole text instead."""

    def of_words(words: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            middle, last = F.get(words, i + 1), F.get(words, i + 2)
            return F.when(F.least(first, last) <= middle, _short(F.xxhash64(first, middle, last)))

        return F.array_compact(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), anchor))

    whole = F.coalesce(text, F.lit(""))

    def of_text(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(whole) - GRAM + 1, F.lit(1)))
        grams = F.transform(places, lambda i: F.xxhash64(F.substring(whole, i, F.lit(GRAM))))
        return F.when(F.size(words) < SHORT, F.concat(of_words(words), _with(grams, of_words))).otherwise(of_words(words))

    found = _with(F.transform(F.split(whole, _BETWEEN), lambda word: F.xxhash64(word)), of_text)
    return _with(found, lambda a: F.when(F.size(a) > 0, a).otherwise(F.array(_short(F.xxhash64(whole)))))


def fingerprint(found: Column) -> Column:
    """Anchors as a string, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.lower(F.hex(a)), 8, "0")), "")


def _numbered(found: Column) -> Column:
    """Anchors with their occurrence mixed in, so that the second of two equal
    ones differs from the first."""

    def of_sorted(ordered: Column) -> Column:
        places = F.slice(F.sequence(F.lit(0), F.size(ordered)), F.lit(1), F.size(ordered))
        firsts = F.filter(places, lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))

        def runs(starts: Column) -> Column:
            def run(start: Column, j: Column) -> Column:
                after = F.coalesce(F.get(starts, j + 1), F.size(ordered))
                return F.transform(F.sequence(F.lit(1), after - start), lambda n: F.xxhash64(F.get(ordered, start), n))

            return F.flatten(F.transform(starts, run))

        return _with(firsts, runs)

    return _with(F.array_sort(found), of_sorted)


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, from 0 to 1: their common anchors, relative
    to the mean number of anchors in each. One that both have several times
    counts as often as in the text that has it less."""
    return 2 * F.size(F.array_intersect(_numbered(a), _numbered(b))) / (F.size(a) + F.size(b))

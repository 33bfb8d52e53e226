"""Cell and text rules shared by every layer, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell, case-sensitive tokens that a CSV reader treats as a missing
# value, in addition to the empty cell.  These are the default NA markers of
# the pandas CSV reader, which the source system used to land its files.
NA_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# White space as Python's str.strip() and str.split() see it: Unicode white
# space plus the information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
SPLIT_PATTERN = rf"(?U){_WS}+"
# Title case starts a new word at every letter that follows a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: str | Column) -> Column:
    """NULL for an empty cell or an NA token; the text unchanged otherwise."""
    c = col_of(c)
    return F.when(~c.isin("", *NA_TOKENS), c)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (and U+001C..U+001F)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the others.

    `north-east` gives `North-East`, `b2b` gives `B2B`, `3d printer` gives `3D Printer`.
    Spark's `initcap` only starts words after spaces, so it is not used.
    """
    pieces = F.split(col_of(c), _WORD_START)
    cased = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(cased, "")


def words(c: str | Column) -> Column:
    """Array of the white-space separated words of a text, without empty pieces."""
    return F.filter(F.split(col_of(c), SPLIT_PATTERN), lambda w: w != F.lit(""))


def match_key(c: str | Column) -> Column:
    """Lookup key that ignores case, spacing and word order.

    The text is lower-cased, split at white space and its words sorted by code
    point and joined with one space.  Missing text gives the empty key, so a
    nameless row matches a nameless master record.
    """
    key = F.array_join(F.array_sort(words(F.lower(na_to_null(c)))), " ")
    return F.coalesce(key, F.lit(""))

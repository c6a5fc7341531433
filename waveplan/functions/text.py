"""Text comparison rules.

Directory and mail data compare text ignoring case, and equality also ignores
trailing spaces. Rather than collations, values are folded once into a join or
grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c) -> Column:
    """Key for equality that ignores case and trailing spaces."""
    return F.lower(F.rtrim(_c(c)))


def fold_trim(c) -> Column:
    """Key for equality that ignores case and surrounding spaces."""
    return F.lower(F.trim(_c(c)))


def eq_ci(c, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces; NULL never matches."""
    return fold(c) == F.lit(value.lower().rstrip())


def ilike(c, pattern: str) -> Column:
    return _c(c).ilike(pattern)


def contains_ci(c, text: str) -> Column:
    return F.lower(_c(c)).contains(text.lower())


def starts_with_ci(c, text: str) -> Column:
    return F.lower(_c(c)).startswith(text.lower())


def ends_with_ci(c, text: str) -> Column:
    return F.lower(_c(c)).endswith(text.lower())


def blank_to_null(c) -> Column:
    """NULL for an empty or all-blank text, otherwise the text as stored."""
    col = _c(c)
    return F.when(F.trim(col) != "", col)


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, the unit column widths are declared in."""
    return F.octet_length(F.encode(_c(c), "UTF-16LE")) / 2


def xml_escape(c) -> Column:
    """Escape the characters that XML text output escapes: & < >."""
    col = _c(c)
    col = F.replace(col, F.lit("&"), F.lit("&amp;"))
    col = F.replace(col, F.lit("<"), F.lit("&lt;"))
    return F.replace(col, F.lit(">"), F.lit("&gt;"))

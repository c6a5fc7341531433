"""Mailbox size text such as ``1.5 GB (1,610,612,736 bytes)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = float(2 ** 30)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_bytes(c) -> Column:
    """The byte count inside the parentheses, commas removed; NULL when absent."""
    digits = F.regexp_extract(_c(c), r"\(([0-9,]+) bytes\)", 1)
    return F.replace(digits, F.lit(","), F.lit("")).try_cast("bigint")


def bytes_to_gb(c) -> Column:
    """Bytes as gigabytes with two decimals.

    The value goes through single precision, is divided by 2^30 and rounded
    half-even to 3 places, then half-up to the stored 2 places:
    1078681000 gives 1.01, 5000000 gives 0.01 and 67108864 gives 0.06.
    """
    gb = F.bround(_c(c).cast("float") / F.lit(GIB), 3)
    return gb.cast("decimal(9,3)").cast("decimal(6,2)")


def is_unlimited(c) -> Column:
    """True for 'Unlimited' (trimmed, any case), false for other text, NULL for NULL."""
    return F.lower(F.trim(_c(c))) == F.lit("unlimited")

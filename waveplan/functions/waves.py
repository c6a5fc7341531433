"""Wave numbers: decimal(3,2), 0.00 to 9.99; fractional waves are legal."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

WAVE_TYPE = "decimal(3,2)"
WAVE_TEXT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?$"


def parse_wave_text(c) -> Column:
    """Typed wave of planner text like '4', '4.5' or ' 4.50 '; NULL if invalid.

    Valid text, once trimmed, is digits optionally followed by a point and one
    or two digits, with a value of at most 9.99.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    value = t.try_cast("decimal(38,2)")
    ok = t.rlike(WAVE_TEXT_PATTERN) & (value <= F.lit(Decimal("9.99")))
    return F.when(ok, value.cast(WAVE_TYPE))


def check_wave(value) -> Decimal:
    """Validate a wave given as a parameter; raises ValueError outside decimal(3,2)."""
    try:
        d = Decimal(str(value))
    except (InvalidOperation, ValueError) as exc:
        raise ValueError(f"wave {value!r} is not a number") from exc
    if not d.is_finite() or abs(d) > Decimal("9.99") or d != d.quantize(Decimal("0.01")):
        raise ValueError(f"wave {value!r} does not fit decimal(3,2)")
    return d.quantize(Decimal("0.01"))

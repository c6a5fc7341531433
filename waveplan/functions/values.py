"""Value rules of the staging loader.

The loader clears "falsy" values: false, numeric zero, the empty string and the
empty list become NULL. Texts such as 'False' and '0' are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
    ShortType, ByteType, StringType, BinaryType,
)

_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def null_if_falsy(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, BooleanType):
        return F.when(c, c)
    if isinstance(dtype, _NUMERIC):
        return F.when(c != 0, c)
    if isinstance(dtype, StringType):
        return F.when(c != "", c)
    if isinstance(dtype, ArrayType):
        return F.when(F.size(c) > 0, c)
    if isinstance(dtype, BinaryType):
        return F.when(F.octet_length(c) > 0, c)
    return c


def bool_text(c: Column) -> Column:
    """A remaining true flag as the text 'True' (false was cleared before)."""
    return F.when(c, F.lit("True"))


def join_list(c: Column, sep: str = "|") -> Column:
    """Join a list in its order; a NULL list, or one that joins to empty text, gives NULL."""
    return F.nullif(F.array_join(c, sep), F.lit(""))

"""Column length profile, used to size staging columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, StringType, TimestampNTZType, TimestampType

from waveplan.functions.text import utf16_length


def value_length(c: Column, dtype) -> Column:
    """Length of one value: UTF-16 units for text, the sum of element lengths
    for a list, bytes for a binary, 'True'/'False' for flags, plain decimal
    for numbers and 'yyyy-MM-dd HH:mm:ss' for timestamps; NULL counts 0."""
    if isinstance(dtype, StringType):
        n = utf16_length(c)
    elif isinstance(dtype, ArrayType):
        elem = dtype.elementType
        n = F.aggregate(F.transform(c, lambda x: F.coalesce(value_length(x, elem), F.lit(0))),
                        F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    elif isinstance(dtype, BinaryType):
        n = F.octet_length(c)
    elif isinstance(dtype, BooleanType):
        n = F.length(F.when(c, F.lit("True")).when(~c, F.lit("False")))
    elif isinstance(dtype, (TimestampNTZType, TimestampType)):
        n = F.length(F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
    else:
        n = F.length(c.cast("string"))
    return F.coalesce(n.cast("bigint"), F.lit(0).cast("bigint"))


def profile_max_lengths(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``max_length``; ordered by name.

    A single aggregation pass computes every column's maximum; the one-row
    result is unpivoted.
    """
    aggs = [F.coalesce(F.max(value_length(F.col(f"`{f.name}`"), f.dataType)), F.lit(0)).cast("bigint")
            .alias(f.name) for f in df.schema.fields]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`")
                                           .alias("max_length")) for f in df.schema.fields]))
    return wide.select(stacked.alias("_r")).select("_r.column_name", "_r.max_length").orderBy("column_name")

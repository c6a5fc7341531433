"""Picking one row per group without windows over whole groups.

A window partitioned by a key sends each key's rows to one task, which a hot
key would overload. These helpers use grouped aggregates instead, which
combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_newest(df: DataFrame, key: str, ts: str, tie: str, flag: str = "newest") -> DataFrame:
    """Add ``flag``: true for the row with the latest ``ts`` in its ``key``
    group, ties to the smallest ``tie``; false for the others.

    ``tie`` should identify rows within a group.
    """
    latest = df.groupBy(key).agg(F.max(ts).alias("_best_ts"))
    at_latest = (df.join(latest, key)
                 .where(F.col(ts).eqNullSafe(F.col("_best_ts")))
                 .groupBy(key).agg(F.min(tie).alias("_best_tie")))
    best = latest.join(at_latest, key, "left")
    out = df.join(best, key, "left")
    is_best = F.col(ts).eqNullSafe(F.col("_best_ts")) & (F.col(tie) == F.col("_best_tie"))
    return out.withColumn(flag, F.coalesce(is_best, F.lit(False))).drop("_best_ts", "_best_tie")

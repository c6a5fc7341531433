"""Pairs of similar names, found without comparing every name with every other.

If two texts differ in at most two single-character edits, then of three parts of one text at least one stands unchanged in the
other, at most two places away. So each name is filed under its parts, and looked up by
the pieces of other names that could be such a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.functions.text import blank_to_null

EDITS = 2
PARTS = EDITS + 1


def comparable_name(c) -> Column:
    """A name in lower case, trimmed, with single spaces; NULL if nothing is left."""
    return blank_to_null(F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " ")))


def _parts(names: DataFrame, shift: int) -> DataFrame:
    """(``name``, ``length``, ``part``, ``text``): what stands where names of ``length`` have each of their parts.

    With ``shift`` 0, these are the parts of the name itself; else the pieces up to ``shift`` places beside those
    of all names up to ``shift`` characters shorter or longer. A name's rows differ from one another.
    """
    own = F.length("name")

    def pieces(length: Column, part: Column) -> Column:
        first, end = (F.floor(length * (part + n) / PARTS).cast("int") + 1 for n in (0, 1))
        places = F.filter(F.sequence(F.lit(-shift), F.lit(shift)), lambda by: (end > first) & (first + by >= 1) & (end + by <= own + 1))
        return F.transform(places, lambda by: F.struct(length.alias("length"), part.alias("part"), F.substring(
            "name", first + by, end - first).alias("text")))

    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    found = F.flatten(F.transform(F.sequence(own - shift, own + shift), lambda length: F.flatten(
        F.transform(parts, lambda part: pieces(length, part)))))
    return names.select("name", F.inline(F.array_distinct(found)))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(``left``, ``right``, ``distance``): all pairs of names from both tables' column ``name`` that are alike.

    They are alike if at most two single characters have to be added, removed or replaced, and at most one for every five characters of the
    longer name. Each distinct pair comes once.
    """
    filed = _parts(right.select("name").where("name is not null").distinct(), 0).withColumnRenamed("name", "right")
    wanted = _parts(left.select("name").where("name is not null").distinct(), EDITS).withColumnRenamed("name", "left")
    pairs = wanted.join(filed, ["length", "part", "text"]).select("left", "right").distinct()
    distance = F.levenshtein("left", "right", EDITS)
    return (pairs.withColumn("distance", distance)
            .where((F.col("distance") >= 0) & (5 * F.col("distance") <= F.greatest(F.length("left"), F.length("right")))))

"""Aggregates over peers and boundary grants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.functions.text import fold, xml_escape

PREFIX_COLUMNS = ["PrimarySMTPAddress", "userPrincipalName", "ObjectGUID", "employeeNumber", "enabled",
                  "DistinguishedName", "department", "company", "city", "Notes", "OPRecipientType"]


def peer_items(peers: DataFrame) -> Column:
    """One list item per peer: '| ' + name + ' ' + wave with two decimals (or
    nothing); '&', '<' and '>' XML-escaped; a NULL name gives no item."""
    return F.concat(F.lit("| "), xml_escape(F.col("_name")), F.lit(" "),
                    F.coalesce(F.col("_pw").cast("string"), F.lit("")))


def peer_lists(peers: DataFrame, list_name: str, count_name: str) -> DataFrame:
    """Per (user, own wave): the distinct items sorted and concatenated, first
    character removed (NULL when none), and the distinct peer names counted.

    The list is one value per user, as long as the user's distinct peers.
    """
    item = F.struct(peer_items(peers).alias("item"), F.col("_name").alias("name"))
    lists = peers.groupBy("_u", "_w").agg(F.collect_set(F.when(F.col("_name").isNotNull(), item)).alias("_peers"))
    text = F.substr(F.array_join(F.sort_array("_peers.item"), ""), F.lit(2))
    return lists.select("_u", "_w", F.when(F.size("_peers") > 0, text).alias(list_name), peer_counts("_peers.name").alias(count_name))


def peer_counts(names: str) -> Column:
    """Distinct principal names in the list of a user's peers.

    Counted in the list, which has a name once for each wave: a distinct count beside it would make a group of every single peer first.
    """
    return F.size(F.array_distinct(names)).cast("bigint")


def boundary_counts(boundary: DataFrame, owners: DataFrame, waves: DataFrame) -> DataFrame:
    """Count grant rows per outsider, grouped by its descriptive columns.

    Grants are summed per outsider first, then joined to the outsider's user,
    mailbox and wave rows; each repeated row multiplies the count. Texts that differ in
    case or trailing spaces only form one group, shown in their smallest spelling.
    """
    per = boundary.groupBy("_o", "ConnectionType").agg(F.sum("_n").alias("_n"))
    joined = (per.join(owners, per["_o"] == owners["_uk"])
              .join(waves, per["_o"] == waves["_wk"], "left"))
    texts = [c for c in PREFIX_COLUMNS if c != "enabled"]
    return (joined.groupBy(*[fold(c).alias(f"_k_{c}") for c in texts], "enabled", "ConnectionType", "Wave")
            .agg(F.sum("_n").cast("bigint").alias("ConnectionCount"), *[F.min(c).alias(c) for c in texts])
            .select(*PREFIX_COLUMNS, "ConnectionType", "ConnectionCount", "Wave"))

"""The delegation graph: users as nodes, delegate grants as edges.

Edges are FullAccess or SendOnBehalf grants whose target and trustee are both
users of the master (GUIDs compared trimmed and ignoring case). The graph is
only ever held as edge and label DataFrames; iterative algorithms checkpoint
into the shared folder to keep plans short and recovery cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.text import fold_trim
from waveplan.operators.filters import DELEGATE_RIGHTS, delegate_grants
from waveplan.operators.packing import number_rows
from waveplan.session import cut_lineage


def user_keys(users: DataFrame) -> DataFrame:
    """Distinct folded GUIDs of master users, column ``_k``."""
    return users.select(fold_trim("ObjectGUID").alias("_k")).where(F.col("_k").isNotNull()).distinct()


def grant_pairs(grants: DataFrame, *measures) -> DataFrame:
    """One row per (``t`` target, ``r`` trustee), both folded, with the aggregates ``measures``.

    A hub's many grant rows shrink to its pairs in every task, before any join
    sees them; rows without either end are left out.
    """
    ends = grants.withColumns({"t": fold_trim("TargetObjectGUID"), "r": fold_trim("TrusteeObjectGUID")})
    return ends.where(F.col("t").isNotNull() & F.col("r").isNotNull()).groupBy("t", "r").agg(*measures)


def between_users(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """The pairs whose two ends are both master users."""
    keys = user_keys(users)
    return (pairs.join(keys.withColumnRenamed("_k", "t"), "t", "left_semi")
            .join(keys.withColumnRenamed("_k", "r"), "r", "left_semi"))


def edge_weights(grants: DataFrame, users: DataFrame, rights=DELEGATE_RIGHTS) -> DataFrame:
    """Delegate edges between master users as (``t``, ``r``, ``n`` grant rows)."""
    return between_users(grant_pairs(delegate_grants(grants, rights), F.count(F.lit(1)).alias("n")), users)


def numbered_users(users: DataFrame) -> DataFrame:
    """Master users numbered in the order of their keys: (``_k``, ``id``).

    Jobs that pass over the graph many times shuffle these numbers instead of GUIDs; the smallest
    number of a group stands for its smallest key.
    """
    return cut_lineage(number_rows(user_keys(users), "_k").select("_k", F.col("_rank").alias("id")))


def numbered_edges(grants: DataFrame, numbers: DataFrame, rights=DELEGATE_RIGHTS) -> DataFrame:
    """``edge_weights`` with the users' ``numbers`` as ``t`` and ``r``."""
    pairs = grant_pairs(delegate_grants(grants, rights), F.count(F.lit(1)).alias("n"))
    for end in ("t", "r"):
        pairs = pairs.join(numbers.select(F.col("_k").alias(end), "id"), end).drop(end).withColumnRenamed("id", end)
    return pairs


def with_keys(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the users' keys instead of their numbers in ``columns``."""
    for column in columns:
        rows = rows.join(numbers.select(F.col("id").alias(column), "_k"), column).drop(column).withColumnRenamed("_k", column)
    return rows


def links(weights: DataFrame) -> DataFrame:
    """Both directions of every non-self edge as (``u``, ``p`` peer, ``n``)."""
    e = weights.where(F.col("t") != F.col("r"))
    both = (e.select(F.col("t").alias("u"), F.col("r").alias("p"), "n")
            .unionByName(e.select(F.col("r").alias("u"), F.col("t").alias("p"), "n")))
    return both.groupBy("u", "p").agg(F.sum("n").alias("n"))


def user_pairs(weights: DataFrame) -> DataFrame:
    """Each pair of linked users once, as (``a``, ``b``) with b < a."""
    e = weights.where(F.col("t") != F.col("r"))
    return (e.select(F.greatest("t", "r").alias("a"), F.least("t", "r").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest
    neighbour-or-self. Edges are (a, b) with b < a, undirected."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    # Written out, the smallest neighbours are a plain side of the join, so that a hub's edges can be split among tasks.
    m = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    bigger = both.where(F.col("v") > F.col("u")).join(m, "u")
    return bigger.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = cut_lineage(edges.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")))
    smaller = edges.join(m, edges["a"] == m["u"])
    out = (smaller.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
           .unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return out.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's root: no node is
    both a leaf and a root, and no leaf has two roots. One grouped pass."""
    roles = (edges.select(F.col("a").alias("n"), F.col("b").alias("root"))
             .unionByName(edges.select(F.col("b").alias("n"), F.lit(None).alias("root"))))
    per_node = roles.groupBy("n").agg(F.count_distinct("root").alias("roots"),
                                      F.max(F.col("root").isNull()).alias("is_root"))
    bad = per_node.where((F.col("roots") > 1) | ((F.col("roots") == 1) & F.col("is_root")))
    return bad.limit(1).count() == 0


def component_roots(edges: DataFrame) -> DataFrame:
    """(``a`` node, ``b`` the smallest node of its component) for every node that is not the smallest itself.

    ``edges`` holds pairs (``a``, ``b``) with b < a. Alternating large-star and
    small-star steps (Kiveris et al., 2014) turn each component into a star
    around its smallest node in O(log^2 n) rounds, each a handful of shuffles
    over the edge list; rounds stop once every component is a star.
    """
    edges = cut_lineage(edges)
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def connected_components(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Component of every node: the smallest node key reachable through edges.

    ``nodes`` has column ``_k``; the result has ``_k``, ``component`` and
    ``component_size``.
    """
    parent = component_roots(user_pairs(weights)).select(F.col("a").alias("_k"), F.col("b").alias("_root"))
    labelled = nodes.join(parent, "_k", "left").select("_k", F.coalesce("_root", "_k").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("_k", "component", "component_size")


def min_wave(waves: DataFrame) -> DataFrame:
    """Smallest planned wave per folded GUID: (``_k``, ``Wave``)."""
    return waves.groupBy(fold_trim("ObjectGUID").alias("_k")).agg(F.min("Wave").alias("Wave"))


def pick_most_voted(votes: DataFrame, key: str, wave: str = "Wave", count: str = "votes") -> DataFrame:
    """Per ``key``, the wave with most votes, ties to the smallest wave:
    (key, wave, count, total). ``max`` of (votes, -wave) is a partial aggregate."""
    best = F.max(F.struct(F.col(count).alias("v"), (-F.col(wave)).alias("neg")))
    return (votes.groupBy(key)
            .agg(best.alias("_best"), F.sum(count).alias("total_votes"))
            .select(key, (-F.col("_best.neg")).cast("decimal(3,2)").alias(wave),
                    F.col("_best.v").alias(count), "total_votes"))

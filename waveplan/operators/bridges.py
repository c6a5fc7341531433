"""Edges that alone hold a component of a graph together.

A spanning forest holds every such edge. All other edges get random labels, and a forest edge is on a
closed chain exactly if the labels at the nodes on one side of it don't cancel out. To add up the nodes
on one side, each tree is walked around once, edge by edge; sums along these walks double their reach every
round, so rounds grow with the logarithm of the users, however deep a tree is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.operators.graph import component_roots
from waveplan.operators.packing import number_rows
from waveplan.session import cut_lineage


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``, b < a) that link every component without a closed chain.

    Every part takes its edge with the smallest hash to another part, and parts so linked become
    one; their number at least halves each round.
    """
    between = cut_lineage(edges.select("a", "b", F.col("a").alias("pa"), F.col("b").alias("pb")))
    taken = [edges.select("a", "b").limit(0)]
    while not between.isEmpty():
        edge = F.struct(F.xxhash64("a", "b").alias("order"), "a", "b", "pa", "pb").alias("edge")
        linked = cut_lineage(between.select(F.explode(F.array("pa", "pb")).alias("part"), edge)
                             .groupBy("part").agg(F.min("edge").alias("edge")).select("edge.*").distinct())
        taken.append(linked.select("a", "b"))
        parts = component_roots(linked.select(F.greatest("pa", "pb").alias("a"), F.least("pa", "pb").alias("b")).distinct())
        for end in ("pa", "pb"):
            renamed = parts.select(F.col("a").alias(end), F.col("b").alias("_to"))
            between = between.join(renamed, end, "left").withColumn(end, F.coalesce("_to", end)).drop("_to")
        between = cut_lineage(between.where(F.col("pa") != F.col("pb")))
    return reduce(DataFrame.unionByName, taken)


def _sums_from(steps: DataFrame) -> DataFrame:
    """For every step of the walks, the sums of ``nodes`` and ``labels`` from it to its walk's end.

    ``steps``: ``id``, ``next`` (NULL at the end), ``nodes``, ``labels``.
    """
    while True:
        ahead = steps.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("nodes").alias("_nodes"),
                             F.col("labels").alias("_labels"))
        steps = cut_lineage(steps.join(ahead, "next", "left").select(
            "id", F.col("_next").alias("next"), (F.col("nodes") + F.coalesce("_nodes", F.lit(0))).alias("nodes"),
            F.col("labels").bitwiseXOR(F.coalesce("_labels", F.lit(0))).alias("labels")))
        if steps.where(F.col("next").isNotNull()).isEmpty():
            return steps


def bridges(edges: DataFrame) -> DataFrame:
    """The edges (``a``, ``b``, distinct, b < a) without which their component falls apart.

    Adds ``component`` (its smallest node), and how many nodes either part would hold: ``side_a``, ``side_b``.
    """
    edges = cut_lineage(edges)
    forest = cut_lineage(spanning_forest(edges))
    roots = component_roots(edges).select(F.col("a").alias("node"), F.col("b").alias("component"))
    sizes = cut_lineage(roots.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("size")))

    # A walk steps along every forest edge once in either direction; steps are numbered by the node they leave.
    steps = cut_lineage(number_rows(forest.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                                                    F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
                                                  .alias("s")).select("s.*"), "u", "v"))
    others = edges.join(forest, ["a", "b"], "left_anti").withColumn("label", F.xxhash64("a", "b"))
    labels = (others.select(F.explode(F.array("a", "b")).alias("node"), "label")
              .groupBy("node").agg(F.bit_xor("label").alias("label")))
    nodes = cut_lineage(steps.groupBy(F.col("u").alias("node")).agg(F.min("_rank").alias("first"), F.max("_rank").alias("last"))
                        .join(labels, "node", "left").join(roots, "node", "left")
                        .select("node", "first", "last", F.coalesce("label", F.lit(0)).alias("label"),
                                F.coalesce("component", "node").alias("component")))

    def node(end: str) -> DataFrame:
        return nodes.select(F.col("node").alias(end), F.struct("*").alias(f"n{end}"))

    pairs = cut_lineage(steps.groupBy(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
                        .agg(F.max(F.when(F.col("u") > F.col("v"), F.col("_rank"))).alias("from_a"),
                             F.max(F.when(F.col("u") < F.col("v"), F.col("_rank"))).alias("from_b"))
                        .join(node("a"), "a").join(node("b"), "b"))

    def step(own: str, back: str, left: str, reached: str) -> Column:
        """After coming to a node, the walk leaves by the edge after the one it came by; the root's last edge ends it."""
        is_root = F.col(f"{reached}.node") == F.col(f"{reached}.component")
        following = F.when(F.col(back) < F.col(f"{reached}.last"), F.col(back) + 1).when(~is_root, F.col(f"{reached}.first"))
        counted = F.col(own) == F.col(f"{left}.first")  # each node counts at one of the steps that leave it
        return F.struct(F.col(own).alias("id"), following.alias("next"), counted.cast("long").alias("nodes"),
                        F.when(counted, F.col(f"{left}.label")).otherwise(0).alias("labels"))

    walk = pairs.select(F.explode(F.array(step("from_a", "from_b", "na", "nb"), step("from_b", "from_a", "nb", "na"))).alias("s"))
    walked = cut_lineage(walk.select("s.*"))
    sums = _sums_from(walked).drop("next").join(walked.select("id", F.col("nodes").alias("own"), F.col("labels").alias("own_label")), "id")
    after = cut_lineage(sums.select("id", (F.col("nodes") - F.col("own")).alias("nodes"),
                                    F.col("labels").bitwiseXOR(F.col("own_label")).alias("labels")))

    def sums_after(step_id: str) -> DataFrame:
        return after.select(F.col("id").alias(step_id), F.struct("nodes", "labels").alias(f"after_{step_id}"))

    found = pairs.join(sums_after("from_a"), "from_a").join(sums_after("from_b"), "from_b").where(
        F.col("after_from_a.labels") == F.col("after_from_b.labels"))
    # Between the two steps along an edge, the walk is on the far side of it.
    ahead = F.col("after_from_a.nodes") - F.col("after_from_b.nodes")
    side_b = F.when(ahead > 0, ahead).otherwise(F.col("size") + ahead)
    return (found.select("a", "b", F.col("na.component").alias("component"), "after_from_a", "after_from_b").join(sizes, "component")
            .select("a", "b", "component", (F.col("size") - side_b).alias("side_a"), side_b.alias("side_b")))

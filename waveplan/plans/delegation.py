"""Delegation graph reports: pairs, mutual and two-hop delegations,
components, wave conflicts and wave suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waveplan.functions.text import eq_ci, fold_trim
from waveplan.operators.balance import balanced_waves, outside_peers
from waveplan.operators.bridges import bridges
from waveplan.operators.filters import ONPREM_ORG, delegate_grants
from waveplan.operators.graph import (
    between_users, connected_components, edge_weights, grant_pairs, links, min_wave, numbered_edges, numbered_users, pick_most_voted,
    user_keys, user_pairs, with_keys,
)
from waveplan.operators.reach import reach_counts
from waveplan.session import cut_lineage, job_warehouse
from waveplan.sources.staging import VersionedTable
from waveplan.sources.tables import Tables


def delegation_pairs_from(grants: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (target, trustee) pairs of known users over grants of any right."""
    pairs = grant_pairs(grants, F.array_join(F.sort_array(F.collect_set("PermissionType")), ",").alias("rights"),
                        F.count(F.lit(1)).alias("grant_rows"),
                        F.max(fold_trim("AssignmentType") == "direct").alias("direct"))
    return between_users(pairs, users).select(
        F.col("t").alias("target_guid"), F.col("r").alias("trustee_guid"), "rights", "grant_rows", "direct",
        (F.col("t") == F.col("r")).alias("self"))


def delegation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delegation_pairs_from(t.grants, t.user_master)


def mutual_delegations_from(grants: DataFrame, users: DataFrame, waves: DataFrame) -> DataFrame:
    """Pairs of users each holding a delegate right on the other's mailbox."""
    e = edge_weights(grants, users).where(F.col("t") != F.col("r")).select("t", "r")
    back = e.select(F.col("t").alias("r"), F.col("r").alias("t"))
    mutual = e.join(back, ["t", "r"], "left_semi").where(F.col("r") < F.col("t"))
    w = min_wave(waves)
    wa = w.select(F.col("_k").alias("user_a"), F.col("Wave").alias("wave_a"))
    wb = w.select(F.col("_k").alias("user_b"), F.col("Wave").alias("wave_b"))
    pairs = mutual.select(F.col("r").alias("user_a"), F.col("t").alias("user_b"))
    j = pairs.join(wa, "user_a", "left").join(wb, "user_b", "left")
    same = F.col("wave_a").isNotNull() & F.col("wave_b").isNotNull() & (F.col("wave_a") == F.col("wave_b"))
    return j.select("user_a", "user_b", "wave_a", "wave_b", (~same).alias("split"))


def mutual_delegations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return mutual_delegations_from(t.grants, t.user_master, t.wave_members)


def two_hop_delegates_from(grants: DataFrame, users: DataFrame) -> DataFrame:
    """(target, trustee) pairs joined only through an intermediate delegate.

    Edges u->v mean u is trustee on v's mailbox. Each path trustee->m->target
    is one join row on m; adaptive execution splits the join partition of a
    hub m with many edges.
    """
    e = edge_weights(grants, users).where(F.col("t") != F.col("r")).select("t", "r")
    first = e.select(F.col("r").alias("trustee_guid"), F.col("t").alias("m"))
    second = e.select(F.col("r").alias("m"), F.col("t").alias("target_guid"))
    paths = first.join(second, "m").where(F.col("trustee_guid") != F.col("target_guid"))
    direct = e.select(F.col("t").alias("target_guid"), F.col("r").alias("trustee_guid"))
    return (paths.groupBy("target_guid", "trustee_guid").agg(F.count(F.lit(1)).alias("via_count"))
            .join(direct, ["target_guid", "trustee_guid"], "left_anti")
            .select("target_guid", "trustee_guid", "via_count"))


def two_hop_delegates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return two_hop_delegates_from(t.grants, t.user_master)


def delegation_components_from(grants: DataFrame, users: DataFrame) -> DataFrame:
    """Connected component of every master user in the delegate graph."""
    comps = connected_components(user_keys(users), edge_weights(grants, users))
    return comps.select(F.col("_k").alias("ObjectGUID"), "component", "component_size")


def delegation_components(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delegation_components_from(t.grants, t.user_master)


def component_bridges_from(grants: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs of users without whose delegation their component would fall into two parts, with both parts' sizes."""
    numbers = numbered_users(users)
    found = with_keys(bridges(user_pairs(numbered_edges(grants, numbers))), numbers, "a", "b", "component")
    return found.select(F.col("b").alias("user_a"), F.col("a").alias("user_b"), "component", F.col("side_b").alias("side_a"),
                        F.col("side_a").alias("side_b"))


def component_bridges(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return component_bridges_from(t.grants, t.user_master)


def delegation_reach_from(grants: DataFrame, users: DataFrame) -> DataFrame:
    """How many users have a chain of delegations of any length to each mailbox (estimated), and how many a direct one."""
    numbers = numbered_users(users)
    edges = numbered_edges(grants, numbers).where(F.col("t") != F.col("r")).select(F.col("r").alias("u"), F.col("t").alias("v"))
    return numbers.withColumnRenamed("id", "v").join(reach_counts(edges), "v", "left").select(
        F.col("_k").alias("ObjectGUID"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("direct", "reach")])


def delegation_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delegation_reach_from(t.grants, t.user_master)


def component_wave_conflicts_from(grants: DataFrame, users: DataFrame, waves: DataFrame) -> DataFrame:
    """Components of two or more users split over waves or only partly assigned."""
    comps = delegation_components_from(grants, users).where(F.col("component_size") >= 2)
    member_waves = waves.select(fold_trim("ObjectGUID").alias("ObjectGUID"), "Wave").distinct()
    j = comps.join(member_waves, "ObjectGUID", "left")
    per_member = j.groupBy("component", "ObjectGUID").agg(F.count("Wave").alias("_nw"))
    unassigned = (per_member.groupBy("component")
                  .agg(F.count(F.lit(1)).alias("size"), F.count(F.when(F.col("_nw") == 0, 1)).alias("unassigned")))
    wave_sets = j.groupBy("component").agg(F.sort_array(F.collect_set("Wave")).alias("waves"))
    out = unassigned.join(wave_sets, "component")
    conflict = (F.size("waves") >= 2) | ((F.size("waves") >= 1) & (F.col("unassigned") > 0))
    return out.where(conflict).select("component", "size", "waves", "unassigned")


def component_wave_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return component_wave_conflicts_from(t.grants, t.user_master, t.wave_members)


def suggest_wave_from_peers_from(grants: DataFrame, users: DataFrame, waves: DataFrame) -> DataFrame:
    """For unassigned users, the wave most voted for by their delegation peers."""
    planned = waves.select(fold_trim("ObjectGUID").alias("_k"))
    unassigned = user_keys(users).join(planned, "_k", "left_anti")
    peer_waves = waves.select(fold_trim("ObjectGUID").alias("p"), "Wave").distinct()
    ln = links(edge_weights(grants, users)).join(unassigned.withColumnRenamed("_k", "u"), "u", "left_semi")
    votes = ln.join(peer_waves, "p").groupBy("u", "Wave").agg(F.sum("n").alias("votes"))
    best = pick_most_voted(votes, "u")
    return best.select(F.col("u").alias("ObjectGUID"), F.col("Wave").alias("suggested_wave"),
                       F.col("votes").cast("bigint").alias("votes"),
                       F.col("total_votes").cast("bigint").alias("total_votes"))


def suggest_wave_from_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return suggest_wave_from_peers_from(t.grants, t.user_master, t.wave_members)


ROUNDS_PER_REWRITE = 8


def propagate_waves_from(grants: DataFrame, users: DataFrame, waves: DataFrame) -> DataFrame:
    """Spread planned waves through the delegation graph round by round, until a round assigns nobody.

    A user unassigned at the start of a round can only have assigned peers
    from the previous round (otherwise it would have been assigned then), so
    each round joins the links against the last round's assignments only. It
    writes just the users it assigns; every few rounds the links of
    assigned users are dropped and the rounds' results joined.
    """
    known = user_keys(users)
    start = cut_lineage(min_wave(waves).join(known, "_k", "left_semi").select(F.col("_k").alias("u"), "Wave"))
    open_links = cut_lineage(links(edge_weights(grants, users)).join(start, "u", "left_anti"))
    nobody = start.select("u", "Wave", F.lit(0).alias("round")).limit(0)
    assigned, recent, newest, number = nobody, nobody, start, 0
    while True:
        number += 1
        votes = (open_links.join(newest.select(F.col("u").alias("p"), "Wave"), "p").join(recent, "u", "left_anti")
                 .groupBy("u", "Wave").agg(F.sum("n").alias("votes")))
        newest = cut_lineage(pick_most_voted(votes, "u").select("u", "Wave", F.lit(number).alias("round")))
        if newest.isEmpty():
            return assigned.unionByName(recent).select(F.col("u").alias("ObjectGUID"), "Wave",
                                                       F.col("round").cast("int").alias("round"))
        recent = recent.unionByName(newest)
        if number % ROUNDS_PER_REWRITE == 0:
            open_links = cut_lineage(open_links.join(recent, "u", "left_anti"))
            assigned, recent = cut_lineage(assigned.unionByName(recent)), nobody


def propagate_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return propagate_waves_from(t.grants, t.user_master, t.wave_members)


SHARED_TYPES = ("sharedmailbox", "roommailbox")


def shared_mailbox_delegates_from(recipients: DataFrame, users: DataFrame, waves: DataFrame,
                                  grants: DataFrame, org: str = ONPREM_ORG) -> DataFrame:
    """Delegates of every on-premises shared or room mailbox, with both waves."""
    shared = (recipients.where(eq_ci("SourceOrganization", org)
                               & F.lower(F.rtrim("RecipientTypeDetails")).isin(*SHARED_TYPES))
              .groupBy(fold_trim("Guid").alias("mailbox_guid"))
              .agg(F.min("PrimarySmtpAddress").alias("mailbox_address")))
    u = (users.select(fold_trim("ObjectGUID").alias("delegate_guid"), "userPrincipalName")
         .groupBy("delegate_guid").agg(F.min("userPrincipalName").alias("delegate_upn")))
    g = (delegate_grants(grants)
         .select(fold_trim("TargetObjectGUID").alias("mailbox_guid"),
                 fold_trim("TrusteeObjectGUID").alias("delegate_guid"), "PermissionType")
         .where(F.col("mailbox_guid") != F.col("delegate_guid")))
    pairs = (g.groupBy("mailbox_guid", "delegate_guid")
             .agg(F.array_join(F.sort_array(F.collect_set("PermissionType")), ",").alias("rights"),
                  F.count(F.lit(1)).alias("grant_rows"))
             .join(shared, "mailbox_guid").join(u, "delegate_guid"))
    w = min_wave(waves)
    j = (pairs.join(w.select(F.col("_k").alias("mailbox_guid"), F.col("Wave").alias("mailbox_wave")),
                    "mailbox_guid", "left")
         .join(w.select(F.col("_k").alias("delegate_guid"), F.col("Wave").alias("delegate_wave")),
               "delegate_guid", "left"))
    same = F.coalesce(F.col("mailbox_wave") == F.col("delegate_wave"), F.lit(False))
    return j.select("mailbox_guid", "mailbox_address", "delegate_guid", "delegate_upn", "mailbox_wave",
                    "delegate_wave", same.alias("same_wave"), "rights", "grant_rows")


def shared_mailbox_delegates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return shared_mailbox_delegates_from(t.recipients, t.user_master, t.wave_members, t.grants)


def top_connected_mailboxes_from(grants: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """The k users sharing delegate grants with the most distinct other users."""
    w = edge_weights(grants, users).where(F.col("t") != F.col("r"))
    peers = links(w).groupBy(F.col("u").alias("_k")).agg(F.count(F.lit(1)).alias("peers"))
    as_target = w.groupBy(F.col("t").alias("_k")).agg(F.sum("n").alias("grants_as_target"))
    as_trustee = w.groupBy(F.col("r").alias("_k")).agg(F.sum("n").alias("grants_as_trustee"))
    top = peers.orderBy(F.col("peers").desc(), F.col("_k").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("peers").desc(), F.col("_k").asc())).cast("int"))
    upn = (users.select(fold_trim("ObjectGUID").alias("_k"), "userPrincipalName")
           .groupBy("_k").agg(F.min("userPrincipalName").alias("userPrincipalName")))
    zero = F.lit(0).cast("bigint")
    return (ranked.join(upn, "_k", "left").join(as_target, "_k", "left").join(as_trustee, "_k", "left")
            .select("rank", F.col("_k").alias("ObjectGUID"), "userPrincipalName", "peers",
                    F.coalesce("grants_as_target", zero).cast("bigint").alias("grants_as_target"),
                    F.coalesce("grants_as_trustee", zero).cast("bigint").alias("grants_as_trustee"))
            .orderBy("rank"))


def top_connected_mailboxes(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_connected_mailboxes_from(t.grants, t.user_master, k)


def _memberships(users: DataFrame, waves: DataFrame) -> DataFrame:
    m = waves.select(fold_trim("ObjectGUID").alias("_k"), "Wave").distinct()
    return m.join(user_keys(users), "_k", "left_semi")


def wave_boundary_counts_from(grants: DataFrame, users: DataFrame, waves: DataFrame) -> DataFrame:
    """Per wave: members, grants inside it, grants crossing it and the outside users reached."""
    m = _memberships(users, waves)
    w = edge_weights(grants, users)
    t_in = w.join(m.select(F.col("_k").alias("t"), "Wave"), "t").withColumn("_ti", F.lit(True))
    r_in = w.join(m.select(F.col("_k").alias("r"), "Wave"), "r").withColumn("_ri", F.lit(True))
    j = t_in.join(r_in, ["t", "r", "Wave", "n"], "full_outer")
    both = F.col("_ti").isNotNull() & F.col("_ri").isNotNull()
    outsider = F.when(F.col("_ri").isNull(), F.col("r")).when(F.col("_ti").isNull(), F.col("t"))
    counts = (j.groupBy("Wave")
              .agg(F.sum(F.when(both, F.col("n"))).alias("internal_grants"),
                   F.sum(F.when(~both, F.col("n"))).alias("crossing_grants"),
                   F.count_distinct(outsider).alias("outside_users")))
    members = m.groupBy("Wave").agg(F.count(F.lit(1)).alias("members"))
    all_waves = waves.select("Wave").distinct()
    zero = F.lit(0).cast("bigint")
    return (all_waves.join(members, "Wave", "left").join(counts, "Wave", "left")
            .select("Wave", *[F.coalesce(c, zero).cast("bigint").alias(c)
                              for c in ("members", "internal_grants", "crossing_grants", "outside_users")]))


def wave_boundary_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return wave_boundary_counts_from(t.grants, t.user_master, t.wave_members)


def wave_dependency_matrix_from(grants: DataFrame, users: DataFrame, waves: DataFrame) -> DataFrame:
    """Delegate grants between every pair of waves, unassigned (NULL) included."""
    m = _memberships(users, waves)
    w = edge_weights(grants, users)
    j = (w.join(m.select(F.col("_k").alias("t"), F.col("Wave").alias("target_wave")), "t", "left")
         .join(m.select(F.col("_k").alias("r"), F.col("Wave").alias("trustee_wave")), "r", "left"))
    return (j.groupBy("target_wave", "trustee_wave")
            .agg(F.sum("n").cast("bigint").alias("grants"), F.count(F.lit(1)).alias("pairs")))


def wave_dependency_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return wave_dependency_matrix_from(t.grants, t.user_master, t.wave_members)


DEFAULT_WAVE_CAP = 500


def pack_components_into_waves_from(grants: DataFrame, users: DataFrame, cap: int = DEFAULT_WAVE_CAP) -> DataFrame:
    """A wave plan that never splits a delegation component, packed first fit under ``cap`` users."""
    from waveplan.operators.packing import assign_waves, first_fit_ranges, rank_components
    if cap < 1:
        raise ValueError("cap must be at least 1")
    members = cut_lineage(delegation_components_from(grants, users))
    comps = members.select("component", "component_size").distinct()
    # One row per distinct size: at most sqrt(2 N) rows for N users.
    histogram = [(r["component_size"], r["n"]) for r in
                 comps.groupBy("component_size").agg(F.count(F.lit(1)).alias("n")).collect()]
    placed = assign_waves(rank_components(comps), first_fit_ranges(histogram, cap))
    return (members.join(placed.select("component", "proposed_wave"), "component")
            .select("ObjectGUID", "proposed_wave", "component", "component_size"))


def pack_components_into_waves(spark: SparkSession, base_dir: str, cap: int = DEFAULT_WAVE_CAP) -> DataFrame:
    t = Tables(spark, base_dir)
    return pack_components_into_waves_from(t.grants, t.user_master, cap)


def balanced_wave_plan(spark: SparkSession, base_dir: str, cap: int = DEFAULT_WAVE_CAP,
                       warehouse: str | None = None) -> DataFrame:
    """A wave plan that separates few delegation pairs, and splits components too large for a wave.

    The plan is stored as a new version of the ``balanced_wave_plan`` table. Its ``pairs`` folder
    reports how many pairs there are and how many of them the plan separates.
    """
    t = Tables(spark, base_dir)
    numbers = numbered_users(t.user_master)
    peers = cut_lineage(links(numbered_edges(t.grants, numbers)).select("u", "p"))
    plan = outside_peers(peers, balanced_waves(numbers.select(F.col("id").alias("_k")), peers, cap))
    plan = with_keys(plan.withColumnRenamed("_k", "ObjectGUID"), numbers, "ObjectGUID").select(
        "ObjectGUID", F.col("wave").alias("proposed_wave"), F.col("outside").alias("outside_peers"))
    table = VersionedTable(spark, "balanced_wave_plan", warehouse or job_warehouse(spark, base_dir, "balanced_wave_plan"))

    def report(path: str) -> None:
        crossing = F.expr("coalesce(sum(outside_peers), 0) div 2").alias("crossing_pairs")
        (spark.read.parquet(f"{path}/data").agg(F.lit(peers.count() // 2).alias("pairs"), crossing)
         .write.mode("errorifexists").parquet(f"{path}/pairs"))

    return table.read(version=table.write(plan, before_commit=report))


def delegation_component_sizes_from(grants: DataFrame, users: DataFrame) -> DataFrame:
    """How many delegation components of each size there are, and the users in them.

    Planners use it to see whether the graph falls apart into small groups
    that fit a wave or holds a few large components that must be split by hand.
    """
    comps = delegation_components_from(grants, users).select("component", "component_size").distinct()
    return (comps.groupBy("component_size")
            .agg(F.count(F.lit(1)).alias("components"))
            .select("component_size", "components", (F.col("component_size") * F.col("components")).alias("users"))
            .orderBy(F.col("component_size").desc()))


def delegation_component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return delegation_component_sizes_from(t.grants, t.user_master)

"""Results do not depend on input order, partitioning or the case of GUIDs."""

from pyspark.sql import functions as F

from waveplan.operators.normalize import normalize_mailbox_stats
from waveplan.plans.delegation import delegation_components_from, two_hop_delegates_from
from waveplan.plans.reports import candidate_list_from, top_targets_from, top_trustees_from, wave_outsiders_from
from waveplan.sources.tables import Tables


def shuffled(df, seed):
    return df.repartition(7).orderBy(F.rand(seed)).repartition(3)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_ignore_input_order_and_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    g, u, w, r = t.grants, t.user_master, t.wave_members, t.recipients
    gs, us, ws, rs = (shuffled(x, i) for i, x in enumerate([g, u, w, r]))
    assert rows(top_targets_from(g, u)) == rows(top_targets_from(gs, us))
    assert rows(top_trustees_from(g, u)) == rows(top_trustees_from(gs, us))
    assert rows(wave_outsiders_from(r, u, w, g)) == rows(wave_outsiders_from(rs, us, ws, gs))
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, "EMD")
    assert rows(candidate_list_from(r, u, stats, w, g)) == rows(candidate_list_from(rs, us, shuffled(stats, 9), ws, gs))


def test_graph_ignores_guid_case(spark, sf001):
    t = Tables(spark, sf001)
    upper = t.grants.withColumn("TargetObjectGUID", F.upper("TargetObjectGUID")).withColumn(
        "TrusteeObjectGUID", F.concat(F.upper("TrusteeObjectGUID"), F.lit(" ")))
    assert rows(delegation_components_from(t.grants, t.user_master)) == rows(
        delegation_components_from(shuffled(upper, 4), t.user_master))
    assert rows(two_hop_delegates_from(t.grants, t.user_master)) == rows(two_hop_delegates_from(upper, t.user_master))


def test_top_target_counts_ignore_guid_case(spark, sf001):
    t = Tables(spark, sf001)
    upper = t.grants.withColumn("TargetObjectGUID", F.upper("TargetObjectGUID"))
    a = {r["TargetObjectGUID"].lower(): r["TrusteeCount"] for r in top_targets_from(t.grants, t.user_master).collect()}
    b = {r["TargetObjectGUID"].lower(): r["TrusteeCount"] for r in top_targets_from(upper, t.user_master).collect()}
    assert a == b

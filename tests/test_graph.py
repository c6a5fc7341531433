"""Delegation graph jobs against brute-force versions on small random graphs.

Rows built here are made up for the test.
"""

import random
from collections import defaultdict
from decimal import Decimal

from helpers import frame
from waveplan.operators.graph import numbered_edges, numbered_users, with_keys
from waveplan.plans.delegation import (
    delegation_components_from, pack_components_into_waves_from, propagate_waves_from,
)
from waveplan.plans.permissions import grant_hierarchy_roots_from


def graph_tables(spark, n_users, edges, waves=()):
    users = frame(spark, "user_master", [{"ID": i, "ObjectGUID": f"U{i:03d}", "SourceOrganization": "c"}
                                         for i in range(n_users)])
    grants = frame(spark, "grants", [
        {"PermissionIdentity": i, "AssignmentType": "Direct", "PermissionType": p, "SourceExchangeOrganization": "EMD",
         "TargetDistinguishedName": "CN=t", "TargetObjectGUID": f"u{t:03d} ", "TargetRecipientType": "UserMailbox",
         "TargetRecipientTypeDetails": "UserMailbox", "TrusteeIdentity": "x",
         "TrusteeObjectGUID": None if r is None else f"U{r:03d}"}
        for i, (t, r, p) in enumerate(edges)])
    wm = frame(spark, "wave_members", [{"Wave": Decimal(w), "ObjectGUID": f"u{u:03d}"} for u, w in waves])
    return users, grants, wm


def random_graph(rng, n, m):
    rights = ["FullAccess", "SendOnBehalf", "SendAs"]
    return [(rng.randrange(n), rng.choice([None] + list(range(n))), rng.choice(rights)) for _ in range(m)]


def brute_components(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for t, r, p in edges:
        if r is not None and p != "SendAs":
            parent[find(t)] = find(r)
    groups = defaultdict(list)
    for u in range(n):
        groups[find(u)].append(u)
    out = {}
    for members in groups.values():
        root = min(f"u{u:03d}" for u in members)
        for u in members:
            out[f"u{u:03d}"] = (root, len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(3)
    for n, m in [(12, 8), (30, 25), (40, 60)]:
        edges = random_graph(rng, n, m)
        users, grants, _ = graph_tables(spark, n, edges)
        got = {r["ObjectGUID"]: (r["component"], r["component_size"])
               for r in delegation_components_from(grants, users).collect()}
        assert got == brute_components(n, edges)


def test_long_chain_converges(spark):
    n = 64
    edges = [(i, i + 1, "FullAccess") for i in range(n - 1)]
    users, grants, _ = graph_tables(spark, n, edges)
    got = {r["component"] for r in delegation_components_from(grants, users).collect()}
    assert got == {"u000"}


def brute_propagate(n, edges, waves):
    links = defaultdict(list)
    for t, r, p in edges:
        if r is not None and p != "SendAs" and t != r:
            links[t].append(r)
            links[r].append(t)
    held = {}
    for u, w in waves:
        held[u] = min(held.get(u, Decimal(w)), Decimal(w))
    out, rnd = {}, 0
    while True:
        rnd += 1
        start = dict(held)
        new = {}
        for u in range(n):
            if u in start:
                continue
            votes = defaultdict(int)
            for p in links[u]:
                if p in start:
                    votes[start[p]] += 1
            if votes:
                new[u] = min(votes, key=lambda w: (-votes[w], w))
        if not new:
            return out
        for u, w in new.items():
            held[u] = w
            out[f"u{u:03d}"] = (w, rnd)


def test_propagation_matches_round_by_round_rule(spark):
    rng = random.Random(11)
    n = 30
    edges = random_graph(rng, n, 35)
    waves = [(rng.randrange(n), rng.choice(["1.00", "2.50", "3.00"])) for _ in range(5)]
    users, grants, wm = graph_tables(spark, n, edges, waves)
    got = {r["ObjectGUID"]: (r["Wave"], r["round"]) for r in propagate_waves_from(grants, users, wm).collect()}
    assert got == brute_propagate(n, edges, waves)


def test_packing_never_splits_and_respects_cap(spark):
    rng = random.Random(5)
    n = 40
    edges = random_graph(rng, n, 30)
    users, grants, _ = graph_tables(spark, n, edges)
    rows = pack_components_into_waves_from(grants, users, cap=7).collect()
    by_comp = defaultdict(set)
    load = defaultdict(int)
    comps = defaultdict(set)
    for r in rows:
        by_comp[r["component"]].add(r["proposed_wave"])
        load[r["proposed_wave"]] += 1
        comps[r["proposed_wave"]].add(r["component"])
    assert all(len(w) == 1 for w in by_comp.values())
    assert all(load[w] <= 7 or len(comps[w]) == 1 for w in load)


def test_hierarchy_roots_follow_parent_chains(spark):
    # identity: parent; 6 has two parents; 7 -> 8 -> 7 loops; 10's parent has no row;
    # 12 has a row without a parent and one with parent 2.
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: [1, 2], 7: 8, 8: 7, 9: 6, 10: 99, 11: 5, 12: [None, 2], 13: 12}
    rows = []
    for p, q in parents.items():
        for parent in (q if isinstance(q, list) else [q]):
            rows.append({"PermissionIdentity": p, "ParentPermissionIdentity": parent})
    rows.append({"PermissionIdentity": 3, "ParentPermissionIdentity": 2})
    grants = frame(spark, "grants", rows)
    got = {r["permission_id"]: (r["root_id"], r["depth"]) for r in grant_hierarchy_roots_from(grants).collect()}
    assert got == {2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (1, 4), 11: (1, 5), 6: (None, None),
                   7: (None, None), 8: (None, None), 9: (None, None), 10: (99, 1), 12: (1, 2), 13: (1, 3)}


def test_component_sizes_add_up(spark):
    from waveplan.plans.delegation import delegation_component_sizes_from
    rng = random.Random(8)
    edges = random_graph(rng, 25, 15)
    users, grants, _ = graph_tables(spark, 25, edges)
    rows = delegation_component_sizes_from(grants, users).collect()
    want = defaultdict(int)
    for root, size in set(brute_components(25, edges).values()):
        want[size] += 1
    assert {r["component_size"]: r["components"] for r in rows} == dict(want)
    assert sum(r["users"] for r in rows) == 25


def test_wave_prediction_not_below_baseline(spark, sf001):
    from waveplan.plans.predict import wave_prediction_accuracy
    r = wave_prediction_accuracy(spark, sf001).first()
    assert r["heldout_accuracy"] >= r["department_accuracy"]
    assert r["heldout_accuracy"] >= r["batch_accuracy"] - 0.02 > 0.3


def test_numbers_stand_for_users_in_the_order_of_their_keys(spark):
    users, grants, _ = graph_tables(spark, 30, [(3, 7, "FullAccess"), (3, 7, "SendOnBehalf"), (9, None, "FullAccess"), (29, 0, "SendAs")])
    numbers = numbered_users(users.unionByName(users))
    assert [r["_k"] for r in numbers.orderBy("id").collect()] == [f"u{i:03d}" for i in range(30)]
    edges = numbered_edges(grants, numbers)
    assert dict(edges.dtypes) == {"t": "bigint", "r": "bigint", "n": "bigint"}
    assert [tuple(r) for r in with_keys(edges, numbers, "t", "r").select("t", "r", "n").collect()] == [("u003", "u007", 2)]

"""Bridges and reach against plain searches on small random graphs. All users and grants are made up for the test."""

import random
from collections import defaultdict

import pytest

from test_graph import graph_tables, random_graph
from waveplan.plans.delegation import component_bridges_from, delegation_reach_from


def reachable(start, neighbours, without=frozenset()):
    seen, waiting = {start}, [start]
    while waiting:
        u = waiting.pop()
        for v in neighbours[u]:
            if v not in seen and frozenset((u, v)) != without:
                seen.add(v)
                waiting.append(v)
    return seen


def by_removal(edges):
    """Each pair is taken out in turn."""
    neighbours = defaultdict(set)
    for t, r, right in edges:
        if r is not None and r != t and right != "SendAs":
            neighbours[t].add(r)
            neighbours[r].add(t)
    found = set()
    for u in list(neighbours):
        for v in neighbours[u]:
            if u < v:
                side = reachable(u, neighbours, frozenset((u, v)))
                if v not in side:
                    other = reachable(v, neighbours, frozenset((u, v)))
                    found.add((f"u{u:03d}", f"u{v:03d}", f"u{min(side | other):03d}", len(side), len(other)))
    return found


def chain(n):
    return [(i, i + 1, "FullAccess") for i in range(n - 1)]


GRAPHS = [(60, random_graph(random.Random(5), 60, 75)), (90, chain(70) + [(3, 20, "SendOnBehalf")] + [(80, i, "FullAccess") for i in range(81, 90)]),
          (10, [])]


@pytest.mark.parametrize("n, edges", GRAPHS)
def test_bridges_are_the_pairs_whose_removal_splits_a_component(spark, n, edges):
    users, grants, _ = graph_tables(spark, n, edges + edges[:5])
    rows = component_bridges_from(grants, users).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == by_removal(edges)


@pytest.mark.parametrize("n, edges", [(200, random_graph(random.Random(8), 200, 330)), (12, chain(9) + [(0, 0, "FullAccess")])])
def test_reach_is_near_the_true_number(spark, n, edges):
    users, grants, _ = graph_tables(spark, n, edges + edges)
    sources = defaultdict(set)
    for t, r, right in edges:
        if r is not None and r != t and right != "SendAs":
            sources[t].add(r)
    rows = {r["ObjectGUID"]: r for r in delegation_reach_from(grants, users).collect()}
    assert len(rows) == n
    for u in range(n):
        row, true = rows[f"u{u:03d}"], len(reachable(u, sources)) - 1
        assert row["direct"] == len(sources[u]) <= row["reach"] and (row["reach"] == 0) == (true == 0)
        assert abs(row["reach"] - true) <= max(2, 0.1 * true)


def test_users_who_all_reach_one_another_are_counted_exactly(spark):
    n = 2500
    users, grants, _ = graph_tables(spark, n, [(0, i, "FullAccess") for i in range(1, n)] + [(i, 0, "FullAccess") for i in range(1, n)])
    assert {r["reach"] for r in delegation_reach_from(grants, users).collect()} == {n - 1}

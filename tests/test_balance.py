"""Balanced waves: the bounds that a plan must keep, counted in plain Python on made-up graphs."""

import random

import pytest

from waveplan.operators.balance import balanced_waves, outside_peers, swapped, tie_order


def check_plan(spark, users, pairs, cap):
    both = [(a, b) for a, b in pairs] + [(b, a) for a, b in pairs]
    keys = spark.createDataFrame([(u,) for u in users], "_k string")
    peers = spark.createDataFrame(both, "u string, p string")
    plan = balanced_waves(keys, peers, cap).cache()
    wave = {r["_k"]: r["wave"] for r in plan.collect()}
    assert sorted(wave) == sorted(users)
    sizes = {w: list(wave.values()).count(w) for w in wave.values()}
    count, waves = len(users), -(-10 * len(users) // (9 * cap))
    assert max(sizes.values()) <= cap and set(sizes) <= set(range(1, waves + 1))

    crossing = sum(wave[a] != wave[b] for a, b in pairs)
    by_key = {u: i * waves // count for i, u in enumerate(sorted(users))}
    assert crossing <= sum(by_key[a] != by_key[b] for a, b in pairs)
    assert sum(r["outside"] for r in outside_peers(peers, plan).collect()) == 2 * crossing

    def gains(user):
        near = [wave[b] for a, b in both if a == user]
        return any(near.count(w) > near.count(wave[user]) for w in set(near) if sizes[w] < cap)

    assert sum(map(gains, users)) <= count / 100
    return crossing


def test_one_component_larger_than_a_wave_is_split_within_the_bounds(spark):
    rng = random.Random(3)
    users = [f"{rng.randrange(16 ** 6):06x}-{i}" for i in range(60)]
    pairs = {tuple(sorted((users[0], u))) for u in users[1:40]}
    pairs |= {tuple(sorted(rng.sample(users, 2))) for _ in range(50)}
    check_plan(spark, users, sorted(pairs), 25)


def test_small_groups_stay_whole(spark):
    users = [f"{i % 3}{i // 3}" for i in range(12)]
    pairs = [(a, b) for a in users for b in users if a < b and int(a[1:]) // 2 == int(b[1:]) // 2]
    assert check_plan(spark, users, pairs, 7) == 0


def test_no_users_and_no_room(spark):
    keys = spark.createDataFrame([], "_k string")
    peers = spark.createDataFrame([], "u string, p string")
    assert balanced_waves(keys, peers, 5).count() == 0
    with pytest.raises(ValueError):
        balanced_waves(keys, peers, 0)


def test_close_teams_of_one_component_share_a_wave(spark):
    rng = random.Random(5)
    teams = [[f"{rng.randrange(16 ** 6):06x}-{team}-{i}" for i in range(10)] for team in range(8)]
    pairs = {tuple(sorted((a, b))) for team in teams for a in team for b in team if a != b}
    pairs |= {tuple(sorted((teams[i][0], teams[i + 1][1]))) for i in range(7)}
    assert check_plan(spark, [u for team in teams for u in team], sorted(pairs), 20) <= 30


def test_users_swap_places_and_leave_none_empty(spark):
    users = [(f"u{i:03}", i, i % 5 - 1, 1) for i in range(100)]
    places = spark.createDataFrame(users, "_k string, _place bigint, gain bigint, outside bigint")
    for half in (10, 25):
        after = {r["_k"]: r["_place"] for r in swapped(places, half, turn=1).collect()}
        assert sorted(after.values()) == list(range(100))
        assert all(after[k] // (2 * half) == place // (2 * half) for k, place, _, _ in users)
        assert any(after[k] != place for k, place, _, _ in users)


def test_merging_orders_users_once_each_with_hubs_and_loners(spark):
    keys = spark.createDataFrame([(f"u{i}",) for i in range(60)], "_k string")
    star = [("u0", f"u{i}") for i in range(1, 40)]
    peers = spark.createDataFrame(star + [(b, a) for a, b in star], "u string, p string")
    order = [r["_k"] for r in tie_order(keys, peers).orderBy("_path", "_k").collect()]
    assert sorted(order) == sorted(f"u{i}" for i in range(60))
    found = sorted(order.index(f"u{i}") for i in range(40))
    assert found == list(range(found[0], found[0] + 40))

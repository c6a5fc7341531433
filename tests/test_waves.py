"""Wave edits against a step-by-step replay of the request log.

Rows built here are made up for the test.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from helpers import frame
from waveplan.operators.waves import add_wave_members, apply_wave_edits, plan_history, reassign_wave, rejected_edits

GUIDS = ["g1", "G2 ", "g3", "g4"]


def replay(plan, edits):
    """The plain reading of the rules: apply requests one by one in order."""
    rows = [list(r) for r in plan]
    for e in sorted(edits, key=lambda e: (e["requested_at"], e["edit_id"])):
        action = (e["action"] or "").strip().lower()
        text = (e["wave_text"] or "").strip()
        head, _, tail = text.partition(".")
        if not (head.isdigit() and (not _ or (tail.isdigit() and 1 <= len(tail) <= 2))):
            continue
        wave = Decimal(text).quantize(Decimal("0.01"))
        if wave > Decimal("9.99") or action not in ("add", "set"):
            continue
        key = e["ObjectGUID"].strip().lower()
        if action == "add":
            rows.append([wave, key])
        else:
            for r in rows:
                if r[1].strip().lower() == key:
                    r[0] = wave
    return sorted(tuple(r) for r in rows)


def random_edits(rng, n):
    t0 = datetime(2026, 11, 1)
    texts = ["4", "4.5", " 3.00 ", "9.99", "10", "x", "2.50", "0.5", "1.234"]
    return [{"edit_id": i, "requested_at": t0 + timedelta(minutes=rng.randint(0, 20)),
             "requested_by": "planner", "action": rng.choice(["add", "set", " SET ", "Add", "drop"]),
             "wave_text": rng.choice(texts), "ObjectGUID": rng.choice(GUIDS + ["G1", " g5"])}
            for i in range(n)]


def test_apply_matches_replay_on_random_logs(spark):
    rng = random.Random(7)
    for _ in range(6):
        plan = [(Decimal(rng.choice(["1.00", "2.00", "4.50"])), rng.choice(GUIDS)) for _ in range(rng.randint(0, 6))]
        edits = random_edits(rng, rng.randint(1, 25))
        waves = frame(spark, "wave_members", [{"Wave": w, "ObjectGUID": g} for w, g in plan])
        log = frame(spark, "wave_edits", edits)
        got = sorted(tuple(r) for r in apply_wave_edits(waves, log).collect())
        assert got == replay(plan, edits)


def test_add_keeps_duplicates_and_rejects_bad_waves(spark):
    waves = frame(spark, "wave_members", [{"Wave": Decimal("4.00"), "ObjectGUID": "g1"}])
    t = datetime(2026, 11, 1)
    log = frame(spark, "wave_edits", [
        {"edit_id": 1, "requested_at": t, "requested_by": "p", "action": "add", "wave_text": "4", "ObjectGUID": " G1 "},
        {"edit_id": 2, "requested_at": t, "requested_by": "p", "action": "add", "wave_text": "4", "ObjectGUID": " G1 "},
        {"edit_id": 3, "requested_at": t, "requested_by": "p", "action": "add", "wave_text": "12", "ObjectGUID": "g2"}])
    got = sorted(tuple(r) for r in add_wave_members(waves, log).collect())
    assert got == [(Decimal("4.00"), "g1")] * 3
    assert [r["edit_id"] for r in rejected_edits(log).collect()] == [3]


def test_reassign_updates_existing_rows_only(spark):
    waves = frame(spark, "wave_members", [{"Wave": Decimal("1.00"), "ObjectGUID": "G1 "},
                                          {"Wave": Decimal("2.00"), "ObjectGUID": "g1"},
                                          {"Wave": Decimal("3.00"), "ObjectGUID": "g2"}])
    listed = spark.createDataFrame([(" g1",), ("g9",)], "ObjectGUID string")
    got = sorted(tuple(r) for r in reassign_wave(waves, listed, "4.5").collect())
    assert got == [(Decimal("3.00"), "g2"), (Decimal("4.50"), "G1 "), (Decimal("4.50"), "g1")]


def test_plan_diff_classifies_users(spark):
    from waveplan.plans.waves import wave_plan_diff_from
    before = frame(spark, "wave_members", [{"Wave": Decimal("1.00"), "ObjectGUID": "a"},
                                           {"Wave": Decimal("2.00"), "ObjectGUID": "B "},
                                           {"Wave": Decimal("3.00"), "ObjectGUID": "c"}])
    after = frame(spark, "wave_members", [{"Wave": Decimal("1.00"), "ObjectGUID": "A"},
                                          {"Wave": Decimal("4.00"), "ObjectGUID": "b"},
                                          {"Wave": Decimal("5.00"), "ObjectGUID": "d"}])
    got = sorted((r["ObjectGUID"], r["change"]) for r in wave_plan_diff_from(before, after).collect())
    assert got == [("b", "moved"), ("c", "removed"), ("d", "added")]


def replayed_history(plan, edits):
    """Each user's waves after every request that changes them, from replaying ever longer logs."""
    def waves_of(rows):
        users = {}
        for wave, guid in rows:
            users.setdefault(guid.strip().lower(), []).append(wave)
        return {u: sorted(w) for u, w in users.items()}

    ordered = sorted(edits, key=lambda e: (e["requested_at"], e["edit_id"]))
    now = waves_of(plan)
    found, steps = [(u, 0, w, None) for u, w in now.items()], dict.fromkeys(now, 0)
    for n, edit in enumerate(ordered, 1):
        before, now = now, waves_of(replay(plan, ordered[:n]))
        for user, waves in now.items():
            if waves != before.get(user):
                steps[user] = steps.get(user, 0) + 1
                found.append((user, steps[user], waves, edit["edit_id"]))
    return sorted(found, key=lambda r: r[:2])


def test_history_matches_replay_on_random_logs(spark):
    rng = random.Random(11)
    for _ in range(4):
        plan = [(Decimal(rng.choice(["1.00", "2.00", "4.50"])), rng.choice(GUIDS)) for _ in range(rng.randint(0, 6))]
        edits = random_edits(rng, rng.randint(5, 25))
        waves = frame(spark, "wave_members", [{"Wave": w, "ObjectGUID": g} for w, g in plan])
        rows = plan_history(waves, frame(spark, "wave_edits", edits)).collect()
        got = sorted(((r["ObjectGUID"], r["step"], r["waves"], r["edit_id"]) for r in rows), key=lambda r: r[:2])
        assert got == replayed_history(plan, edits)

"""Move preparation against rows worked out by hand. All users, servers and grants are made up for the test."""

from decimal import Decimal

import pytest

from helpers import frame
from waveplan.plans import cycle, moves
from waveplan.plans.cycle import migration_planning_cycle
from waveplan.plans.reports import candidate_list, read_candidate_list
from waveplan.sources.staging import LoadError, VersionedTable


def wave(n):
    return Decimal(n).quantize(Decimal("0.01"))


def test_the_slowest_server_sets_a_waves_hours(spark):
    users = frame(spark, "user_master", [
        {"ObjectGUID": "u1", "msExchMailboxGUID": "M1", "msExchArchiveGUID": "a1"},
        {"ObjectGUID": "u2", "msExchMailboxGUID": "m2", "msExchArchiveGUID": "m2"},
        {"ObjectGUID": "u3", "msExchMailboxGUID": "m3"}, {"ObjectGUID": "u4"}])
    waves = frame(spark, "wave_members", [{"Wave": wave(w), "ObjectGUID": g} for w, g in
                                          [(1, "U1 "), (1, "u1"), (1, "u2"), (2, "u3"), (3, "u4"), (4, "gone")]])
    stats = spark.createDataFrame(
        [("m1 ", "d1", 1000, 10), ("A1", "d2", 300, 900), ("m2", "d1", 500, None), ("m3", "d3", 70, 1), ("mx", "d1", 9, 9)],
        "MailboxGuid string, DatabaseName string, TotalItemSizeInBytes bigint, ItemCount bigint")
    databases = frame(spark, "mail_databases", [{"Name": f"d{i}", "Server": f"s{i}"} for i in (1, 2, 3)])
    rates = frame(spark, "copy_rates", [{"Server": "s1", "BytesPerHour": 500}, {"Server": "s2", "BytesPerHour": 300, "ItemsPerHour": 100}])
    rows = sorted(map(tuple, moves.move_window_estimate_from(waves, users, stats, databases, rates).collect()))
    assert rows == [(wave(1), 3, 1800, 910, 9.0, "s2", 0), (wave(2), 1, 70, 1, None, None, 70),
                    (wave(3), 0, 0, 0, None, None, 0), (wave(4), 0, 0, 0, None, None, 0)]


def test_permissions_are_restored_once_both_mailboxes_moved(spark):
    users = frame(spark, "user_master", [{"ObjectGUID": u} for u in ("a", "b", "c", "m1", "m2", "n")])
    waves = frame(spark, "wave_members", [{"Wave": wave(w), "ObjectGUID": g} for w, g in
                                          [(1, "A"), (3, "a"), (2, "b"), (1, "c"), (5, "m1")]])
    recipients = frame(spark, "recipients", [{"Guid": g, "SourceOrganization": "EMD", "RecipientTypeDetails": "RemoteUserMailbox"}
                                             for g in ("M1", "m2")])
    pairs = [("a", "b"), ("A", "b "), ("a", "c"), ("a", "m1"), ("m1", "m2"), ("a", "n"), ("a", "a"), ("a", "stranger"), ("a", None)]
    grants = frame(spark, "grants", [{"TargetObjectGUID": t, "TrusteeObjectGUID": r, "PermissionType": "sendas"} for t, r in pairs]
                   + [{"TargetObjectGUID": "a", "TrusteeObjectGUID": "b", "PermissionType": "None"}])
    rows = sorted((tuple(r) for r in moves.permission_cutover_schedule_from(grants, users, waves, recipients).collect()), key=str)
    assert rows == [
        ("a", "b", "SendAs", "split", wave(1), wave(2)), ("a", "c", "SendAs", "together", None, wave(1)),
        ("a", "m1", "SendAs", "split", None, wave(1)), ("a", "n", "SendAs", "unplanned", None, None),
        ("m1", "m2", "SendAs", "done", None, None)]


def test_every_planned_mailbox_is_checked_once_a_wave(spark, sf001):
    rows = moves.user_move_blockers(spark, sf001).collect()
    assert len({(r["Wave"], r["ObjectGUID"]) for r in rows}) == len(rows) > 0
    assert all(r["blockers"] == sorted(r["blockers"]) for r in rows)
    waves_apart = {}
    for r in rows:  # only the split delegates can differ between a user's waves
        codes = set(r["blockers"]) - {"split_delegate"}
        assert waves_apart.setdefault(r["ObjectGUID"], codes) == codes


def test_a_second_cycle_changes_nothing(spark, sf0001, tmp_path):
    def rows():
        return sorted(map(str, migration_planning_cycle(spark, sf0001, warehouse=str(tmp_path)).collect()))

    first = rows()
    assert first and rows() == first
    assert migration_planning_cycle(spark, sf0001).columns == candidate_list(spark, sf0001).columns


def test_a_failed_cycle_publishes_nothing(spark, sf0001, tmp_path, monkeypatch):
    def published():
        return {name: VersionedTable(spark, name, str(tmp_path)).committed_versions()
                for name in ("user_master", "wave_plan", "MigrationCandidateList")}

    def fail(*_):
        raise LoadError("no list")

    with monkeypatch.context() as patched:
        patched.setattr(cycle, "candidate_list_from", fail)
        with pytest.raises(LoadError):
            migration_planning_cycle(spark, sf0001, warehouse=str(tmp_path))
    assert not any(published().values())
    rows = migration_planning_cycle(spark, sf0001, warehouse=str(tmp_path)).count()
    assert rows and all(published().values())
    assert read_candidate_list(spark, warehouse=str(tmp_path)).count() == rows

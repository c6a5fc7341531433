"""Past masters, list changes and the move calendar, each held against a full run or its rules."""

import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from test_sessions import landed_folder
from waveplan.operators.normalize import normalize_mailbox_stats
from waveplan.operators.sync import SyncError
from waveplan.plans import history, list_changes, moves, reports, sync, waves
from waveplan.schemas import MASTER_COLUMNS
from waveplan.sources.staging import VersionedTable
from waveplan.sources.tables import Tables


def rows(df):
    return Counter(map(tuple, df.select(*MASTER_COLUMNS).collect()))


def test_any_past_master_is_rebuilt(spark, sf0001, tmp_path):
    kept = str(tmp_path / "history")
    masters = {datetime(2020, 1, 1): rows(spark.read.parquet(f"{sf0001}/user_master.parquet"))}
    some = F.crc32("ObjectGUID") % 3 != 0
    for year, keep in ((2027, some), (2028, F.lit(True)), (2029, some)):
        landed = landed_folder(spark, sf0001, tmp_path / str(year), keep)
        periods = history.user_master_history(spark, landed, datetime(year, 1, 1), kept)
        masters[datetime(year, 6, 1)] = rows(periods.where("valid_to is null"))
        if year == 2027:
            assert masters[datetime(year, 6, 1)] == rows(sync.sync_user_master(spark, landed, warehouse=str(tmp_path / "sync")))
    for at, master in masters.items():
        assert rows(history.master_as_of(periods, at)) == master
    found = periods.select("ID", F.lower("ObjectGUID").alias("g"), "valid_from", "valid_to").collect()
    owners = defaultdict(set)
    for r in found:
        owners[r["ID"]].add(r["g"])
    assert max(map(len, owners.values())) == 1 and len({(r["ID"], r["valid_from"]) for r in found}) == len(found)
    with pytest.raises(SyncError):
        history.user_master_history(spark, landed, datetime(2029, 1, 1), kept)
    assert history.read_history(spark, kept).count() == len(found)


def test_changed_rows_turn_the_old_list_into_the_new_one(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "w")
    changes = list_changes.candidate_list_changes(spark, sf0001, warehouse=warehouse)
    assert changes.columns[:2] == ["change", "copies"]
    t = Tables(spark, sf0001)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, "EMD")
    new = reports.candidate_list_from(t.recipients, sync.sync_user_master(spark, sf0001, warehouse=f"{tmp_path}/a"), stats,
                                      waves.apply_wave_edits(spark, sf0001, warehouse=f"{tmp_path}/b"), t.grants)
    old, new = (Counter(map(tuple, df.collect())) for df in (reports.candidate_list(spark, sf0001), new))
    added, removed = Counter(), Counter()
    for change, copies, *row in changes.collect():
        (added if change == "added" else removed)[tuple(row)] += copies
    assert added and removed and (added, removed) == (new - old, old - new)
    assert Counter(map(tuple, reports.read_candidate_list(spark, warehouse=warehouse).collect())) == new
    assert list_changes.candidate_list_changes(spark, sf0001, warehouse=warehouse).count() == 0


def test_a_published_list_follows_the_next_sync(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "w")
    list_changes.candidate_list_changes(spark, sf0001, warehouse=warehouse)
    old = Counter(map(tuple, reports.read_candidate_list(spark, warehouse=warehouse).collect()))
    landed = landed_folder(spark, sf0001, tmp_path / "next", F.crc32("ObjectGUID") % 9 != 0)
    for name in ("recipients", "mailbox_stats", "mail_databases", "wave_members", "wave_edits", "grants"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{landed}/{name}.parquet")
    changes = list_changes.candidate_list_changes(spark, landed, warehouse=warehouse).collect()
    t = Tables(spark, landed)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, "EMD")
    built = reports.candidate_list_from(t.recipients, sync.current_master(spark, landed, warehouse), stats,
                                        VersionedTable(spark, "wave_plan", warehouse).read(), t.grants)
    new = Counter(map(tuple, built.collect()))
    assert Counter(map(tuple, reports.read_candidate_list(spark, warehouse=warehouse).collect())) == new != old
    assert sum(copies if change == "added" else -copies for change, copies, *_ in changes) == new.total() - old.total()


def test_list_rows_and_peer_lists_meet_by_user_alone(spark, sf0001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = reports.candidate_list(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    keys = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert keys and not [k for k in keys if "isnull(Wave" in k]

def test_no_server_is_overloaded_and_no_earlier_night_has_room(spark, sf001, tmp_path):
    window = 2.0
    found = moves.move_calendar(spark, sf001, window, str(tmp_path)).collect()
    t = Tables(spark, sf001)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, "EMD")
    rates = {r["Server"]: r for r in t.copy_rates.collect() if r["BytesPerHour"]}
    copies = defaultdict(list)
    for r in moves.copies_on_servers(t.user_master, stats, t.mail_databases).collect():
        if r["Server"] in rates:
            copies[r["_uk"]].append((r["Server"], r["bytes"], r["items"]))

    def hours(server, parts):
        rate = rates[server]
        by_items = sum(i for _, i in parts) / rate["ItemsPerHour"] if rate["ItemsPerHour"] else 0
        return max(sum(b for b, _ in parts) / rate["BytesPerHour"], by_items)

    load, of_wave = defaultdict(list), defaultdict(set)
    for r in found:
        of_wave[r["Wave"]].add(r["night"])
        for server, *part in copies[r["ObjectGUID"]]:
            load[r["night"], server].append(part)
        assert r["hours"] == max((hours(s, [p]) for s, *p in copies[r["ObjectGUID"]]), default=None)
    assert all(len(parts) == 1 or hours(server, parts) <= window for (_, server), parts in load.items())
    nights = [n for wave in sorted(of_wave) for n in sorted(of_wave[wave])]
    assert nights == list(range(1, len(nights) + 1)) and len(nights) > len(of_wave)
    for r in found:
        for night in range(min(of_wave[r["Wave"]]), r["night"]):
            assert any(load[night, s] and hours(s, load[night, s] + [p]) > window for s, *p in copies[r["ObjectGUID"]])

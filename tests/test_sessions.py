"""Tables and streams outlive the Spark session that wrote them."""

import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from waveplan.plans import sync, waves
from waveplan.sources.staging import LoadError

ONE_SESSION = """
import sys
from waveplan.plans.staging import refresh_recipient_staging
from waveplan.session import build_session, job_warehouse
from waveplan.sources.staging import VersionedTable
from waveplan.streaming.wave_edits import stream_wave_edits
shared, landed, org = sys.argv[1:]
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": shared})
refresh_recipient_staging(spark, landed, org)
table = VersionedTable(spark, "recipients_staging", job_warehouse(spark, landed, "refresh_recipient_staging"))
print("FOUND", *sorted(r[0] for r in table.read().select("SourceOrganization").distinct().collect()),
      stream_wave_edits(spark, landed).count())
"""


def run_session(*args):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", ONE_SESSION, *args], capture_output=True, text=True, timeout=600,
                          env=os.environ | {"PYTHONPATH": root})
    return next((x.split()[1:] for x in done.stdout.splitlines() if x.startswith("FOUND")), done.stderr[-2000:])


def test_a_second_session_finds_what_the_first_wrote(spark, sf0001, tmp_path):
    landed, shared = tmp_path / "landed", tmp_path / "shared"
    for name in ("recipients", "wave_members"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{landed}/{name}.parquet")
    edits = spark.read.parquet(f"{sf0001}/wave_edits.parquet")
    half = edits.approxQuantile("edit_id", [0.5], 0)[0]
    edits.where(F.col("edit_id") <= half).write.parquet(f"{landed}/wave_edits.parquet/part=1")
    first = run_session(str(shared), str(landed), "EMD")
    edits.where(F.col("edit_id") > half).write.parquet(f"{landed}/wave_edits.parquet/part=2")
    second = run_session(str(shared), str(landed), "OL")
    expected = waves.apply_wave_edits(spark, sf0001, warehouse=str(tmp_path / "batch")).count()
    assert first[0] == "EMD" and second == ["EMD", "OL", str(expected)]


def landed_folder(spark, sf0001, root, keep):
    """A copy of the tables that the sync reads, with the directory users for which ``keep`` holds."""
    spark.read.parquet(f"{sf0001}/user_master.parquet").write.parquet(f"{root}/user_master.parquet")
    spark.read.parquet(f"{sf0001}/directory_users.parquet").where(keep).write.parquet(f"{root}/directory_users.parquet")
    return str(root)


def test_each_sync_starts_from_the_last_one(spark, sf0001, tmp_path):
    """A user whom the first sync numbered keeps the ID in the second, though others joined meanwhile."""
    some = F.crc32("ObjectGUID") % 2 == 0
    first = sync.sync_user_master(spark, landed_folder(spark, sf0001, tmp_path / "a", some), warehouse=f"{tmp_path}/w")
    ids = {r["ObjectGUID"]: r["ID"] for r in first.collect()}
    second = sync.sync_user_master(spark, landed_folder(spark, sf0001, tmp_path / "b", F.lit(True)), warehouse=f"{tmp_path}/w")
    later = {r["ObjectGUID"]: r["ID"] for r in second.collect()}
    assert len(later) > len(ids) and {g: later[g] for g in ids} == ids
    assert len(set(later.values())) == len(later)


def test_wave_edits_add_up(spark, sf0001, tmp_path):
    warehouse = str(tmp_path)
    added = waves.add_wave_members(spark, sf0001, warehouse=warehouse)
    rows = added.count()
    guid = added.first()["ObjectGUID"]
    moved = waves.reassign_wave(spark, sf0001, "7.00", [guid], warehouse=warehouse)
    assert moved.count() == rows
    assert {r["Wave"] for r in moved.where(F.lower("ObjectGUID") == guid.lower()).collect()} == {Decimal("7.00")}
    assert waves.apply_wave_edits(spark, sf0001, warehouse=warehouse).count() == rows  # no request is added twice


def test_a_stored_batch_is_read_again_after_a_stop(spark, sf0001, tmp_path):
    """A stop between storing a batch and its commit: the next start replays it and ends well."""
    from waveplan.streaming.top_targets import run_stream_top_targets
    landed = tmp_path / "landed"
    spark.read.parquet(f"{sf0001}/user_master.parquet").write.parquet(f"{landed}/user_master.parquet")
    grants = spark.read.parquet(f"{sf0001}/grants.parquet")
    grants.repartition(2).write.parquet(f"{landed}/grants.parquet")
    expected = sorted(map(tuple, run_stream_top_targets(spark, str(landed), 1, warehouse=f"{tmp_path}/w").collect()))
    commits = [f"{folder}/{name}" for folder, _, names in os.walk(f"{tmp_path}/w") if folder.endswith("/commits")
               for name in names]
    assert commits
    for path in commits:  # as if the stop had come before them
        os.remove(path)
    again = run_stream_top_targets(spark, str(landed), 1, warehouse=f"{tmp_path}/w")
    assert sorted(map(tuple, again.collect())) == expected


def test_ids_are_never_given_twice_over_many_syncs(spark, sf0001, tmp_path):
    """The user with the largest ID leaves, then others join."""
    guids = sorted(r[0] for r in spark.read.parquet(f"{sf0001}/directory_users.parquet").where("sAMAccountType = 805306368")
                   .select(F.lower("ObjectGUID")).collect())
    known, late, last = set(guids[:-20]), set(guids[-20:-10]), set(guids[-10:])
    owners, ids = {}, []
    for n, present in enumerate((known | late, known, known | last, known | last | late)):
        landed = landed_folder(spark, sf0001, tmp_path / str(n), F.lower("ObjectGUID").isin(*present))
        rows = sync.sync_user_master(spark, landed, warehouse=f"{tmp_path}/w").collect()
        ids.append({r["ObjectGUID"].lower(): r["ID"] for r in rows})
        for guid, i in ids[-1].items():
            owners.setdefault(i, set()).add(guid)
    assert all(len(guids) == 1 for guids in owners.values())
    assert all(ids[3][g] > max(ids[0].values()) for g in late)  # who comes back is a new user


def test_renamed_columns_stop_wave_requests(spark, sf0001, tmp_path):
    landed, warehouse = str(tmp_path / "landed"), str(tmp_path / "w")
    spark.read.parquet(f"{sf0001}/wave_members.parquet").write.parquet(f"{landed}/wave_members.parquet")
    edits = spark.read.parquet(f"{sf0001}/wave_edits.parquet")
    edits.withColumnRenamed("wave_text", "wave").write.parquet(f"{landed}/wave_edits.parquet")
    with pytest.raises(LoadError):
        waves.apply_wave_edits(spark, landed, warehouse=warehouse)
    assert (waves.apply_wave_edits(spark, sf0001, warehouse=warehouse).count()
            == waves.apply_wave_edits(spark, sf0001, warehouse=f"{tmp_path}/other").count())

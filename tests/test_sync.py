"""Master sync laws: IDs, change set, idempotence and refusals.

Rows built here are made up for the test.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import frame
from waveplan.operators.constraints import ConstraintError
from waveplan.operators.sync import (
    SyncError, assign_ids, check_snapshot, high_water_mark, sync_changes, new_user_guids, sync_snapshot,
    staging_to_master_columns,
)
from waveplan.plans import sync
from waveplan.schemas import MASTER_COLUMNS


def master_rows(spark, rows):
    return frame(spark, "user_master", [{"SourceOrganization": "corp", **r} for r in rows])


def staged_rows(spark, guids, **extra):
    cols = ", ".join(["ObjectGUID string", "SamAccountName string", "enabled string", "department string",
                      "SourceOrganization string", "notes string"])
    data = [(g, f"sam-{g}", extra.get("enabled", "True"), extra.get("department", "d"), "corp", None)
            for g in guids]
    return staging_to_master_columns(spark.createDataFrame(data, cols))


def test_ids_continue_above_high_water_in_guid_order(spark):
    master = master_rows(spark, [{"ID": 7, "ObjectGUID": "b"}, {"ID": 3, "ObjectGUID": "D"}])
    staged = staged_rows(spark, ["d", "c", "A", "e", "b"])
    ids = {r["ObjectGUID"]: r["ID"] for r in assign_ids(new_user_guids(master, staged), high_water_mark(master)).collect()}
    assert ids == {"a": 8, "c": 9, "e": 10}


def test_ids_do_not_depend_on_partitioning(spark):
    master = master_rows(spark, [{"ID": 5, "ObjectGUID": "x"}])
    guids = [f"{i:04x}-g" for i in range(300)]
    a = assign_ids(new_user_guids(master, staged_rows(spark, guids)), 5).collect()
    b = assign_ids(new_user_guids(master, staged_rows(spark, list(reversed(guids))).repartition(7)), 5).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r["ID"] for r in a) == list(range(6, 306))


def test_deleted_highest_id_is_not_reused(spark):
    master = master_rows(spark, [{"ID": 1, "ObjectGUID": "a"}, {"ID": 9, "ObjectGUID": "z"}])
    nxt = sync_snapshot(master, staged_rows(spark, ["a", "n"]))
    assert {r["ObjectGUID"]: r["ID"] for r in nxt.collect()} == {"a": 1, "n": 10}


def test_change_set_actions_and_second_sync(spark):
    master = master_rows(spark, [{"ID": 1, "ObjectGUID": "a", "department": "old"}, {"ID": 2, "ObjectGUID": "gone"}])
    staged = staged_rows(spark, ["A", "new"])
    nxt = sync_snapshot(master, staged)
    changes = sync_changes(master, nxt)
    actions = sorted((r["action"], r["old_ObjectGUID"], r["new_ObjectGUID"]) for r in changes.collect())
    assert actions == [("DELETE", "gone", None), ("INSERT", None, "new"), ("UPDATE", "a", "A")]
    # Laws: new_ columns of UPDATE and INSERT rows are the next master; a
    # second sync against it gives only UPDATE rows with old equal to new.
    new_cols = [F.col(f"new_{c}").alias(c) for c in MASTER_COLUMNS]
    assert sorted(changes.where("action != 'DELETE'").select(*new_cols).collect()) == sorted(nxt.collect())
    again = sync_changes(nxt, sync_snapshot(nxt, staged)).collect()
    assert {r["action"] for r in again} == {"UPDATE"}
    assert all(r[f"old_{c}"] == r[f"new_{c}"] for r in again for c in MASTER_COLUMNS)


def test_unchanged_row_is_an_update(spark):
    master = master_rows(spark, [{"ID": 1, "ObjectGUID": "a", "enabled": True, "department": "d",
                                  "sAMAccountName": "sam-a"}])
    changes = sync_changes(master, sync_snapshot(master, staged_rows(spark, ["a"]))).collect()
    assert [r["action"] for r in changes] == ["UPDATE"]


@pytest.mark.parametrize("guids, error", [(["a", "A"], SyncError), (["a", None], SyncError), ([], SyncError)])
def test_bad_snapshots_are_refused(spark, guids, error):
    with pytest.raises(error):
        check_snapshot(staged_rows(spark, guids))


def test_empty_snapshot_allowed_on_request(spark):
    check_snapshot(staged_rows(spark, []), allow_empty=True)


def test_too_wide_value_is_refused(spark):
    staged = staged_rows(spark, ["a"], department="x" * 65)
    with pytest.raises(ConstraintError):
        check_snapshot(staged)


def test_sync_job_writes_a_version_and_reruns_identically(spark, sf0001):
    warehouse = tempfile.mkdtemp(prefix="waveplan-sync-")
    first = sorted(sync.sync_user_master(spark, sf0001, warehouse=warehouse).collect())
    again = sorted(sync.sync_user_master(spark, sf0001, warehouse=warehouse).collect())
    assert first == again
    versions = [n for n in os.listdir(os.path.join(warehouse, "user_master")) if n.startswith("version=")]
    assert versions == ["version=1"]
    changes = sync.user_master_changes(spark, sf0001, warehouse=warehouse)
    assert changes.where("action != 'DELETE'").count() == len(first)

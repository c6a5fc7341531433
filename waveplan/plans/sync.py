"""The master sync job and its change set.

Staging S is the directory export mapped as the directory staging refresh maps
it. The job checks S (keys, emptiness, widths) before writing anything, then
writes the next master as a new version of the ``user_master`` table with the
change set stored in the same version folder, written first. A rerun over
unchanged inputs finds the committed version and returns it, so it yields the
same master and the same IDs. Each version keeps the largest ID ever given, so the
ID of a user who left is never given to another, however many syncs lie between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.operators.sync import (
    assign_ids, attribute_changes, changes_of, check_snapshot, high_water_mark, matched_users, new_user_guids, snapshot_of,
    staging_to_master_columns, sync_join,
)
from waveplan.operators.filters import user_accounts
from waveplan.plans.staging import DIRECTORY_ORG, directory_staging_rows
from waveplan.schemas import raw_schema
from waveplan.session import job_warehouse
from waveplan.sources.staging import VersionedTable, check_landed_columns, input_token
from waveplan.sources.tables import Tables, table_path


def staged_master(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG) -> DataFrame:
    return staging_to_master_columns(directory_staging_rows(spark, base_dir, org))


def _master_table(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> VersionedTable:
    return VersionedTable(spark, "user_master", warehouse or job_warehouse(spark, base_dir, "sync"))


def current_master(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The master that the last sync published, or the landed one before the first sync."""
    published = _master_table(spark, base_dir, warehouse).read(raw_schema("user_master"))
    return Tables(spark, base_dir).user_master if published is None else published


def plan_sync(spark: SparkSession, base_dir: str, master: DataFrame, org: str = DIRECTORY_ORG,
              allow_empty: bool = False, last_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Check the snapshot and return the (paired rows, staged snapshot) plans.

    New IDs start above ``last_id`` and above every ID in ``master``.

    The staged snapshot is persisted: the checks and the pairing both read
    it, and a lost block is recomputed from the export. The caller
    unpersists both once the next master and the change set are written.
    """
    staged = staged_master(spark, base_dir, org).persist()
    try:
        check_snapshot(staged, allow_empty)
    except Exception:
        staged.unpersist()
        raise
    return sync_join(master, staged, max(last_id, high_water_mark(master))).persist(), staged


LAST_ID = "_LAST_ID"


def write_sync(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG, allow_empty: bool = False,
               warehouse: str | None = None, commit: bool = True) -> tuple[VersionedTable, int]:
    """Run the sync: write the next master, then the change set beside it, then commit (unless the caller does).

    Both are projections of one persisted full outer join of the master and
    the snapshot. Each sync starts from the master that the last one published in
    the same warehouse.
    """
    check_landed_columns(spark, base_dir, "directory_users", "user_master")
    table = _master_table(spark, base_dir, warehouse)
    token = input_token(spark, [table_path(base_dir, t) for t in ("user_master", "directory_users")],
                        org, allow_empty)
    current = table.current_version()
    if current is not None and table.token(current) == token:
        return table, current
    master = current_master(spark, base_dir, warehouse)
    last_id = max(int(table.note(LAST_ID) or 0), high_water_mark(master))
    joined, staged = plan_sync(spark, base_dir, master, org, allow_empty, last_id)

    def write_beside(path: str) -> None:
        changes_of(joined).write.mode("errorifexists").parquet(f"{path}/changes")
        written = spark.read.schema(raw_schema("user_master")).parquet(f"{path}/data")
        table.write_note(LAST_ID, str(max(last_id, high_water_mark(written))), path)

    try:
        return table, table.write(snapshot_of(joined), token=token, before_commit=write_beside, commit=commit)
    finally:
        joined.unpersist()
        staged.unpersist()


def new_changes(table: VersionedTable, version: int) -> DataFrame:
    """The change set written beside ``version`` of the master, without rows if that version is already the published one."""
    found = table.spark.read.parquet(f"{table.version_path(version)}/changes")
    return found.where(F.lit(version != table.current_version()))


def run_sync(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG, allow_empty: bool = False,
             warehouse: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The next master and its change set, as published by the sync."""
    table, version = write_sync(spark, base_dir, org, allow_empty, warehouse)
    master_rows = table.read(raw_schema("user_master"), version=version)
    change_rows = spark.read.parquet(f"{table.version_path(version)}/changes")
    return master_rows, change_rows


def sync_user_master(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG, allow_empty: bool = False,
                     warehouse: str | None = None) -> DataFrame:
    """The next user master, as written by the sync."""
    return run_sync(spark, base_dir, org, allow_empty, warehouse)[0]


def user_master_changes(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG,
                        allow_empty: bool = False, warehouse: str | None = None) -> DataFrame:
    """Before image, action and after image of every user, as written beside the next master."""
    return run_sync(spark, base_dir, org, allow_empty, warehouse)[1]


def assign_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """IDs the next sync gives to new users: above the master's high-water mark,
    consecutive in ascending order of lower-cased GUID."""
    t = Tables(spark, base_dir)
    master = t.user_master
    staged = user_accounts(t.directory_users).select("ObjectGUID")
    return assign_ids(new_user_guids(master, staged), high_water_mark(master))


def user_attribute_changes(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG) -> DataFrame:
    """Master values the sync would really change, one row per user and column."""
    master = Tables(spark, base_dir).user_master
    return attribute_changes(matched_users(master, staged_master(spark, base_dir, org)))

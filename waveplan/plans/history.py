"""Every past state of the user master, one period after another.

Each sync writes a version with the current users and, beside them, the periods that it ended. All versions'
ended periods and the last version's users are the whole history, so a sync never rewrites the past.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from waveplan.operators.sync import SyncError, check_snapshot, high_water_mark, sync_join
from waveplan.plans.staging import DIRECTORY_ORG
from waveplan.plans.sync import LAST_ID, staged_master
from waveplan.schemas import MASTER_COLUMNS, raw_schema
from waveplan.session import job_warehouse, run_id
from waveplan.sources.staging import VersionedTable, check_landed_columns
from waveplan.sources.tables import Tables

SYNCED_AT = "_SYNCED_AT"
SNAPSHOT_CUT = datetime(2026, 11, 30, 2)


def _period_schema() -> StructType:
    schema = StructType(list(raw_schema("user_master").fields))
    return schema.add("valid_from", TimestampNTZType()).add("valid_to", TimestampNTZType())


def read_history(spark: SparkSession, history: str) -> DataFrame | None:
    """All periods in the history kept in folder ``history``; None if nothing was synced yet."""
    table = VersionedTable(spark, "user_master_history", history)
    current = table.read(_period_schema())
    if current is None:
        return None
    ended = [f"{table.version_path(v)}/ended" for v in table.committed_versions()]
    return current.unionByName(spark.read.schema(_period_schema()).parquet(*ended))


def master_as_of(periods: DataFrame, at: datetime) -> DataFrame:
    """The user master as it was at a moment."""
    moment = F.lit(at).cast("timestamp_ntz")
    begun, over = F.col("valid_from") <= moment, F.col("valid_to") <= moment
    return periods.where(F.coalesce(begun, F.lit(True)) & ~F.coalesce(over, F.lit(False))).select(*MASTER_COLUMNS)


def user_master_history(spark: SparkSession, base_dir: str, synced_at: datetime = SNAPSHOT_CUT, history: str | None = None,
                        org: str = DIRECTORY_ORG, allow_empty: bool = False) -> DataFrame:
    """Sync the history's current users with the directory snapshot and return all periods.

    A new history (the default) starts from the landed master. The sync keeps the rules of the master's own sync, and fails if
    ``synced_at`` isn't later than every sync before it. A user who changes or leaves ends a period at ``synced_at``; one
    who comes back gets a new ID.
    """
    check_landed_columns(spark, base_dir, "directory_users", "user_master")
    table = VersionedTable(spark, "user_master_history", history or job_warehouse(spark, base_dir, f"history-{run_id()}"))
    before = table.note(SYNCED_AT)
    if before is not None and datetime.fromisoformat(before) >= synced_at:
        raise SyncError(f"the history was last synced at {before}; {synced_at} is not later")
    none = F.lit(None).cast("timestamp_ntz")
    current = table.read(_period_schema())
    if current is None:
        current = Tables(spark, base_dir).user_master.withColumns({"valid_from": none, "valid_to": none})
    last_id = max(int(table.note(LAST_ID) or 0), high_water_mark(current))
    staged = staged_master(spark, base_dir, org).persist()
    try:
        check_snapshot(staged, allow_empty)
        joined = sync_join(current, staged, last_id, also=("valid_from",)).persist()
        try:
            _write_periods(table, joined, synced_at, last_id)
        finally:
            joined.unpersist()
    finally:
        staged.unpersist()
    return read_history(spark, table.root.rpartition("/")[0])


def _write_periods(table: VersionedTable, joined: DataFrame, synced_at: datetime, last_id: int) -> None:
    moment, none = F.lit(synced_at).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")
    same = F.coalesce(F.col("_in_old") & F.col("_in_new"), F.lit(False))
    for c in MASTER_COLUMNS:
        if c != "ID":
            same &= F.col(f"old_{c}").eqNullSafe(F.col(f"_s_{c}"))
    now = joined.where(F.col("_in_new")).select(
        *[(F.col("_id") if c == "ID" else F.col(f"_s_{c}")).alias(c) for c in MASTER_COLUMNS],
        F.when(same, F.col("old_valid_from")).otherwise(moment).alias("valid_from"), none.alias("valid_to"))
    ended = joined.where(F.col("_in_old") & ~same).select(*[F.col(f"old_{c}").alias(c) for c in (*MASTER_COLUMNS, "valid_from")],
                                                          moment.alias("valid_to"))

    def write_beside(path: str) -> None:
        ended.write.mode("errorifexists").parquet(f"{path}/ended")
        newest = high_water_mark(table.spark.read.schema(_period_schema()).parquet(f"{path}/data"))
        table.write_note(LAST_ID, str(max(last_id, newest)), path)
        table.write_note(SYNCED_AT, synced_at.isoformat(), path)

    table.write(now, before_commit=write_beside)

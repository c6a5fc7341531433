"""Latest state of every user account from the directory export as a stream.

The state is an upsert by ObjectGUID where a row replaces the stored one only
if it is newer: greatest whenChanged, ties to the greatest sAMAccountName.
Spark's streaming aggregation keeps the newest row per user; each micro-batch
emits the users it changed (update mode), which are appended to the state
table as one batch folder. Reading the table reduces by the same ordering, so
a late row can never overwrite a newer one, and a replayed batch that was
already stored is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.operators.filters import user_accounts
from waveplan.sources.staging import VersionedTable
from waveplan.streaming.runner import read_fully, read_stream, run_until_done, stream_home

STATE_COLUMNS = ["sAMAccountName", "userPrincipalName", "displayName", "department", "enabled",
                 "LastLogonDate"]
OUTPUT_COLUMNS = ["ObjectGUID", "sAMAccountName", "userPrincipalName", "displayName", "department", "enabled",
                  "LastLogonDate", "whenChanged"]


def newest_per_user(rows: DataFrame) -> DataFrame:
    """One row per lower-cased ObjectGUID: the newest by (whenChanged, sAMAccountName)."""
    newest = F.max(F.struct("whenChanged", *STATE_COLUMNS))
    return (rows.groupBy(F.lower("ObjectGUID").alias("ObjectGUID")).agg(newest.alias("_s"))
            .select("ObjectGUID", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS],
                    F.col("_s.whenChanged").alias("whenChanged")))


def latest_user_state_batch(users: DataFrame) -> DataFrame:
    """The same selection over a table read at once."""
    return newest_per_user(user_accounts(users)).select(*OUTPUT_COLUMNS)


def run_latest_user_state(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    checkpoint, home = stream_home(spark, "latest_user_state", base_dir, ["directory_users"], warehouse=warehouse)
    table = VersionedTable(spark, "latest_user_state", home)
    stream = user_accounts(read_stream(spark, base_dir, "directory_users", max_files_per_trigger))
    changed = newest_per_user(stream).select(*OUTPUT_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(f"{batch_id:012d}"):
            read_fully(batch)
        else:
            table.append(batch, f"{batch_id:012d}")

    run_until_done(changed.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    state = table.read()
    if state is None:
        return spark.createDataFrame([], changed.schema)
    return newest_per_user(state).select(*OUTPUT_COLUMNS)


def stream_latest_user_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state per user account after the whole export has streamed in."""
    return run_latest_user_state(spark, base_dir)

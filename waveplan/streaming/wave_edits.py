"""Planners' wave requests applied as they stream in.

Requests may arrive out of order, but the plan must follow requested_at then
edit_id. The plan is a function of the starting rows, every valid 'add' and
the last valid 'set' per user (see ``operators.waves``), so each micro-batch
appends its adds, its per-user last sets and its rejected requests to batch
folders, and then rewrites the current plan from those logs as a new version
named by the batch. Arrival order never matters, late requests are applied
in their place, and a replayed batch that was already stored is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.operators import waves as ops
from waveplan.schemas import raw_schema
from waveplan.sources.staging import VersionedTable
from waveplan.sources.tables import Tables
from waveplan.streaming.runner import read_stream, run_until_done, stream_home


def run_stream_wave_edits(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    checkpoint, home = stream_home(spark, "wave_edits", base_dir, ["wave_members", "wave_edits"],
                                   warehouse=warehouse)
    adds = VersionedTable(spark, "wave_edit_adds", home)
    sets = VersionedTable(spark, "wave_edit_last_sets", home)
    rejected = VersionedTable(spark, "wave_edit_rejected", home)
    plan = VersionedTable(spark, "wave_plan", home)
    start = Tables(spark, base_dir).wave_members
    edits = read_stream(spark, base_dir, "wave_edits", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        bid = f"{batch_id:012d}"
        adds.append(ops.added_rows(batch), bid)
        sets.append(ops.last_sets(batch), bid)
        rejected.append(ops.rejected_edits(batch), bid)
        all_sets = sets.read()
        last = (all_sets.groupBy("_key")
                .agg(F.max(F.struct(F.col("_set_at").alias("at"), F.col("_set_wave").alias("w"))).alias("_l"))
                .select("_key", F.col("_l.at").alias("_set_at"), F.col("_l.w").alias("_set_wave")))
        plan.write(ops.plan_after_edits(start, adds.read(), last), token=f"batch-{batch_id}")

    run_until_done(edits.writeStream.foreachBatch(apply), checkpoint)
    current = plan.read(raw_schema("wave_members"))
    return current if current is not None else start.select(*ops.PLAN_COLUMNS)


def stream_wave_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wave plan after every request has streamed in."""
    return run_stream_wave_edits(spark, base_dir)

"""The whole planning cycle as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators import waves as edits_ops
from waveplan.plans.reports import candidate_list_from
from waveplan.plans.staging import refresh_all_staging
from waveplan.plans.sync import write_sync
from waveplan.plans.waves import PlanJob
from waveplan.schemas import raw_schema
from waveplan.session import job_warehouse, run_id
from waveplan.sources.staging import VersionedTable, check_landed_columns


def migration_planning_cycle(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh staging, sync the master, apply new wave requests, and publish the candidate list built from the results.

    Cycles in the same ``warehouse`` go on from each other's master and plan; by default each starts a new one. The
    new master, plan and list are all written before the first of them is published, so a cycle that fails leaves what was
    published as it was. A rerun after a stop takes up what was published and does the rest.
    """
    warehouse = warehouse or job_warehouse(spark, base_dir, f"cycle-{run_id()}")
    check_landed_columns(spark, base_dir, "user_master", "wave_members", "wave_edits")

    def staged(name: str) -> DataFrame:
        return VersionedTable(spark, name, warehouse).read()

    refresh_all_staging(spark, base_dir, warehouse=warehouse)
    masters, master = write_sync(spark, base_dir, warehouse=warehouse, commit=False)
    job = PlanJob(spark, base_dir, "apply_wave_edits", (), warehouse)
    plan = job.write(edits_ops.apply_wave_edits(job.plan, job.requests), job.requests, commit=False)
    lists = VersionedTable(spark, "MigrationCandidateList", warehouse)
    listed = lists.write(candidate_list_from(
        staged("recipients_staging"), masters.read(raw_schema("user_master"), version=master), staged("mailbox_stats_staging"),
        job.table.read(raw_schema("wave_members"), version=plan), staged("permissions_staging")), commit=False)
    for table, version in ((masters, master), (job.table, plan), (lists, listed)):
        table.commit(version)
    return lists.read(version=listed).orderBy("Wave")

"""Keeping the published candidate list up to date without building all of it again."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import fold
from waveplan.operators import waves as edits_ops
from waveplan.operators.filters import ONPREM_ORG
from waveplan.operators.joins import delegate_pairs
from waveplan.operators.normalize import normalize_mailbox_stats
from waveplan.plans.reports import candidate_rows
from waveplan.plans.sync import current_master, new_changes, write_sync
from waveplan.plans.waves import PlanJob
from waveplan.schemas import raw_schema
from waveplan.session import cut_lineage, job_warehouse, run_id
from waveplan.sources.staging import VersionedTable
from waveplan.sources.tables import Tables

# What the list shows of a user, or joins on.
SHOWN = ["ObjectGUID", "userPrincipalName", "employeeNumber", "enabled", "DistinguishedName", "department", "company", "city", "notes",
         "msExchMailboxGUID"]


def _uneven(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, with ``_n``: how many more ``after`` has."""
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)


def touched_users(synced: DataFrame, plan: tuple[DataFrame, DataFrame], pairs: DataFrame) -> DataFrame:
    """(``_k``) users whose rows of the list may differ: their own data or waves changed, or those of someone they share grants with.

    ``synced`` is the change set of the master's sync, ``plan`` the wave plan before and after, ``pairs`` the delegate pairs.
    """
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in SHOWN]
    users = synced.where(~reduce(and_, same)).select(fold(F.coalesce("new_ObjectGUID", "old_ObjectGUID")).alias("_k"))
    moved = _uneven(*[p.select("Wave", "ObjectGUID") for p in plan]).select(fold("ObjectGUID").alias("_k"))
    own = cut_lineage(users.unionByName(moved).distinct())
    peers = [pairs.join(own.withColumnRenamed("_k", end), end, "left_semi").select(F.col(other).alias("_k"))
             for end, other in (("_t", "_r"), ("_r", "_t"))]
    return cut_lineage(own.unionByName(peers[0]).unionByName(peers[1]).distinct())


def list_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two lists hold in different numbers: ``change``, ``copies``, then the list's columns."""
    return _uneven(before, after).select(F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"),
                                         F.abs("_n").alias("copies"), *before.columns)


def candidate_list_changes(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                           name: str = "MigrationCandidateList") -> DataFrame:
    """Sync the master, apply new wave requests, bring the published candidate list up to date, and return the rows that changed.

    Only the rows of users whom a change touches are built again; the rest are taken over from the list last published in ``warehouse``,
    or built once if there is none. The list is published before the master and the plan: a rerun after a stop
    between them finds the same changes again, and replaces the same rows.
    """
    warehouse = warehouse or job_warehouse(spark, base_dir, f"list-changes-{run_id()}")
    t = Tables(spark, base_dir)
    old_master = current_master(spark, base_dir, warehouse)
    job = PlanJob(spark, base_dir, "apply_wave_edits", (), warehouse)
    masters, master = write_sync(spark, base_dir, warehouse=warehouse, commit=False)
    plan = job.write(edits_ops.apply_wave_edits(job.plan, job.requests), job.requests, commit=False)
    new_master = masters.read(raw_schema("user_master"), version=master)
    new_plan = job.table.read(raw_schema("wave_members"), version=plan)

    stats = cut_lineage(normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, ONPREM_ORG))
    pairs = cut_lineage(delegate_pairs(t.grants))
    touched = touched_users(new_changes(masters, master), (job.plan, new_plan), pairs)
    after = cut_lineage(candidate_rows(t.recipients, new_master, stats, new_plan, pairs, only=touched))
    lists = VersionedTable(spark, name, warehouse)
    published = lists.read()
    if published is None:
        # The whole list is built once, and holds the touched users' old rows too.
        built = candidate_rows(t.recipients, old_master, stats, job.plan, pairs)
        marked = cut_lineage(built.join(touched.withColumn("_touched", F.lit(True)), fold("ObjectGUID") == F.col("_k"), "left").drop("_k"))
        before, untouched = [marked.where(rows).drop("_touched") for rows in (F.col("_touched").isNotNull(), F.col("_touched").isNull())]
    else:
        before = cut_lineage(candidate_rows(t.recipients, old_master, stats, job.plan, pairs, only=touched))
        untouched = published.join(touched, fold("ObjectGUID") == F.col("_k"), "left_anti")
    lists.write(untouched.unionByName(after))
    masters.commit(master)
    job.table.commit(plan)
    return list_difference(before, after)

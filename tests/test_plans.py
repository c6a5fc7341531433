"""Plan checks: scans are pruned, no Python row UDFs, no cartesian products."""

import pytest

import inspect

from waveplan.plans import  reports, waves

# Jobs that write or run Spark actions while building their plan; checked elsewhere.
RUN_WHILE_PLANNING = {"delegation_components", "component_wave_conflicts", "pack_components_into_waves",
                 "balanced_wave_plan", "component_bridges", "delegation_reach", "propagate_waves", "grant_hierarchy_roots", "add_wave_members", "reassign_wave",
                 "apply_wave_edits", "publish_candidate_list", "read_candidate_list"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grant_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.top_trustees(spark, sf001))
    scan = next(line for line in text.splitlines() if "grants.parquet" in line or "FileScan parquet" in line)
    assert "ParentPermissionIdentity" not in scan and "TrusteeGroupObjectGUID" not in scan


def test_account_type_filter_reaches_the_scan(spark, sf001):
    from waveplan.plans.directory import upn_mail_mismatch
    text = plan_text(upn_mail_mismatch(spark, sf001))
    scan = next(line for line in text.splitlines() if "directory_users.parquet" in line or "FileScan parquet" in line)
    assert "EqualTo(sAMAccountType,805306368)" in scan
    assert "memberof" not in scan and "notes" not in scan

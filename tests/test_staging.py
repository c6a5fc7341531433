"""Validated, versioned staging loads.

Rows built here are made up for the test.
"""

import os
import tempfile

import pytest

from helpers import frame
from waveplan.operators.constraints import ConstraintError
from waveplan.plans import staging
from waveplan.schemas import PERMISSION_COLUMNS
from waveplan.sources.staging import LoadError, VersionedTable, load_append, load_replace


def test_column_check_names_each_mismatch_and_leaves_table(spark):
    wh = tempfile.mkdtemp(prefix="waveplan-stage-")
    table = VersionedTable(spark, "t", wh)
    load_replace(spark.createDataFrame([(1, "a")], "id int, Name string"), table, ["id", "Name"])
    bad = spark.createDataFrame([(2, "b")], "id int, name string")
    with pytest.raises(LoadError) as err:
        load_replace(bad, table, ["id", "Name"])
    assert "Name (missing)" in str(err.value) and "name (extra)" in str(err.value)
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]


def test_uncommitted_version_is_invisible(spark):
    wh = tempfile.mkdtemp(prefix="waveplan-stage-")
    table = VersionedTable(spark, "t", wh)
    table.write(spark.createDataFrame([(1,)], "id int"))
    os.makedirs(os.path.join(wh, "t", "version=2", "data"))
    assert table.current_version() == 1
    assert table.write(spark.createDataFrame([(3,)], "id int")) == 3


def test_append_creates_table_and_stores_a_batch_once(spark):
    wh = tempfile.mkdtemp(prefix="waveplan-stage-")
    table = VersionedTable(spark, "p", wh)
    batch = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    load_append(batch, table, ["id", "v"], "b1")
    load_append(batch, table, ["id", "v"], "b1")
    assert table.read().count() == 2
    load_append(batch, table, ["id", "v"], "b2")
    assert table.read().count() == 4


def test_permission_feed_violations_fail_before_writing(spark):
    row = {c: None for c in PERMISSION_COLUMNS}
    row.update(PermissionIdentity=1, AssignmentType="Direct", PermissionType="FullAccess" * 3,
               SourceExchangeOrganization="EMD", TargetDistinguishedName="CN=t", TargetObjectGUID="t",
               TargetRecipientType="UserMailbox", TargetRecipientTypeDetails="UserMailbox", TrusteeIdentity=None)
    grants = frame(spark, "grants", [row])
    with pytest.raises(ConstraintError) as err:
        staging.check_permission_feed(grants)
    assert "PermissionType width" in str(err.value) and "TrusteeIdentity not_null" in str(err.value)


def test_recipient_refresh_replaces_one_organisation(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="waveplan-stage-")
    emd = staging.refresh_recipient_staging(spark, sf0001, "EMD", warehouse=wh).count()
    ol = staging.refresh_recipient_staging(spark, sf0001, "OL", warehouse=wh).count()
    again = staging.refresh_recipient_staging(spark, sf0001, "EMD", warehouse=wh).count()
    table = VersionedTable(spark, "recipients_staging", wh).read()
    assert again == emd
    assert table.count() == emd + ol
    assert table.where("SourceOrganization = 'OL'").count() == ol


def test_refresh_all_reports_each_table(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="waveplan-stage-")
    counts = {r["table_name"]: r["row_count"] for r in staging.refresh_all_staging(spark, sf0001, warehouse=wh).collect()}
    assert counts["permissions_staging"] == spark.read.parquet(f"{sf0001}/grants.parquet").count()
    assert set(counts) == {"directory_users_staging", "cloud_users_staging", "recipients_staging",
                           "mailboxes_staging", "mailbox_stats_staging", "permissions_staging"}
    rerun = {r["table_name"]: r["row_count"] for r in staging.refresh_all_staging(spark, sf0001, warehouse=wh).collect()}
    assert rerun == counts
    assert os.listdir(os.path.join(wh, "permissions_staging")).count("version=1") == 1


def test_directory_staging_columns_and_values(spark, sf0001):
    rows = staging.directory_staging_rows(spark, sf0001)
    assert rows.columns[:2] == ["ObjectGUID", "SamAccountName"]
    assert rows.where("enabled is not null and enabled != 'True'").count() == 0
    assert rows.where("length(ExpectedAzureADImmutableID) != 24").count() == 0


def test_rerun_of_one_organisation_writes_nothing_new(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="waveplan-stage-")
    staging.refresh_recipient_staging(spark, sf0001, "EMD", warehouse=wh)
    staging.refresh_recipient_staging(spark, sf0001, "EMD", warehouse=wh)
    assert VersionedTable(spark, "recipients_staging", wh).committed_versions() == [1]


def test_enforce_schema_reports_each_violation(spark):
    from pyspark.sql.types import StructType
    from waveplan.operators.cleaning import enforce_schema
    df = spark.createDataFrame([("k1", "yes", "4/5/2026 1:02:03 PM", "x" * 11), ("k2", "1", "2026-01-02 03:04:05", "org")],
                               "ObjectGUID string, enabled string, LastLogonDate string, SourceOrganization string")
    schema = StructType.fromDDL("ObjectGUID string, enabled boolean, LastLogonDate timestamp_ntz, "
                                "SourceOrganization string")
    typed, found = enforce_schema(df, schema, widths={"SourceOrganization": 10}, key="ObjectGUID")
    assert sorted((r["ObjectGUID"], r["column_name"], r["rule"]) for r in found.collect()) == [
        ("k1", "SourceOrganization", "width"), ("k1", "enabled", "cast")]
    rows = {r["ObjectGUID"]: r for r in typed.collect()}
    assert rows["k2"]["enabled"] is True and rows["k1"]["LastLogonDate"].hour == 13


def test_csv_permission_feed_is_loaded_with_the_callers_schema(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="waveplan-stage-")
    feed = os.path.join(wh, "feed_csv")
    spark.read.parquet(f"{sf0001}/grants.parquet").write.option("header", True).csv(feed)
    loaded = staging.load_permission_feed(spark, sf0001, warehouse=wh, feed_path=feed)
    assert loaded.count() == spark.read.parquet(f"{sf0001}/grants.parquet").count()
    # Made up for the test: a feed row whose identity is not a number.
    bad = os.path.join(wh, "bad_csv")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.csv"), "w") as out:
        out.write(",".join(PERMISSION_COLUMNS) + "\n" + "x" + "," * (len(PERMISSION_COLUMNS) - 1) + "\n")
    with pytest.raises(Exception):
        staging.load_permission_feed(spark, sf0001, warehouse=wh, feed_path=bad)
    assert VersionedTable(spark, "permissions_staging", wh).committed_versions() == [1]

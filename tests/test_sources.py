"""Landed exports read the same from Parquet and JSON, with declared schemas."""

import os
import tempfile

from waveplan.operators.normalize import normalize_cloud_users, normalize_directory_users
from waveplan.schemas import raw_schema
from waveplan.sources.tables import read_snapshot, read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_json_export_reads_like_parquet(spark, sf001):
    cloud = read_table(spark, sf001, "cloud_users")
    folder = os.path.join(tempfile.mkdtemp(prefix="waveplan-json-"), "cloud_users")
    micros = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    cloud.write.options(**micros).json(folder)
    from_json = read_snapshot(spark, folder, raw_schema("cloud_users"), "json", options=micros)
    assert rows(normalize_cloud_users(from_json, "t")) == rows(normalize_cloud_users(cloud, "t"))


def test_snapshot_columns_can_be_limited(spark, sf001):
    users = read_table(spark, sf001, "directory_users")
    staged = normalize_directory_users(users, "corp", columns=["sAMAccountName", "department"])
    assert staged.columns == ["ObjectGUID", "SamAccountName", "department", "ExpectedAzureADImmutableID",
                              "SourceOrganization"]
    picked = read_table(spark, sf001, "grants", columns=["TargetObjectGUID", "PermissionType"])
    assert picked.columns == ["TargetObjectGUID", "PermissionType"]

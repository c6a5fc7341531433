"""The columns that a landed file really holds are what is checked, not the declared ones."""

import pytest
from pyspark.sql import functions as F

from waveplan.plans import staging
from waveplan.sources.staging import LoadError, VersionedTable

FEEDS = ["directory_users", "cloud_users", "recipients", "mailboxes", "mailbox_stats", "grants"]


@pytest.fixture(scope="module")
def changed(spark, sf0001, tmp_path_factory):
    """Landed tables in which one column of the grants is gone, one is spelled anew and one is added."""
    root = str(tmp_path_factory.mktemp("changed"))
    for name in FEEDS:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "grants":
            rows = rows.select(*[F.col(c).alias(c.lower() if c == "AssignmentType" else c) for c in rows.columns
                                 if c != "TrusteeRecipientType"], F.lit(1).alias("Added"))
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_comparison_names_every_difference(spark, sf0001, changed):
    def differences(folder):
        return {tuple(r) for r in staging.compare_feed_columns(spark, folder).collect()}

    assert differences(changed) - differences(sf0001) == {
        ("grants", "TrusteeRecipientType", "missing"), ("grants", "AssignmentType", "missing"),
        ("grants", "assignmenttype", "extra"), ("grants", "Added", "extra")}
    assert not {c for _, c, _ in differences(sf0001)} & {"mS-DS-ConsistencyGuid", "mS_DS_ConsistencyGuid"}


@pytest.mark.parametrize("load", [staging.load_permission_feed, staging.append_permission_batch])
def test_changed_columns_stop_a_load(spark, sf0001, changed, tmp_path, load):
    warehouse = str(tmp_path)
    before = staging.load_permission_feed(spark, sf0001, warehouse=warehouse).count()
    with pytest.raises(LoadError, match="TrusteeRecipientType"):
        load(spark, changed, warehouse=warehouse)
    table = VersionedTable(spark, "permissions_staging", warehouse)
    assert table.committed_versions() == [1] and table.read().count() == before


def test_append_adds_to_the_loaded_feed(spark, sf0001, tmp_path):
    warehouse = str(tmp_path)
    rows = staging.load_permission_feed(spark, sf0001, warehouse=warehouse).count()
    assert staging.append_permission_batch(spark, sf0001, warehouse=warehouse).count() == 2 * rows
    assert staging.append_permission_batch(spark, sf0001, warehouse=warehouse).count() == 2 * rows
    assert staging.append_permission_batch(spark, sf0001, batch_id="next", warehouse=warehouse).count() == 3 * rows

"""Typed loads of directory users; the rows are made up for the test."""

from waveplan.plans.staging import load_typed_users, quarantined, schema_violations, without_quarantined
from waveplan.sources.staging import VersionedTable


def test_users_are_loaded_or_quarantined(spark):
    users = spark.createDataFrame([("g1", 1), ("G2", 2), ("g2", 3), ("g3", 4), (None, 5), (None, 6)], "ObjectGUID string, n int")
    broken = spark.createDataFrame([("g3", "cn", "width", "long"), (None, "ObjectGUID", "not_null", None),
                                    (None, "ObjectGUID", "not_null", None)],
                                   "ObjectGUID string, column_name string, rule string, value string")
    held = quarantined(users, broken)
    assert [r["n"] for r in without_quarantined(users, held).collect()] == [1]
    assert sorted(tuple(r) for r in held.where("rule = 'unique'").collect()) == [
        ("G2", "ObjectGUID", "unique", "G2"), ("g2", "ObjectGUID", "unique", "g2")]
    assert held.count() == 5


def test_a_rerun_finds_the_same_two_tables(spark, sf0001, tmp_path):
    first = load_typed_users(spark, sf0001, warehouse=str(tmp_path))
    rows = first.count()
    assert dict(first.dtypes)["enabled"] == "boolean" and "sAMAccountName" in first.columns
    assert load_typed_users(spark, sf0001, warehouse=str(tmp_path)).count() == rows
    tables = [VersionedTable(spark, name, str(tmp_path)) for name in ("typed_users", "quarantined_users")]
    assert [t.committed_versions() for t in tables] == [[1], [1]]
    assert tables[1].read().where("rule <> 'unique'").count() == schema_violations(spark, sf0001).count()

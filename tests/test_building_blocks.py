"""Table-level building blocks on small made-up rows."""

import tempfile

from waveplan.operators.cleaning import (
    derive_immutable_ids, flatten_multivalued, normalize_guids, null_falsy_values, parse_size_columns,
    size_columns_to_gb, tag_source,
)
from waveplan.operators.joins import all_cloud_users, both_directions
from waveplan.operators.peers import peer_lists
from waveplan.plans.reports import publish_candidate_list, read_candidate_list


def test_cleaning_steps(spark):
    raw = bytearray(bytes.fromhex("33221100554477668899aabbccddeeff"))
    df = spark.createDataFrame([(["a", "b"], [], raw, " ABC ", "1.5 GB (1,610,612,736 bytes)", 0)],
                               "l array<string>, e array<string>, g binary, t string, s string, n bigint")
    out = tag_source(size_columns_to_gb(parse_size_columns(
        null_falsy_values(normalize_guids(flatten_multivalued(df, ["l", "e"]), ["g", "t"]), ["n"]),
        {"s": "b"}), {"b": "gb"}), "corp").first()
    assert (out["l"], out["e"], out["g"], out["t"], out["n"]) == ("a|b", None, "00112233-4455-6677-8899-aabbccddeeff",
                                                                  "abc", None)
    assert (out["b"], str(out["gb"]), out["SourceOrganization"]) == (1610612736, "1.50", "corp")
    anchor = derive_immutable_ids(spark.createDataFrame([("00112233-4455-6677-8899-aabbccddeeff",)], "ObjectGUID string"))
    assert anchor.first()["ExpectedAzureADImmutableID"] == "MyIRAFVEd2aImaq7zN3u/w=="


def test_unions_keep_every_row(spark):
    a = spark.createDataFrame([("x",), ("x",)], "ObjectId string")
    d = spark.createDataFrame([("x", "2026-01-01")], "ObjectId string, SoftDeletionTimestamp string")
    assert all_cloud_users(a, d).count() == 3
    t = spark.createDataFrame([("o",)], "_o string")
    labels = sorted(r["ConnectionType"] for r in both_directions(t, t).collect())
    assert labels == ["Target", "Trustee"]


def test_published_candidate_list_reads_back(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="waveplan-publish-")
    published = publish_candidate_list(spark, sf0001, name="PlanCandidates", warehouse=wh)
    again = read_candidate_list(spark, "PlanCandidates", warehouse=wh)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, again.collect()))
    spark.catalog.dropTempView("PlanCandidates")
    from_table = read_candidate_list(spark, "PlanCandidates", warehouse=wh)
    assert from_table.count() == published.count()


def test_peers_are_listed_and_counted_without_a_group_for_each(spark):
    peers = spark.createDataFrame([("u", 1, "a", 2), ("u", 1, "a", 3), ("u", 1, "b", None), ("u", 1, "b", None), ("u", 1, None, 2), ("v", None, None, 1)],
                                  "_u string, _w int, _name string, _pw int")
    lists = peer_lists(peers, "names", "count")
    assert {tuple(r) for r in lists.collect()} == {("u", 1, " a 2| a 3| b ", 2), ("v", None, None, 0)}
    assert dict(lists.dtypes)["count"] == "bigint"
    plan = lists._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate(") == 2

"""Alerts for users who share delegations but are planned into different waves, while grants and wave requests stream in.

Both streams feed one query, so that every batch sees one state. A batch adds its pairs and requests to stored logs and
then works out the alerts again for the pairs it touches: those it names, and those of the users its requests move. An
alert that a late request disproves is replaced, since a pair's newest alerts are the valid ones. A
batch that is replayed after a stop finds what it has stored already and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import fold_trim
from waveplan.operators.filters import delegate_grants
from waveplan.operators.graph import edge_weights, user_pairs
from waveplan.operators.waves import separations
from waveplan.schemas import raw_schema
from waveplan.session import cut_lineage
from waveplan.sources.staging import VersionedTable
from waveplan.sources.tables import Tables
from waveplan.streaming.runner import read_stream, run_until_done, stream_home

RUN = "struct<started_by:bigint,ended_by:bigint,waves_a:array<decimal(3,2)>,waves_b:array<decimal(3,2)>>"
ALERTS = f"user_a string, user_b string, batch bigint, runs array<{RUN}>"


def _named_pairs(grants: DataFrame, users: DataFrame) -> DataFrame:
    return user_pairs(edge_weights(grants, users)).select(F.col("b").alias("user_a"), F.col("a").alias("user_b"))


def run_stream_wave_separations(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all that has landed since the last run, and return the alerts as they are then."""
    checkpoint, home = stream_home(spark, "wave_separations", base_dir, ["grants", "wave_edits", "user_master", "wave_members"],
                                   warehouse=warehouse)
    t = Tables(spark, base_dir)
    users, plan = t.user_master, t.wave_members
    pairs, requests, alerts = (VersionedTable(spark, name, home) for name in ("pairs", "requests", "separation_alerts"))
    request_columns = raw_schema("wave_edits").names
    grants = delegate_grants(read_stream(spark, base_dir, "grants", max_files_per_trigger)).select(
        "TargetObjectGUID", "TrusteeObjectGUID", "PermissionType")
    both = grants.unionByName(read_stream(spark, base_dir, "wave_edits", max_files_per_trigger), allowMissingColumns=True)

    def alert(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        if alerts.has_batch(name):
            return
        named = cut_lineage(_named_pairs(batch.where(F.col("edit_id").isNull()), users))
        pairs.append(named, name)
        requests.append(batch.where(F.col("edit_id").isNotNull()).select(*request_columns), name)
        moved = batch.where(F.col("edit_id").isNotNull()).select(fold_trim("ObjectGUID").alias("_k")).distinct()
        known = pairs.read().distinct()
        touched = cut_lineage(named.unionByName(known.join(moved, F.col("user_a") == F.col("_k"), "left_semi"))
                              .unionByName(known.join(moved, F.col("user_b") == F.col("_k"), "left_semi")).distinct())
        theirs = touched.select(F.explode(F.array("user_a", "user_b")).alias("_k")).distinct()

        def of_touched(rows: DataFrame) -> DataFrame:
            return rows.join(theirs, fold_trim("ObjectGUID") == F.col("_k"), "left_semi")

        found = separations(touched, of_touched(plan), of_touched(requests.read())).groupBy("user_a", "user_b").agg(
            F.collect_list(F.struct("started_by", "ended_by", "waves_a", "waves_b")).alias("runs"))
        none = F.array().cast(f"array<{RUN}>")
        alerts.append(touched.join(found, ["user_a", "user_b"], "left").select(
            "user_a", "user_b", F.lit(batch_id).cast("bigint").alias("batch"), F.coalesce("runs", none).alias("runs")), name)

    run_until_done(both.writeStream.foreachBatch(alert), checkpoint)
    stored = alerts.read()
    if stored is None:
        stored = spark.createDataFrame([], ALERTS)
    newest = stored.groupBy("user_a", "user_b").agg(F.max_by("runs", "batch").alias("runs"))
    return newest.select("user_a", "user_b", F.inline("runs"))


def stream_wave_separations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after all grants and wave requests have streamed in."""
    return run_stream_wave_separations(spark, base_dir)

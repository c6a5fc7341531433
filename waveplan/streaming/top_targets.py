"""The top-targets report kept current while the permission feed streams in.

Reportable grants are joined to the static user master and counted by
Spark's streaming aggregation, whose checkpointed state makes every arriving
row count exactly once across restarts. After each micro-batch the complete
running counts replace the result table as a new version named by the batch,
so a replayed batch writes nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import fold
from waveplan.operators.filters import reportable_grants
from waveplan.plans.reports import TARGET_KEYS
from waveplan.sources.staging import VersionedTable
from waveplan.sources.tables import Tables
from waveplan.streaming.runner import read_fully, read_stream, run_until_done, stream_home


def running_target_counts(grants: DataFrame, users: DataFrame, exclude: str = "quest") -> DataFrame:
    """Counts per folded target description and enabled flag (no threshold)."""
    g = reportable_grants(grants, exclude)
    known = (users.where(F.col("enabled").isNotNull())
             .select(fold("ObjectGUID").alias("_uk"), F.col("enabled").alias("TargetEnabled")))
    j = g.join(known, fold(g["TargetObjectGUID"]) == known["_uk"])
    keys = [fold(c).alias(f"_k_{c}") for c in TARGET_KEYS]
    return (j.groupBy(*keys, "TargetEnabled")
            .agg(F.count("TrusteeObjectGUID").alias("TrusteeCount"), *[F.min(c).alias(c) for c in TARGET_KEYS]))


def run_stream_top_targets(spark: SparkSession, base_dir: str, min_count: int = 10, exclude: str = "quest",
                           warehouse: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    checkpoint, home = stream_home(spark, "top_targets", base_dir, ["grants", "user_master"], exclude,
                                   warehouse=warehouse)
    table = VersionedTable(spark, "top_target_counts", home)
    users = Tables(spark, base_dir).user_master
    counts = running_target_counts(read_stream(spark, base_dir, "grants", max_files_per_trigger), users, exclude)

    def publish(batch: DataFrame, batch_id: int) -> None:
        token = f"batch-{batch_id}"
        if table.exists() and table.token() == token:
            read_fully(batch)
        else:
            table.write(batch, token=token)

    run_until_done(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    result = table.read()
    if result is None:
        result = spark.createDataFrame([], counts.schema)
    return (result.where(F.col("TrusteeCount") >= min_count)
            .select("TrusteeCount", *TARGET_KEYS, "TargetEnabled")
            .orderBy(F.col("TrusteeCount").desc()))


def stream_top_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top targets after the whole permission feed has streamed in."""
    return run_stream_top_targets(spark, base_dir)

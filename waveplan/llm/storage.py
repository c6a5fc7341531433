"""Reading landed tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from waveplan.session import shared_dir

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def landed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The landed table ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the folder that driver and executors share."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor never repeats the work
    behind them, and the planner knows their true size when it picks a join.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    # What was shuffled on the way is of no more use once the files are there.
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

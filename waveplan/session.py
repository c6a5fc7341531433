"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Timestamps are wall-clock (timestamp_ntz), so a
# fixed UTC session zone keeps text casts deterministic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "waveplan",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and versioned tables.

    It is the session's ``spark.checkpoint.dir``. A local-mode session without
    one (a developer machine or a test) gets a fresh private folder; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running jobs "
                "that write tables or checkpoint")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="waveplan-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for what later sessions are to find: below the shared folder as configured.

    Each session's own checkpoints lie one level deeper, in a folder with a new name.
    """
    return "/".join([shared_dir(spark).rpartition("/")[0], *parts])


def job_warehouse(spark: SparkSession, base_dir: str, job: str) -> str:
    """Where a job keeps its tables if it is given no warehouse: a folder of its own for each landed folder."""
    landed = hashlib.sha256(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "waveplan", landed, job)


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder below the shared one and read back.

    Iterative jobs call this every round, so plans stay small and a lost
    executor's work starts again from the files, not from the inputs. Unlike a
    checkpoint's, their size is known to the planner as it is: estimates
    carried over from round to round would multiply without end.
    """
    path = f"{shared_dir(df.sparkSession)}/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

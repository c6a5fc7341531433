"""Running a stream over a landed table until its input is exhausted."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from waveplan.schemas import raw_schema
from waveplan.session import job_warehouse
from waveplan.sources.tables import table_path


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed table ``name`` as a file stream with its declared schema.

    A landed table is either a folder of part files or a single file beside
    other tables; a single file is streamed from its folder through a file
    name filter.
    """
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_home(spark: SparkSession, job: str, base_dir: str, inputs: list[str], *params,
                warehouse: str | None = None) -> tuple[str, str]:
    """(checkpoint folder, result warehouse) of one job over a landed folder.

    Both lie in one folder, so that they are kept, moved or lost together. Its
    default is named by the job, the landed folder and the parameters, not by
    the files present: files that land later are picked up incrementally by
    the same stream, and a restart, also in another session, resumes from its checkpoint.
    """
    name = hashlib.sha256(repr((tuple(inputs), params)).encode("utf-8")).hexdigest()[:16]
    root = warehouse.rstrip("/") if warehouse else job_warehouse(spark, base_dir, f"stream_{job}")
    return f"{root}/checkpoints/{job}-{name}", f"{root}/streams/{job}-{name}"


def read_fully(batch: DataFrame) -> None:
    """Read a batch whose result is stored already.

    A replayed batch must still run: it is what brings Spark's own state up to date.
    """
    batch.write.format("noop").mode("append").save()


def run_until_done(writer, checkpoint: str) -> None:
    """Start the query with an available-now trigger and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")

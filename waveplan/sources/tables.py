"""Readers for the landed exports.

Every export is read with its declared schema. Parquet is the landing format;
JSON and CSV feeds are read the same way with the caller's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waveplan.schemas import raw_schema


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_snapshot(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                  columns: list[str] | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Scan a landed export with a declared schema, keeping only ``columns``.

    ``options`` are passed to the reader (for JSON, e.g. the timestamp format).
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one of the landed tables (``<base_dir>/<name>.parquet``)."""
    return read_snapshot(spark, table_path(base_dir, name), raw_schema(name), "parquet", columns)


def read_csv_feed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV feed with a header against the caller's schema, failing on malformed records."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path))


class Tables:
    """Lazy access to the landed tables below one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

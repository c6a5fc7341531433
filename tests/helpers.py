"""Small hand-built tables for tests: rows are dicts, missing columns are NULL."""

from __future__ import annotations

from waveplan.schemas import raw_schema


def frame(spark, table: str, rows: list[dict]):
    schema = raw_schema(table)
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"unknown columns for {table}: {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())

"""Validated loads into versioned tables.

A table is a folder of immutable versions::

    <warehouse>/<table>/version=<n>/data/              full snapshot written by a replace
    <warehouse>/<table>/version=<n>/appends/batch=<id>/ batches appended to that snapshot

A replace writes version n+1; it becomes current only once its ``data`` folder
and any companion outputs are written and the ``_COMMITTED`` marker is placed,
so readers keep seeing version n until then and a failed or interrupted load
leaves it untouched. Nothing is rewritten
in place, so a job may read the current version of a table while writing the
next one. An append writes one folder per batch id below the current version,
so a batch that is rerun after a stop is stored once. Each table has a single
writer at a time (one scheduled job); readers may run concurrently. Old versions
are kept for readers and audits; retiring them is left to the operator.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waveplan.functions.text import eq_ci

from waveplan.schemas import raw_schema
from waveplan.session import work_path
from waveplan.sources.tables import table_path

_VERSION = re.compile(r"^version=(\d+)$")
_BATCH = re.compile(r"^batch=(.+)$")
_TOKEN_FILE = "_RUN_TOKEN"
_COMMIT_FILE = "_COMMITTED"


class LoadError(ValueError):
    """A load was refused before anything was written."""


class _FS:
    """Thin access to the Hadoop file system of a path, for listing and markers."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(path)
        self.fs = self.root.getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def children(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [st.getPath().getName() for st in self.fs.listStatus(p) if st.isDirectory()]

    def write_text(self, text: str, *parts: str) -> None:
        out = self.fs.create(self.path(*parts), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, *parts: str) -> str | None:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return None
        stream = self.fs.open(p)
        try:
            io = self._jvm.java.io
            return io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Folder of the versioned tables: ``warehouse`` or the shared work folder."""
    return warehouse.rstrip("/") if warehouse else work_path(spark, "warehouse")


class VersionedTable:
    """One table stored as committed versions below ``<warehouse>/<name>``."""

    def __init__(self, spark: SparkSession, name: str, warehouse: str | None = None):
        self.spark = spark
        self.name = name
        self.root = f"{warehouse_root(spark, warehouse)}/{name}"

    def _fs(self) -> _FS:
        return _FS(self.spark, self.root)

    def _versions(self) -> list[int]:
        return sorted(int(m.group(1)) for n in self._fs().children() if (m := _VERSION.match(n)))

    def committed_versions(self) -> list[int]:
        fs = self._fs()
        return [v for v in self._versions() if fs.exists(f"version={v}", _COMMIT_FILE)]

    def current_version(self) -> int | None:
        committed = self.committed_versions()
        return committed[-1] if committed else None

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def token(self, version: int | None = None) -> str | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self._fs().read_text(f"version={version}", _TOKEN_FILE)

    def _batches(self, version: int) -> list[str]:
        """Committed batch folders of a version: for each batch id, its first
        attempt that Spark committed (an interrupted attempt is ignored)."""
        fs = self._fs()
        out = []
        for name in sorted(n for n in fs.children(f"version={version}", "appends") if _BATCH.match(n)):
            attempts = sorted(a for a in fs.children(f"version={version}", "appends", name)
                              if fs.exists(f"version={version}", "appends", name, a, "_SUCCESS"))
            if attempts:
                out.append(f"{name}/{attempts[0]}")
        return out

    def read(self, schema: StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The rows of a version (the current one by default): its snapshot
        plus every committed batch appended to it."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        paths = [f"{self.version_path(version)}/data"]
        paths += [f"{self.version_path(version)}/appends/{b}" for b in self._batches(version)]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def note(self, name: str, version: int | None = None) -> str | None:
        """A line of text kept with a version (the current one by default)."""
        version = self.current_version() if version is None else version
        return None if version is None else self._fs().read_text(f"version={version}", name)

    def write_note(self, name: str, text: str, version_path: str) -> None:
        _FS(self.spark, version_path).write_text(text, name)

    def commit(self, version: int) -> None:
        """Make a written version the current one; a committed version stays as it is."""
        if not self._fs().exists(f"version={version}", _COMMIT_FILE):
            self._fs().write_text("committed", f"version={version}", _COMMIT_FILE)

    def write(self, df: DataFrame, token: str | None = None, before_commit=None, commit: bool = True) -> int:
        """Write ``df`` as the next version and return its number.

        With a ``token`` naming the run, a rerun of a run that already
        committed returns that version instead of writing again. A new
        version number is one above every version folder present, committed
        or not, so a half-written folder is never reused. ``before_commit``
        is called with the new version's folder after its snapshot is
        written and before the commit marker, to store companion outputs
        (it may read the snapshot back) that must exist once it is current.
        Without ``commit``, readers don't see the version until ``commit()`` is called.
        """
        if token is not None:
            current = self.current_version()
            if current is not None and self.token(current) == token:
                return current
        existing = self._versions()
        version = (existing[-1] + 1) if existing else 1
        if token is not None:
            self._fs().write_text(token, f"version={version}", _TOKEN_FILE)
        df.write.mode("errorifexists").parquet(f"{self.version_path(version)}/data")
        if before_commit is not None:
            before_commit(self.version_path(version))
        if commit:
            self.commit(version)
        return version

    def has_batch(self, batch_id: str) -> bool:
        """True if the current version holds batch ``batch_id``."""
        version = self.current_version()
        return version is not None and f"batch={batch_id}" in {b.split("/")[0] for b in self._batches(version)}

    def append(self, df: DataFrame, batch_id: str, empty_like: DataFrame | None = None) -> int:
        """Append ``df`` as batch ``batch_id`` of the current version.

        A missing table is created first, with an empty snapshot shaped like
        ``empty_like`` (or ``df``). A batch already committed is skipped; one
        left half-written by a stop is written again in full, beside the
        unfinished attempt.
        """
        version = self.current_version()
        if version is None:
            shape = empty_like if empty_like is not None else df
            version = self.write(shape.limit(0))
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(f"batch id {batch_id!r} must be letters, digits, '.', '_' or '-'")
        if not self.has_batch(batch_id):
            # Each attempt writes a fresh folder; nothing left by an earlier
            # attempt is overwritten or removed.
            df.write.mode("errorifexists").parquet(
                f"{self.version_path(version)}/appends/batch={batch_id}/attempt={uuid.uuid4().hex}")
        return version


def input_token(spark: SparkSession, paths: list[str], *params) -> str:
    """A name for one run over given inputs: the parameters plus each input
    file's path, length and modification time. A rerun over unchanged
    inputs gets the same token; changed inputs get a new one."""
    import hashlib
    h = hashlib.sha256(repr(params).encode("utf-8"))
    for path in paths:
        fs = _FS(spark, path)
        if not fs.fs.exists(fs.root):
            h.update(f"{path}:missing".encode("utf-8"))
            continue
        it = fs.fs.listFiles(fs.root, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode("utf-8"))
    return h.hexdigest()[:32]


def column_mismatches(actual: list[str], expected: list[str]) -> list[tuple[str, str]]:
    """(column, side) pairs where names differ, compared case-sensitively.

    side is 'missing' for an expected column absent from ``actual`` and
    'extra' for a column of ``actual`` that is not expected.
    """
    a, e = set(actual), set(expected)
    return ([(c, "missing") for c in expected if c not in a]
            + [(c, "extra") for c in actual if c not in e])


def check_columns(df: DataFrame, expected: list[str], table: str) -> None:
    """Raise LoadError naming every missing or extra column of ``df``."""
    problems = column_mismatches(df.columns, expected)
    if problems:
        detail = ", ".join(f"{c} ({side})" for c, side in problems)
        raise LoadError(f"{table}: column names differ from the staging schema: {detail}")


def check_landed_columns(spark: SparkSession, base_dir: str, *tables: str) -> None:
    """Raise LoadError if a landed file's own column names differ from the declared ones."""
    for name in tables:
        check_columns(spark.read.parquet(table_path(base_dir, name)), raw_schema(name).names, name)


def load_replace(df: DataFrame, table: VersionedTable, expected_columns: list[str],
                 validate: bool = True, token: str | None = None,
                 scope: tuple[str, str] | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` after the column check; returns the new version's rows.

    With ``scope=(column, value)`` only the rows whose ``column`` equals
    ``value`` (ignoring case and trailing spaces) are replaced: the next
    version is the current version's other rows plus ``df``, written beside
    the current files, never over them. Every row of ``df`` must be in scope.
    """
    if validate:
        check_columns(df, expected_columns, table.name)
    rows = df.select(*expected_columns)
    if scope is not None:
        column, value = scope
        in_scope = eq_ci(column, value)
        if rows.where(~in_scope | F.col(column).isNull()).limit(1).count():
            raise LoadError(f"{table.name}: rows outside {column} = {value!r} cannot be loaded in that scope")
        current = table.read()
        if current is not None:
            check_columns(current, expected_columns, table.name)
            kept = current.where(~in_scope | F.col(column).isNull()).select(*expected_columns)
            rows = kept.unionByName(rows)
    version = table.write(rows, token=token)
    return table.read(version=version)


def load_append(df: DataFrame, table: VersionedTable, expected_columns: list[str], batch_id: str,
                validate: bool = True) -> DataFrame:
    """Append ``df`` to ``table`` by column name, creating the table if missing."""
    if validate:
        check_columns(df, expected_columns, table.name)
        current = table.read()
        if current is not None:
            check_columns(df, current.columns, table.name)
    version = table.append(df.select(*expected_columns), batch_id)
    return table.read(version=version)

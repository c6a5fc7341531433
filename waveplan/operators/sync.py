"""Synchronising the user master with a directory snapshot.

The next master has one row per staged user. A user already in the master
(GUIDs matched ignoring case) keeps its ID and takes every other column from
the snapshot, changed or not; a new user gets a fresh ID above the master's
high-water mark; master users missing from the snapshot are dropped. The
change set pairs each master row with its next version in one full outer join
on the folded GUID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveplan.functions.text import fold
from waveplan.functions.text import utf16_length
from waveplan.operators.constraints import ConstraintError
from waveplan.schemas import MASTER_COLUMNS, MASTER_WIDTHS

ID_BUCKET_CHARS = 3  # GUID prefix length used to number new users in parallel


class SyncError(ValueError):
    """The snapshot cannot be merged; nothing was written."""


def staging_to_master_columns(staging: DataFrame) -> DataFrame:
    """Project staged users onto the master's columns (names matched ignoring
    case), without ID. ``enabled`` is true for the staged text 'True', else NULL."""
    by_lower = {c.lower(): c for c in staging.columns}
    cols = []
    for c in MASTER_COLUMNS:
        if c == "ID":
            continue
        src = by_lower.get(c.lower())
        if c == "enabled":
            cols.append(F.when(F.col(src) == "True", F.lit(True)).cast("boolean").alias(c))
        elif src is None:
            cols.append(F.lit(None).cast("string").alias(c))
        else:
            cols.append(F.col(src).alias(c))
    return staging.select(*cols)


def high_water_mark(master: DataFrame) -> int:
    """Largest stored ID, 0 for an empty master (a single scalar)."""
    value = master.agg(F.max("ID")).first()[0]
    return int(value) if value is not None else 0


def assign_ids(new_guids: DataFrame, high_water: int) -> DataFrame:
    """Number lower-cased GUIDs ``high_water + 1, + 2, ...`` in ascending order.

    A global row_number would run in one task, so GUIDs are bucketed by prefix:
    the bucket sizes (one row per prefix) give each bucket's offset, and rows
    are numbered within their bucket in parallel. The result depends only on
    the set of GUIDs, not on input order or partitioning.
    """
    g = new_guids.select(F.col("ObjectGUID")).withColumn("_b", F.substring("ObjectGUID", 1, ID_BUCKET_CHARS))
    sizes = g.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    numbered = g.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("ObjectGUID")))
    return (numbered.join(offsets, "_b")
            .select("ObjectGUID", (F.lit(high_water) + F.col("_off") + F.col("_r")).cast("bigint").alias("ID")))


def new_user_guids(master: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct lower-cased staged GUIDs that match no master GUID."""
    known = master.select(fold("ObjectGUID").alias("_k"))
    return (staged.select(F.lower("ObjectGUID").alias("ObjectGUID")).distinct()
            .join(known, fold(F.col("ObjectGUID")) == known["_k"], "left_anti"))


def check_snapshot(staged_master: DataFrame, allow_empty: bool = False) -> None:
    """Refuse a snapshot with NULL or repeated GUIDs, no rows, or values wider
    than the master allows. Runs before anything is written, as one job: a
    count per folded GUID, then one row of totals and maximum widths."""
    widths = {c: w for c, w in MASTER_WIDTHS.items() if w is not None}
    per_key = (staged_master.groupBy(fold("ObjectGUID").alias("_g"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    *[F.max(utf16_length(c)).alias(c) for c in widths]))
    stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_g").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col("_g").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_keys"),
        *[F.max(c).alias(c) for c in widths]).first()
    if stats["rows"] == 0 and not allow_empty:
        raise SyncError("the snapshot is empty; pass allow_empty=True to empty the master")
    if stats["null_keys"]:
        raise SyncError(f"the snapshot has {stats['null_keys']} rows without ObjectGUID")
    if stats["repeated_keys"]:
        raise SyncError(f"the snapshot repeats {stats['repeated_keys']} ObjectGUIDs")
    wide = [f"{c} ({int(stats[c])} > {w})" for c, w in widths.items()
            if stats[c] is not None and stats[c] > w]
    if wide:
        raise ConstraintError("values exceed the master widths: " + ", ".join(wide))


def sync_join(master: DataFrame, staged_master: DataFrame, high_water: int | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Master and staged users paired in one full outer join on the folded GUID.

    Columns: ``old_<c>`` (the master row), ``_s_<c>`` (the staged row),
    ``_in_old`` / ``_in_new`` presence flags and ``_id`` (the kept or newly
    assigned ID of a staged user). Columns of the master named in ``also`` come along as ``old_<c>``. Both the next master and the change set
    are projections of it. New users are found and numbered on their GUIDs alone, so
    whole rows are shuffled once.
    """
    if high_water is None:
        high_water = high_water_mark(master)
    old = master.select(fold("ObjectGUID").alias("_k"), *[F.col(c).alias(f"old_{c}") for c in (*MASTER_COLUMNS, *also)],
                        F.lit(True).alias("_in_old"))
    new = staged_master.select(fold("ObjectGUID").alias("_k"),
                               *[F.col(c).alias(f"_s_{c}") for c in MASTER_COLUMNS if c != "ID"],
                               F.lit(True).alias("_in_new"))
    j = old.join(new, "_k", "full_outer")
    fresh = (assign_ids(new_user_guids(master, staged_master), high_water)
             .select(fold("ObjectGUID").alias("_k"), F.col("ID").alias("_new_id")))
    return (j.join(fresh, "_k", "left")
            .withColumn("_id", F.when(F.col("_in_new"), F.coalesce("old_ID", "_new_id")))
            .drop("_new_id"))


def snapshot_of(joined: DataFrame) -> DataFrame:
    """The next master from a ``sync_join``: one row per staged user."""
    return joined.where(F.col("_in_new")).select(
        *[F.col("_id").alias("ID") if c == "ID" else F.col(f"_s_{c}").alias(c) for c in MASTER_COLUMNS])


def changes_of(joined: DataFrame) -> DataFrame:
    """The change set from a ``sync_join``: before image, action, after image."""
    action = (F.when(F.col("_in_old") & F.col("_in_new"), F.lit("UPDATE"))
              .when(F.col("_in_new"), F.lit("INSERT")).otherwise(F.lit("DELETE")))
    after = [F.col("_id").alias("new_ID") if c == "ID" else F.col(f"_s_{c}").alias(f"new_{c}")
             for c in MASTER_COLUMNS]
    return joined.select(action.alias("action"), *[f"old_{c}" for c in MASTER_COLUMNS], *after)


def sync_snapshot(master: DataFrame, staged_master: DataFrame, high_water: int | None = None) -> DataFrame:
    """The master after the sync, with the master's columns."""
    return snapshot_of(sync_join(master, staged_master, high_water))


def sync_changes(master: DataFrame, next_rows: DataFrame) -> DataFrame:
    """Before image, action and after image of every user in either table,
    pairing a master with a next master already computed or written."""
    old = master.select(fold("ObjectGUID").alias("_k"), *[F.col(c).alias(f"old_{c}") for c in MASTER_COLUMNS],
                        F.lit(True).alias("_in_old"))
    new = next_rows.select(fold("ObjectGUID").alias("_k"), *[F.col(c).alias(f"new_{c}") for c in MASTER_COLUMNS],
                           F.lit(True).alias("_in_new"))
    j = old.join(new, "_k", "full_outer")
    action = (F.when(F.col("_in_old") & F.col("_in_new"), F.lit("UPDATE"))
              .when(F.col("_in_new"), F.lit("INSERT")).otherwise(F.lit("DELETE")))
    return j.select(action.alias("action"), *[f"old_{c}" for c in MASTER_COLUMNS],
                    *[f"new_{c}" for c in MASTER_COLUMNS])


def _as_text(c: str, dtype: str) -> F.Column:
    col = F.col(c)
    if dtype == "boolean":
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    return col.cast("string")


def matched_users(master: DataFrame, staged_master: DataFrame) -> DataFrame:
    """``old_<c>`` and ``new_<c>`` of users in both the master and the snapshot, without IDs."""
    columns = [c for c in MASTER_COLUMNS if c != "ID"]
    old = master.select(fold("ObjectGUID").alias("_k"), *[F.col(c).alias(f"old_{c}") for c in columns])
    new = staged_master.select(fold("ObjectGUID").alias("_k"), *[F.col(c).alias(f"new_{c}") for c in columns])
    return old.join(new, "_k").drop("_k")


def attribute_changes(both: DataFrame) -> DataFrame:
    """(ObjectGUID, column, old, new) for every value the sync really changes
    on ``matched_users``. NULL against a value differs; text compares exactly."""
    types = dict(both.dtypes)
    compared = [c for c in MASTER_COLUMNS if c not in ("ID", "ObjectGUID")]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               _as_text(f"old_{c}", types[f"old_{c}"]).alias("old_value"),
                               _as_text(f"new_{c}", types[f"new_{c}"]).alias("new_value"))
                      for c in compared])
    differing = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return (both.select(F.lower("new_ObjectGUID").alias("ObjectGUID"), F.explode(differing).alias("_p"))
            .select("ObjectGUID", "_p.column_name", "_p.old_value", "_p.new_value"))

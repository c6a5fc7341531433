"""Wave plan edits.

The plan is a keyless list of (Wave, ObjectGUID) rows that planners edit by
hand. Edits take typed values, never pasted SQL text. 'add' appends a row with
no duplicate or existence check; 'set' moves every existing row of a user.

Applying a log of requests in order has a closed form per user: a row ends
with the wave of the last 'set' for its user requested after the row was
created, or keeps its own wave when there is none. Only the last 'set' per
user matters, so the log reduces to one grouped aggregate instead of a
sequential replay, and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveplan.functions.text import fold_trim
from waveplan.functions.waves import WAVE_TYPE, check_wave, parse_wave_text
from waveplan.session import cut_lineage

PLAN_COLUMNS = ["Wave", "ObjectGUID"]


def parsed_edits(edits: DataFrame) -> DataFrame:
    """Edits with ``_action`` (trimmed, lower-cased), ``_wave`` (parsed or
    NULL), ``_key`` (folded GUID) and a ``reason`` for rejected requests."""
    action = F.lower(F.trim("action"))
    wave = parse_wave_text("wave_text")
    reason = (F.when(~action.isin("add", "set") | action.isNull(), F.lit("unknown action"))
              .when(wave.isNull(), F.lit("invalid wave")))
    return edits.select("*", action.alias("_action"), wave.alias("_wave"),
                        fold_trim("ObjectGUID").alias("_key"), reason.alias("reason"))


def rejected_edits(edits: DataFrame) -> DataFrame:
    """Requests that cannot be applied, with the reason."""
    return (parsed_edits(edits).where(F.col("reason").isNotNull())
            .select("edit_id", "requested_at", "requested_by", "action", "wave_text", "ObjectGUID", "reason"))


def added_rows(edits: DataFrame) -> DataFrame:
    """Plan rows appended by valid 'add' requests, with their request order."""
    p = parsed_edits(edits).where(F.col("reason").isNull() & (F.col("_action") == "add"))
    return p.select(F.col("_wave").alias("Wave"), F.lower(F.trim("ObjectGUID")).alias("ObjectGUID"),
                    F.struct("requested_at", "edit_id").alias("_created"))


def add_wave_members(waves: DataFrame, edits: DataFrame) -> DataFrame:
    """The plan plus one row per valid 'add' request; nothing deduplicated."""
    return waves.select(*PLAN_COLUMNS).unionByName(added_rows(edits).select(*PLAN_COLUMNS))


def reassign_wave(waves: DataFrame, guids: DataFrame, wave) -> DataFrame:
    """Set ``wave`` on every plan row whose GUID is in ``guids`` (column
    ObjectGUID, compared ignoring case and surrounding spaces). Rows keep
    their stored GUID; GUIDs without a row add nothing."""
    wave = check_wave(wave)
    keys = guids.select(fold_trim("ObjectGUID").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    j = waves.join(keys, fold_trim(waves["ObjectGUID"]) == keys["_key"], "left")
    new_wave = F.when(F.col("_hit"), F.lit(wave).cast(WAVE_TYPE)).otherwise(F.col("Wave"))
    return j.select(new_wave.alias("Wave"), "ObjectGUID")


def last_sets(edits: DataFrame) -> DataFrame:
    """The last valid 'set' per user: (``_key``, ``_set_at``, ``_set_wave``).

    ``max`` of a struct orders by its fields in turn, so it picks the latest
    (requested_at, edit_id) together with its wave, as a partial aggregate.
    """
    p = parsed_edits(edits).where(F.col("reason").isNull() & (F.col("_action") == "set"))
    last = (p.groupBy("_key")
            .agg(F.max(F.struct(F.struct("requested_at", "edit_id").alias("at"), F.col("_wave").alias("w")))
                 .alias("_last")))
    return last.select("_key", F.col("_last.at").alias("_set_at"), F.col("_last.w").alias("_set_wave"))


def plan_after_edits(waves: DataFrame, added: DataFrame, sets: DataFrame) -> DataFrame:
    """Final plan from the starting rows, added rows (with ``_created``) and
    the last set per user."""
    start = waves.select(*PLAN_COLUMNS, F.lit(None).cast(added.schema["_created"].dataType).alias("_created"))
    rows = start.unionByName(added.select(*PLAN_COLUMNS, "_created"))
    j = rows.join(sets, fold_trim(rows["ObjectGUID"]) == sets["_key"], "left")
    moved = F.col("_set_at").isNotNull() & (F.col("_created").isNull() | (F.col("_created") < F.col("_set_at")))
    return j.select(F.when(moved, F.col("_set_wave")).otherwise(F.col("Wave")).alias("Wave"), "ObjectGUID")


def apply_wave_edits(waves: DataFrame, edits: DataFrame) -> DataFrame:
    """The plan after applying every valid request in (requested_at, edit_id) order."""
    return plan_after_edits(waves, added_rows(edits), last_sets(edits))


def plan_history(waves: DataFrame, edits: DataFrame) -> DataFrame:
    """Each user's waves at the start (step 0) and after every valid request that changed them.

    A user's waves are those of all its plan rows, ascending, repeats kept: as many times the wave of
    the last 'set' as the user had rows then, and the waves added since.
    """
    start = (waves.groupBy(fold_trim("ObjectGUID").alias("ObjectGUID"))
             .agg(F.sort_array(F.collect_list("Wave")).alias("_start")).withColumn("_turn", F.lit(0)))
    requests = (parsed_edits(edits).where(F.col("reason").isNull())
                .select(F.col("_key").alias("ObjectGUID"), F.lit(1).alias("_turn"), F.col("_action").alias("action"),
                        "_wave", "edit_id", "requested_at", "requested_by"))
    order = ["_turn", "requested_at", "edit_id"]
    user = Window.partitionBy("ObjectGUID").orderBy(*order)
    so_far = user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since_set = Window.partitionBy("ObjectGUID", "_sets").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_set, is_add = F.col("action") == "set", F.col("action") == "add"
    none = F.array().cast("array<decimal(3,2)>")

    events = (start.unionByName(requests, allowMissingColumns=True)
              .withColumn("_rows", F.sum(F.when(is_add, 1).when(is_set, 0).otherwise(F.size("_start"))).over(so_far))
              .withColumn("_sets", F.count(F.when(is_set, 1)).over(so_far))
              .withColumn("_set", F.last(F.when(is_set, F.struct("_wave", "_rows")), ignorenulls=True).over(so_far)))
    kept = F.when(F.col("_sets") > 0, F.array_repeat(F.col("_set._wave"), F.col("_set._rows").cast("int"))).otherwise(
        F.coalesce(F.first("_start").over(so_far), none))
    added = F.collect_list(F.when(is_add, F.col("_wave"))).over(since_set)
    changed = (events.withColumn("waves", F.sort_array(F.concat(kept, added)))
               .withColumn("_before", F.coalesce(F.lag("waves").over(user), none))
               .where((F.col("_turn") == 0) | (F.col("waves") != F.col("_before"))))
    return changed.select("ObjectGUID", F.sum("_turn").over(so_far).cast("int").alias("step"), "waves", "action", "edit_id",
                          "requested_at", "requested_by")


def separations(pairs: DataFrame, waves: DataFrame, edits: DataFrame) -> DataFrame:
    """When requests put the users of each pair (``user_a``, ``user_b``) into different waves, and together again.

    ``waves`` is the plan before the first request. One row for each unbroken run of plans in which both users have waves but none in common:
    ``started_by`` and ``ended_by`` are the requests around it (NULL: the starting plan, and not ended), ``waves_a`` and ``waves_b`` the
    waves right after its start.
    """
    history = cut_lineage(plan_history(waves, edits).select("ObjectGUID", F.array_distinct("waves").alias("waves"), "requested_at", "edit_id"))
    sides = [pairs.join(history.withColumnRenamed("ObjectGUID", user).withColumnRenamed("waves", own), user)
             for user, own in (("user_a", "waves_a"), ("user_b", "waves_b"))]
    # The starting plan is one event for both users; each request changes one of them.
    events = (sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("user_a", "user_b", "requested_at", "edit_id")
              .agg(F.max("waves_a").alias("waves_a"), F.max("waves_b").alias("waves_b")))
    order = Window.partitionBy("user_a", "user_b").orderBy("requested_at", "edit_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plans = events.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("waves_a", "waves_b")})
    apart = F.coalesce((F.size("waves_a") > 0) & (F.size("waves_b") > 0) & ~F.arrays_overlap("waves_a", "waves_b"), F.lit(False))
    changes = (plans.withColumn("apart", apart).withColumn("_before", F.coalesce(F.lag("apart").over(order), F.lit(False)))
               .where(F.col("apart") != F.col("_before")).withColumn("ended_by", F.lead("edit_id").over(order)))
    return changes.where("apart").select("user_a", "user_b", F.col("edit_id").alias("started_by"), "ended_by", "waves_a", "waves_b")

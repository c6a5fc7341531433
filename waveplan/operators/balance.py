"""Waves of limited size that separate few delegation pairs.

Closely tied users are merged, round by round, until no tie is left. The tree of these merges puts
users who belong together side by side in one ordering, which is cut into full waves. On the way back the plan
is refined from coarse to fine: first between the two halves of all waves, then between the halves of each half, and so on down
to single waves. Users change places in pairs, so every wave keeps its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.operators.packing import number_rows
from waveplan.session import cut_lineage

SETTLED_SHARE = 0.01
USERS_PER_EXCHANGE = 20_000


def drawn(key: str, turn: int, sides: int) -> Column:
    """True for one in ``sides`` of the keys, others in each turn; known from the key alone, without a join."""
    return F.pmod(F.xxhash64(F.lit(turn), key), F.lit(sides)) == 0


def merge_tied(ties: DataFrame, turn: int) -> DataFrame:
    """Every group that is not drawn joins the drawn one it has most ties (``u``, ``p``, ``n``) with: (``_at``, ``into``)."""
    best = F.max(F.struct("n", F.xxhash64("p"), "p"))
    return (ties.where(~drawn("u", turn, 3) & drawn("p", turn, 3)).groupBy(F.col("u").alias("_at"))
            .agg(best.alias("best")).select("_at", F.col("best.p").alias("into")))


def tie_order(users: DataFrame, peers: DataFrame) -> DataFrame:
    """Users with ``_path``, which sorts them so that those merged early stand close together: (``_k``, ``_path``).

    A third of the groups take in their neighbours each round, so rounds grow with the logarithm of the users.
    """
    ties, merges = peers.select("u", "p", F.lit(1).cast("bigint").alias("n")), []
    while not ties.isEmpty():
        merged = cut_lineage(merge_tied(ties, len(merges)))
        merges.append(merged)
        now_u, now_p = (merged.select(F.col("_at").alias(end), F.col("into").alias(f"_{end}")) for end in ("u", "p"))
        ties = cut_lineage(ties.join(now_u, "u", "left").join(now_p, "p", "left")
                           .select(F.coalesce("_u", "u").alias("u"), F.coalesce("_p", "p").alias("p"), "n")
                           .where(F.col("u") != F.col("p")).groupBy("u", "p").agg(F.sum("n").alias("n")))
    placed = users.select("_k", F.col("_k").alias("_at"), F.array().cast("array<bigint>").alias("_path"))
    for turn, merged in enumerate(merges, 1):
        step = F.array(F.lit(turn).cast("bigint"), F.xxhash64("_at"))
        placed = (placed.join(merged, "_at", "left")
                  .select("_k", F.coalesce("into", "_at").alias("_at"),
                          F.when(F.col("into").isNotNull(), F.concat(step, "_path")).otherwise(F.col("_path")).alias("_path")))
    return placed.select("_k", F.concat(F.array(F.xxhash64("_at")), "_path").alias("_path"))


def gains_across(inner: DataFrame, places: DataFrame, half: int) -> DataFrame:
    """``places`` with what each user would save by moving to the other half of its block, and its pairs across the middle.

    ``places`` numbers the users (``_k``) in ``_place``; a block has twice ``half`` places. ``inner`` has both directions of the
    pairs within a block. Adds ``gain`` and ``outside``.
    """
    side = F.expr(f"_place div {half}")
    own, other = (places.select(F.col("_k").alias(end), side.alias(f"_{end}")) for end in ("u", "p"))
    split = F.col("_u") != F.col("_p")
    gains = (inner.join(other, "p").join(own, "u").groupBy(F.col("u").alias("_k"))
             .agg(F.sum(F.when(split, 1).otherwise(-1)).alias("gain"), F.count_if(split).alias("outside")))
    return places.select("_k", "_place").join(gains, "_k", "left").fillna(0, ["gain", "outside"])


def swapped(places: DataFrame, half: int, turn: int) -> DataFrame:
    """(``_k``, ``_place``) after users of both halves of a block changed places, those with the largest ``gain`` first.

    One user in four stays where it is, others in each turn: if all moved at once, tied users would miss one another.
    """
    # Blocks are dealt into parts of bounded size, the same for both halves.
    parts = -(-2 * half // USERS_PER_EXCHANGE)
    movers = places.where(~drawn("_k", turn, 4)).select(
        "_k", "_place", "gain", F.expr(f"_place div {half}").alias("_side"), F.expr(f"_place div {2 * half}").alias("_block"),
        F.pmod(F.xxhash64("_k", F.lit(turn)), F.lit(parts)).alias("_part"))
    best_first = Window.partitionBy("_block", "_part", "_side").orderBy(F.col("gain").desc(), "_k")
    couple = Window.partitionBy("_block", "_part", "_rank")
    swaps = (movers.withColumn("_rank", F.row_number().over(best_first))
             .select("_k", (F.sum("_place").over(couple) - F.col("_place")).alias("_new"),
                     F.count("_k").over(couple).alias("_users"), F.sum("gain").over(couple).alias("_both"))
             .where((F.col("_users") == 2) & (F.col("_both") > 0)).select("_k", "_new"))
    return places.join(swaps, "_k", "left").select("_k", F.coalesce("_new", "_place").alias("_place"))


def refine(peers: DataFrame, places: DataFrame, cap: int, waves: int, settled: float) -> DataFrame:
    """``places`` after exchanges between the halves of ever smaller blocks, down to single waves of ``cap`` places.

    A block size is left once two turns in a row each save at most the share ``settled`` of its pairs, so turns grow with the
    logarithm of the users. A turn that saves nothing is taken back.
    """
    turn = 0
    for level in reversed(range((waves - 1).bit_length())):
        half = cap << level
        block = F.expr(f"_place div {2 * half}")
        ends = [places.select(F.col("_k").alias(end), block.alias(f"_{end}")) for end in ("u", "p")]
        peers = cut_lineage(peers.join(ends[0], "u").join(ends[1], "p").where(F.col("_u") == F.col("_p")).select("u", "p"))
        least = settled * peers.count() / 2
        places = cut_lineage(gains_across(peers, places, half))
        crossing, quiet = _crossing(places), 0
        while crossing and quiet < 2:
            turn += 1
            tried = cut_lineage(gains_across(peers, cut_lineage(swapped(places, half, turn)), half))
            left = _crossing(tried)
            quiet = quiet + 1 if crossing - left <= least else 0
            if left < crossing:
                places, crossing = tried, left
    return places.select("_k", "_place")


def _crossing(users: DataFrame) -> int:
    return (users.agg(F.sum("outside")).first()[0] or 0) // 2


def equal_waves(ordered: DataFrame, users: int, waves: int) -> DataFrame:
    """(``_k``, ``wave``) from users numbered from 1 in ``_rank``: as many to each wave, up to one."""
    return ordered.select("_k", (F.expr(f"(_rank - 1) * {waves} div {users}") + 1).cast("int").alias("wave"))


def outside_peers(peers: DataFrame, plan: DataFrame) -> DataFrame:
    """How many peers (``u``, ``p``) of each planned user are in another wave: (``_k``, ``wave``, ``outside``)."""
    split = (peers.join(plan.select(F.col("_k").alias("u"), F.col("wave").alias("_uw")), "u")
             .join(plan.select(F.col("_k").alias("p"), F.col("wave").alias("_pw")), "p")
             .where(F.col("_uw") != F.col("_pw")).groupBy(F.col("u").alias("_k")).agg(F.count(F.lit(1)).alias("outside")))
    return plan.join(split, "_k", "left").select("_k", "wave", F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"))


def crossing_pairs(peers: DataFrame, plan: DataFrame) -> int:
    """The number of pairs whose users are in different waves."""
    return _crossing(outside_peers(peers, plan))


def useful_moves(peers: DataFrame, plan: DataFrame, cap: int) -> DataFrame:
    """Users who would have more peers beside them in a wave with room: (``_k``, ``to``, ``gain``, ``room``)."""
    room = plan.groupBy("wave").agg((F.lit(cap) - F.count(F.lit(1))).alias("room"))
    near = (peers.join(plan.select(F.col("_k").alias("p"), "wave"), "p")
            .groupBy("u", "wave").agg(F.count(F.lit(1)).alias("n")))
    own = plan.select(F.col("_k").alias("u"), F.col("wave").alias("own"))
    other = F.when((F.col("wave") != F.col("own")) & (F.col("room") > 0), F.struct("n", "wave", "room"))
    best = (near.join(own, "u").join(room, "wave").groupBy("u")
            .agg(F.max(other).alias("best"), F.max(F.when(F.col("wave") == F.col("own"), F.col("n"))).alias("inside")))
    return (best.select(F.col("u").alias("_k"), F.col("best.wave").alias("to"),
                        (F.col("best.n") - F.coalesce("inside", F.lit(0))).alias("gain"), F.col("best.room").alias("room"))
            .where(F.col("gain") > 0))


def moves_of_round(peers: DataFrame, wanted: DataFrame, cap: int) -> DataFrame:
    """The ``wanted`` moves to make at once: of two peers the one that gains more, and no more than a wave has room for."""
    turn = F.struct("gain", F.xxhash64("_k"), "_k")
    mine = wanted.select(F.col("_k").alias("u"), turn.alias("_mine"))
    theirs = wanted.select(F.col("_k").alias("p"), turn.alias("_theirs"))
    waiting = (peers.join(mine, "u").join(theirs, "p").where(F.col("_theirs") > F.col("_mine"))
               .select(F.col("u").alias("_k")).distinct())
    by_gain = Window.partitionBy("to").orderBy(F.col("gain").desc(), "_k")
    # The fixed bound lets each task drop most of a popular wave's rows before the shuffle.
    return (wanted.join(waiting, "_k", "left_anti").withColumn("_place", F.row_number().over(by_gain))
            .where(F.col("_place") <= cap).where(F.col("_place") <= F.col("room")).select("_k", "to"))


def balanced_waves(users: DataFrame, peers: DataFrame, cap: int, settled: float = SETTLED_SHARE) -> DataFrame:
    """A wave for every user, at most ``cap`` to a wave: (``_k``, ``wave``).

    ``users`` has distinct keys ``_k``, ``peers`` both directions (``u``, ``p``) of every pair. Waves are filled one after
    another, since fewer waves separate fewer pairs. No more pairs are separated than by waves filled to nine tenths
    in the order of the keys, and at most the share ``settled`` of the users could still gain by moving alone into a wave with room.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    count = users.count()
    if not count:
        return users.select("_k", F.lit(1).alias("wave"))
    places = cut_lineage(number_rows(tie_order(users, peers), "_path", "_k").select("_k", (F.col("_rank") - 1).alias("_place")))
    places = refine(peers, places, cap, -(-count // cap), settled)
    by_key = cut_lineage(equal_waves(number_rows(users, "_k"), count, -(-10 * count // (9 * cap))))
    plan = min([places.select("_k", F.expr(f"_place div {cap} + 1").cast("int").alias("wave")), by_key],
               key=lambda start: crossing_pairs(peers, start))
    while True:
        wanted = cut_lineage(useful_moves(peers, plan, cap))
        if wanted.count() <= settled * count:
            return plan
        plan = cut_lineage(plan.join(moves_of_round(peers, wanted, cap), "_k", "left")
                           .select("_k", F.coalesce("to", "wave").alias("wave")))

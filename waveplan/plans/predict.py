"""Predicting a wave for unassigned users from users already placed.

The model is multinomial naive Bayes over the user's migration batch, department, company,
city and OU path, plus one token per delegation link to a labelled peer
(the peer's wave). Training is a handful of grouped counts; scoring joins a
user's tokens to the token counts and adds, per wave, the smoothing mass of
the features the user has. The per-feature, per-wave smoothing table has at
most (features x waves) rows, and waves are decimal(3,2) values, so it is
broadcast. Two plain rules are computed alongside, the most common wave of the user's migration batch and of its department; the
method used for predictions is chosen on a validation slice of the training users.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import fold_trim
from waveplan.operators.graph import edge_weights, links, pick_most_voted, user_keys
from waveplan.plans.directory import ou_path
from waveplan.session import cut_lineage
from waveplan.sources.tables import Tables

ALPHA = 1.0
MODEL = "naive_bayes"
FEATURES = ("department", "company", "city", "ou")
HELD_OUT_SUFFIXES = ("0", "1", "2")   # GUID endings of the held-out evaluation users
VALIDATION_SUFFIXES = ("3", "4", "5", "6")  # GUID endings used to choose between model and baseline


def _norm(c):
    v = F.lower(F.trim(c))
    return F.when(v != "", v)


def labelled_users(users: DataFrame, waves: DataFrame) -> DataFrame:
    """(``_k``, ``Wave``) of users whose plan rows hold exactly one distinct wave."""
    w = (waves.select(fold_trim("ObjectGUID").alias("_k"), "Wave").groupBy("_k")
         .agg(F.count_distinct("Wave").alias("_n"), F.min("Wave").alias("Wave"))
         .where(F.col("_n") == 1).select("_k", "Wave"))
    return w.join(user_keys(users), "_k", "left_semi")


def unassigned_users(users: DataFrame, waves: DataFrame) -> DataFrame:
    planned = waves.select(fold_trim("ObjectGUID").alias("_k"))
    return user_keys(users).join(planned, "_k", "left_anti")


def attribute_tokens(users: DataFrame) -> DataFrame:
    """(``_k``, ``f``, ``v``, ``c``) attribute tokens, one per non-NULL feature."""
    values = {"department": _norm("department"), "company": _norm("company"), "city": _norm("city"),
              "ou": F.when(ou_path(F.col("DistinguishedName")) != "", ou_path(F.col("DistinguishedName")))}
    toks = F.array(*[F.struct(F.lit(f).alias("f"), values[f].alias("v")) for f in FEATURES])
    return (users.select(fold_trim("ObjectGUID").alias("_k"), F.explode(toks).alias("_t"))
            .select("_k", "_t.f", "_t.v", F.lit(1).cast("bigint").alias("c"))
            .where(F.col("v").isNotNull()).dropDuplicates(["_k", "f"]))


def peer_tokens(link_weights: DataFrame, peer_labels: DataFrame) -> DataFrame:
    """One 'peer' token per link to a labelled peer, valued by the peer's wave."""
    return (link_weights.join(peer_labels.select(F.col("_k").alias("p"), "Wave"), "p")
            .select(F.col("u").alias("_k"), F.lit("peer").alias("f"), F.col("Wave").cast("string").alias("v"),
                    F.col("n").cast("bigint").alias("c")))


class NaiveBayes:
    """Token counts of a trained model, as DataFrames."""

    def __init__(self, tokens: DataFrame, labels: DataFrame, alpha: float = ALPHA):
        t = tokens.join(labels, "_k")
        self.counts = t.groupBy("f", "v", "Wave").agg(F.sum("c").alias("n"))
        vocab = t.groupBy("f").agg(F.count_distinct("v").alias("V"))
        denom = t.groupBy("f", "Wave").agg(F.sum("c").alias("D"))
        waves = labels.groupBy("Wave").agg(F.count(F.lit(1)).alias("N"))
        total = labels.count()
        self.prior = waves.select("Wave", F.log(F.col("N") / F.lit(total)).alias("prior"))
        # log(alpha / (D_fw + alpha V_f)) for every feature and wave; a wave
        # without any token of a feature has D = 0. Features x waves is a
        # small bounded table, so it is assembled on the driver.
        v_rows = {r["f"]: r["V"] for r in vocab.collect()}
        d_rows = {(r["f"], r["Wave"]): r["D"] for r in denom.collect()}
        wave_values = [r["Wave"] for r in waves.select("Wave").collect()]
        smooth = [(f, w, math.log(alpha / (d_rows.get((f, w), 0) + alpha * v))) for f, v in v_rows.items()
                  for w in wave_values]
        self.smooth = tokens.sparkSession.createDataFrame(smooth, "f string, Wave decimal(3,2), ld double")
        self.vocab = vocab
        self.waves = waves
        self.alpha = alpha
        first = waves.orderBy(F.col("N").desc(), F.col("Wave").asc()).first()
        self.default_wave = first["Wave"] if first else None

    def predict(self, tokens: DataFrame, targets: DataFrame) -> DataFrame:
        """(``_k``, ``predicted_wave``, ``confidence``) for every target user."""
        a = self.alpha
        per_feature = tokens.where(F.col("_k").isNotNull()).groupBy("_k", "f").agg(F.sum("c").alias("C"))
        known = tokens.join(targets, "_k", "left_semi")
        base = (per_feature.join(targets, "_k", "left_semi")
                .join(F.broadcast(self.smooth), "f")
                .select("_k", "Wave", (F.col("C") * F.col("ld")).alias("s")))
        hits = (known.join(self.counts, ["f", "v"])
                .select("_k", "Wave", (F.col("c") * (F.log(F.col("n") + F.lit(a)) - F.lit(math.log(a)))).alias("s")))
        scored = (base.unionByName(hits).groupBy("_k", "Wave").agg(F.sum("s").alias("s"))
                  .join(F.broadcast(self.prior), "Wave")
                  .select("_k", "Wave", (F.col("s") + F.col("prior")).alias("score")))
        best = (scored.groupBy("_k")
                .agg(F.max(F.struct("score", (-F.col("Wave")).alias("neg"))).alias("_b"),
                     F.max("score").alias("_m"))
                .select("_k", (-F.col("_b.neg")).cast("decimal(3,2)").alias("predicted_wave"),
                        F.col("_b.score").alias("_best"), "_m"))
        norm = (scored.join(best.select("_k", "_m"), "_k")
                .groupBy("_k").agg(F.sum(F.exp(F.col("score") - F.col("_m"))).alias("_z")))
        out = best.join(norm, "_k").select("_k", "predicted_wave",
                                           (F.exp(F.col("_best") - F.col("_m")) / F.col("_z")).alias("confidence"))
        missing = targets.join(out, "_k", "left_anti").select(
            "_k", F.lit(self.default_wave).cast("decimal(3,2)").alias("predicted_wave"),
            F.lit(None).cast("double").alias("confidence"))
        prior_conf = self.prior.where(F.col("Wave") == F.lit(self.default_wave)).select(F.exp("prior")).first()
        missing = missing.withColumn("confidence", F.lit(prior_conf[0] if prior_conf else 0.0))
        return out.unionByName(missing)


def departments(users: DataFrame) -> DataFrame:
    """(``_k``, ``group``): each user's department, compared trimmed and ignoring case."""
    return users.select(fold_trim("ObjectGUID").alias("_k"), _norm("department").alias("group"))


def batches(batch_feed: DataFrame) -> DataFrame:
    """(``_k``, ``group``): the smallest migration batch that names each user."""
    return batch_feed.groupBy(fold_trim("ObjectGUID").alias("_k")).agg(F.min("BatchName").alias("group"))


def group_rule(groups: DataFrame, train: DataFrame, targets: DataFrame) -> DataFrame:
    """Most common training wave of the user's group (ties to the smallest), else the overall most common one.

    Confidence is that wave's share of the group's (or all) training users.
    """
    named = groups.where(F.col("group").isNotNull())
    votes = train.join(named, "_k").groupBy("group", "Wave").agg(F.count(F.lit(1)).alias("votes"))
    best = pick_most_voted(votes, "group").select(
        "group", F.col("Wave").alias("_w"), (F.col("votes") / F.col("total_votes")).alias("_share"))
    overall = train.groupBy("Wave").count().orderBy(F.col("count").desc(), F.col("Wave").asc()).first()
    fallback, share = (overall["Wave"], overall["count"] / train.count()) if overall else (None, 0.0)
    return (targets.join(named, "_k", "left").join(best, "group", "left")
            .select("_k", F.coalesce("_w", F.lit(fallback).cast("decimal(3,2)")).alias("predicted_wave"),
                    F.coalesce("_share", F.lit(share)).cast("double").alias("confidence")))


def _accuracy(pred: DataFrame, truth: DataFrame) -> float:
    r = (truth.join(pred, "_k", "left")
         .agg(F.avg(F.coalesce((F.col("predicted_wave") == F.col("Wave")).cast("double"), F.lit(0.0))).alias("a"))
         .first())
    return float(r["a"]) if r["a"] is not None else 0.0


def _split(labels: DataFrame, suffixes) -> tuple[DataFrame, DataFrame]:
    cond = F.substring("_k", -1, 1).isin(*suffixes)
    return labels.where(~cond), labels.where(cond)


class Inputs:
    """Users, labels, groups and tokens that every fit shares, written once."""

    def __init__(self, users: DataFrame, waves: DataFrame, grants: DataFrame, batch_feed: DataFrame):
        self.users = cut_lineage(users.select("ObjectGUID", "department", "company", "city", "DistinguishedName"))
        self.labels = cut_lineage(labelled_users(self.users, waves))
        self.links = cut_lineage(links(edge_weights(grants, self.users)))
        self.groups = {"batch_majority": cut_lineage(batches(batch_feed)), "department_majority": departments(self.users)}
        in_batch = self.groups["batch_majority"].where(F.col("group").isNotNull()).select(
            "_k", F.lit("batch").alias("f"), F.col("group").alias("v"), F.lit(1).cast("bigint").alias("c"))
        self.tokens = cut_lineage(attribute_tokens(self.users).unionByName(in_batch))

    def predict(self, method: str, train: DataFrame, targets: DataFrame) -> DataFrame:
        if method in self.groups:
            return group_rule(self.groups[method], train, targets)
        tokens = self.tokens.unionByName(peer_tokens(self.links, train))
        model = NaiveBayes(tokens.join(train.select("_k"), "_k", "left_semi"), train)
        return model.predict(tokens.join(targets, "_k", "left_semi"), targets)

    def best_method(self, train: DataFrame) -> str:
        """The method that is right most often on a part of ``train`` that it has not learned from.

        The model has to beat the better rule by more than two standard errors: with less, its many features show no reliable signal.
        """
        fit, val = _split(train, VALIDATION_SUFFIXES)
        n = val.count()
        rules = {m: _accuracy(self.predict(m, fit, val.select("_k")), val) for m in self.groups}
        best = max(rules, key=rules.get)
        if not n:
            return best
        margin = 2.0 * math.sqrt(max(rules[best] * (1.0 - rules[best]), 1e-12) / n)
        return MODEL if _accuracy(self.predict(MODEL, fit, val.select("_k")), val) > rules[best] + margin else best


def wave_prediction_accuracy_from(users: DataFrame, waves: DataFrame, grants: DataFrame, batch_feed: DataFrame) -> DataFrame:
    """How often the chosen method is right about users it has not seen, beside the batch and department rules."""
    inputs = Inputs(users, waves, grants, batch_feed)
    train, held = _split(inputs.labels, HELD_OUT_SUFFIXES)
    method = inputs.best_method(train)
    right = {m: _accuracy(inputs.predict(m, train, held.select("_k")), held) for m in {method, *inputs.groups}}
    return users.sparkSession.createDataFrame(
        [(method, right[method], right["batch_majority"], right["department_majority"], held.count())],
        "model string, heldout_accuracy double, batch_accuracy double, department_accuracy double, heldout_users bigint")


def predict_wave_for_unassigned_from(users: DataFrame, waves: DataFrame, grants: DataFrame, batch_feed: DataFrame) -> DataFrame:
    """A wave and a confidence for every user with no plan row."""
    inputs = Inputs(users, waves, grants, batch_feed)
    found = inputs.predict(inputs.best_method(inputs.labels), inputs.labels, unassigned_users(users, waves))
    return found.select(F.col("_k").alias("ObjectGUID"), "predicted_wave",
                        F.coalesce(F.col("confidence"), F.lit(0.0)).cast("double").alias("confidence"))


def predict_wave_for_unassigned(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return predict_wave_for_unassigned_from(t.user_master, t.wave_members, t.grants, t.batch_feed)


def wave_prediction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return wave_prediction_accuracy_from(t.user_master, t.wave_members, t.grants, t.batch_feed)

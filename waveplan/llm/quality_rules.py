"""Judging documents by how their characters and common words are distributed.

A document is compared with its language: the shares of its character classes with those of
all the language's text, and how often it uses the language's most common words. Both distances are
Jensen-Shannon distances, from 0 (alike) to 1 (nothing in common). A text of symbols, capitals,
list fragments or one repeated word is far from its language in at least one of them. Only Spark's own functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 50      # of each language
LEAST_SHARE = 0.01     # of all words: a language with less, and a text without one, is compared with all text together
ALL_TEXT = ""


@dataclass(frozen=True)
class Limits:
    """The fewest words of a document, the largest part of them that may stand in repeated windows, and
    the largest distances of its character classes and common words, which count from ``compared_words`` words on."""

    words: int = 50
    repeated_percent: int = 50
    compared_words: int = 50
    class_distance: float = 0.25
    word_distance: float = 0.25


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")


def _sum(numbers: Column, zero: Column) -> Column:
    return F.aggregate(numbers, zero, lambda total, n: total + n)


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: how many of them are in three-word windows that the text holds twice or more.

    Equal windows are neighbours once all are sorted with their places. Each step is a column of its
    own, so that no array is built again for every element of another.
    """
    windows = F.greatest(F.size("words") - 2, F.lit(0))
    step = docs.withColumns({"_n": windows, "_hashes": F.transform("words", lambda w: F.xxhash64(w))}).drop("words")
    first, second, third = (F.slice("_hashes", i, F.col("_n")) for i in (1, 2, 3))
    step = step.withColumn("_windows", F.zip_with(F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)), third,
                                                  lambda a, b: F.xxhash64(a, b))).drop("_hashes")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.col("_n"), placed)).drop("_windows")
    equal = F.zip_with("_sorted", F.slice("_sorted", 2, F.greatest("_n", F.lit(1))),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    step = step.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))).drop("_sorted")
    others = F.greatest(F.size("_places") - 1, F.lit(0))
    covered = F.zip_with(F.slice("_places", 1, others), F.slice("_places", 2, others), lambda a, b: F.least(b - a, F.lit(3)))
    return step.withColumn("n_repeat_words", F.when(F.size("_places") > 0, _sum(covered, F.lit(3))).otherwise(0).cast("long")).drop(
        "_places", "_n")


def character_classes(text: Column) -> list[Column]:
    """What is left of ``text`` as lower-case letters, white space, capitals, other letters and marks, digits and punctuation go in turn.

    The lengths' differences, and the last length, are the classes' sizes.
    """
    rests = [text]
    for taken in (r"\p{Ll}+", r"[\x20\x09-\x0D]+", r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+", r"[.,;:!?'\"()\-]+"):
        rests.append(F.regexp_replace(rests[-1], taken, ""))
    return rests


def common_words(docs: DataFrame, count: int = COMMON_WORDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """The most common words of every language, and of all text: (``language``, ``word``, ``share`` of its words).

    A word that a language has only once is none of them.
    """
    words = (docs.select(F.col("lang").alias("language"), F.explode(_words(F.col("text"))).alias("word"))
             .groupBy("language", "word").agg(F.count("*").alias("n")))
    counted = stored(words.where("n > 1"), "word-counts")
    sizes = docs.groupBy(F.col("lang").alias("language")).agg(F.sum(F.size(_words(F.col("text")))).alias("size"))
    sizes = stored(sizes, "language-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    own = counted.join(sizes.where((F.col("size") >= least_share * total) & (F.col("language") != ALL_TEXT)), "language")
    pooled = counted.groupBy("word").agg(F.sum("n").alias("n")).select(
        F.lit(ALL_TEXT).alias("language"), "word", "n", F.lit(total).cast("long").alias("size"))
    order = Window.partitionBy("language").orderBy(F.col("n").desc(), "word")
    ranked = own.select("language", "word", "n", "size").unionByName(pooled).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("language", "word", (F.col("n") / F.col("size")).alias("share"))


def divergence(p: Column, q: Column) -> Column:
    """One outcome's part of the Jensen-Shannon divergence of two distributions that give it ``p`` and ``q``, in bits."""
    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)

    return (part(p) + part(q)) / 2


def measured(docs: DataFrame, listed: list[str]) -> DataFrame:
    """The counts of every document: those of the base rules, its character ``classes`` and its uses of the ``listed`` words."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, WHITE_SPACE) != "")
    step = docs.withColumns({"words": _words(text), "_lines": lines})
    rests = character_classes(text)
    lengths = [F.length(r) for r in rests]
    step = step.select(
        "doc_id", "language", "words", F.size("words").cast("long").alias("n_words"),
        F.length(_without(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.array(*lengths).alias("_rests"), F.sort_array(F.filter("words", lambda w: w.isin(listed))).alias("_common"))
    step = with_repeated_words(step.withColumn("_distinct", F.array_distinct("_common")))
    # In a sorted list, a word's number is how far the next word's first place is from its own.
    step = step.withColumn("_first", F.transform("_distinct", lambda w: F.array_position("_common", w)))
    after = F.concat(F.slice("_first", 2, F.greatest(F.size("_first"), F.lit(1))), F.array((F.size("_common") + 1).cast("long")))
    numbers = F.zip_with("_first", F.slice(after, 1, F.size("_first")), lambda a, b: b - a)
    classes = F.zip_with("_rests", F.concat(F.slice("_rests", 2, len(rests) - 1), F.array(F.lit(0))), lambda a, b: (a - b).cast("long"))
    return step.select("doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       classes.alias("classes"), F.zip_with("_distinct", numbers, lambda w, n: F.struct(
                           w.alias("word"), n.alias("n"))).alias("common"))


def references(documents: DataFrame, words: DataFrame) -> DataFrame:
    """What text of each language is like: ``class_shares`` and the ``word_shares`` of its common words."""
    n = len(character_classes(F.lit("")))
    own = documents.groupBy("language").agg(*[F.sum(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(n)])
    every = own.agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in range(n)]).withColumn("language", F.lit(ALL_TEXT))
    size = F.greatest(sum(F.col(f"c{i}") for i in range(n)), F.lit(1))
    shares = own.where(F.col("language") != ALL_TEXT).unionByName(every).select(
        "language", F.array(*[F.col(f"c{i}") / size for i in range(n)]).alias("class_shares"))
    listed = words.groupBy("language").agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("word_shares"))
    return shares.join(listed, "language")


def distance(total: Column, outcomes: Column, size: Column) -> Column:
    """The distance for a divergence in bits, less what ``size`` draws from the very same distribution would show by chance."""
    by_chance = (outcomes - 1) / (8 * math.log(2) * F.greatest(size, F.lit(1)))
    return F.sqrt(F.greatest(total - by_chance, F.lit(0.0)))


def with_distances(documents: DataFrame) -> DataFrame:
    """Add ``class_distance`` and ``word_distance`` between each document and the shares beside it."""
    chars = F.greatest(_sum(F.col("classes"), F.lit(0).cast("long")), F.lit(1))
    step = documents.withColumns({
        "_classes": F.transform("classes", lambda c: c.cast("double")), "_chars": chars,
        "_known": F.filter(F.transform("common", lambda x: F.struct((x["n"] / F.greatest("n_words", F.lit(1))).alias("p"),
                                                                    F.col("word_shares")[x["word"]].alias("q"))),
                           lambda x: x["q"].isNotNull()),
        "_listed": _sum(F.map_values("word_shares"), F.lit(0.0))})
    by_class = _sum(F.zip_with("_classes", "class_shares", lambda c, q: divergence(c / F.col("_chars"), q)), F.lit(0.0))
    p, q = _sum(F.col("_known.p"), F.lit(0.0)), _sum(F.col("_known.q"), F.lit(0.0))
    step = step.withColumns({"_p": p, "_q": q, "_by_class": by_class})
    by_word = (_sum(F.transform("_known", lambda x: divergence(x["p"], x["q"])), F.lit(0.0))
               + (F.col("_listed") - F.col("_q")) / 2  # common words that the document doesn't use
               + divergence(1 - F.col("_p"), 1 - F.col("_listed")))
    return step.withColumns({"class_distance": distance(F.col("_by_class"), F.size("class_shares"), F.col("_chars")),
                             "word_distance": distance(by_word, F.size("word_shares") + 1, F.col("n_words"))})


def judge_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row for each document: its counts, distances and whether it is ``kept``.

    Reads ``doc_id``, ``text`` and ``lang``. ``base_failed``: the text has too few words, or too large a part of them stands in
    repeated three-word windows. ``kept`` is false then, and where a distance from the text's language is above its
    limit; what a text's shortness adds to them by chance is taken off. A null text counts as empty; a null or rare language is replaced by all text
    together. Repeated rows are judged alike and count each; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("lang").cast("string"))
    words = stored(common_words(texts), "common-words")
    # At most COMMON_WORDS for each language that has a hundredth of all words, and for all text.
    rows = words.collect()
    languages, listed = sorted({r["language"] for r in rows}), sorted({r["word"] for r in rows})
    known = F.when(F.col("lang").isin(languages), F.col("lang")).otherwise(ALL_TEXT)
    documents = stored(measured(texts.withColumn("language", known), listed), "measured-texts")
    found = with_distances(documents.join(stored(references(documents, words), "references"), "language"))
    base_failed = (F.col("n_words") < limits.words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words"))
    unlike = (F.col("n_words") >= limits.compared_words) & (
        (F.col("class_distance") > limits.class_distance) | (F.col("word_distance") > limits.word_distance))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        base_failed.alias("base_failed"), (~base_failed & ~unlike).alias("kept"), "class_distance", "word_distance")


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which landed documents read like their language."""
    return judge_quality(landed(spark, base_dir, "documents"))

"""Finding benchmark questions in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so that a question and its
copy with other values share a template. As names are told by their capitals, there is a
second form of template for texts in other case: it keeps names and ignores case.
Template windows of both sides are joined by hash. A shared window counts if its
slots were filled consistently: one value of the question always stands for the same
value of the document. Windows made up mostly of numbers and units must have
equal values, as their templates say too little.
Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, stored

WINDOW_WORDS = 13
UNITS = ("mm", "cm", "km", "mg", "kg", "ml", "kb", "mb", "gb", "hz", "khz", "mhz", "kw", "kwh", "mph", "kmh",
         "percent", "inch", "inches", "feet", "yards", "miles", "meters", "metres", "kilometers", "kilometres",
         "grams", "kilograms", "pounds", "ounces", "litres", "liters", "gallons", "seconds", "minutes", "hours",
         "days", "weeks", "months", "years", "dollars", "euros", "cents", "degrees")

_WORD = r"\p{L}+|\p{N}+(?:[.,]\p{N}+)*"
_NUMBER, _NAME, _UNIT = "0", "N", "U"  # no lower-case word looks like these
_ANY_NAME, _ANY_CASE, _SAME_VALUES = "any name", "any case", "same values"  # the forms of templates
_FORMS = (_ANY_NAME, _ANY_CASE, _SAME_VALUES)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _without_case(word: Column) -> Column:
    return F.lower(F.upper(word))  # in capitals, ß is SS


def _placeholder(word: Column, form: str) -> Column:
    """A word of the template: itself, or a placeholder for a number, a unit of
    measure or, in one form, a capitalised word."""
    if form == _SAME_VALUES:
        return _without_case(word)
    if form == _ANY_CASE:
        word = _without_case(word)
    slots = F.when(word < ":", _NUMBER).when(word.isin(*UNITS), _UNIT)  # digits sort before it, letters after
    return (slots.when(F.lower(word) != word, _NAME) if form == _ANY_NAME else slots).otherwise(word)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. Bound as a lambda's variable, the value is computed once and not at each use."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _window_hashes(words: Column, form: str, *sizes: int) -> Column:
    """For each size, hash of the template window that begins at each word. The last ones have fewer words."""
    return _bound(F.transform(words, lambda w: F.xxhash64(_placeholder(w, form))), lambda h: F.concat(
        *(F.transform(h, lambda _, i: F.xxhash64(F.slice(h, i + 1, size), F.lit(form))) for size in sizes)))


def _consistent(question: Column, document: Column) -> Column:
    """True if equal words of one side always face equal words of the other."""
    pairs = F.size(F.array_distinct(F.arrays_zip(question.alias("q"), document.alias("d"))))
    return (pairs == F.size(F.array_distinct(question))) & (pairs == F.size(F.array_distinct(document)))


def _shares_question(question: Column, document: Column, form: Column) -> Column:
    """True if two windows have the same template of this form, with slots filled consistently."""
    def same(form: str) -> Column:
        return F.transform(question, lambda w: _placeholder(w, form)) == F.transform(
            document, lambda w: _placeholder(w, form))

    return F.when(form == _SAME_VALUES, same(_SAME_VALUES)).when(
        form == _ANY_NAME, same(_ANY_NAME) & _consistent(question, document)).otherwise(
        same(_ANY_CASE) & _consistent(F.transform(question, _without_case), F.transform(document, _without_case)))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(``hash``, ``item_id``, ``form``, ``words``) of every template window.

    Slots may be filled anew where plain words make up half of the window or more; other windows keep their values.
    A question of fewer than ``size`` words is one window of its own length.
    """
    texts = benchmark.select("item_id", _words(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("all"))

    def of_form(form: str) -> DataFrame:
        windows = texts.select("item_id", "all", F.posexplode(_window_hashes(F.col("all"), form, size)).alias("at", "hash"))
        sliced = windows.where((F.col("at") == 0) | (F.col("at") + size <= F.size("all"))).select(
            "hash", "item_id", F.lit(form).alias("form"), F.slice("all", F.col("at") + 1, size).alias("words"))
        slots = _ANY_NAME if form == _ANY_NAME else _ANY_CASE
        plain = F.size(F.filter("words", lambda w: ~_placeholder(w, slots).isin(_NUMBER, _NAME, _UNIT)))
        return sliced.where((2 * plain < F.size("words")) == F.lit(form == _SAME_VALUES))

    return reduce(DataFrame.unionByName, map(of_form, _FORMS)).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(``doc_id``, ``item_id``, ``windows``): questions found in documents, with the number of shared windows.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. Null and empty texts share nothing. Questions shorter than ``size``
    words are looked for in windows of their own length. Rows without ``doc_id`` are not
    reported; rows that repeat one are reported once. Either table may be empty.
    """
    questions = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.col("text").cast("string").alias("text"))
    kinds = [(r["form"], *r["lengths"]) for r in questions.groupBy("form").agg(
        F.collect_set(F.size("words")).alias("lengths")).collect()]
    # Each form and length has as many windows as the text has words.
    windows = texts.select("doc_id", F.posexplode(_bound(_words(F.col("text")), lambda words: F.concat(
        F.array().cast("array<bigint>"), *(_window_hashes(words, *kind) for kind in kinds)))).alias("place", "hash"))
    # The hashes alone are small enough to be sent to where the documents' windows are.
    hashes = stored(questions.select("hash").distinct(), "benchmark-hashes")
    shared = stored(windows.join(hashes, "hash", "left_semi").join(questions, "hash").groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "item_id", "form", "words")).alias("shared")), "shared-windows")

    def found_in(words: Column) -> Column:
        placed = F.transform("shared", lambda s: s.withField("at", s["place"] % F.greatest(F.size(words), F.lit(1))))
        return F.filter(placed, lambda s: _shares_question(
            s["words"], F.slice(words, s["at"] + 1, F.size(s["words"])), s["form"]))

    found = texts.join(shared, "doc_id").select("doc_id", F.explode(_bound(_words(F.col("text")), found_in)).alias("s"))
    return found.groupBy("doc_id", "s.item_id").agg(F.count_distinct("s.at").alias("windows"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark questions."""
    return contaminated(landed(spark, base_dir, "documents"), landed(spark, base_dir, "benchmark"))

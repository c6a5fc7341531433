import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from waveplan.llm.quality_rules import character_classes, divergence, judge_quality, measured, with_repeated_words

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def by_hand(text):
    """The base counts, straight from their definitions."""
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {p for i, w in enumerate(windows) if times[w] > 1 for p in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


ODD = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x", "x x\x0bx\x0cx x", "a\nb\n\na\n a\na ", "é # ** <|>\x85 \xa0 b", "\n" * 40,
       "🙂 " * 60, "one two three four one two three five two three four"]


def test_base_counts_equal_their_definitions(documents, prose):
    rng = random.Random(2)
    few = [" ".join(rng.choice("abcd") for _ in range(n)) for n in range(0, 60, 3)]
    texts = [*ODD, *few, *(prose(n, n) for n in (40, 49, 50, 51, 300)), prose(300, 8) * 2, prose(30_000, 1, 60)]
    rows = judge_quality(documents(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == by_hand(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert not (r["base_failed"] and r["kept"])


def language(seed, n):
    """Made-up text in which a few short words are frequent, as in any language."""
    rng = random.Random(seed)
    rare = [f"{a}{b}{c}" for a in "bdgklm" for b in "aeiou" for c in ("nta", "rel", "sto", "vin", "dur", "pem")]
    common = [f"{a}{b}" for a in "aeiou" for b in "lnrst"]
    return " ".join(rng.choice(common) if rng.random() < 0.5 else rng.choice(rare) + rng.choice(rare) for _ in range(n))


def test_unlike_texts_go_and_others_stay(documents):
    good = {i: language(i, 60 + 10 * i) for i in range(60)}
    text = language(99, 200)
    bad = {100: text.upper(), 101: " ".join(f"{w}&&&" for w in text.split()), 102: " ".join(w for w in text.split() if len(w) > 2),
           103: " ".join(text.split()[0] for _ in range(200)), 104: " ".join(str(i * 7919) for i in range(200))}
    rows = judge_quality(documents([*good.items(), *bad.items()])).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == set(good)


def test_unknown_languages_are_compared_with_all_text(spark, documents):
    labelled = documents([(i, language(i, 200)) for i in range(40)])
    others = documents([(50, language(50, 200)), (51, language(51, 200).upper())], lang=None)
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(labelled.unionByName(others)).collect()}
    assert len(kept) == 42 and [i for i, k in kept.items() if not k] == [51]


def test_repeated_rows_and_empty_tables(documents):
    rows = judge_quality(documents([(1, language(1, 100)), (1, language(1, 100)), (None, "x")])).collect()
    assert len(rows) == 3
    assert judge_quality(documents([])).count() == 0


def test_common_words_are_counted(documents):
    docs = documents([(1, "b a b c a b"), (2, "c"), (3, None)]).select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                                                       F.lit("en").alias("language"))
    found = {r["doc_id"]: {x["word"]: x["n"] for x in r["common"]} for r in measured(docs, ["a", "b"]).collect()}
    assert found == {1: {"a": 2, "b": 3}, 2: {}, 3: {}}
    sizes = docs.select(*[F.length(c) for c in character_classes(F.lit("Abc D中1.#\n"))]).first()
    assert list(sizes) == [10, 8, 6, 4, 3, 2, 1]


def test_divergence_is_symmetric_and_bounded(spark):
    pairs = [(0.0, 0.0, 0.0), (1.0, 0.0, 0.5), (0.5, 0.5, 0.0), (0.2, 0.6, (0.2 * math.log2(0.5) + 0.6 * math.log2(1.5)) / 2)]
    df = spark.createDataFrame(pairs, "p double, q double, expected double")
    for r in df.select("expected", divergence(F.col("p"), F.col("q")), divergence(F.col("q"), F.col("p"))).collect():
        assert r[1] == pytest.approx(r[0]) and r[2] == pytest.approx(r[0])
    assert with_repeated_words(spark.createDataFrame([(None,)], "words array<string>")).count() == 1

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "hash string, key string, number string, row string, first string, fp string")


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from (doc_id, text) pairs, with columns named like those the operators add."""
    def build(pairs, lang="en"):
        rows = [(i, t, lang, "s", None if t is None else len(t), "x", None, "x", "x", "x", "x") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up text of ``n`` words, the same for the same seed."""
    def write(n, seed, vocabulary=500):
        rng = random.Random(seed)
        words = [f"{'bcdfglmnprst'[w % 12]}{'aeiou'[w % 5]}{'bcdfglmnprst'[w // 12 % 12]}{w}o" for w in range(vocabulary)]
        return " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",", ".\n"]) for _ in range(n))
    return write

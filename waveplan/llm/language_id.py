"""Language identification in two steps: the language's family, then the language within it.

Both steps use linear support vector machines, one for each pair of families
and one for each pair of languages of a family. Families are not given: they are the
groups of languages whose letter sequences are most alike in the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waveplan.llm.storage import landed

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
FEATURES = 2048
_BLOCK_CHARS = 1 << 20


def features(text: str) -> np.ndarray:
    """Hashed counts of a text's sequences of one to three bytes, square roots scaled to length 1."""
    counts = np.zeros(FEATURES, "i8")
    for begin in range(0, len(text), _BLOCK_CHARS):
        data = np.frombuffer(text[begin:begin + _BLOCK_CHARS].lower().encode("utf-8", "replace"), "u1").astype("u4")
        hashed = data.copy()
        for extra in range(3):
            if extra:
                hashed = hashed[:-1] * np.uint32(0x9E3779B1) + data[extra:]
            counts += np.bincount((hashed * np.uint32(0x85EBCA6B) >> 21), minlength=FEATURES)
    rooted = np.sqrt(counts, dtype="f4")
    return rooted / max(float(np.linalg.norm(rooted)), 1e-9)


def linear_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 20) -> np.ndarray:
    """Weights, the last one constant, of a support vector machine with squared hinge loss.

    Newton steps: each solves for the rows inside the margin, until these no longer change.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype("f8")
    y = np.where(positive, 1.0, -1.0)
    # Both classes weigh the same, whatever their share of the sample.
    share = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    weights, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(steps):
        part = x[inside] * (cost * share[inside])[:, None]
        weights = np.linalg.solve(part.T @ x[inside] + np.eye(x.shape[1]), part.T @ y[inside])
        if ((now := y * (x @ weights) < 1) == inside).all():
            break
        inside = now
    return weights.astype("f4")


@dataclass
class PairwiseVote:
    """One machine for each pair of classes; the class that wins most clearly is chosen."""

    classes: list
    weights: np.ndarray  # a column for each pair

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray, classes: list) -> PairwiseVote:
        columns = []
        for a, b in combinations(classes, 2):
            of_pair = (labels == a) | (labels == b)
            columns.append(linear_svm(x[of_pair], labels[of_pair] == a))
        return cls(classes, np.array(columns, "f4").reshape(len(columns), x.shape[1] + 1).T)

    def choose(self, x: np.ndarray) -> tuple[object, float]:
        """The class and how sure it is, from 0 to 1."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        won = 1 / (1 + np.exp(-4 * (x @ self.weights[:-1] + self.weights[-1])))
        shares = np.zeros(len(self.classes))
        for (a, b), p in zip(combinations(range(len(self.classes)), 2), won):
            shares[a] += p
            shares[b] += 1 - p
        best = int(shares.argmax())
        return self.classes[best], float(shares[best]) / (len(self.classes) - 1)


@dataclass
class LanguageModel:
    families: PairwiseVote
    languages: dict[int, PairwiseVote]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure_of_family = self.families.choose(x)
        language, sure = self.languages[family].choose(x)
        return language, sure_of_family * sure


def group_families(centres: dict[str, np.ndarray]) -> list[list[str]]:
    """Join the two most similar groups of languages while they are more alike than languages are on average."""
    groups = [[name] for name in sorted(centres)]
    alike = {frozenset(p): float(centres[p[0]] @ centres[p[1]]) for p in combinations(sorted(centres), 2)}
    average = sum(alike.values()) / max(1, len(alike))
    while len(groups) > 2:
        closeness = {(i, j): np.mean([alike[frozenset((a, b))] for a in groups[i] for b in groups[j]])
                     for i, j in combinations(range(len(groups)), 2)}
        (i, j), most = max(closeness.items(), key=lambda kv: kv[1])
        if most <= average:
            break
        groups[i] += groups.pop(j)
    return groups


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from about ``sample_per_language`` distinct whole texts of every value of ``lang``, drawn by a hash of the text.

    Rows without text, letters or ``lang`` are passed over. Returns None if nothing is left.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["count"] for r in usable.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    drawn = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, sample_per_language / n)))
    # All copies of a text are drawn together; one of them is enough.
    sample = usable.where(drawn < share[F.col("lang")]).dropDuplicates(["lang", "hash"]).select("lang", "text")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [features(t).tobytes() for t in batch["text"]]})

    rows = sample.mapInPandas(vectors, "lang string, x binary").toPandas()
    if rows.empty:  # a table of a few rows that all missed the draw
        rows = usable.select("lang", "text").limit(sample_per_language).mapInPandas(
            vectors, "lang string, x binary").toPandas()
    x = np.stack([np.frombuffer(v, "f4") for v in rows["x"]])
    lang = rows["lang"].to_numpy()
    groups = group_families({name: x[lang == name].mean(axis=0) for name in set(lang)})
    family_of = {name: i for i, names in enumerate(groups) for name in names}
    family = np.array([family_of[name] for name in lang])
    return LanguageModel(
        PairwiseVote.train(x, family, list(range(len(groups)))),
        {i: PairwiseVote.train(x[family == i], lang[family == i], sorted(names)) for i, names in enumerate(groups)})


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, or replaced, from the whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model.
    """
    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(t) if model else (UNDETERMINED, 0.0) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("row"), predict(F.col("text").cast("string")).alias("language"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return found.select(*kept, "language.lang_pred", "language.score")


def held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def documents_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = landed(spark, base_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return with_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")

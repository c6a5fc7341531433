"""Whitening of embeddings: rotated and scaled so that components are uncorrelated and vary alike.

Covariances come from variances alone (polarisation): with the variances of every dimension and
of every sum of two dimensions, cov(i, j) = (var(i + j) - var(i) - var(j)) / 2. Squares are
added up as whole numbers, so tasks and their order cannot change a digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, stored

STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16

_INT64 = 1 << 62
_EXACT = pa.decimal128(38, 0)


def whole_numbers(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """(``key``, ``x``): the vectors in steps of 1/64 as whole numbers.

    Those that are null or empty, hold a null or infinite entry or NaN, or differ in length from
    most others (of two lengths as frequent, from the longer) are left out.
    """
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    valid = vectors.where((F.size(entries) > 0) & finite).select(
        F.col(key), F.transform(entries, lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))
    usual = valid.groupBy(F.size("x").alias("size")).count().agg(F.max(F.struct("count", "size"))).first()[0]
    return valid.where(F.size("x") == (usual["size"] if usual else 0))


def _matrix(batch: pa.RecordBatch, column: int, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, width)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as 64-bit integers where results up to ``largest`` fit, else as Python's own."""
    return values if largest < _INT64 else values.astype(object)


class Whitening:
    """The fitted transformation: number of vectors ``n``, ``sums`` by dimension, ``axes`` with their variances, ``total`` variance."""

    def __init__(self, n: int, sums: list[int], covariance: np.ndarray, components: int):
        self.n, self.sums, self.total = n, sums, float(np.trace(covariance))
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(values)[::-1][:components]
        varies = values[order] > self.total * len(sums) * np.finfo(float).eps
        self.variances, self.axes = values[order][varies], vectors[:, order][:, varies]
        # n * x - sums = n * (x - middle) - rest, and neither part loses digits as a float.
        self.middle = np.array([s // n for s in sums], "i8")
        self.rest = np.array([s - n * int(m) for s, m in zip(sums, self.middle)], "i8")

    def apply(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.middle) - self.rest / self.n) @ self.axes / np.sqrt(self.variances)


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on rows of whole numbers ``x`` (each vector once). None if there are no rows.

    The driver gets one number for each dimension and each pair of them, however many rows there are.
    """
    stats = (distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i")
             .agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.min("x").alias("least"),
                  F.max("x").alias("most")).orderBy("i").collect())
    if not stats:
        return None
    n, sums, width = stats[0]["n"], [int(r["sum"]) for r in stats], len(stats)
    middle = np.array([s // n for s in sums], "i8")
    reach = max(max(int(r["most"]) - int(m), int(m) - int(r["least"])) for r, m in zip(stats, middle))

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _exact(_matrix(batch, 0, width) - middle, 4 * reach * reach * batch.num_rows)
            for i in range(width):
                # The dimension itself, then its sum with each later one.
                sums_of_two = np.concatenate([x[:, i:i + 1], x[:, i:i + 1] + x[:, i + 1:]], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * (width - i), pa.int32()), pa.array(range(i, width), pa.int32()),
                     pa.array([Decimal(int(v)) for v in (sums_of_two * sums_of_two).sum(axis=0)], _EXACT)], names=["i", "j", "squares"])

    found = (distinct.select("x").mapInArrow(squares, "i int, j int, squares decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect())
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    # n squared times each variance, exactly: the middle is a whole number near the mean, and what it misses is taken off here.
    spread = {(r["i"], r["j"]): n * int(r["squares"]) - (rest[r["i"]] + (rest[r["j"]] if r["i"] != r["j"] else 0)) ** 2 for r in found}
    covariance = np.empty((width, width))
    for (i, j), of_sum in spread.items():
        doubled = 2 * of_sum if i == j else of_sum - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = doubled / (2 * n * n)
    return Whitening(n, sums, covariance, components)


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    width, size = len(fitted.sums), len(fitted.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = fitted.apply(_matrix(batch, 0, width))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array((white.T @ white).ravel())], names=["at", "sum"])

    sums = distinct.select("x").mapInArrow(products, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum"))
    expected = F.when(F.col("at") % (size + 1) == 0, 1.0).otherwise(0.0)
    return sums.agg(F.max(F.abs(F.col("sum") / fitted.n - expected))).first()[0] or 0.0


WHITENED = "component int, n long, deviation long, whitened double, explained double"


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each valid vector and component: its whitened coordinate and how much the component explains.

    Columns: ``key``, ``component`` from 1 by falling variance, ``n`` distinct vectors fitted, ``deviation`` (the vector's exact
    squared distance from the mean, times n squared), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.
    ``whole_numbers`` says which rows are left out. Vectors that repeat are fitted once and returned for every row, null keys
    included. Directions without variance give no rows, so neither do an empty table or a single distinct vector. A deviation
    beyond 64 bits is an error. Other columns are ignored.
    """
    rows = stored(whole_numbers(vectors, key, column), "whole-vectors")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    key_type = rows.schema[key].dataType.simpleString()
    output = f"`{key}` {key_type}, {WHITENED}, identity_error double"
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], output)
    width, size, error = len(fitted.sums), len(fitted.variances), identity_error(distinct, fitted)
    explained = fitted.variances / fitted.total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, 1, width)
            reach = fitted.n * (int(np.abs(x - fitted.middle).max(initial=0)) + 1)
            away = fitted.n * _exact(x - fitted.middle, width * reach * reach) - fitted.rest
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), size))),
                 pa.array(np.tile(np.arange(1, size + 1, dtype="i4"), len(x))), pa.array(np.full(len(x) * size, fitted.n)),
                 pa.array(np.repeat((away * away).sum(axis=1), size), pa.int64()), pa.array(fitted.apply(x).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * size, error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, output)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed embeddings in whitened form."""
    return whiten(landed(spark, base_dir, "embeddings"))

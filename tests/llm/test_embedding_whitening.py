import math

import numpy as np
import pytest

from waveplan.llm.embedding_whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, x string"


def vectors(seed=1, n=200, width=6):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, width)) @ rng.normal(size=(width, width))).astype("f4").tolist()


def plain(rows, components):
    """The same by numpy's own covariance."""
    x = [[math.floor(64.0 * c) + 1_000_000 for c in v] for v in rows]
    fit = np.array(sorted({tuple(v) for v in x}), "i8")
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(values)[::-1][:components]
    white = (np.array(x) - sums / n) @ axes[:, order] / np.sqrt(values[order])
    deviation = [sum((n * a - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    return n, deviation, white, values[order] / values.sum()


@pytest.mark.parametrize("scale", [1.0, 1e4])
def test_equals_a_covariance_computed_in_one_piece(spark, scale):
    rows = [[scale * c for c in v] for v in vectors()]
    rows += rows[:50] * 3
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5 + [None]]
    data = [(i, v, "c", "x") for i, v in enumerate([*rows, *odd])]
    got = whiten(spark.createDataFrame(data, SCHEMA).repartition(3), components=4).collect()
    # 32-bit entries, as they are stored
    n, deviation, white, explained = plain(np.array(rows, "f4").astype(float).tolist(), 4)
    assert len(got) == 4 * len(rows)
    signs = {}
    for r in got:
        expected = white[r["vec_id"], r["component"] - 1]
        if abs(expected) > 1e-3:
            signs.setdefault(r["component"], np.sign(expected * r["whitened"]))
    for r in got:
        k = r["component"]
        assert (r["n"], r["deviation"]) == (n, deviation[r["vec_id"]])
        assert r["whitened"] == pytest.approx(signs[k] * white[r["vec_id"], k - 1], abs=1e-9)
        assert r["explained"] == pytest.approx(explained[k - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_directions_without_variance_and_empty_tables(spark):
    flat = [(i, [float(i), 1.0, 2.0 * i], "c", "x") for i in range(5)]
    assert {r["component"] for r in whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
    for rows in ([], flat[:1], flat[:1] * 4, [(1, None, "c", "x")]):
        result = whiten(spark.createDataFrame(rows, SCHEMA))
        assert result.count() == 0 and result.columns[0] == "vec_id"


def test_huge_entries_stay_exact(spark):
    rows = [[1e13, 0.0], [-1e13, 1.0], [0.0, 5.0]]
    found = whiten(spark.createDataFrame([(i, v, "c", "x") for i, v in enumerate(rows)],
                                         SCHEMA.replace("float", "double")).limit(3), components=1)
    with pytest.raises(Exception, match="(?i)int|overflow|large"):
        found.collect()

"""Sketch estimates and samples stay within their stated error.

Rows built here are made up for the test.
"""

import math

from pyspark.sql import functions as F

from helpers import frame
from waveplan.plans.permissions import approx_distinct_trustees_from, sample_grants_for_review


def test_distinct_trustee_estimate_error(spark):
    rows = []
    for target, n in [("t-small", 7), ("t-mid", 100), ("t-big", 3000)]:
        for i in range(n):
            rows.append({"PermissionIdentity": i, "TargetObjectGUID": target, "TrusteeObjectGUID": f"R{i}"})
            rows.append({"PermissionIdentity": i, "TargetObjectGUID": target.upper(), "TrusteeObjectGUID": f"r{i}"})
    rows.append({"PermissionIdentity": 0, "TargetObjectGUID": "t-none", "TrusteeObjectGUID": None})
    got = {r["TargetObjectGUID"]: (r["trustees_estimate"], r["grant_rows"])
           for r in approx_distinct_trustees_from(frame(spark, "grants", rows)).collect()}
    assert abs(got["t-small"][0] - 7) <= 2 and abs(got["t-mid"][0] - 100) <= 2
    assert abs(got["t-big"][0] - 3000) <= 150
    assert got["t-none"] == (0, 1) and got["t-big"][1] == 6000


def test_sample_is_repeatable_and_within_bounds(spark, sf001):
    a = sample_grants_for_review(spark, sf001, 0.2, seed=9)
    b = sample_grants_for_review(spark, sf001, 0.2, seed=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    total = spark.read.parquet(f"{sf001}/grants.parquet").groupBy("PermissionType").count()
    sampled = {r["PermissionType"]: r["count"] for r in a.groupBy("PermissionType").count().collect()}
    for r in total.collect():
        n, f = r["count"], 0.2
        assert abs(sampled.get(r["PermissionType"], 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_percentiles_hit_the_exact_rank_on_small_waves(spark):
    rows = []
    for wave, n in [("1.00", 1), ("2.00", 7), ("3.00", 31), ("4.00", 250)]:
        for i in range(n):
            rows.append((wave, (i * 7919) % 1000 + i))
    df = spark.createDataFrame(rows, "Wave string, bytes bigint")
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], 10_000)
    got = {r["Wave"]: r["q"] for r in df.groupBy("Wave").agg(q.alias("q")).collect()}
    for wave in got:
        values = sorted(b for w, b in rows if w == wave)
        n = len(values)
        for p, value in zip([0.5, 0.9, 0.99], got[wave]):
            rank = math.ceil(p * n)
            allowed = {values[r - 1] for r in range(1, n + 1) if abs(r - rank) <= 0.01 * n}
            assert value in allowed, (wave, p, value)

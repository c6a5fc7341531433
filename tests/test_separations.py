"""Separated pairs against a replay of every request, in one go and as streams that arrive out of order."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import frame
from waveplan.operators.graph import edge_weights, user_pairs
from waveplan.operators.waves import separations
from waveplan.sources.tables import Tables
from waveplan.streaming.wave_separations import run_stream_wave_separations


def rows(df):
    return sorted(map(str, df.collect()))


def replayed(pairs, plan, requests):
    """Every plan in turn. Users, waves and requests are made up for the test."""
    plan, runs, open_runs = [list(r) for r in plan], [], {}
    for edit in [None, *sorted(requests, key=lambda e: (e["requested_at"], e["edit_id"]))]:
        if edit and edit["action"] == "add":
            plan.append([edit["wave"], edit["user"]])
        elif edit:
            plan = [[edit["wave"], u] if u == edit["user"] else [w, u] for w, u in plan]
        number = edit and edit["edit_id"]
        for a, b in pairs:
            wa, wb = (sorted({w for w, u in plan if u == user}) for user in (a, b))
            apart = bool(wa and wb) and not set(wa) & set(wb)
            if apart and (a, b) not in open_runs:
                open_runs[a, b] = len(runs)
                runs.append([a, b, number, None, wa, wb])
            elif not apart and (a, b) in open_runs:
                runs[open_runs.pop((a, b))][3] = number
    return sorted(map(str, runs))


def test_equals_a_replay_of_all_requests(spark):
    rng, users = random.Random(9), [f"u{i}" for i in range(8)]
    wave = [Decimal(f"{i}.00") for i in range(1, 4)]
    pairs = [(a, b) for a in users for b in users if a < b and rng.random() < 0.6]
    plan = [(rng.choice(wave), rng.choice(users[:6])) for _ in range(7)]
    requests = [{"edit_id": i, "requested_at": datetime(2026, 1, 1) + timedelta(hours=rng.randrange(20)), "action": rng.choice(["add", "set"]),
                 "wave": rng.choice(wave), "user": rng.choice(users)} for i in range(60)]
    edits = frame(spark, "wave_edits", [{"edit_id": e["edit_id"], "requested_at": e["requested_at"], "requested_by": "p", "action": e["action"],
                                         "wave_text": str(e["wave"]), "ObjectGUID": f" {e['user'].upper()}"} for e in requests])
    members = frame(spark, "wave_members", [{"Wave": w, "ObjectGUID": u} for w, u in plan])
    found = separations(spark.createDataFrame(pairs, "user_a string, user_b string"), members, edits).collect()
    assert sorted(str(list(r)) for r in found) == replayed(pairs, plan, requests)


def test_streams_equal_the_batch_answer_and_go_on_after_a_stop(spark, sf0001, tmp_path):
    landed, warehouse = str(tmp_path / "landed"), str(tmp_path / "w")
    for name in ("user_master", "wave_members"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{landed}/{name}.parquet")
    t = Tables(spark, sf0001)
    late = F.crc32(F.col("edit_id").cast("string")) % 2 == 0  # whatever the time of the request
    t.grants.where("PermissionIdentity % 2 = 0").repartition(2).write.parquet(f"{landed}/grants.parquet/part=1")
    t.wave_edits.where(~late).repartition(2).write.parquet(f"{landed}/wave_edits.parquet/part=1")
    assert run_stream_wave_separations(spark, landed, warehouse, 1).count() > 0
    t.grants.where("PermissionIdentity % 2 = 1").write.parquet(f"{landed}/grants.parquet/part=2")
    t.wave_edits.where(late).write.parquet(f"{landed}/wave_edits.parquet/part=2")
    pairs = user_pairs(edge_weights(t.grants, t.user_master)).select(F.col("b").alias("user_a"), F.col("a").alias("user_b"))
    expected = rows(separations(pairs, t.wave_members, t.wave_edits))
    assert rows(run_stream_wave_separations(spark, landed, warehouse, 1)) == expected
    last = max((os.path.join(d, f) for d, _, names in os.walk(warehouse) if d.endswith("/commits") for f in names if f.isdigit()),
               key=lambda p: int(p.rpartition("/")[2]))
    for path in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):  # as if the stop had come before the batch was committed
        os.remove(path)
    assert rows(run_stream_wave_separations(spark, landed, warehouse, 1)) == expected

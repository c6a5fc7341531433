"""Streams over many small files equal the batch jobs, and resume without doubling."""

import glob
import tempfile

import pytest

from waveplan.operators.waves import apply_wave_edits
from waveplan.plans.reports import top_targets_from
from waveplan.sources.tables import Tables
from waveplan.streaming.latest_state import latest_user_state_batch, run_latest_user_state
from waveplan.streaming.top_targets import run_stream_top_targets
from waveplan.streaming.wave_edits import run_stream_wave_edits

STATIC = ["user_master", "wave_members", "mail_databases", "tenant_domains"]


@pytest.fixture(scope="module")
def split_tables(spark, sf001):
    """A copy of the landed tables where the streamed ones are split into
    shuffled parts, so rows arrive out of order over several batches."""
    root = tempfile.mkdtemp(prefix="waveplan-stream-")
    for name in STATIC:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    for name in ["grants", "directory_users", "wave_edits"]:
        (spark.read.parquet(f"{sf001}/{name}.parquet").orderBy("ObjectGUID" if name != "grants" else "TrusteeIdentity")
         .repartition(5).write.parquet(f"{root}/{name}.parquet"))
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_top_targets_equals_batch(spark, split_tables):
    t = Tables(spark, split_tables)
    wh = tempfile.mkdtemp(prefix="waveplan-wh-")
    got = run_stream_top_targets(spark, split_tables, warehouse=wh, max_files_per_trigger=1)
    want = top_targets_from(t.grants, t.user_master)
    assert rows(got) == rows(want)
    # A rerun resumes from the checkpoint: nothing is counted twice.
    assert rows(run_stream_top_targets(spark, split_tables, warehouse=wh, max_files_per_trigger=1)) == rows(want)


def test_stream_latest_state_equals_batch(spark, split_tables):
    t = Tables(spark, split_tables)
    got = run_latest_user_state(spark, split_tables, warehouse=tempfile.mkdtemp(), max_files_per_trigger=2)
    assert rows(got) == rows(latest_user_state_batch(t.directory_users))


def test_stream_wave_edits_equals_batch(spark, split_tables):
    t = Tables(spark, split_tables)
    wh = tempfile.mkdtemp(prefix="waveplan-wh-")
    got = run_stream_wave_edits(spark, split_tables, warehouse=wh, max_files_per_trigger=1)
    want = apply_wave_edits(t.wave_members, t.wave_edits)
    assert rows(got) == rows(want)
    assert len(glob.glob(f"{wh}/streams/*/wave_plan/version=*")) == 5


def test_files_landing_later_are_added_to_the_running_counts(spark, sf001):
    root = tempfile.mkdtemp(prefix="waveplan-stream-late-")
    spark.read.parquet(f"{sf001}/user_master.parquet").write.parquet(f"{root}/user_master.parquet")
    grants = spark.read.parquet(f"{sf001}/grants.parquet")
    first, second = grants.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{root}/grants.parquet/part=1")
    wh = tempfile.mkdtemp(prefix="waveplan-wh-")
    run_stream_top_targets(spark, root, min_count=1, warehouse=wh)
    second.write.parquet(f"{root}/grants.parquet/part=2")
    got = run_stream_top_targets(spark, root, min_count=1, warehouse=wh)
    want = top_targets_from(grants, spark.read.parquet(f"{root}/user_master.parquet"), min_count=1)
    assert rows(got) == rows(want)

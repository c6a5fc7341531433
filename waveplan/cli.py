"""Run one job from the command line, for spark-submit or a scheduler.

    spark-submit --master yarn --py-files waveplan.zip waveplan/cli.py candidate_list /data/landed \
        --out /data/reports/candidate_list
    python -m waveplan.cli --list

The job's result is written as Parquet to ``--out`` (a new folder), or shown
when no output is given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from waveplan.session import build_session

MODULES = ["waveplan.plans.reports", "waveplan.plans.staging", "waveplan.plans.sync", "waveplan.plans.directory",
           "waveplan.plans.permissions", "waveplan.plans.mailboxes", "waveplan.plans.waves",
           "waveplan.plans.delegation", "waveplan.plans.moves", "waveplan.plans.cycle", "waveplan.plans.predict",
           "waveplan.plans.history", "waveplan.plans.list_changes", "waveplan.streaming.latest_state",
           "waveplan.streaming.top_targets", "waveplan.streaming.wave_edits", "waveplan.streaming.wave_separations"]


def jobs() -> dict:
    """Every public job of the form ``job(spark, base_dir, ...)``."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr, f in vars(mod).items():
            if (inspect.isfunction(f) and f.__module__ == name and not attr.startswith("_")
                    and list(inspect.signature(f).parameters)[:2] == ["spark", "base_dir"]):
                found[attr] = f
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="waveplan", description="Run a waveplan job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. candidate_list")
    parser.add_argument("base_dir", nargs="?", help="folder holding the landed <table>.parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--warehouse", help="folder of the tables that a writing job keeps and builds on")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; see --list")
    spark = build_session(args.master)
    df = registry[args.job](spark, args.base_dir, **({"warehouse": args.warehouse} if args.warehouse else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

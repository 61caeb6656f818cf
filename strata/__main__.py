"""Run one job from the command line and write its result as Parquet, or refresh a lasting lake.

    spark-submit --py-files strata.zip strata/__main__.py vote_stats_per_post /data/input /data/out/gold
    python -m strata --list
    python -m strata refresh /lake --files /data/published --years 2022 2023
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata import rules
from strata.plans import jobs, steps
from strata.plans.refresh import refresh_lake
from strata.session import build_session
from strata.sources.manifest import year_sources
from strata.streaming import jobs as streaming_jobs


def available() -> dict:
    """Every job taking (spark, input_dir), by name."""
    found = {}
    for module in (jobs, steps, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "input_dir"]:
                    found.setdefault(name, fn)
    return found


def refresh(argv: list[str]) -> int:
    """Merge published yearly files into a lake and print the rows written per table."""
    parser = argparse.ArgumentParser(prog="strata refresh", description=refresh.__doc__)
    parser.add_argument("lake", help="root of the lake; created by the first run")
    parser.add_argument("--files", help="folder with posts/ and votes/, whose file paths name their year")
    parser.add_argument("--years", type=int, nargs="+", default=list(rules.SOURCE_YEARS), help="years to load from it")
    parser.add_argument("--report-year", type=int, default=rules.REPORT_YEAR, help="year of the gold table")
    args = parser.parse_args(argv)
    spark = build_session(app_name="strata-refresh")
    posts, votes = ({} if args.files is None else year_sources(spark, args.files, x, args.years) for x in ("posts", "votes"))
    refresh_lake(spark, args.lake, posts, votes, args.report_year).written_rows().show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["refresh"]:
        return refresh(argv[1:])
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("input_dir", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.input_dir or not args.output:
        parser.error("give a known job, an input folder and an output path")
    spark = build_session(app_name=f"strata-{args.job}")
    registry[args.job](spark, args.input_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

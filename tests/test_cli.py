"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os

from strata.__main__ import available, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = {line.split(":", 1)[0] for line in lines}
    assert {"vote_stats_per_post", "silver_votes", "streaming_vote_summary", "scan_year"} <= names
    assert all(line.split(":", 1)[1].strip() for line in lines)
    assert len(names) == len(available())


def test_a_job_runs_and_writes_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    assert main(["vote_summary", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0

"""Every job with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from strata.plans import jobs, sql_checks, steps
from strata.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows
from tests.conftest import duck


# Names under which the same job is also registered.
ALIASES = {
    "replace_slice": "bronze_reload_posts",
    "scan_parquet": "bronze_ingest_votes",
    "conform_schema": "conform_posts",
    "cast_functions": "conform_posts",
    "sort_by_month": "monthly_distribution",
    "row_count": "layer_row_counts",
    "date_functions": "derive_date_parts",
}


def job(name):
    name = ALIASES.get(name, name)
    for module in (jobs, steps, streaming_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


ALL = sorted(n for n in {**sql_checks.STATEMENTS, **sql_checks.WITHOUT_LOAD_DATE} if n not in ALIASES)


@pytest.mark.parametrize("name", ALL)
def test_job_matches_duckdb_sf001(spark, sf001, name):
    sql = sql_checks.STATEMENTS.get(name) or sql_checks.WITHOUT_LOAD_DATE[name]
    assert_same_rows(job(name)(spark, sf001), duck(sf001), sql)


ODD = [
    "clean_votes",
    "clean_posts",
    "silver_votes",
    "silver_posts",
    "vote_stats_all_years",
    "conform_posts",
    "latest_post",
    "latest_vote",
    "duplicate_report",
    "null_profile",
    "tag_post_counts",
    "tag_vote_stats",
    "author_profiles",
    "answer_wait_times",
    "accepted_answer_check",
    "bounty_median_exact",
    "silver_votes_change_report",
    "gold_change_report",
    "invalid_text_rows",
    "bounty_activity",
    "votes_by_post_type",
    "silver_posts_reload_changes",
    "post_version_history",
]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_duckdb_odd_rows(spark, odd, name):
    sql = sql_checks.STATEMENTS.get(name) or sql_checks.WITHOUT_LOAD_DATE[name]
    assert_same_rows(job(name)(spark, odd), duck(odd), sql)


def test_load_date_is_one_run_time(spark, sf001):
    for name in ("clean_votes", "silver_posts", "vote_stats_per_post"):
        df = job(name)(spark, sf001)
        assert df.select("load_date").distinct().count() == 1

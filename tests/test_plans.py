"""Physical plans: filters and column pruning reach the scans, and no batch plan runs Python."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from strata import rules
from strata.plans import jobs
from strata.plans.gold import vote_stats
from strata.plans.refresh import Refresh, split_years
from strata.sources import bronze

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_batch_jobs_run_no_python(spark, sf0001):
    for name in ("clean_votes", "clean_posts", "vote_stats_all_years", "tag_post_counts", "duplicate_report",
                 "monthly_vote_totals", "top_posts_by_month", "invalid_text_rows", "accepted_answer_check"):
        plan = executed(getattr(jobs, name)(spark, sf0001))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_gold_over_stored_silver_prunes_text_and_pushes_the_year(spark, sf0001, scratch):
    refresh = Refresh(spark, scratch, bronze_posts=f"{sf0001}/bronze_posts.parquet", bronze_votes=f"{sf0001}/bronze_votes.parquet")
    refresh.build_silver_posts()
    refresh.build_silver_votes()
    plan = executed(refresh.gold_rows())
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    assert all("Body" not in s and "Title" not in s for s in scans)
    votes_scan = next(s for s in scans if "creation_ts" in s)
    assert "GreaterThanOrEqual(creation_ts" in votes_scan and "LessThan(creation_ts" in votes_scan


def test_bronze_years_are_pruned(spark, sf0001, scratch):
    votes = spark.read.parquet(f"{sf0001}/bronze_votes.parquet")
    path = f"{scratch}/bronze/votes"
    bronze.load_years(spark, split_years(votes, rules.SOURCE_YEARS), path, rules.BRONZE_VOTES_SCHEMA)
    files = bronze.read_bronze(spark, path, [2023]).inputFiles()
    assert files and all("=2023/" in x for x in files)


def test_gold_join_sees_votes_already_aggregated(spark, sf0001):
    posts = jobs._silver_posts(spark, sf0001)
    votes = jobs._silver_votes(spark, sf0001)
    plan = vote_stats(posts, votes)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [post_id_clean" in plan[join_at:]


def test_stored_silver_votes_are_clustered_by_time(spark, sf0001, scratch):
    refresh = Refresh(spark, scratch, bronze_posts=f"{sf0001}/bronze_posts.parquet", bronze_votes=f"{sf0001}/bronze_votes.parquet")
    refresh.build_silver_votes()
    path = refresh.store.current_path("silver/votes").replace("file:", "")
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    assert files
    for f in files:
        table = pq.read_table(f, columns=["creation_ts"])
        values = table.column("creation_ts").to_pylist()
        assert values == sorted(values)


def test_monthly_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = executed(jobs.top_posts_by_month(spark, sf0001))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)


def test_reports_without_text_do_not_read_it(spark, sf0001):
    for name in ("latest_post", "monthly_distribution", "layer_row_counts", "posts_by_type"):
        scans = [x for x in executed(getattr(jobs, name)(spark, sf0001)).splitlines() if "FileScan parquet" in x]
        assert scans and not any("body" in x.split("ReadSchema", 1)[1] for x in scans), name

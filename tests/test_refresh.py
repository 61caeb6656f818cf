"""The refresh pipeline: first run creates, later runs merge, a restarted run resumes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import rules
from strata.plans.refresh import GOLD, SILVER_POSTS, SILVER_VOTES, Refresh, split_years
from strata.sources.tables import TableStore
from tests.compare import spark_rows


def sources(spark, folder):
    posts = spark.read.parquet(f"{folder}/bronze_posts.parquet")
    votes = spark.read.parquet(f"{folder}/bronze_votes.parquet")
    return split_years(posts, rules.SOURCE_YEARS), split_years(votes, rules.SOURCE_YEARS)


def versions(store: TableStore, name: str) -> int:
    return len(store.versions(name))


def test_restart_skips_committed_steps(spark, sf0001, scratch):
    posts, votes = sources(spark, sf0001)
    stopped = Refresh(spark, scratch, run_id="run-1")
    stopped.load_bronze(posts, votes)
    stopped.build_silver_posts()
    assert stopped.store.exists(SILVER_POSTS) and not stopped.store.exists(SILVER_VOTES)
    resumed = Refresh(spark, scratch, run_id="run-1")
    gold = resumed.run(posts, votes)
    assert versions(resumed.store, SILVER_POSTS) == 1
    assert versions(resumed.store, SILVER_VOTES) == 1 and versions(resumed.store, GOLD) == 1
    fresh = Refresh(spark, f"{scratch}/other").run(posts, votes)
    assert sorted(map(repr, spark_rows(gold, ("load_date",)))) == sorted(map(repr, spark_rows(fresh, ("load_date",))))


def test_second_run_merges_and_reports_rows(spark, sf0001, scratch):
    posts, votes = sources(spark, sf0001)
    first = Refresh(spark, scratch)
    first.run(posts, votes)
    second = Refresh(spark, scratch)
    second.run(posts, votes)
    assert versions(second.store, GOLD) == 2
    assert set(second.written) >= {"bronze/posts", "bronze/votes", SILVER_POSTS, SILVER_VOTES, GOLD}
    assert second.written[GOLD] == second.store.read(GOLD).count()


def test_snapshot_parts_commit_together(spark, scratch):
    store = TableStore(spark, scratch)
    one = spark.createDataFrame([(1,)], "k int")
    store.replace_parts("s", {"a": one, "b": one}, tag="e0")
    bad = spark.createDataFrame([(2,)], "k int").select(F.raise_error(F.lit("boom")).cast("int").alias("k"))
    with pytest.raises(Exception):
        store.replace_parts("s", {"a": spark.createDataFrame([(3,)], "k int"), "b": bad}, tag="e1")
    assert store.current_tag("s") == "e0"
    assert [r.k for r in store.read("s", "a").collect()] == [1]


def test_silver_stops_on_a_changed_bronze_schema(spark, sf0001, scratch):
    from strata.sources.schema import SchemaMismatchError

    votes = spark.read.parquet(f"{sf0001}/bronze_votes.parquet").withColumn("user_id", F.col("user_id").cast("string"))
    votes.write.partitionBy("source_year").parquet(f"{scratch}/bronze/votes")
    with pytest.raises(SchemaMismatchError):
        Refresh(spark, scratch).build_silver_votes()


def test_rows_written_are_reported_per_table(spark, sf0001, scratch):
    posts, votes = sources(spark, sf0001)
    refresh = Refresh(spark, scratch)
    gold = refresh.run(posts, votes)
    report = {r.table: r.rows for r in refresh.written_rows().collect()}
    assert report[GOLD] == gold.count()
    assert report[SILVER_VOTES] == refresh.store.read(SILVER_VOTES).count()
    assert report["bronze/votes"] == votes[2022].count() + votes[2023].count()

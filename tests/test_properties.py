"""Properties of the flow: unique keys, independence from partitioning, bounded shares, idempotent reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import rules
from strata.operators.combine import key_diff
from strata.plans.gold import vote_stats, vote_stats_sql
from strata.sources import bronze
from strata.plans.refresh import GOLD, SILVER_POSTS, SILVER_VOTES, Refresh, split_years
from strata.plans.silver import silver_posts_frame, silver_votes_frame
from tests.compare import spark_rows

LOAD = dt.datetime(2024, 5, 1, 12, 0, 0)


def raw(spark, folder):
    return spark.read.parquet(f"{folder}/bronze_posts.parquet"), spark.read.parquet(f"{folder}/bronze_votes.parquet")


def test_keys_are_unique(spark, odd):
    posts, votes = raw(spark, odd)
    sp, sv = silver_posts_frame(posts), silver_votes_frame(votes)
    gold = vote_stats(sp, sv, year=None)
    for df, keys in ((sp, ["Id"]), (sv, ["id"]), (gold, list(rules.GOLD_KEY))):
        assert df.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    posts, votes = raw(spark, odd)
    base = sorted(map(repr, spark_rows(vote_stats(silver_posts_frame(posts, LOAD), silver_votes_frame(votes, LOAD), None, LOAD))))
    shuffled_posts = posts.repartition(11, "score").sortWithinPartitions(F.rand(1))
    shuffled_votes = votes.repartition(13, "post_id").sortWithinPartitions(F.rand(2))
    again = vote_stats(silver_posts_frame(shuffled_posts, LOAD), silver_votes_frame(shuffled_votes, LOAD), None, LOAD)
    assert sorted(map(repr, spark_rows(again))) == base


def test_up_and_down_never_exceed_total(spark, odd):
    posts, votes = raw(spark, odd)
    gold = vote_stats(silver_posts_frame(posts), silver_votes_frame(votes), year=None)
    assert gold.filter(F.col("upvotes") + F.col("downvotes") > F.col("total_votes")).count() == 0
    assert gold.filter((F.col("upvote_pct") + F.col("downvote_pct")) > 1.0005).count() == 0


def test_gold_equals_its_sql_twin(spark, odd):
    posts, votes = raw(spark, odd)
    sp, sv = silver_posts_frame(posts), silver_votes_frame(votes)
    assert key_diff(vote_stats(sp, sv), vote_stats_sql(spark, sp, sv), rules.GOLD_KEY).count() == 0


def test_rerun_with_a_fixed_load_time_changes_nothing(spark, sf0001, scratch):
    posts, votes = raw(spark, sf0001)
    sources = (split_years(posts, rules.SOURCE_YEARS), split_years(votes, rules.SOURCE_YEARS))
    Refresh(spark, scratch, load_ts=LOAD).run(*sources)
    store = Refresh(spark, scratch, load_ts=LOAD).store
    first = {t: sorted(map(repr, spark_rows(store.read(t)))) for t in (SILVER_POSTS, SILVER_VOTES, GOLD)}
    bronze_first = bronze.read_bronze(spark, f"{scratch}/bronze/votes").count()
    Refresh(spark, scratch, load_ts=LOAD).run(*sources)
    for table, rows in first.items():
        assert sorted(map(repr, spark_rows(store.read(table)))) == rows, table
    assert bronze.read_bronze(spark, f"{scratch}/bronze/votes").count() == bronze_first


def test_one_shuffle_silver_equals_the_two_step_plan(spark, odd):
    posts, votes = raw(spark, odd)
    for frame, df in ((silver_posts_frame, posts), (silver_votes_frame, votes)):
        two = frame(df, LOAD)
        one = frame(df, LOAD, years=rules.SOURCE_YEARS)
        assert one.columns == two.columns
        assert sorted(map(repr, spark_rows(one))) == sorted(map(repr, spark_rows(two)))

"""Gold layer: votes per post and month with post attributes, a net score and vote shares.

Only valid votes count (known post and known type).  The year and month are those of the
vote.  A post without votes and a vote whose post is not in silver both give no row.
``score`` is the post's stored score plus that month's up votes minus its down votes; it
is not cumulative and stays NULL when the stored score is NULL.  ``total_votes`` also
counts votes that are neither up nor down, so the two shares can sum to less than 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import rules
from strata.functions.conditional import label_post_type
from strata.functions.dates import year_range
from strata.functions.math import net_score, ratio_half_up
from strata.operators.filters import valid_votes
from strata.plans.common import load_stamp


def vote_summary(votes: DataFrame, year: int | None = None) -> DataFrame:
    """Up, down and all valid votes per (post_id, year, month), whether or not the post exists.

    With ``year`` only that year's votes are counted; the condition is a timestamp range,
    so it reaches the Parquet scan of stored silver votes.
    """
    v = valid_votes(votes)
    if year is not None:
        v = v.filter(year_range("creation_ts", year))
    vtype = F.col("vote_type_id_clean")
    return v.groupBy(
        F.col("post_id_clean").alias("post_id"),
        F.year("creation_ts").alias("year"),
        F.month("creation_ts").alias("month"),
    ).agg(
        F.count_if(vtype.isin(list(rules.UPVOTE_TYPES))).alias("upvotes"),
        F.count_if(vtype.isin(list(rules.DOWNVOTE_TYPES))).alias("downvotes"),
        F.count(F.lit(1)).alias("total_votes"),
    )


def post_attributes(posts: DataFrame) -> DataFrame:
    """The silver post columns gold reports, keyed by ``post_id``."""
    return posts.select(
        F.col("Id").alias("post_id"),
        label_post_type("PostTypeId").alias("post_type"),
        "ViewCount",
        "AnswerCount",
        "CommentCount",
        "FavoriteCount",
        F.col("Score").alias("base_score"),
    )


def vote_stats(
    posts: DataFrame, votes: DataFrame, year: int | None = rules.REPORT_YEAR, load_ts: dt.datetime | None = None
) -> DataFrame:
    """The gold rows for one report year, or for every year when ``year`` is None.

    The votes are aggregated before the join, so a heavily voted post reaches the join
    as one row per month; the join is an equi-join on the post id that adaptive
    execution may turn into a broadcast once the actual sizes are known.
    """
    summary = vote_summary(votes, year)
    joined = post_attributes(posts).join(summary, "post_id", "inner")
    return joined.select(
        F.col("post_id").cast("long").alias("post_id"),
        "post_type",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "ViewCount",
        "AnswerCount",
        "CommentCount",
        "FavoriteCount",
        "upvotes",
        "downvotes",
        "total_votes",
        net_score("base_score", "upvotes", "downvotes").cast("long").alias("score"),
        ratio_half_up("upvotes", "total_votes").alias("upvote_pct"),
        ratio_half_up("downvotes", "total_votes").alias("downvote_pct"),
        load_stamp(load_ts).alias("load_date"),
    )


# The gold statement written once more as a single Spark SQL query over the silver tables,
# so that a second, independent formulation can be stored and reconciled with gold.  Its codes
# and labels are written out, so a wrong one in the shared constants shows as a difference.
VOTE_STATS_SPARK_SQL = """
WITH valid AS (
    SELECT post_id_clean AS post_id, vote_type_id_clean AS vote_type, creation_ts
    FROM {silver_votes}
    WHERE post_id_clean IS NOT NULL AND post_id_clean <> -1 AND vote_type_id_clean <> -1
      AND creation_ts >= make_timestamp(coalesce(CAST(:report_year AS INT), 1), 1, 1, 0, 0, 0)
      AND creation_ts < make_timestamp(coalesce(CAST(:report_year AS INT), 9998) + 1, 1, 1, 0, 0, 0)
),
monthly AS (
    SELECT post_id, year(creation_ts) AS year, month(creation_ts) AS month,
           count_if(vote_type IN (2, 18, 20, 21, 32)) AS upvotes,
           count_if(vote_type IN (3, 33)) AS downvotes,
           count(*) AS total_votes
    FROM valid
    GROUP BY post_id, year(creation_ts), month(creation_ts)
)
SELECT CAST(p.Id AS BIGINT) AS post_id,
       CASE p.PostTypeId
           WHEN 1 THEN 'Question'
           WHEN 2 THEN 'Answer'
           WHEN 3 THEN 'Orphaned Tag Wiki'
           WHEN 4 THEN 'Tag Wiki Excerpt'
           WHEN 5 THEN 'Tag Wiki'
           WHEN 6 THEN 'Moderator Nomination'
           WHEN 7 THEN 'Wiki Placeholder'
           WHEN 8 THEN 'Privilege Wiki'
           WHEN 9 THEN 'Article'
           WHEN 10 THEN 'Help Article'
           WHEN 12 THEN 'Collection'
           WHEN 13 THEN 'Moderator Questionnaire Response'
           WHEN 14 THEN 'Announcement'
           WHEN 15 THEN 'Collective Discussion'
           WHEN 17 THEN 'Collective Collection'
           ELSE 'Other'
       END AS post_type,
       CAST(m.year AS INT) AS year,
       CAST(m.month AS INT) AS month,
       p.ViewCount, p.AnswerCount, p.CommentCount, p.FavoriteCount,
       m.upvotes, m.downvotes, m.total_votes,
       CAST(p.Score + m.upvotes - m.downvotes AS BIGINT) AS score,
       CAST(((2000 * m.upvotes + m.total_votes) div (2 * m.total_votes)) / 1000.0 AS DOUBLE) AS upvote_pct,
       CAST(((2000 * m.downvotes + m.total_votes) div (2 * m.total_votes)) / 1000.0 AS DOUBLE) AS downvote_pct,
       current_timestamp() AS load_date
FROM {silver_posts} p
JOIN monthly m ON p.Id = m.post_id
"""


def vote_stats_sql(spark: SparkSession, posts: DataFrame, votes: DataFrame, year: int | None = rules.REPORT_YEAR) -> DataFrame:
    """The gold rows built by the single SQL statement ``VOTE_STATS_SPARK_SQL``; every year's when ``year`` is None."""
    return spark.sql(VOTE_STATS_SPARK_SQL, args={"report_year": year}, silver_posts=posts, silver_votes=votes)

"""Single steps of the silver and gold flow, runnable on their own over an input folder.

Each step is the operator the full jobs use, applied to the input tables, so that one
step can be inspected or checked without the rest of the flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import rules
from strata.functions.conditional import fill_unknown as fill_marker
from strata.functions.conditional import label_post_type as post_type_label
from strata.functions.conditional import mask_by_type as mask_user
from strata.functions.dates import utc_date_text
from strata.operators import filters
from strata.operators.combine import union_slices as union_all_slices
from strata.operators.latest import keep_latest
from strata.plans import jobs
from strata.plans.gold import vote_stats
from strata.plans.silver import bounty_values, clean_votes, latest_vote


def _votes(spark: SparkSession, input_dir: str) -> DataFrame:
    return jobs._read(spark, input_dir, "bronze_votes")


def require_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw votes that have an id and a creation time (the rows silver can use)."""
    return filters.require_not_null(_votes(spark, input_dir), ["id", "creation_date"])


def exclude_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw posts without the artificial ids; like SQL NOT IN, NULL ids go too."""
    return filters.exclude_ids(jobs._read(spark, input_dir, "bronze_posts"), "id", rules.ARTIFICIAL_POST_IDS)


def filter_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned votes cast in January to April of any year, before slices are combined."""
    return filters.filter_months(clean_votes(_votes(spark, input_dir)), "creation_ts")


def bounty_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw bounty start and close votes that carry an amount: the values of the median."""
    return bounty_values(_votes(spark, input_dir))


def valid_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver votes with a known post and type, with their month as ``yyyy-MM``."""
    return filters.valid_votes(jobs._silver_votes(spark, input_dir)).select(
        F.col("post_id_clean").alias("post_id"),
        "vote_type_id_clean",
        "creation_ts",
        "creation_year",
        F.date_format("creation_ts", "yyyy-MM").alias("year_month"),
    )


def filter_report_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gold rows of the report year, computed in memory."""
    return jobs._gold(spark, input_dir, rules.REPORT_YEAR)


def fill_sentinel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Newest raw vote per slice and id with a missing post or type marked -1."""
    latest = latest_vote(_votes(spark, input_dir))
    return latest.select(
        F.col("source_year").cast("int").alias("source_year"),
        "id",
        fill_marker("post_id").cast("long").alias("post_id_clean"),
        fill_marker("vote_type_id").cast("int").alias("vote_type_id_clean"),
    )


def mask_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Newest raw vote per slice and id with the voter kept only for favourite and bounty-start votes."""
    latest = latest_vote(_votes(spark, input_dir))
    return latest.select(
        F.col("source_year").cast("int").alias("source_year"),
        "id",
        "vote_type_id",
        mask_user("user_id", "vote_type_id", rules.USER_KEEPING_TYPES).cast("long").alias("user_id_clean"),
    )


def impute_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned bounty votes: the raw amount beside the amount silver keeps (the slice median when missing)."""
    raw = latest_vote(_votes(spark, input_dir)).select("source_year", "id", F.col("bounty_amount"))
    cleaned = clean_votes(_votes(spark, input_dir)).filter(F.col("vote_type_id_clean").isin(list(rules.BOUNTY_TYPES)))
    return cleaned.join(raw, ["source_year", "id"], "inner").select(
        "source_year", "id", "vote_type_id_clean", "bounty_amount", "bounty_amount_clean"
    )


def derive_date_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver votes' time, its UTC date text, year and month."""
    return jobs._silver_votes(spark, input_dir).select(
        "id",
        "creation_ts",
        utc_date_text("creation_ts").alias("creation_date_str"),
        F.year("creation_ts").alias("creation_year"),
        F.month("creation_ts").alias("creation_month"),
    )


def label_post_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver posts with their type label."""
    return jobs._silver_posts_without_text(spark, input_dir).select("Id", "PostTypeId", post_type_label("PostTypeId").alias("post_type"))


def latest_across_slices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Newest cleaned vote per id over both slices, within the months kept; in memory, not stored."""
    cleaned = filters.filter_months(clean_votes(_votes(spark, input_dir)), "creation_ts")
    order = ["creation_ts", "source_year", "vote_type_id_clean", "post_id_clean", "user_id_clean", "bounty_amount_clean"]
    return keep_latest(cleaned, ["id"], order).drop("load_date")


def union_slices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each yearly slice cleaned on its own, then combined with UNION ALL."""
    votes = _votes(spark, input_dir)
    slices = [clean_votes(votes.filter(F.col("source_year") == y)) for y in rules.SOURCE_YEARS]
    return union_all_slices(slices).drop("load_date")


def join_posts_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every year's gold rows: silver posts joined to their monthly vote counts."""
    return vote_stats(jobs._silver_posts_without_text(spark, input_dir), jobs._silver_votes(spark, input_dir), year=None)

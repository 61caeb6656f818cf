"""Runnable jobs over an input folder that holds one ``<table>.parquet`` per table.

Every job takes ``(spark, input_dir)`` and returns a DataFrame.  The tables it reads:

- ``bronze_posts``, ``bronze_votes``: the bronze layer (raw yearly slices, ``source_year``);
- ``post_reload``: a republished 2023 posts file with the publisher's column names;
- ``silver_votes_current``, ``gold_vote_stats_current``: tables a previous run left;
- ``bronze_files``: a listing of the bronze object store.

Jobs that store tables write them to a fresh lake folder below the session's shared
checkpoint folder and return what was stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import rules
from strata.operators.combine import change_report, key_diff
from strata.plans import reports
from strata.plans.gold import vote_stats, vote_summary as summarize_votes
from strata.plans.refresh import CATALOG_NAMES, GOLD, GOLD_TWIN, POST_HISTORY, QUARANTINE_POSTS, QUARANTINE_VOTES, Refresh, split_years
from strata.plans.silver import (
    bounty_medians,
    clean_posts as clean_post_slices,
    clean_votes as clean_vote_slices,
    conform_posts as conform_post_rows,
    latest_post as latest_post_rows,
    latest_vote as latest_vote_rows,
    silver_posts_frame,
    silver_votes_frame,
)
from strata.session import fresh_dir, prepare_session
from strata.sources import bronze, manifest, schema
from strata.sources.inputs import read_table
from strata.sources.tables import TableStore

BRONZE_ROOT = rules.BRONZE_STORE_ROOT
VOTES_ROOT = rules.BRONZE_VOTES_ROOT


def _read(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, input_dir, name)


def _path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def _refresh(spark: SparkSession, input_dir: str, **kw) -> Refresh:
    """A refresh into a fresh lake that uses the given bronze tables as its bronze layer."""
    prepare_session(spark)
    return Refresh(
        spark,
        fresh_dir(spark, "lake"),
        bronze_posts=_path(input_dir, "bronze_posts"),
        bronze_votes=_path(input_dir, "bronze_votes"),
        **kw,
    )


def _silver_votes(spark, input_dir) -> DataFrame:
    return silver_votes_frame(_read(spark, input_dir, "bronze_votes"), years=rules.SOURCE_YEARS)


def _silver_posts(spark, input_dir) -> DataFrame:
    return silver_posts_frame(_read(spark, input_dir, "bronze_posts"), years=rules.SOURCE_YEARS)


def _posts_without_text(spark, input_dir) -> DataFrame:
    """Raw posts without the body and the columns after it, which are then never read.

    Ties between versions are decided in column order, so the winner's other columns are the same.
    """
    return _read(spark, input_dir, "bronze_posts").drop("body", "title", "tags", "content_license", "parent_id")


def _silver_posts_without_text(spark, input_dir) -> DataFrame:
    return silver_posts_frame(_posts_without_text(spark, input_dir), years=rules.SOURCE_YEARS)


def _stored_posts(
    spark: SparkSession, input_dir: str, *columns: str, last_month: int = rules.LAST_MONTH
) -> DataFrame:
    """Some columns of silver posts, built and stored once for reports that read them several times."""
    posts = silver_posts_frame(_read(spark, input_dir, "bronze_posts"), last_month=last_month, years=rules.SOURCE_YEARS)
    path = fresh_dir(spark, "silver-posts")
    posts.select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def _gold_all_years(spark, input_dir) -> DataFrame:
    return vote_stats(_silver_posts_without_text(spark, input_dir), _silver_votes(spark, input_dir), year=None)


def _gold(spark, input_dir, year: int = rules.REPORT_YEAR) -> DataFrame:
    return vote_stats(_silver_posts_without_text(spark, input_dir), _silver_votes(spark, input_dir), year=year)


# ------------------------------------------------------------------ bronze


def bronze_ingest_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load both yearly vote sources into a bronze data set partitioned by year; return it read back."""
    votes = _read(spark, input_dir, "bronze_votes")
    path = f"{fresh_dir(spark, 'bronze')}/votes"
    bronze.load_years(spark, split_years(votes, rules.SOURCE_YEARS), path, rules.BRONZE_VOTES_SCHEMA)
    return bronze.read_bronze(spark, path).select(*rules.BRONZE_VOTES_SCHEMA.fieldNames())


def bronze_reload_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Copy bronze posts into a lake, then replace its 2023 slice with the republished file."""
    posts = _read(spark, input_dir, "bronze_posts")
    reload = _read(spark, input_dir, "post_reload")
    path = f"{fresh_dir(spark, 'bronze')}/posts"
    bronze.load_years(spark, split_years(posts, rules.SOURCE_YEARS), path, rules.BRONZE_POSTS_SCHEMA)
    bronze.load_year(spark, reload, path, 2023, rules.BRONZE_POSTS_SCHEMA)
    return bronze.read_bronze(spark, path).select(*rules.BRONZE_POSTS_SCHEMA.fieldNames())


def ingest_parquet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Copy a source data set into the lake as files of bounded row count; return the copy."""
    source = _read(spark, input_dir, "bronze_votes")
    path = f"{fresh_dir(spark, 'ingest')}/votes"
    bronze.copy_parquet(source, path)
    return spark.read.parquet(path)


def normalize_column_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """The republished posts file with snake case column names."""
    return bronze.normalize_column_names(_read(spark, input_dir, "post_reload"))


def file_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parquet files below the bronze root with their dataset and size."""
    return manifest.file_manifest(_read(spark, input_dir, "bronze_files"), BRONZE_ROOT)


def files_per_dataset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parquet files and bytes per bronze dataset."""
    return manifest.files_per_dataset(_read(spark, input_dir, "bronze_files"), BRONZE_ROOT)


def bronze_slices_present(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parquet files and bytes per bronze dataset and source year, 0 where a slice is missing."""
    return manifest.slices_present(_read(spark, input_dir, "bronze_files"), BRONZE_ROOT, ["posts", "votes"], rules.SOURCE_YEARS)


def scan_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Vote files per source year by the year token in their path."""
    return manifest.scan_year(_read(spark, input_dir, "bronze_files"), VOTES_ROOT, rules.SOURCE_YEARS)


def bronze_schema_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Columns and types of bronze posts and votes against the expected layout; fails on a mismatch."""
    datasets = {"posts": _read(spark, input_dir, "bronze_posts"), "votes": _read(spark, input_dir, "bronze_votes")}
    expected = {"posts": rules.BRONZE_POSTS_SCHEMA, "votes": rules.BRONZE_VOTES_SCHEMA}
    return schema.schema_report(spark, datasets, expected)


# ------------------------------------------------------------------ raw profiles


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and NULL values of every column of the raw posts and votes."""
    return reports.null_profile(
        {"bronze_posts": _read(spark, input_dir, "bronze_posts"), "bronze_votes": _read(spark, input_dir, "bronze_votes")}
    )


def duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per dataset and slice: raw rows, rows without id, distinct ids, repeated-id rows and exact repeats."""
    return reports.duplicate_report(
        {"posts": _read(spark, input_dir, "bronze_posts"), "votes": _read(spark, input_dir, "bronze_votes")}
    )


def late_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw votes filed under another year than the UTC year they were cast, by file year and vote year."""
    return reports.late_votes(_read(spark, input_dir, "bronze_votes"))


def vote_type_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw votes per file year and vote type, with how many carry a user or a bounty."""
    return reports.vote_type_mix(_read(spark, input_dir, "bronze_votes"))


def invalid_text_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw post text values that are not valid UTF-8, one row per raw row and column."""
    return reports.invalid_text_rows(_read(spark, input_dir, "bronze_posts"))


def quarantine_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw votes silver cannot use, stored in a quarantine table beside silver."""
    store = TableStore(spark, fresh_dir(spark, "lake"))
    store.replace(QUARANTINE_VOTES, reports.quarantine_votes(_read(spark, input_dir, "bronze_votes")))
    return store.read(QUARANTINE_VOTES)


def quarantine_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw posts silver drops, stored in a quarantine table beside silver."""
    store = TableStore(spark, fresh_dir(spark, "lake"))
    store.replace(QUARANTINE_POSTS, reports.quarantine_posts(_read(spark, input_dir, "bronze_posts")))
    return store.read(QUARANTINE_POSTS)


# ------------------------------------------------------------------ silver building blocks


def bounty_median_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact lower median bounty of each raw vote slice, the value silver fills missing bounties with."""
    return bounty_medians(_read(spark, input_dir, "bronze_votes"))


def bounty_median_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median bounty of each raw vote slice, within a rank error of 0.1."""
    return bounty_medians(_read(spark, input_dir, "bronze_votes"), rank_error=rules.MEDIAN_RANK_ERROR)


def latest_vote(spark: SparkSession, input_dir: str) -> DataFrame:
    """Newest raw row of each vote id within each slice, values untouched."""
    return latest_vote_rows(_read(spark, input_dir, "bronze_votes"))


def latest_post(spark: SparkSession, input_dir: str) -> DataFrame:
    """Most recently active raw row of each post id within each slice, values untouched."""
    return latest_post_rows(_posts_without_text(spark, input_dir)).select(
        F.col("source_year").cast("int").alias("source_year"), "id", "creation_date", "last_activity_date", "score"
    )


def clean_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each raw vote slice cleaned: newest row per id, unknowns as -1, users and bounties masked by type, bounties imputed."""
    return clean_vote_slices(_read(spark, input_dir, "bronze_votes"))


def clean_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each raw post slice cleaned: artificial and missing ids dropped, latest version per id, columns typed and decoded."""
    return clean_post_slices(_read(spark, input_dir, "bronze_posts"))


def conform_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every raw post row with the silver names and types, nothing dropped."""
    return conform_post_rows(_read(spark, input_dir, "bronze_posts"))


def monthly_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cleaned posts and votes each slice keeps per month, January to April."""
    return reports.monthly_distribution(
        clean_post_slices(_posts_without_text(spark, input_dir)),
        clean_vote_slices(_read(spark, input_dir, "bronze_votes")),
    )


def cross_slice_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Vote ids cleaned in both slices, their two times and the slice whose row wins."""
    return reports.cross_slice_conflicts(clean_vote_slices(_read(spark, input_dir, "bronze_votes")))


# ------------------------------------------------------------------ silver tables


def silver_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and store the silver votes table from the bronze slices; return the stored table."""
    refresh = _refresh(spark, input_dir)
    refresh.build_silver_votes()
    return refresh.store.read("silver/votes")


def silver_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and store the silver posts table from the bronze slices; return the stored table."""
    refresh = _refresh(spark, input_dir)
    refresh.build_silver_posts()
    return refresh.store.read("silver/posts")


def silver_posts_after_reload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build silver posts, reload the 2023 bronze slice from the republished file, upsert the rebuild."""
    prepare_session(spark)
    root = fresh_dir(spark, "lake")
    posts = _read(spark, input_dir, "bronze_posts")
    first = Refresh(spark, root)
    first.load_bronze(split_years(posts, rules.SOURCE_YEARS))
    first.build_silver_posts()
    second = Refresh(spark, root)
    bronze.load_year(spark, _read(spark, input_dir, "post_reload"), second.bronze_posts, 2023, rules.BRONZE_POSTS_SCHEMA)
    second.build_silver_posts()
    return second.store.read("silver/posts")


def silver_posts_reload_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the republished 2023 posts file changes silver posts, per Id, before anything is merged.

    Silver posts are built from bronze as it stands and again from bronze with its 2023
    slice replaced by the republished file; each Id is 'insert', 'keep', 'same' or 'update'.
    """
    posts = _read(spark, input_dir, "bronze_posts")
    reload = bronze.normalize_column_names(_read(spark, input_dir, "post_reload"))
    reloaded = posts.filter(F.col("source_year") != 2023).unionByName(
        bronze.conform_to(bronze.encode_text(reload.withColumn("source_year", F.lit(2023))), rules.BRONZE_POSTS_SCHEMA)
    )
    years = rules.SOURCE_YEARS
    return change_report(silver_posts_frame(reloaded, years=years), silver_posts_frame(posts, years=years), ["Id"])


def silver_votes_change_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """How rebuilt silver votes would change the stored table, per id."""
    return change_report(_silver_votes(spark, input_dir), _read(spark, input_dir, "silver_votes_current"), ["id"])


# ------------------------------------------------------------------ silver reports


def vote_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Up, down and all valid votes per post, year and month over silver votes."""
    return summarize_votes(_silver_votes(spark, input_dir))


def monthly_vote_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Site-wide up, down and all valid votes per month, with the distinct posts voted on."""
    return reports.monthly_vote_totals(_silver_votes(spark, input_dir))


def approx_distinct_voted_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid votes per month and an estimate of the distinct posts voted on."""
    return reports.approx_distinct_voted_posts(_silver_votes(spark, input_dir))


def vote_count_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly votes per post, per year."""
    return reports.vote_count_quantiles(_silver_votes(spark, input_dir))


def bounty_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bounty starts and closes per month: votes, total and largest cleaned amount."""
    return reports.bounty_summary(_silver_votes(spark, input_dir))


def bounty_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per post with bounty votes in silver: starts, closes, amounts offered and awarded."""
    return reports.bounty_activity(_silver_votes(spark, input_dir))


def votes_by_post_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid silver votes per post type label, vote type and month, on posts present in silver."""
    return reports.votes_by_post_type(_silver_votes(spark, input_dir), _silver_posts_without_text(spark, input_dir))


def favorite_voters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Favourite votes per known user and the distinct posts each marked."""
    return reports.favorite_voters(_silver_votes(spark, input_dir))


def top_voted_posts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 posts with most valid votes and their share of all valid votes."""
    return reports.top_voted_posts(_silver_votes(spark, input_dir))


def question_answer_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per silver question, its silver answers and whether it names an accepted answer."""
    columns = ("Id", "PostTypeId", "ParentId_clean", "AcceptedAnswerId_clean")
    return reports.question_answer_stats(_stored_posts(spark, input_dir, *columns))


def unanswered_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver questions no silver answer points to."""
    columns = ("Id", "PostTypeId", "ParentId_clean", "CreationDate", "Title", "AnswerCount")
    return reports.unanswered_questions(_stored_posts(spark, input_dir, *columns))


def accepted_answer_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each accepted answer a silver post names exists and answers that post."""
    columns = ("Id", "PostTypeId", "ParentId_clean", "AcceptedAnswerId_clean")
    return reports.accepted_answer_check(_stored_posts(spark, input_dir, *columns))


def tag_post_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver posts carrying each tag, per year."""
    return reports.tag_post_counts(_silver_posts(spark, input_dir))


def tag_vote_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Votes per tag and month, on questions with the tag and on the answers to them."""
    posts = _stored_posts(spark, input_dir, "Id", "PostTypeId", "ParentId_clean", "Tags")
    return reports.tag_vote_stats(posts, _silver_votes(spark, input_dir))


def author_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per author: posts written, answers accepted, and votes received over all months."""
    return reports.author_profiles(_silver_posts_without_text(spark, input_dir), _silver_votes(spark, input_dir))


def answer_wait_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per month of questions (all twelve): how many were answered, and the median wait for the first answer."""
    posts = _stored_posts(spark, input_dir, "Id", "PostTypeId", "ParentId_clean", "CreationDate", last_month=12)
    return reports.answer_wait_times(posts)


def posts_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver posts per post type label."""
    return reports.posts_by_type(_silver_posts_without_text(spark, input_dir))


def orphan_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Valid votes whose post is not in silver posts, which gold drops, per post."""
    return reports.orphan_votes(_silver_votes(spark, input_dir), _silver_posts_without_text(spark, input_dir))


def posts_without_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Silver posts no valid vote names, which therefore have no gold row."""
    return reports.posts_without_votes(_silver_posts_without_text(spark, input_dir), _silver_votes(spark, input_dir))


def layer_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows at each stage of one refresh, from bronze to gold."""
    posts, votes = _read(spark, input_dir, "bronze_posts"), _read(spark, input_dir, "bronze_votes")
    sp = _silver_posts_without_text(spark, input_dir)
    sv = silver_votes_frame(votes, years=rules.SOURCE_YEARS)
    return reports.row_counts(
        {
            "bronze_posts": posts,
            "bronze_votes": votes,
            "silver_posts": sp,
            "silver_votes": sv,
            "gold": vote_stats(sp, sv),
        }
    )


# ------------------------------------------------------------------ gold


def vote_stats_per_post(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build silver tables, then the 2023 gold table from them; return the stored gold table."""
    refresh = _refresh(spark, input_dir)
    refresh.build_silver_posts()
    refresh.build_silver_votes()
    refresh.build_gold()
    return refresh.store.read(GOLD)


def vote_stats_all_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gold statistics for every year with votes; not stored."""
    return _gold_all_years(spark, input_dir)


def _gold_and_twin(spark: SparkSession, input_dir: str) -> Refresh:
    refresh = _refresh(spark, input_dir)
    refresh.build_silver_posts()
    refresh.build_silver_votes()
    refresh.build_gold()
    refresh.build_twin()
    return refresh


def vote_stats_sql(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the SQL twin of gold over stored silver tables, as its own table; return it."""
    refresh = _refresh(spark, input_dir)
    refresh.build_silver_posts()
    refresh.build_silver_votes()
    refresh.build_twin()
    return refresh.store.read(GOLD_TWIN)


def reconcile_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts of the stored gold table and its SQL twin, and whether they agree."""
    refresh = _gold_and_twin(spark, input_dir)
    return reports.reconcile_counts(refresh.store.read(GOLD), refresh.store.read(GOLD_TWIN))


def twin_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gold keys where the stored gold table and its SQL twin disagree (empty when both are right)."""
    refresh = _gold_and_twin(spark, input_dir)
    return key_diff(refresh.store.read(GOLD), refresh.store.read(GOLD_TWIN), rules.GOLD_KEY)


def gold_change_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the new 2023 build would change the stored gold table, per key."""
    return change_report(_gold(spark, input_dir), _read(spark, input_dir, "gold_vote_stats_current"), rules.GOLD_KEY)


def gold_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first 20 rows of the 2023 gold table in key order."""
    return reports.gold_preview(_gold(spark, input_dir))


def vote_stats_by_type_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 2023 gold table summed per post type and month."""
    return reports.vote_stats_by_type_month(_gold(spark, input_dir))


def top_posts_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten posts with the highest net votes in each month, from all years of gold."""
    return reports.top_posts_by_month(_gold_all_years(spark, input_dir))


def vote_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per post and month, valid votes and the change from the post's previous month with votes."""
    return reports.vote_trend(_gold_all_years(spark, input_dir))


def post_score_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Running net votes of each post over its months, from all years of gold."""
    return reports.post_score_history(_gold_all_years(spark, input_dir))


# ------------------------------------------------------------------ refresh


def lakehouse_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole refresh from the yearly source files into a fresh lake; returns gold."""
    prepare_session(spark)
    posts, votes = _read(spark, input_dir, "bronze_posts"), _read(spark, input_dir, "bronze_votes")
    refresh = Refresh(spark, fresh_dir(spark, "lake"))
    return refresh.run(split_years(posts, rules.SOURCE_YEARS), split_years(votes, rules.SOURCE_YEARS))


def lakehouse_refresh_rerun(spark: SparkSession, input_dir: str) -> DataFrame:
    """The refresh run twice on one lake; the second run merges into the tables of the first."""
    prepare_session(spark)
    posts, votes = _read(spark, input_dir, "bronze_posts"), _read(spark, input_dir, "bronze_votes")
    root = fresh_dir(spark, "lake")
    sources = (split_years(posts, rules.SOURCE_YEARS), split_years(votes, rules.SOURCE_YEARS))
    Refresh(spark, root).run(*sources)
    return Refresh(spark, root).run(*sources)


def publish_lake_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh the lake, publish its tables under their catalog names, and describe what is found there."""
    refresh = _refresh(spark, input_dir)
    refresh.run()
    refresh.publish()
    return reports.table_columns({name: spark.table(name) for name in CATALOG_NAMES.values()})


def post_version_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of each post with its time of validity, from bronze and then from the republished 2023 file."""
    refresh = _refresh(spark, input_dir)
    refresh.merge_post_history(_read(spark, input_dir, "bronze_posts"))
    reload = bronze.normalize_column_names(_read(spark, input_dir, "post_reload")).withColumn("source_year", F.lit(2023))
    refresh.merge_post_history(bronze.conform_to(bronze.encode_text(reload), rules.BRONZE_POSTS_SCHEMA))
    return refresh.store.read(POST_HISTORY)

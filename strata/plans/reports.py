"""Reports over the lake's layers: profiles of raw data, checks of silver, views of gold.

Each report is a lazy plan over DataFrames of the layers it reads.  Global figures are
scalar subqueries or one-row aggregates, top-k lists use Spark's bounded top-k, and
per-group rankings are filtered row numbers, which Spark limits per group before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import rules
from strata.functions.conditional import label_post_type
from strata.functions.text import is_valid_utf8, tag_array
from strata.operators.combine import union_slices
from strata.operators.filters import filter_months, valid_votes
from strata.operators.stats import approx_quantiles
from strata.plans.gold import vote_summary
from strata.sources.tables import TableStore

# ---------------------------------------------------------------- raw profiles


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and NULL count of every column of every table; one scan per table."""
    parts = []
    for name, df in tables.items():
        counted = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        stacked = counted.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("_c"),
            F.col("_rows").alias("rows"),
        )
        parts.append(stacked.select("table_name", "_c.column_name", "rows", "_c.nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_report(datasets: Mapping[str, DataFrame], id_col: str = "id") -> DataFrame:
    """Per dataset and slice: rows, rows without id, distinct ids, repeated-id rows, exact repeats.

    One scan per dataset and three aggregate levels: whole rows (copies combine on the
    map side before the shuffle), then ids, then slices.  NULL equals NULL in whole rows.
    """
    parts = []
    for name, df in datasets.items():
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        ids = rows.groupBy("source_year", id_col).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        slices = ids.groupBy("source_year").agg(
            F.sum("_rows").alias("raw_rows"),
            F.coalesce(F.sum(F.when(F.col(id_col).isNull(), F.col("_rows"))), F.lit(0)).alias("null_id_rows"),
            F.count(F.col(id_col)).alias("distinct_ids"),
            F.sum("_distinct_rows").alias("distinct_rows"),
        )
        parts.append(
            slices.select(
                F.lit(name).alias("dataset"),
                F.col("source_year").cast("int").alias("source_year"),
                F.col("raw_rows").cast("long").alias("raw_rows"),
                F.col("null_id_rows").cast("long").alias("null_id_rows"),
                F.col("distinct_ids").cast("long").alias("distinct_ids"),
                (F.col("raw_rows") - F.col("null_id_rows") - F.col("distinct_ids")).cast("long").alias("repeated_id_rows"),
                (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("exact_repeat_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_votes(raw_votes: DataFrame) -> DataFrame:
    """Raw votes filed under a year other than the UTC year they were cast."""
    vote_year = F.year("creation_date")
    return (
        raw_votes.filter(F.col("creation_date").isNotNull() & (vote_year != F.col("source_year")))
        .groupBy(F.col("source_year").cast("int").alias("source_year"), vote_year.alias("vote_year"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def vote_type_mix(raw_votes: DataFrame) -> DataFrame:
    """Raw votes per file year and vote type, with how many carry a user or a bounty."""
    return raw_votes.groupBy(
        F.col("source_year").cast("int").alias("source_year"), F.col("vote_type_id").cast("int").alias("vote_type_id")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("user_id").alias("with_user"),
        F.count("bounty_amount").alias("with_bounty"),
    )


def invalid_text_rows(raw_posts: DataFrame, columns: Iterable[str] = rules.POST_TEXT_COLUMNS) -> DataFrame:
    """One row per (raw row, text column) whose bytes are not valid UTF-8."""
    columns = list(columns)
    flagged = raw_posts.select(
        "id",
        "source_year",
        F.explode(
            F.array(*[F.when(~is_valid_utf8(c), F.lit(c)) for c in columns])
        ).alias("column_name"),
    )
    return flagged.filter(F.col("column_name").isNotNull()).select(
        F.col("id").cast("long").alias("id"), F.col("source_year").cast("int").alias("source_year"), "column_name"
    )


def quarantine_votes(raw_votes: DataFrame) -> DataFrame:
    """Raw votes silver cannot use, with the reason: 'missing_id', else 'missing_date'."""
    reason = F.when(F.col("id").isNull(), "missing_id").when(F.col("creation_date").isNull(), "missing_date")
    return raw_votes.select("*", reason.alias("reason")).filter(F.col("reason").isNotNull())


def quarantine_posts(raw_posts: DataFrame, artificial_ids: Iterable[int] = rules.ARTIFICIAL_POST_IDS) -> DataFrame:
    """Raw posts silver drops, with the reason: 'missing_id' or 'artificial_id'."""
    reason = F.when(F.col("id").isNull(), "missing_id").when(F.col("id").isin(list(artificial_ids)), "artificial_id")
    return raw_posts.select(
        F.col("source_year").cast("int").alias("source_year"),
        "id",
        "creation_date",
        "last_activity_date",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- cleaned slices


def monthly_distribution(
    clean_posts: DataFrame,
    clean_votes: DataFrame,
    first: int = rules.FIRST_MONTH,
    last: int = rules.LAST_MONTH,
) -> DataFrame:
    """Cleaned rows each slice keeps per month, posts by creation and votes by cast time, in order."""

    def per_month(df: DataFrame, ts: str, dataset: str) -> DataFrame:
        return (
            filter_months(df, ts, first, last)
            .groupBy(F.col("source_year").cast("int").alias("source_year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dataset).alias("dataset"), "source_year", "month", "rows")
        )

    both = per_month(clean_posts, "CreationDate", "posts").unionByName(per_month(clean_votes, "creation_ts", "votes"))
    return both.orderBy("dataset", "source_year", "month")


def cross_slice_conflicts(clean_votes: DataFrame, first_year: int = 2022, second_year: int = 2023) -> DataFrame:
    """Vote ids cleaned in both slices, their two times and the slice whose row wins (later time)."""
    ts_first = F.max(F.when(F.col("source_year") == first_year, F.col("creation_ts")))
    ts_second = F.max(F.when(F.col("source_year") == second_year, F.col("creation_ts")))
    both = (
        clean_votes.filter(F.col("source_year").isin(first_year, second_year))
        .groupBy("id")
        .agg(ts_first.alias(f"ts_{first_year}"), ts_second.alias(f"ts_{second_year}"))
        .filter(F.col(f"ts_{first_year}").isNotNull() & F.col(f"ts_{second_year}").isNotNull())
    )
    winner = F.when(F.col(f"ts_{first_year}") > F.col(f"ts_{second_year}"), F.lit(first_year)).otherwise(
        F.lit(second_year)
    )
    return both.select("id", f"ts_{first_year}", f"ts_{second_year}", winner.cast("int").alias("winner_year"))


# ---------------------------------------------------------------- silver votes


def monthly_vote_totals(votes: DataFrame) -> DataFrame:
    """Site-wide up, down and all valid votes per month, with the distinct posts voted on."""
    vtype = F.col("vote_type_id_clean")
    return (
        valid_votes(votes)
        .groupBy(F.year("creation_ts").alias("year"), F.month("creation_ts").alias("month"))
        .agg(
            F.count_if(vtype.isin(list(rules.UPVOTE_TYPES))).alias("upvotes"),
            F.count_if(vtype.isin(list(rules.DOWNVOTE_TYPES))).alias("downvotes"),
            F.count(F.lit(1)).alias("total_votes"),
            F.count_distinct("post_id_clean").alias("posts"),
        )
    )


def approx_distinct_voted_posts(votes: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Valid votes per month, exact, and the distinct posts voted on, estimated by HyperLogLog++."""
    return (
        valid_votes(votes)
        .groupBy(F.year("creation_ts").alias("year"), F.month("creation_ts").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.approx_count_distinct("post_id_clean", relative_sd).cast("long").alias("posts_approx"),
        )
    )


def bounty_summary(votes: DataFrame) -> DataFrame:
    """Bounty starts and closes per month: rows, total and largest cleaned amount."""
    return (
        votes.filter(F.col("vote_type_id_clean").isin(list(rules.BOUNTY_TYPES)))
        .groupBy(
            F.year("creation_ts").alias("year"),
            F.month("creation_ts").alias("month"),
            F.col("vote_type_id_clean").cast("int").alias("vote_type_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.sum("bounty_amount_clean").cast("long").alias("total_bounty"),
            F.max("bounty_amount_clean").cast("long").alias("max_bounty"),
        )
    )


def favorite_voters(votes: DataFrame) -> DataFrame:
    """Favourite votes per known user and the distinct known posts each user marked."""
    known_post = F.when(F.col("post_id_clean") != rules.UNKNOWN, F.col("post_id_clean"))
    return (
        votes.filter((F.col("vote_type_id_clean") == rules.FAVORITE_TYPE) & (F.col("user_id_clean") != rules.UNKNOWN))
        .groupBy(F.col("user_id_clean").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("favorites"), F.count_distinct(known_post).alias("posts"))
    )


def top_voted_posts(votes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` posts with most valid votes (ties to the smaller id) and their share of all valid votes."""
    valid = valid_votes(votes)
    per_post = valid.groupBy(F.col("post_id_clean").alias("post_id")).agg(F.count(F.lit(1)).alias("votes"))
    total = valid.select(F.count(F.lit(1))).scalar()
    top = per_post.orderBy(F.col("votes").desc(), F.col("post_id").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("votes").desc(), F.col("post_id").asc())).cast("int").alias("rank"),
        "post_id",
        "votes",
    )
    return ranked.select("rank", "post_id", "votes", (F.col("votes") / total).cast("double").alias("share"))


def vote_count_quantiles(votes: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly valid votes per post, per year."""
    summary = vote_summary(votes)
    return approx_quantiles(summary, "total_votes", ["year"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}, rank_error)


def bounty_activity(votes: DataFrame) -> DataFrame:
    """Per post with bounty votes: bounty starts and closes and the cleaned amounts of each."""
    vtype = F.col("vote_type_id_clean")
    start, close = rules.BOUNTY_TYPES
    return (
        votes.filter(vtype.isin(list(rules.BOUNTY_TYPES)) & (F.col("post_id_clean") != rules.UNKNOWN))
        .groupBy(F.col("post_id_clean").alias("post_id"))
        .agg(
            F.count_if(vtype == start).alias("starts"),
            F.count_if(vtype == close).alias("closes"),
            F.coalesce(F.sum(F.when(vtype == start, F.col("bounty_amount_clean"))), F.lit(0)).cast("long").alias("offered"),
            F.coalesce(F.sum(F.when(vtype == close, F.col("bounty_amount_clean"))), F.lit(0)).cast("long").alias("awarded"),
        )
    )


def votes_by_post_type(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Valid votes per post type label, vote type and month, for votes on posts in silver.

    Votes are counted per post first, so a post with a large share of all votes reaches
    the join with posts as one row per vote type and month.
    """
    per_post = (
        valid_votes(votes)
        .groupBy(
            F.col("post_id_clean").alias("post_id"),
            F.col("vote_type_id_clean").alias("vote_type_id"),
            F.year("creation_ts").alias("year"),
            F.month("creation_ts").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    labels = posts.select(F.col("Id").alias("post_id"), label_post_type("PostTypeId").alias("post_type"))
    return (
        per_post.join(labels, "post_id", "inner")
        .groupBy("post_type", "vote_type_id", "year", "month")
        .agg(F.sum("_n").cast("long").alias("votes"))
    )


# ---------------------------------------------------------------- silver posts


def _questions(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("PostTypeId") == rules.QUESTION_TYPE)


def _answer_counts(posts: DataFrame) -> DataFrame:
    return (
        posts.filter((F.col("PostTypeId") == rules.ANSWER_TYPE) & F.col("ParentId_clean").isNotNull())
        .groupBy(F.col("ParentId_clean").alias("_parent"))
        .agg(F.count(F.lit(1)).alias("answers"))
    )


def question_answer_stats(posts: DataFrame) -> DataFrame:
    """Per silver question: its silver answers and whether it names an accepted answer."""
    q = _questions(posts).select("Id", "AcceptedAnswerId_clean", F.col("Id").cast("string").alias("_parent"))
    joined = q.join(_answer_counts(posts), "_parent", "left")
    return joined.select(
        "Id",
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
        F.col("AcceptedAnswerId_clean").isNotNull().alias("has_accepted"),
    )


def unanswered_questions(posts: DataFrame) -> DataFrame:
    """Silver questions no silver answer points to."""
    q = _questions(posts).select("Id", "CreationDate", "Title", "AnswerCount", F.col("Id").cast("string").alias("_parent"))
    return q.join(_answer_counts(posts), "_parent", "left_anti").select("Id", "CreationDate", "Title", "AnswerCount")


def accepted_answer_check(posts: DataFrame) -> DataFrame:
    """For each post naming an accepted answer: 'ok', 'missing' or 'mismatch'."""
    named = posts.filter(F.col("AcceptedAnswerId_clean").isNotNull()).select(
        "Id", "AcceptedAnswerId_clean", F.col("Id").cast("string").alias("_qid")
    )
    answers = posts.select(
        F.col("Id").cast("string").alias("_aid"),
        F.col("PostTypeId").alias("_atype"),
        F.col("ParentId_clean").alias("_aparent"),
        F.lit(True).alias("_found"),
    )
    joined = named.join(answers, named["AcceptedAnswerId_clean"] == answers["_aid"], "left")
    status = (
        F.when(F.col("_found").isNull(), "missing")
        .when((F.col("_atype") == rules.ANSWER_TYPE) & (F.col("_aparent") == F.col("_qid")), "ok")
        .otherwise("mismatch")
    )
    return joined.select("Id", "AcceptedAnswerId_clean", status.alias("status"))


def tag_post_counts(posts: DataFrame) -> DataFrame:
    """Posts carrying each tag, per year; a tag repeated within a post counts once."""
    tagged = posts.filter(F.col("Tags").isNotNull()).select("year", F.explode(tag_array("Tags")).alias("tag"))
    return tagged.groupBy("year", "tag").agg(F.count(F.lit(1)).alias("posts"))


def tag_vote_stats(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Votes per tag and month on questions with the tag and on the answers to them.

    ``questions`` and ``answers`` count the posts voted on in that month; a post with
    several tags counts in full for each.  Votes are summed per post and month first.
    """
    tagged = _questions(posts).select("Id", tag_array("Tags").alias("tags"))
    answers = posts.filter(F.col("PostTypeId") == rules.ANSWER_TYPE).select(F.col("Id").alias("post_id"), "ParentId_clean")
    of_answers = answers.join(tagged.withColumn("ParentId_clean", F.col("Id").cast("string")), "ParentId_clean")
    carried = tagged.select(F.col("Id").alias("post_id"), "tags", F.lit(True).alias("asked")).unionByName(
        of_answers.select("post_id", "tags", F.lit(False).alias("asked"))
    )
    per_tag = vote_summary(votes).join(carried, "post_id").withColumn("tag", F.explode("tags"))
    return per_tag.groupBy("tag", "year", "month").agg(
        F.count_if("asked").alias("questions"),
        F.count_if(~F.col("asked")).alias("answers"),
        *[F.sum(c).alias(c) for c in ("upvotes", "downvotes", "total_votes")],
    )


def author_profiles(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per author: posts, questions, answers, accepted answers, and the votes on all of them."""
    kinds = ("upvotes", "downvotes", "total_votes")
    voted = vote_summary(votes).groupBy(F.col("post_id").alias("Id")).agg(*[F.sum(c).alias(c) for c in kinds])
    accepted = _questions(posts).select(F.col("AcceptedAnswerId_clean").alias("_answer"), F.lit(True).alias("accepted")).distinct()
    written = posts.filter(F.col("OwnerUserId_clean").isNotNull()).select(
        "Id", "OwnerUserId_clean", "PostTypeId", F.col("Id").cast("string").alias("_answer")
    )
    is_answer = F.col("PostTypeId") == rules.ANSWER_TYPE
    return (
        written.join(accepted, "_answer", "left").join(voted, "Id", "left").groupBy("OwnerUserId_clean")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("PostTypeId") == rules.QUESTION_TYPE).alias("questions"),
            F.count_if(is_answer).alias("answers"),
            F.count_if(is_answer & F.col("accepted")).alias("accepted_answers"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in kinds],
        )
    )


def answer_wait_times(posts: DataFrame) -> DataFrame:
    """Per month of questions: how many were answered, and the lower median wait for the first answer.

    Answers older than their question do not count.  Questions are counted per distinct
    wait before they are ranked, so that step grows with the seconds in the span, not with
    the questions.
    """
    asked = _questions(posts).select("Id", F.col("Id").cast("string").alias("_parent"), F.col("CreationDate").alias("asked"))
    answers = posts.filter(F.col("PostTypeId") == rules.ANSWER_TYPE).select(
        F.col("ParentId_clean").alias("_parent"), F.col("CreationDate").alias("answered")
    )
    first = asked.join(answers, "_parent").filter("answered >= asked").groupBy("Id").agg(F.min("answered").alias("answered"))
    wait = F.expr("(unix_micros(answered) - unix_micros(asked)) div 1000000")
    waits = asked.join(first, "Id", "left").groupBy(F.year("asked").alias("year"), F.month("asked").alias("month"), wait.alias("wait"))
    month = Window.partitionBy("year", "month")
    known = F.when(F.col("wait").isNotNull(), F.col("n"))
    ranked = waits.agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"up_to": F.sum(known).over(month.orderBy("wait")), "answered": F.coalesce(F.sum(known).over(month), F.lit(0))}
    )
    return ranked.groupBy("year", "month").agg(
        F.sum("n").alias("questions"),
        F.max("answered").alias("answered"),
        F.min(F.when(2 * F.col("up_to") >= F.col("answered"), F.col("wait"))).alias("median_wait_seconds"),
    )


def table_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's columns in order, with their type, the table's rows and the values that are not NULL."""
    parts = []
    for name, df in tables.items():
        counted = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(F.col(c)) for c in df.columns]).alias("filled"))
        described = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type")) for c, t in df.dtypes])
        listed = counted.select("rows", F.posexplode(F.arrays_zip(described.alias("about"), "filled")))
        parts.append(
            listed.select(
                F.lit(name).alias("table_name"), "col.about.column_name", (F.col("pos") + 1).alias("position"),
                "col.about.data_type", "rows", "col.filled",
            )
        )
    return union_slices(parts)


def posts_by_type(posts: DataFrame) -> DataFrame:
    """Silver posts per post type label."""
    return posts.groupBy(label_post_type("PostTypeId").alias("post_type")).agg(F.count(F.lit(1)).alias("posts"))


def orphan_votes(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Valid votes whose post is not in silver posts, per post: count, first and last vote."""
    per_post = (
        valid_votes(votes)
        .groupBy(F.col("post_id_clean").alias("post_id"))
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.min("creation_ts").alias("first_vote"),
            F.max("creation_ts").alias("last_vote"),
        )
    )
    return per_post.join(posts.select(F.col("Id").alias("post_id")), "post_id", "left_anti")


def posts_without_votes(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Silver posts that no valid vote names.

    The voted posts are made distinct first (a partial aggregate), so a post holding a
    large share of all votes reaches the anti join as one row.
    """
    voted = valid_votes(votes).select(F.col("post_id_clean").alias("Id")).distinct()
    return posts.select("Id", "PostTypeId", "CreationDate").join(voted, "Id", "left_anti")


# ---------------------------------------------------------------- gold


def _net(gold: DataFrame):
    return (F.col("upvotes") - F.col("downvotes")).cast("long")


def top_posts_by_month(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the highest net votes in each month (ties to the smaller post id)."""
    w = Window.partitionBy("year", "month").orderBy(F.col("net_votes").desc(), F.col("post_id").asc())
    ranked = gold.select("year", "month", "post_id", _net(gold).alias("net_votes")).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "post_id", "net_votes"
    )


def post_score_history(gold: DataFrame) -> DataFrame:
    """Running net votes of each post over its months, in calendar order."""
    w = Window.partitionBy("post_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_net = gold.select("post_id", "year", "month", _net(gold).alias("net_votes"))
    return with_net.withColumn("cumulative_net", F.sum("net_votes").over(w).cast("long"))


def vote_stats_by_type_month(gold: DataFrame) -> DataFrame:
    """Gold rows summed per post type and month."""
    return gold.groupBy("post_type", "year", "month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("upvotes").cast("long").alias("upvotes"),
        F.sum("downvotes").cast("long").alias("downvotes"),
        F.sum("total_votes").cast("long").alias("total_votes"),
    )


def vote_trend(gold: DataFrame) -> DataFrame:
    """Per post and month, the valid votes and their change from the post's previous month with votes.

    ``previous_total`` and ``change`` are NULL on a post's first month; months without
    votes have no row, so the previous month is the last one that had votes.
    """
    w = Window.partitionBy("post_id").orderBy("year", "month")
    previous = F.lag("total_votes").over(w)
    return gold.select(
        "post_id",
        "year",
        "month",
        "total_votes",
        previous.alias("previous_total"),
        (F.col("total_votes") - previous).alias("change"),
    )


def gold_preview(gold: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows in key order."""
    return gold.orderBy(*rules.GOLD_KEY).limit(n)


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per named stage, as one job of one-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(gold: DataFrame, twin: DataFrame) -> DataFrame:
    """Row counts of gold and its twin and whether they agree, as one row."""
    g = gold.select(F.count(F.lit(1))).scalar()
    t = twin.select(F.count(F.lit(1))).scalar()
    one = gold.sparkSession.range(1)
    return one.select(
        g.alias("gold_rows"), t.alias("twin_rows"), (g == t).alias("counts_equal")
    )


def gold_versions(store: TableStore, table: str) -> DataFrame:
    """Posts and votes per month in every version of the gold table, earlier ones included."""
    sums = [F.count("*").alias("posts"), *(F.sum(x).alias(x) for x in ("upvotes", "downvotes", "total_votes"))]
    read = lambda version: store.read(table, version=version).groupBy("year", "month").agg(*sums)
    return reduce(DataFrame.unionByName, [read(v).select(F.lit(v).alias("version"), "*") for v in store.versions(table)])

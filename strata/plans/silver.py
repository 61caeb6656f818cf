"""Silver layer: clean each yearly slice, keep January to April, keep the newest row per key.

The order of steps matters and is kept: deduplicate within a slice, then filter months,
then deduplicate across slices.  If an id's newest row in a slice lies outside the
months, no older row of that slice comes back.  All slices are processed by one plan,
with ``source_year`` as part of the first key, so there are no per-year copies of the
plan and no round trips to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import rules
from strata.functions.conditional import fill_unknown, mask_by_type
from strata.functions.dates import utc_date_text
from strata.functions.text import decode_utf8, id_text
from strata.operators.filters import exclude_ids, filter_months, require_not_null
from strata.operators.latest import keep_latest
from strata.operators.positions import FILE, ROW, rows_at, with_place
from strata.operators.stats import approx_median, lower_median
from strata.plans.common import load_stamp
from strata.session import fresh_dir

VOTE_TIE_ORDER = ("vote_type_id", "post_id", "user_id", "bounty_amount")


def bounty_values(raw_votes: DataFrame, bounty_types: Iterable[int] = rules.BOUNTY_TYPES) -> DataFrame:
    """Raw bounty-type votes that carry an amount, before any deduplication."""
    return raw_votes.filter(F.col("vote_type_id").isin(list(bounty_types)) & F.col("bounty_amount").isNotNull())


def bounty_medians(
    raw_votes: DataFrame, rank_error: float | None = None, every_slice: bool = True
) -> DataFrame:
    """Median bounty per slice (``source_year, bounties, median``), 0 when a slice has none.

    Exact lower median by default; with ``rank_error`` an approximate median from a
    mergeable sketch whose rank is within that fraction of the slice.  With
    ``every_slice`` False, slices without bounties are left out instead of given 0.
    """
    values = bounty_values(raw_votes)
    if rank_error is None:
        found = lower_median(values, "bounty_amount", ["source_year"], "bounties", "median")
    else:
        found = approx_median(values, "bounty_amount", ["source_year"], rank_error, "bounties", "median")
    if not every_slice:
        return found
    slices = raw_votes.select("source_year").distinct()
    return slices.join(found, "source_year", "left").select(
        "source_year",
        F.coalesce("bounties", F.lit(0)).cast("long").alias("bounties"),
        F.coalesce("median", F.lit(0)).cast("long").alias("median"),
    )


def latest_vote(raw_votes: DataFrame) -> DataFrame:
    """Newest raw row per (source_year, id); ties by vote type, post, user, bounty (NULL lowest)."""
    usable = require_not_null(raw_votes, ["id", "creation_date"])
    return keep_latest(usable, ["source_year", "id"], ["creation_date", *VOTE_TIE_ORDER])


def clean_votes(
    raw_votes: DataFrame, load_ts: dt.datetime | None = None, median_rank_error: float | None = None
) -> DataFrame:
    """Clean every yearly slice of raw votes.

    Keeps the newest row per (source_year, id), marks a missing post or type as -1, keeps
    the voter only for favourite and bounty-start votes, keeps the bounty only for bounty
    votes and fills a missing one with the slice's median bounty (computed over the raw
    slice, repeats and zeros included).
    """
    medians = bounty_medians(raw_votes, median_rank_error, every_slice=False).select("source_year", "median")
    latest = latest_vote(raw_votes)
    # One row per slice: a broadcast whose size is bounded by the number of source years.
    joined = latest.join(F.broadcast(medians), "source_year", "left")
    bounty = F.when(
        F.col("vote_type_id").isin(list(rules.BOUNTY_TYPES)),
        F.coalesce(F.col("bounty_amount"), F.col("median"), F.lit(0)),
    ).cast("long")
    return joined.select(
        F.col("source_year").cast("int").alias("source_year"),
        F.col("id").cast("long").alias("id"),
        fill_unknown("post_id").cast("long").alias("post_id_clean"),
        fill_unknown("vote_type_id").cast("int").alias("vote_type_id_clean"),
        F.col("creation_date").alias("creation_ts"),
        utc_date_text("creation_date").alias("creation_date_str"),
        F.year("creation_date").alias("creation_year"),
        load_stamp(load_ts).alias("load_date"),
        mask_by_type("user_id", "vote_type_id", rules.USER_KEEPING_TYPES).cast("long").alias("user_id_clean"),
        bounty.alias("bounty_amount_clean"),
    )


def _convert(source: str | Column, kind: str) -> Column:
    c = F.col(source) if isinstance(source, str) else source
    if kind == "int":
        return c.try_cast("int")
    if kind == "text":
        return id_text(c)
    if kind == "utf8":
        return decode_utf8(c)
    return c


def conform_posts(raw_posts: DataFrame) -> DataFrame:
    """Give every raw post row the silver names and types; nothing is dropped or deduplicated.

    Raw columns that are not there have no silver column.
    """
    return raw_posts.select(
        F.col("source_year").cast("int").alias("source_year"),
        *[_convert(src, kind).alias(dst) for src, dst, kind in rules.POST_CONFORM_RULES if src in raw_posts.columns],
    )


def post_activity(df: DataFrame):
    """Ordering time of a raw post version: last activity, or else creation."""
    return F.coalesce(df["last_activity_date"], df["creation_date"])


def latest_post(raw_posts: DataFrame) -> DataFrame:
    """Most recently active raw row per (source_year, id); further ties by the raw columns in order."""
    usable = require_not_null(raw_posts, ["id"])
    return keep_latest(usable, ["source_year", "id"], [post_activity(usable)])


def clean_posts(
    raw_posts: DataFrame,
    load_ts: dt.datetime | None = None,
    artificial_ids: Iterable[int] = rules.ARTIFICIAL_POST_IDS,
) -> DataFrame:
    """Clean every yearly slice of raw posts.

    Drops artificial and missing ids, keeps the most recently active row per
    (source_year, id) (decided on the raw values, before conversion), then types and
    decodes the columns and adds the creation date text, its year and the load time.
    """
    kept = exclude_ids(raw_posts, "id", artificial_ids)
    latest = keep_latest(kept, ["source_year", "id"], [post_activity(kept)])
    conformed = conform_posts(latest)
    return conformed.select(
        "*",
        utc_date_text("CreationDate").alias("creation_date_str"),
        F.year("CreationDate").alias("year"),
        load_stamp(load_ts).alias("load_date"),
    )


def _slice_winners(usable: DataFrame, years: Iterable[int], fields: list[Column]) -> DataFrame:
    """Per id, the winning row of each slice as a struct column ``_w<year>`` (NULL when absent).

    One aggregate keyed by id alone: partial on the map side, then a single shuffle by id
    serves both the per-slice and the cross-slice choice.
    """
    return usable.groupBy("id").agg(
        *[F.max(F.when(F.col("source_year") == y, F.struct(*fields))).alias(f"_w{y}") for y in years]
    )


def silver_votes_frame(
    raw_votes: DataFrame,
    load_ts: dt.datetime | None = None,
    first_month: int = rules.FIRST_MONTH,
    last_month: int = rules.LAST_MONTH,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Silver votes: cleaned slices, months kept, newest row per id across slices, ``rank`` = 1.

    With the slice ``years`` known (rows of other slices are left out), both choices use
    one shuffle by id: each slice's winner is a conditional ``max(struct)``, and the month
    filter and the choice across slices are expressions on those winners.  Without
    ``years`` the slices are discovered from the data with two aggregates.
    """
    if years is not None:
        return _silver_votes_one_shuffle(raw_votes, list(years), load_ts, first_month, last_month)
    cleaned = filter_months(clean_votes(raw_votes, load_ts), "creation_ts", first_month, last_month)
    latest = keep_latest(
        cleaned,
        ["id"],
        ["creation_ts", "source_year", "vote_type_id_clean", "post_id_clean", "user_id_clean", "bounty_amount_clean"],
    )
    return latest.select(*[c for c in rules.SILVER_VOTES_COLUMNS if c != "rank"], F.lit(1).alias("rank"))


def _choose_across_slices(per_id: DataFrame, years: list[int], rank_field: str, first: int, last: int) -> DataFrame:
    """Per id, the raw winner of the newest slice whose winner was created in the months kept.

    Candidates are ordered by ``rank_field`` (NULL lowest), then by the later slice;
    ids without such a slice winner are dropped.  Adds ``_year`` (the winning slice) and
    ``_raw`` (its raw row).
    """
    kept = [F.month(F.col(f"_w{y}")["creation_date"]).between(first, last) for y in years]
    any_kept = kept[0]
    for cond in kept[1:]:
        any_kept = any_kept | cond
    candidates = [
        F.when(cond, F.struct(F.col(f"_w{y}")[rank_field].alias("_rank"), F.lit(y).alias("_year"), F.col(f"_w{y}").alias("_raw")))
        for y, cond in zip(years, kept)
    ]
    best = per_id.filter(F.coalesce(any_kept, F.lit(False))).select("id", F.array_max(F.array(*candidates)).alias("_best"))
    return best.select("id", F.col("_best._year").alias("_year"), F.col("_best._raw").alias("_raw"))


def known_slices(raw: DataFrame, years: list[int]) -> DataFrame:
    """``raw`` with a check that fails the job reading it when a row's slice is not in ``years``."""
    message = F.concat(F.lit(f"source years are {years}, but there are rows of "), F.col("source_year").cast("string"))
    return raw.filter(F.when(F.col("source_year").isin(years), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def _silver_votes_one_shuffle(
    raw_votes: DataFrame, years: list[int], load_ts: dt.datetime | None, first: int, last: int
) -> DataFrame:
    medians = bounty_medians(raw_votes, every_slice=False)
    usable = require_not_null(known_slices(raw_votes, years), ["id", "creation_date"])
    fields = [F.col(c) for c in ("creation_date", *VOTE_TIE_ORDER)]
    chosen = _choose_across_slices(_slice_winners(usable, years, fields), years, "creation_date", first, last)
    # Each slice's median as a scalar subquery: one value per slice, no join.
    median = None
    for y in years:
        value = medians.filter(F.col("source_year") == y).select(F.max("median")).scalar()
        median = F.when(F.col("_year") == y, value) if median is None else median.when(F.col("_year") == y, value)
    raw = F.col("_raw")
    vtype = raw["vote_type_id"]
    bounty = F.when(vtype.isin(list(rules.BOUNTY_TYPES)), F.coalesce(raw["bounty_amount"], median, F.lit(0)))
    return chosen.select(
        F.col("id").cast("long").alias("id"),
        fill_unknown(raw["post_id"]).cast("long").alias("post_id_clean"),
        fill_unknown(vtype).cast("int").alias("vote_type_id_clean"),
        raw["creation_date"].alias("creation_ts"),
        utc_date_text(raw["creation_date"]).alias("creation_date_str"),
        F.year(raw["creation_date"]).alias("creation_year"),
        load_stamp(load_ts).alias("load_date"),
        mask_by_type(raw["user_id"], vtype, rules.USER_KEEPING_TYPES).cast("long").alias("user_id_clean"),
        bounty.cast("long").alias("bounty_amount_clean"),
        F.lit(1).alias("rank"),
    )


def _silver_posts_one_shuffle(
    raw_posts: DataFrame,
    years: list[int],
    load_ts: dt.datetime | None,
    first: int,
    last: int,
    artificial_ids: Iterable[int],
) -> DataFrame:
    usable = exclude_ids(known_slices(raw_posts, years), "id", artificial_ids)
    raw_columns = [c for c in usable.columns if c not in ("id", "source_year")]
    fields = [post_activity(usable).alias("_activity"), *[F.col(c) for c in raw_columns]]
    # Across slices: greatest LastActivityDate (the raw last_activity_date), NULL lowest, then the later slice.
    chosen = _choose_across_slices(_slice_winners(usable, years, fields), years, "last_activity_date", first, last)
    raw = F.col("_raw")
    converted = [_convert(raw[src], kind).alias(dst) for src, dst, kind in rules.POST_CONFORM_RULES if src in raw_columns]
    return chosen.select(
        F.col("id").alias("Id"),
        *converted,
        utc_date_text(raw["creation_date"]).alias("creation_date_str"),
        F.year(raw["creation_date"]).alias("year"),
        load_stamp(load_ts).alias("load_date"),
        F.lit(1).alias("rank"),
    )


def latest_posts_read_late(
    raw_posts: DataFrame,
    load_ts: dt.datetime | None,
    first: int,
    last: int,
    years: Iterable[int],
    artificial_ids: Iterable[int] = rules.ARTIFICIAL_POST_IDS,
) -> DataFrame:
    """Silver posts of bronze files, as ``silver_posts_frame`` gives them, without shuffling text of versions that lose.

    Versions are compared by the columns before the body, and only rows that may win are then
    read whole.  Where versions are equal in all these columns, the others decide.
    """
    years = list(years)
    late = raw_posts.columns.index("body")
    narrow = [c for c in raw_posts.columns[:late] if c not in ("id", "source_year")]
    usable = exclude_ids(known_slices(with_place(raw_posts, "id", "source_year", *narrow), years), "id", artificial_ids)
    same = F.xxhash64("id", "source_year", *narrow)
    placed = usable.withColumns({"_same": same, "_place": F.xxhash64(FILE, ROW)})
    order = [post_activity(placed).alias("_activity"), *narrow]
    rest = ["_same", "_place", FILE, ROW]

    def best(year: int, *last_fields: str | Column) -> Column:
        return F.max(F.when(F.col("source_year") == year, F.struct(*order, *last_fields)))

    per_id = placed.groupBy("id").agg(
        *[best(y, "_place", *rest[:1], *rest[2:]).alias(f"_w{y}") for y in years],
        *[best(y, F.bitwise_not("_place").alias("_other")).alias(f"_o{y}") for y in years],
    )
    # The greatest and the smallest place among equal versions differ where there are several.
    tied = {f"_w{y}": F.when(F.col(f"_w{y}").isNotNull(), F.col(f"_w{y}").withField("_tied", F.col(f"_w{y}._place") != F.bitwise_not(f"_o{y}._other"))) for y in years}
    chosen = _choose_across_slices(per_id.withColumns(tied), years, "last_activity_date", first, last)
    path = fresh_dir(raw_posts.sparkSession, "winners")
    chosen.select(F.col("_raw._same").alias("_same"), F.col(f"_raw.{FILE}").alias(FILE), F.col(f"_raw.{ROW}").alias(ROW), F.col("_raw._tied").alias("_tied")).write.parquet(path)
    winners = raw_posts.sparkSession.read.parquet(path)
    rows = rows_at(raw_posts, winners.filter("NOT _tied"))
    equal = winners.filter("_tied").select("_same")
    if not equal.isEmpty():
        candidates = rows_at(raw_posts, placed.join(equal, "_same", "left_semi"))
        rows = rows.unionByName(keep_latest(candidates, ["id"], []))
    converted = [_convert(src, kind).alias(dst) for src, dst, kind in rules.POST_CONFORM_RULES]
    dates = [utc_date_text("creation_date").alias("creation_date_str"), F.year("creation_date").alias("year")]
    return rows.select(*converted, *dates, load_stamp(load_ts).alias("load_date"), F.lit(1).alias("rank"))


def silver_posts_frame(
    raw_posts: DataFrame,
    load_ts: dt.datetime | None = None,
    first_month: int = rules.FIRST_MONTH,
    last_month: int = rules.LAST_MONTH,
    years: Iterable[int] | None = None,
    artificial_ids: Iterable[int] = rules.ARTIFICIAL_POST_IDS,
) -> DataFrame:
    """Silver posts: cleaned slices, posts created in the months kept, latest version per Id.

    Across slices the greatest ``LastActivityDate`` wins, NULL losing to any value (there
    is no fallback to the creation time here); ties go to the later slice.  With the
    slice ``years`` known, one shuffle by id serves both choices (see
    ``silver_votes_frame``); post text then crosses the network once.  Raw columns that
    are not there have no silver column then, so reports can leave out the text.
    """
    if years is not None:
        return _silver_posts_one_shuffle(raw_posts, list(years), load_ts, first_month, last_month, artificial_ids)
    cleaned = filter_months(clean_posts(raw_posts, load_ts, artificial_ids), "CreationDate", first_month, last_month)
    latest = keep_latest(cleaned, ["Id"], ["LastActivityDate", "source_year"])
    return latest.select(*[c for c in cleaned.columns if c != "source_year"], F.lit(1).alias("rank"))


def post_versions(raw_posts: DataFrame, artificial_ids: Iterable[int] = rules.ARTIFICIAL_POST_IDS) -> DataFrame:
    """Every version of each post, with the time from which it was valid: its last activity, or else its creation.

    Of rows that share post and time, the later slice's counts, then the greater row.  Rows
    without any time are left out.
    """
    usable = exclude_ids(raw_posts, "id", artificial_ids).withColumn("valid_from", post_activity(raw_posts)).filter("valid_from IS NOT NULL")
    latest = keep_latest(usable, ["id", "valid_from"], ["source_year"])
    converted = [_convert(src, kind).alias(dst) for src, dst, kind in rules.POST_CONFORM_RULES]
    return latest.select(converted[0], "valid_from", *converted[1:])


def with_validity(versions: DataFrame) -> DataFrame:
    """Post versions with ``valid_to``, when the next one came, and whether each is the current one."""
    ends = F.lead("valid_from").over(Window.partitionBy("Id").orderBy("valid_from"))
    rest = [c for c in versions.columns if c not in ("Id", "valid_from")]
    return versions.withColumn("valid_to", ends).select("Id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *rest)

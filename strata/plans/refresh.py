"""The lake refresh: source files to bronze, bronze to silver posts and votes, silver to gold.

Each table is committed atomically (see ``strata.sources.tables``).  The first run
creates the silver and gold tables, later runs upsert into them, and bronze slices are
replaced, never appended, so running the refresh again on unchanged input leaves every
table with the same rows apart from ``load_date``.  Silver reads only slices it does not
hold yet: a new year is added without opening the files of earlier ones.  A run has an id; after each step
commits, a marker for that step is written in the run's journal, and a run started
again with the same id skips the steps that already committed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import rules
from strata.functions.dates import utc_instant, year_range
from strata.plans.common import load_stamp, run_time
from strata.plans.gold import vote_stats, vote_stats_sql
from strata.plans.silver import latest_posts_read_late, post_versions, silver_posts_frame, silver_votes_frame, with_validity
from strata.session import prepare_session
from strata.sources import bronze, fs, schema
from strata.sources.tables import Split, TableStore, WriteResult

log = logging.getLogger(__name__)

SILVER_POSTS = "silver/posts"
SILVER_VOTES = "silver/votes"
GOLD = "gold/vote_stats_per_post"
POST_HISTORY = "silver/post_history"
GOLD_TWIN = "gold/vote_stats_per_post_sql"
QUARANTINE_VOTES = "silver/quarantine_votes"
QUARANTINE_POSTS = "silver/quarantine_posts"
# Tables kept by month, so that a merge writes only the months that change.
SPLITS = {
    SILVER_POSTS: Split("substring(creation_date_str, 1, 7)"),
    SILVER_VOTES: Split("substring(creation_date_str, 1, 7)"),
    POST_HISTORY: Split("date_format(valid_from, 'yyyy-MM')", of_key=True),
    GOLD: Split("format_string('%04d-%02d', year, month)", of_key=True),
}
# Names under which SQL users find the tables.
CATALOG_NAMES = {SILVER_POSTS: "silver.posts", SILVER_VOTES: "silver.votes", GOLD: "gold.vote_stats_per_post"}

# Says that the catalog names show this lake's tables.
_PUBLISHED = "_published"


@dataclass
class RefreshSettings:
    """Parameters of a refresh; the defaults are the lake's domain constants."""

    source_years: tuple[int, ...] = rules.SOURCE_YEARS
    first_month: int = rules.FIRST_MONTH
    last_month: int = rules.LAST_MONTH
    report_year: int | None = rules.REPORT_YEAR
    max_rows_per_file: int = rules.MAX_ROWS_PER_FILE
    # From this many raw posts on, their text is read after the newest versions are known.
    # With fewer, the extra jobs take longer than shuffling the text.
    late_text_rows: int = 1_000_000


@dataclass
class Refresh:
    """One refresh run over a lake root.

    ``bronze_posts`` and ``bronze_votes`` are the bronze data set locations; by default
    they live below the lake root, but an existing bronze layer elsewhere can be used.
    """

    spark: SparkSession
    root: str
    settings: RefreshSettings = field(default_factory=RefreshSettings)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    load_ts: dt.datetime = field(default_factory=run_time)
    bronze_posts: str | None = None
    bronze_votes: str | None = None
    written: dict[str, int] = field(default_factory=dict)
    loaded: dict[str, dict[int, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        prepare_session(self.spark)
        self.root = self.root.rstrip("/")
        self.bronze_posts = self.bronze_posts or f"{self.root}/bronze/posts"
        self.bronze_votes = self.bronze_votes or f"{self.root}/bronze/votes"
        self.store = TableStore(self.spark, self.root, SPLITS)

    # ------------------------------------------------------------ journal

    def _marker(self, step: str) -> str:
        return f"{self.root}/_journal/{self.run_id}/{step.replace('/', '__')}"

    def done(self, step: str) -> bool:
        """True when this run already committed ``step``."""
        return fs.exists(self.spark, self._marker(step))

    def _mark(self, step: str) -> None:
        fs.touch(self.spark, self._marker(step))

    def _record(self, result: WriteResult) -> WriteResult:
        self.written[result.table] = result.rows
        log.info("refresh %s: %s wrote %d rows", self.run_id, result.table, result.rows)
        return result

    # ------------------------------------------------------------ steps

    def load_bronze(
        self,
        posts_sources: Mapping[int, DataFrame] | None = None,
        votes_sources: Mapping[int, DataFrame] | None = None,
    ) -> None:
        """Load each yearly source file into its bronze slice (snake case names, bounded files).

        Slices without a source stay as they are, but every source year must have a slice
        or a source in each dataset given, or nothing is loaded.
        """
        loads = [
            ("bronze/posts", posts_sources, self.bronze_posts, rules.BRONZE_POSTS_SCHEMA),
            ("bronze/votes", votes_sources, self.bronze_votes, rules.BRONZE_VOTES_SCHEMA),
        ]
        loads = [x for x in loads if x[1] is not None]
        for dataset, sources, path, _ in loads:
            present = {*sources, *bronze.years_present(self.spark, path)}
            missing = [y for y in self.settings.source_years if y not in present]
            if missing:
                raise bronze.MissingSliceError(f"{dataset}: no source for year(s) {missing}")
        for dataset, sources, path, schema in loads:
            if not sources or self.done(dataset):
                continue
            counts = bronze.load_years(self.spark, sources, path, schema, self.settings.max_rows_per_file)
            self.written[dataset] = sum(counts.values())
            self.loaded[path] = counts
            log.info("refresh %s: %s wrote %s rows per year", self.run_id, dataset, counts)
            self._mark(dataset)

    def _bronze(self, path: str, what: str, expected, years: Iterable[int] | None = None) -> DataFrame:
        """Bronze rows (of all slices, or of some ``years``), after checking the columns and that every source year has rows."""
        df = bronze.read_bronze(self.spark, path, years)
        schema.schema_report(self.spark, {what: df}, {what: expected})
        known = self.loaded.get(path, {})
        if not all(known.get(y, 0) > 0 for y in self.settings.source_years):
            empty = [y for y, n in bronze.slice_rows(self.spark, path, self.settings.source_years).items() if n == 0]
            if empty:
                raise bronze.MissingSliceError(f"{what}: no rows for source year(s) {empty}")
        return df

    def silver_posts_rows(self, years: Iterable[int] | None = None) -> DataFrame:
        raw = self._bronze(self.bronze_posts, "bronze posts", rules.BRONZE_POSTS_SCHEMA, years)
        s = self.settings
        years = list(years or s.source_years)
        large = sum(bronze.slice_rows(self.spark, self.bronze_posts, years).values()) >= s.late_text_rows
        build = latest_posts_read_late if large else silver_posts_frame
        return build(raw, self.load_ts, s.first_month, s.last_month, years)

    def silver_votes_rows(self, years: Iterable[int] | None = None) -> DataFrame:
        raw = self._bronze(self.bronze_votes, "bronze votes", rules.BRONZE_VOTES_SCHEMA, years)
        s = self.settings
        return silver_votes_frame(raw, self.load_ts, s.first_month, s.last_month, years=years or s.source_years)

    def _slices(self, path: str) -> set[str]:
        """The slices bronze holds now, each with the version it was loaded as; none if bronze lies elsewhere."""
        return {f"{year}-{version}" for year, version in bronze.slice_versions(self.spark, path).items()}

    def _new_years(self, table: str, path: str) -> list[int] | None:
        """Years to add to a silver table that holds all other slices; None if it must be built from all of them.

        Adding is possible for years after all those in the table.  Once a slice was loaded
        again, the table may hold rows that no slice has any more, which only a full build
        replaces.
        """
        done = set(fs.child_names(self.spark, self._slice_log(table)))
        new = self._slices(path) - done
        held = [int(x.split("-")[0]) for x in done]
        years = sorted(int(x.split("-")[0]) for x in new)
        addable = held and self.store.exists(table) and len(set(held)) == len(held) and (not years or years[0] > max(held))
        return years if addable else None

    def _slice_log(self, table: str) -> str:
        s = self.settings
        return f"{self.root}/_journal/slices/{table.replace('/', '__')}-{s.first_month}-{s.last_month}"

    def _build_silver(self, table: str, path: str, rows: Callable[..., DataFrame], key: str, newest: str, sort_by: Sequence[str] = ()) -> WriteResult | None:
        """Merge the silver rows of all slices, or only of those the table does not hold yet."""
        if self.done(table):
            return None
        years = self._new_years(table, path)
        if years is None:
            result = self.store.create_or_merge(table, rows(), [key], sort_by)
        elif years:
            added = rows(years)
            stored = self.store.read(table).select(key, F.col(newest).alias("_stored"))
            newer = F.col("_stored").isNotNull() & (F.col(newest).isNull() | (F.col("_stored") > F.col(newest)))
            result = self.store.merge(table, added.join(stored, key, "left").filter(~newer).drop("_stored"), [key], sort_by)
        else:
            result = WriteResult(table, self.store.current_path(table), self.store.rows(table), False)
        for x in self._slices(path):
            fs.touch(self.spark, f"{self._slice_log(table)}/{x}")
        self._mark(table)
        return self._record(result)

    def build_silver_posts(self) -> WriteResult | None:
        return self._build_silver(SILVER_POSTS, self.bronze_posts, self.silver_posts_rows, "Id", "LastActivityDate")

    def build_silver_votes(self) -> WriteResult | None:
        return self._build_silver(SILVER_VOTES, self.bronze_votes, self.silver_votes_rows, "id", "creation_ts", ["creation_ts"])

    def gold_rows(self, year: int | None = None, month: int | None = None) -> DataFrame:
        """Gold rows from the stored silver tables for a report year (and optionally one month)."""
        year = self.settings.report_year if year is None else year
        votes = self.store.read(SILVER_VOTES)
        if month is not None:
            if year is None:
                raise ValueError("a month needs a year")
            start = dt.datetime(year, month, 1)
            end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
            votes = votes.filter((F.col("creation_ts") >= utc_instant(start)) & (F.col("creation_ts") < utc_instant(end)))
        elif year is not None:
            votes = votes.filter(year_range("creation_ts", year))
        return vote_stats(self.store.read(SILVER_POSTS), votes, year, self.load_ts)

    def build_gold(self, year: int | None = None, month: int | None = None) -> WriteResult | None:
        """Upsert the gold rows of the report year (or one month of it) into the gold table."""
        step = GOLD if (year is None and month is None) else f"{GOLD}/{year}-{month}"
        if self.done(step):
            return None
        result = self._record(
            self.store.create_or_merge(GOLD, self.gold_rows(year, month), rules.GOLD_KEY, sort_by=["year", "month"])
        )
        self._mark(step)
        return result

    def build_twin(self) -> WriteResult:
        """Create the SQL twin of gold; fails if the twin table exists."""
        year = self.settings.report_year
        posts, votes = self.store.read(SILVER_POSTS), self.store.read(SILVER_VOTES)
        twin = vote_stats_sql(self.spark, posts, votes, year)
        twin = twin.withColumn("load_date", load_stamp(self.load_ts))
        return self._record(self.store.create(GOLD_TWIN, twin))

    def merge_post_history(self, raw_posts: DataFrame) -> WriteResult:
        """Merge raw posts into the history of post versions; the first call creates it.

        A version that is already there is replaced, and none is removed.  Only the history
        of posts in ``raw_posts`` is read whole and written again.
        """
        new = post_versions(raw_posts)
        if self.store.exists(POST_HISTORY):
            stored = self.store.read(POST_HISTORY).drop("valid_to", "is_current")
            old = stored.join(new.select("Id"), "Id", "left_semi").join(new.select("Id", "valid_from"), ["Id", "valid_from"], "left_anti")
            new = new.unionByName(old)
        return self._record(self.store.create_or_merge(POST_HISTORY, with_validity(new), ["Id", "valid_from"]))

    def remove_deleted_posts(self) -> DataFrame:
        """Remove posts that no bronze slice holds any more from silver posts and gold.

        Returns one row per removed post: silver_rows and gold_rows removed, and the total_votes
        of the latter.  Silver votes stay.  A missing or empty source year is an error, as
        its posts would all count as deleted.
        """
        posts, gold = self.store.read(SILVER_POSTS), self.store.read(GOLD)
        counted = posts.select(F.col("Id").alias("post_id"), F.lit(1).alias("silver_rows"), F.lit(0).alias("gold_rows"), F.lit(0).alias("total_votes"))
        counted = counted.unionByName(gold.select("post_id", F.lit(0).alias("silver_rows"), F.lit(1).alias("gold_rows"), "total_votes"))
        counts = [F.sum(x).cast("bigint").alias(x) for x in ("silver_rows", "gold_rows", "total_votes")]
        present = self._bronze(self.bronze_posts, "bronze posts", rules.BRONZE_POSTS_SCHEMA).select(F.col("id").alias("post_id"))
        path = f"{self.root}/_journal/{self.run_id}/deleted_posts"
        counted.groupBy("post_id").agg(*counts).join(present, "post_id", "left_anti").write.parquet(path)
        deleted = self.spark.read.parquet(path)
        if not deleted.isEmpty():
            self.store.delete(SILVER_POSTS, deleted.select(F.col("post_id").alias("Id")), ["Id"])
            self.store.delete(GOLD, deleted, ["post_id"])
        return deleted

    def publish(self) -> None:
        """Let the catalog names show the newest silver and gold tables, now and after every later run."""
        for table, name in CATALOG_NAMES.items():
            self.store.publish(table, name)
        fs.touch(self.spark, f"{self.root}/{_PUBLISHED}")

    def written_rows(self) -> DataFrame:
        """Rows written per table by this run, as a small DataFrame (one row per table)."""
        return self.spark.createDataFrame(sorted(self.written.items()), "table string, rows long")

    def run(
        self,
        posts_sources: Mapping[int, DataFrame] | None = None,
        votes_sources: Mapping[int, DataFrame] | None = None,
    ) -> DataFrame:
        """The whole refresh; returns the stored gold table.  Without sources, bronze is used as it is."""
        self.load_bronze(posts_sources, votes_sources)
        self.build_silver_posts()
        self.build_silver_votes()
        self.build_gold()
        if fs.exists(self.spark, f"{self.root}/{_PUBLISHED}"):
            self.publish()
        log.info("refresh %s: rows written %s", self.run_id, self.written)
        return self.store.read(GOLD)


def refresh_lake(
    spark: SparkSession,
    root: str,
    posts: Mapping[int, DataFrame],
    votes: Mapping[int, DataFrame],
    report_year: int | None = rules.REPORT_YEAR,
) -> Refresh:
    """Load yearly sources into the lasting lake at ``root``, merge them into its tables, and publish these.

    Silver is built from every slice bronze then holds, the ones of earlier runs included.
    A year that only one of the two datasets has is an error.  Returns the finished run.
    """
    present = [bronze.years_present(spark, f"{root.rstrip('/')}/bronze/{x}") for x in ("posts", "votes")]
    years = sorted({*posts, *votes, *present[0], *present[1]})
    refresh = Refresh(spark, root, RefreshSettings(source_years=tuple(years), report_year=report_year))
    refresh.run(posts, votes)
    refresh.publish()
    return refresh


def split_years(df: DataFrame, years: Iterable[int]) -> dict[int, DataFrame]:
    """A multi-year data set with ``source_year`` as one source per year (without that column).

    Rows of any other year are an error, as they would be lost; so are rows without a year.
    """
    years = list(years)
    others = df.filter(F.coalesce(~F.col("source_year").isin(years), F.lit(True))).select("source_year").limit(1).collect()
    if others:
        raise ValueError(f"source years are {years}, but there are rows of {others[0].source_year}")
    return {y: df.filter(F.col("source_year") == y).drop("source_year") for y in years}

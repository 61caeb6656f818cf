"""Bronze slices, file listings, schema checks and the keyed table store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import rules
from strata.sources import bronze, manifest, schema
from strata.sources.tables import DuplicateKeyError, TableExistsError, TableStore


def votes(spark, rows):
    return spark.createDataFrame(rows, "Id long, PostId long, VoteTypeId int, CreationDate timestamp, UserId long, BountyAmount long")


def vote_rows(n, start=0):
    t = dt.datetime(2023, 1, 1)
    return [(start + i, 1, 2, t, None, None) for i in range(n)]


def test_reloading_a_year_replaces_only_that_slice(spark, scratch):
    path = f"{scratch}/bronze/votes"
    bronze.load_years(spark, {2022: votes(spark, vote_rows(30)), 2023: votes(spark, vote_rows(20, 100))}, path, rules.BRONZE_VOTES_SCHEMA)
    bronze.load_year(spark, votes(spark, vote_rows(5, 500)), path, 2023, rules.BRONZE_VOTES_SCHEMA)
    df = bronze.read_bronze(spark, path)
    assert df.columns[:3] == ["id", "post_id", "vote_type_id"]
    got = {r.source_year: sorted(x.id for x in df.filter(F.col("source_year") == r.source_year).collect()) for r in df.select("source_year").distinct().collect()}
    assert got[2022] == list(range(30)) and got[2023] == list(range(500, 505))
    # Loading the same year again gives the same rows.
    bronze.load_year(spark, votes(spark, vote_rows(5, 500)), path, 2023, rules.BRONZE_VOTES_SCHEMA)
    assert bronze.read_bronze(spark, path).count() == 35


def test_empty_reload_is_an_error_and_keeps_the_slice(spark, scratch):
    path = f"{scratch}/bronze/votes"
    bronze.load_year(spark, votes(spark, vote_rows(3)), path, 2022, rules.BRONZE_VOTES_SCHEMA)
    with pytest.raises(bronze.MissingSliceError):
        bronze.load_year(spark, votes(spark, []), path, 2022, rules.BRONZE_VOTES_SCHEMA)
    assert bronze.read_bronze(spark, path).count() == 3


def test_files_hold_a_bounded_number_of_rows(spark, scratch):
    path = f"{scratch}/copy"
    bronze.copy_parquet(votes(spark, vote_rows(1000)).coalesce(1), path, max_rows_per_file=120)
    per_file = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in per_file) == 1000 and max(r["count"] for r in per_file) <= 120


def test_year_tokens_in_paths(spark):
    root = "s3a://b/votes/"
    paths = [
        "2022/a.parquet", "_2022/b.parquet", "x/votes_2022.parquet", "12022/c.parquet", "2022/d.json",
        "archive/2022/e.parquet", "20220101/f.parquet", "2022-06/g.parquet", "year=2022/h.parquet", "2022.1.parquet",
        "2022/i.PARQUET",
    ]
    listing = spark.createDataFrame([(root + p, 1, dt.datetime(2024, 1, 1)) for p in paths], "path string, length long, modification_time timestamp")
    got = sorted(r.path[len(root):] for r in manifest.scan_year(listing, root, [2022, 2023]).collect())
    assert got == sorted(["2022/a.parquet", "_2022/b.parquet", "x/votes_2022.parquet", "archive/2022/e.parquet", "2022.1.parquet"])


def test_listing_real_files(spark, scratch):
    os.makedirs(f"{scratch}/lake/votes/2022")
    spark.range(3).write.parquet(f"{scratch}/lake/votes/2022/part")
    listing = manifest.list_files(spark, f"{scratch}/lake")
    found = manifest.file_manifest(listing, f"file:{scratch}/lake").collect()
    assert found and {r.dataset for r in found} == {"votes"}


def test_schema_check_reports_and_stops(spark):
    df = spark.createDataFrame([], "id string, post_id bigint, extra int")
    with pytest.raises(schema.SchemaMismatchError):
        schema.schema_report(spark, {"votes": df}, {"votes": rules.BRONZE_VOTES_SCHEMA})
    report = {r.column: r.status for r in schema.schema_report(spark, {"votes": df}, {"votes": rules.BRONZE_VOTES_SCHEMA}, enforce=False).collect()}
    assert report["id"] == "changed" and report["post_id"] == "ok" and report["extra"] == "extra" and report["source_year"] == "missing"


def test_table_store_create_merge_and_rerun(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    with pytest.raises(TableExistsError):
        store.create("t", spark.createDataFrame([(9, "z")], "k int, v string"))
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    result = store.merge("t", source, ["k"])
    assert result.rows == 3
    store.merge("t", source, ["k"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_duplicate_source_keys_leave_the_table_unchanged(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    with pytest.raises(DuplicateKeyError):
        store.merge("t", spark.createDataFrame([(2, "x"), (2, "y")], "k int, v string"), ["k"])
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]


def test_failed_write_is_never_visible(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    bad = spark.createDataFrame([(2, "b")], "k int, v string").select("k", F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]
    store.replace("t", spark.createDataFrame([(5, "e")], "k int, v string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(5, "e")]


def test_bad_values_fail_the_load(spark, scratch):
    # Made-up source rows whose score or date is not a number or a time.
    schema = spark.createDataFrame([], "id bigint, score bigint, creation_date timestamp, source_year int").schema
    for row in (("1", "x", "2023-01-02 00:00:00"), ("2", "5", "not a date")):
        src = spark.createDataFrame([row], "Id string, Score string, CreationDate string")
        with pytest.raises(Exception, match="not a (bigint|timestamp)"):
            bronze.load_year(spark, src, f"{scratch}/bronze", 2023, schema)
    good = spark.createDataFrame([("3", None, "2023-01-02 00:00:00")], "Id string, Score string, CreationDate string")
    bronze.load_year(spark, good, f"{scratch}/bronze", 2023, schema)
    assert [(r.id, r.score, r.creation_date) for r in bronze.read_bronze(spark, f"{scratch}/bronze").collect()] == [(3, None, dt.datetime(2023, 1, 2))]


def test_upsert_without_success_markers(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        store = TableStore(spark, scratch)
        store.create_or_merge("t", spark.createDataFrame([(1, "a")], "k int, v string"), ["k"])
        store.create_or_merge("t", spark.createDataFrame([(2, "b")], "k int, v string"), ["k"])
        assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "b")]
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_rows_of_an_unexpected_slice_fail_silver(spark, sf0001):
    from strata.plans.silver import silver_posts_frame, silver_votes_frame

    for name, build in (("bronze_posts", silver_posts_frame), ("bronze_votes", silver_votes_frame)):
        with pytest.raises(Exception, match="there are rows of 2023"):
            build(spark.read.parquet(f"{sf0001}/{name}.parquet"), years=[2022]).collect()


def test_refresh_fails_on_a_missing_year(spark, sf0001, scratch):
    from strata.plans.refresh import Refresh, split_years

    posts = spark.read.parquet(f"{sf0001}/bronze_posts.parquet")
    votes = spark.read.parquet(f"{sf0001}/bronze_votes.parquet")
    only_2022 = {2022: votes.filter("source_year = 2022").drop("source_year")}
    with pytest.raises(bronze.MissingSliceError):
        Refresh(spark, scratch).run(split_years(posts, rules.SOURCE_YEARS), only_2022)
    empty_2023 = {**only_2022, 2023: votes.limit(0).drop("source_year")}
    with pytest.raises(bronze.MissingSliceError):
        Refresh(spark, scratch).run(split_years(posts, rules.SOURCE_YEARS), empty_2023)


def test_tables_can_be_queried_by_name(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("silver/posts", spark.createDataFrame([(1, "a"), (2, "b")], "Id long, Title string"))
    view = store.register_view("silver/posts")
    assert view == "silver_posts"
    assert spark.sql("SELECT count(*) AS n FROM silver_posts").collect()[0].n == 2
    assert spark.table("silver_posts").columns == ["Id", "Title"]


def test_an_older_source_row_still_replaces_the_stored_row(spark, scratch):
    store = TableStore(spark, scratch)
    newer, older = dt.datetime(2023, 3, 1), dt.datetime(2022, 3, 1)
    store.create("t", spark.createDataFrame([(1, newer)], "k int, ts timestamp"))
    store.merge("t", spark.createDataFrame([(1, older)], "k int, ts timestamp"), ["k"])
    assert [tuple(r) for r in store.read("t").collect()] == [(1, older)]


def test_a_year_slice_is_read_from_every_folder_holding_its_token(spark, scratch):
    lake = f"{scratch}/lake"
    for folder, ids in (("_2022", [1, 2]), ("2022", [3]), ("archive/2022", [4]), ("12022", [9]), ("2023", [5])):
        spark.createDataFrame([(i,) for i in ids], "id long").coalesce(1).write.parquet(f"{lake}/votes/{folder}")
    listing = manifest.list_files(spark, lake)
    assert any("/_2022/" in r.path for r in listing.collect())
    got = sorted(r.id for r in manifest.scan_slice(spark, listing, f"file:{lake}/votes/", 2022).collect())
    assert got == [1, 2, 3, 4]
    with pytest.raises(FileNotFoundError):
        manifest.scan_slice(spark, listing, f"file:{lake}/votes/", 2021)
    assert manifest.list_files(spark, f"{scratch}/missing").count() == 0


@pytest.mark.parametrize("job", ["ingest_parquet", "bronze_ingest_votes"])
def test_ingest_jobs_write_files_of_at_most_50000_rows(spark, job):
    from strata.plans import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = getattr(jobs, job)(spark, folder)
    per_file = out.groupBy(F.input_file_name().alias("f")).count().collect()
    assert len(per_file) > 1 and max(r["count"] for r in per_file) <= rules.MAX_ROWS_PER_FILE
    assert sum(r["count"] for r in per_file) == spark.read.parquet(f"{folder}/bronze_votes.parquet").count()

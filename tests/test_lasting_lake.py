"""A lake that lasts: repeated refreshes, catalog names, new years, and slices filled by a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import rules
from strata.__main__ import main
from strata.plans.refresh import GOLD, SILVER_POSTS, SILVER_VOTES, Refresh, RefreshSettings, refresh_lake, split_years
from strata.sources import bronze
from strata.sources.tables import DuplicateKeyError, Split, TableStore
from strata.streaming.ingest import load_arrivals


def published(spark, folder, root):
    """The yearly files in two layouts below ``root``."""
    for name in ("posts", "votes"):
        for year, rows in split_years(spark.read.parquet(f"{folder}/bronze_{name}.parquet"), rules.SOURCE_YEARS).items():
            rows.coalesce(1).write.parquet(f"{root}/{name}/{'_' if year == 2022 else 'load/'}{year}")


def test_the_refresh_command_merges_into_the_lake_of_the_first_run(spark, sf0001, scratch, capsys):
    published(spark, sf0001, f"{scratch}/files")
    command = ["refresh", f"{scratch}/lake", "--files", f"{scratch}/files"]
    assert main(command) == 0
    first = spark.table("gold.vote_stats_per_post").drop("load_date").collect()
    gone = bronze.read_bronze(spark, f"{scratch}/lake/bronze/votes").filter("source_year = 2023").limit(1).first().id
    # The second run gets fewer votes; silver keeps the ones it has.
    fewer = spark.read.parquet(f"{sf0001}/bronze_votes.parquet").filter(F.col("source_year") == 2022).drop("source_year")
    refresh_lake(spark, f"{scratch}/lake", {}, {2022: fewer.filter(F.col("id") != gone)})
    assert main(["refresh", f"{scratch}/lake"]) == 0
    second = spark.table("gold.vote_stats_per_post")
    assert sorted(map(repr, second.drop("load_date").collect())) == sorted(map(repr, first))
    assert second.select("load_date").distinct().count() == 1
    assert GOLD in capsys.readouterr().out


def test_a_new_year_must_come_for_both_datasets(spark, sf0001, scratch):
    votes = {2023: spark.read.parquet(f"{sf0001}/bronze_votes.parquet").filter("source_year = 2023").drop("source_year")}
    with pytest.raises(bronze.MissingSliceError):
        refresh_lake(spark, scratch, {}, {2024: votes[2023]})
    assert not TableStore(spark, scratch).exists(SILVER_VOTES) and not os.path.exists(f"{scratch}/bronze")


def test_catalog_names_follow_the_newest_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_or_merge("things", spark.createDataFrame([(1, "a"), (2, "b")], "k int, V string"), ["k"])
    store.publish("things", "shelf.things")
    assert spark.table("shelf.things").count() == 2
    store.create_or_merge("things", spark.createDataFrame([(2, None), (3, "c")], "k int, V string"), ["k"])
    store.publish("things", "shelf.things")
    assert sorted(tuple(r) for r in spark.sql("SELECT k, V FROM shelf.things").collect()) == [(1, "a"), (2, None), (3, "c")]


def test_published_names_follow_every_later_run(spark, sf0001, scratch):
    posts = spark.read.parquet(f"{sf0001}/bronze_posts.parquet")
    votes = spark.read.parquet(f"{sf0001}/bronze_votes.parquet")
    first = Refresh(spark, scratch)
    first.run(split_years(posts, rules.SOURCE_YEARS), split_years(votes, rules.SOURCE_YEARS))
    first.publish()
    one = spark.table("silver.posts").first().Id
    changed = posts.withColumn("score", F.when(F.col("id") == one, 12345).otherwise(F.col("score")))
    Refresh(spark, scratch).run(split_years(changed, rules.SOURCE_YEARS))
    assert spark.table("silver.posts").filter(F.col("Id") == one).first().Score == 12345


def test_a_new_year_is_added_without_opening_the_others(spark, sf0001, scratch, monkeypatch):
    posts, votes = (spark.read.parquet(f"{sf0001}/bronze_{x}.parquet") for x in ("posts", "votes"))
    old = [split_years(x, rules.SOURCE_YEARS) for x in (posts, votes)]
    # Made-up files of 2024: some known posts with older or newer activity, and votes under new and known ids.
    new_posts = old[0][2023].withColumn("last_activity_date", F.when(F.col("id") % 2 == 0, F.expr("last_activity_date + INTERVAL 9 DAYS")).when(F.col("id") % 3 > 0, F.expr("last_activity_date - INTERVAL 9 DAYS")))
    new_votes = old[1][2023].withColumn("creation_date", F.when(F.col("id") % 2 == 0, F.expr("creation_date + INTERVAL 9 DAYS")).otherwise(F.expr("creation_date - INTERVAL 9 DAYS")))
    settings = RefreshSettings(source_years=(2022, 2023, 2024))
    Refresh(spark, f"{scratch}/a").run(*old)
    opened = []
    read = bronze.read_bronze
    monkeypatch.setattr(bronze, "read_bronze", lambda *x: opened.append(read(*x).inputFiles()) or read(*x))
    added = Refresh(spark, f"{scratch}/a", settings)
    added.run({2024: new_posts}, {2024: new_votes})
    assert opened and all("=2024/" in x for files in opened for x in files)
    whole = Refresh(spark, f"{scratch}/b", settings)
    whole.run({**old[0], 2024: new_posts}, {**old[1], 2024: new_votes})
    for table in (SILVER_POSTS, SILVER_VOTES):
        a, b = (x.store.read(table).drop("load_date") for x in (added, whole))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table


def test_rows_of_other_years_are_never_lost(spark, sf0001):
    votes = spark.read.parquet(f"{sf0001}/bronze_votes.parquet")
    for other in (2021, None):
        more = votes.unionByName(votes.limit(1).withColumn("source_year", F.lit(other).cast("int")))
        with pytest.raises(ValueError, match="there are rows of"):
            split_years(more, rules.SOURCE_YEARS)


def monthly(spark, root):
    store = TableStore(spark, root, {"t": Split("substring(day, 1, 7)")})
    store.replace("t", spark.createDataFrame([(1, "2023-01-05", 0), (2, "2023-02-05", 0), (3, "2023-03-05", 0), (4, "2023-03-06", 0)], "k int, day string, v int"))
    return store


def test_a_merge_writes_only_the_parts_that_change(spark, scratch):
    store = monthly(spark, scratch)
    files = {x for x in store.read("t").inputFiles() if "=2023-01" in x}
    # Row 3 moves from March to February, row 5 comes with a month of its own.
    result = store.merge("t", spark.createDataFrame([(3, "2023-02-07", 1), (5, "2023-04-01", 1)], "k int, day string, v int"), ["k"])
    assert result.rows == store.rows("t") == store.read("t").count() == 5
    assert sorted(map(tuple, store.read("t").select("k", "v").collect())) == [(1, 0), (2, 0), (3, 1), (4, 0), (5, 1)]
    assert {x for x in store.read("t").inputFiles() if "=2023-01" in x} == files
    assert {k: v.rows for k, v in store.parts("t").items()} == {"2023-01": 1, "2023-02": 2, "2023-03": 1, "2023-04": 1}
    # The last row of a month leaves it.
    store.merge("t", spark.createDataFrame([(4, "2023-01-09", 2)], "k int, day string, v int"), ["k"])
    assert store.parts("t")["2023-03"].rows == 0 and store.read("t").count() == 5
    store.merge("t", store.read("t").limit(0), ["k"])
    assert store.read("t").count() == 5


def test_rows_can_be_deleted_and_earlier_versions_restored(spark, scratch):
    store = monthly(spark, scratch)
    store.delete("t", spark.createDataFrame([(2,), (9,)], "k int"), ["k"])
    store.delete("t", store.read("t").select("k"), ["k"])
    assert store.read("t").count() == store.rows("t") == 0 and store.read("t").columns == ["k", "day", "v"]
    store.restore("t", 2)
    assert store.versions("t") == [1, 2, 3, 4]
    assert [store.read("t", version=x).count() for x in (1, 2, 3, 4)] == [4, 3, 0, 3]
    store.merge("t", spark.createDataFrame([(2, "2023-02-01", 7)], "k int, day string, v int"), ["k"])
    assert sorted(x.k for x in store.read("t").collect()) == [1, 2, 3, 4]
    with pytest.raises(FileNotFoundError):
        store.restore("t", 17)


def test_a_gold_month_refresh_leaves_other_months_alone(spark, sf0001, scratch):
    refresh = Refresh(spark, scratch, bronze_posts=f"{sf0001}/bronze_posts.parquet", bronze_votes=f"{sf0001}/bronze_votes.parquet")
    refresh.run()
    before = set(refresh.store.read(GOLD).inputFiles())
    refresh.build_gold(year=2023, month=3)
    after = set(refresh.store.read(GOLD).inputFiles())
    assert before - after and all("=2023-03/" in x for x in before ^ after)


def test_posts_deleted_at_the_source_leave_the_lake(spark, sf0001, scratch):
    posts, votes = (split_years(spark.read.parquet(f"{sf0001}/bronze_{x}.parquet"), rules.SOURCE_YEARS) for x in ("posts", "votes"))
    Refresh(spark, scratch).run(posts, votes)
    lake = Refresh(spark, scratch)
    voted = lake.store.read(GOLD).groupBy("post_id").sum("total_votes").orderBy("post_id").first()
    silent = lake.store.read(SILVER_POSTS).select("Id").join(lake.store.read(GOLD).select(F.col("post_id").alias("Id")), "Id", "left_anti").first().Id
    rows = {x: lake.store.rows(x) for x in (SILVER_POSTS, GOLD)}
    lake.load_bronze({y: x.filter(~F.coalesce(F.col("id").isin(voted[0], silent), F.lit(False))) for y, x in posts.items()})
    removed = {x.post_id: tuple(x)[1:] for x in lake.remove_deleted_posts().collect()}
    gone = rows[GOLD] - lake.store.rows(GOLD)
    assert removed == {voted[0]: (1, gone, voted[1]), silent: (1, 0, 0)} and gone > 0
    assert lake.store.rows(SILVER_POSTS) == rows[SILVER_POSTS] - 2
    assert Refresh(spark, scratch).remove_deleted_posts().count() == 0


def test_a_load_that_stops_halfway_leaves_the_old_slice(spark, scratch):
    def rows(*ids):
        return spark.createDataFrame([(i, 2) for i in ids], "id int, v int")

    path = f"{scratch}/votes"
    bronze.load_years(spark, {2022: rows(1), 2023: rows(2, 3)}, path)
    broken = rows(4, 5).withColumn("v", F.when(F.col("id") == 5, F.raise_error(F.lit("made to fail"))).otherwise(1).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        bronze.load_years(spark, {2023: broken}, path)
    with pytest.raises(bronze.MissingSliceError):
        bronze.load_years(spark, {2022: rows(7), 2023: rows()}, path)
    assert sorted(x.id for x in bronze.read_bronze(spark, path).collect()) == [1, 2, 3]
    assert bronze.load_years(spark, {2023: rows(6)}, path) == {2023: 1}
    assert sorted(x.id for x in bronze.read_bronze(spark, path).collect()) == [1, 6]


def test_a_merge_reads_its_source_once_and_fails_whole(spark, scratch):
    store = TableStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, 0), (None, 0)], "k int, v int"))
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    source = spark.createDataFrame([(1, 1), (2, 1)], "k int, v int").mapInPandas(seen, "k int, v int")
    assert store.merge("t", source, ["k"]).rows == 3
    assert reads.value == 2
    with pytest.raises(DuplicateKeyError):
        store.merge("t", spark.createDataFrame([(1, 2), (1, 3)], "k int, v int"), ["k"])
    assert sorted(store.read("t").collect(), key=lambda r: r.k or 0) == [(None, 0), (1, 1), (2, 1)]


def test_a_streamed_slice_can_be_replaced_between_runs(spark, scratch):
    when = dt.datetime(2023, 1, 5)

    def rows(path, *ids):
        return [(path, i, 1, 2, when, None, None) for i in ids]

    schema = "path string, id long, post_id long, vote_type_id int, creation_date timestamp, user_id long, bounty_amount long"
    landing, sink, checkpoint = (f"{scratch}/{x}" for x in ("landing", "bronze", "checkpoint"))

    def arrive(*arrived, checkpoint=checkpoint):
        spark.createDataFrame(sum(arrived, []), schema).coalesce(1).write.mode("append").parquet(landing)
        load_arrivals(spark.readStream.schema(schema).parquet(landing), "votes/", sink, checkpoint)

    arrive(rows("votes/_2022/a.parquet", 1, 1), rows("votes/2023/b.parquet", 2), rows("votes/12023/c.parquet", 3))
    new = spark.createDataFrame(rows("", 7, 8), schema).drop("path")
    bronze.replace_loaded_files(new, sink, 2023, rules.BRONZE_VOTES_SCHEMA)
    arrive(rows("votes/votes_2022_2023.parquet", 4))

    def slices():
        return sorted((r.source_year, r.id) for r in bronze.read_bronze(spark, sink).collect())

    assert slices() == [(2022, 1), (2022, 1), (2022, 4), (2023, 4), (2023, 7), (2023, 8)]
    with pytest.raises(bronze.MissingSliceError):
        bronze.replace_loaded_files(new.limit(0), sink, 2023, rules.BRONZE_VOTES_SCHEMA)
    # A lost checkpoint repeats every file; none is doubled.
    arrive(rows("votes/2022/d.parquet", 5), checkpoint=f"{scratch}/second")
    assert [x for x in slices() if x[0] == 2022] == [(2022, 1), (2022, 1), (2022, 4), (2022, 5)]


def test_slices_are_not_replaced_below_a_stream(spark, scratch):
    os.makedirs(f"{scratch}/_spark_metadata")
    with pytest.raises(ValueError, match="written by a stream"):
        bronze.write_slices(spark.createDataFrame([(1, 2022)], "id int, source_year int"), scratch, [2022])

"""Late reading against the plain plan, on ties and repeated rows too."""

import pytest
from pyspark.sql import functions as F

from strata import rules
from strata.operators import positions
from strata.plans.refresh import SILVER_POSTS, Refresh, RefreshSettings
from strata.plans.silver import latest_posts_read_late, silver_posts_frame


@pytest.mark.parametrize("most", [None, 0])
def test_rows_at_given_places(spark, scratch, monkeypatch, most):
    if most is not None:  # as if the bitmaps were too large to hold
        monkeypatch.setattr(positions, "MOST_BITMAPS", most)
    spark.range(100_000).repartition(3).write.parquet(f"{scratch}/t")
    rows = spark.read.parquet(f"{scratch}/t")
    chosen = positions.with_place(rows, "id").filter("id % 7 = 0 OR id IN (1, 99999)")
    assert positions.rows_at(rows, chosen).exceptAll(rows.filter("id % 7 = 0 OR id IN (1, 99999)")).isEmpty()
    assert positions.rows_at(rows, chosen).count() == 14_288
    assert positions.rows_at(rows, chosen.limit(0)).count() == 0


def test_text_read_late_gives_the_same_posts(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/bronze_posts.parquet")
    # Versions that differ in their body, tags or parent only.
    more = [raw.withColumn("body", F.concat("body", F.lit(b"!"))), raw.withColumn("parent_id", F.col("id") % 5), raw.withColumn("tags", F.lit(None).cast("binary"))]
    for x in (raw, *more):
        x.write.mode("append").parquet(f"{scratch}/posts")
    posts = spark.read.parquet(f"{scratch}/posts")
    late = latest_posts_read_late(posts, None, 1, 4, rules.SOURCE_YEARS).drop("load_date")
    plain = silver_posts_frame(posts, years=rules.SOURCE_YEARS).drop("load_date")
    assert late.columns == plain.columns and late.count() == plain.count()
    assert late.exceptAll(plain).isEmpty()


def test_a_refresh_reads_text_late_from_some_size_on(spark, sf0001, scratch):
    paths = {f"bronze_{x}": f"{sf0001}/bronze_{x}.parquet" for x in ("posts", "votes")}
    built = []
    for rows in (0, 10**9):
        refresh = Refresh(spark, f"{scratch}/{rows}", RefreshSettings(late_text_rows=rows), **paths)
        refresh.build_silver_posts()
        built.append(refresh.store.read(SILVER_POSTS).drop("load_date"))
    assert built[0].count() == built[1].count() > 0 and built[0].exceptAll(built[1]).isEmpty()

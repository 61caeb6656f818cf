"""Streaming jobs: files arrive in any order and batching, queries stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

from pyspark.sql import functions as F

from strata import rules
from strata.plans.gold import vote_summary
from strata.plans.silver import silver_votes_frame
from strata.streaming.ingest import ingest_stream, vote_file_stream
from strata.streaming.monthly import run_monthly_counts
from strata.streaming.vote_summary import run_vote_summary
from tests.compare import spark_rows


def split_into_files(spark, df, folder, pieces, seed=1):
    """Write ``df`` as ``pieces`` Parquet files in a random order of rows."""
    parts = df.withColumn("_p", (F.rand(seed) * pieces).cast("int"))
    for i in range(pieces):
        parts.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{folder}/piece-{i:03d}")
    return [f"{folder}/piece-{i:03d}" for i in range(pieces)]


def arrive(paths, landing, which):
    for p in which:
        shutil.copytree(paths[p], f"{landing}/{os.path.basename(paths[p])}")


def test_summary_after_restarts_equals_batch(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/bronze_votes.parquet")
    paths = split_into_files(spark, raw, f"{scratch}/staged", 6)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    order = list(range(6))
    random.Random(2).shuffle(order)
    checkpoint = f"{scratch}/checkpoint"
    for batch in (order[:2], order[2:3], order[3:]):
        arrive(paths, landing, batch)
        stream = vote_file_stream(spark, f"{landing}/*", max_files_per_trigger=1)
        result = run_vote_summary(spark, stream, f"{scratch}/lake", checkpoint)
    want = sorted(spark_rows(vote_summary(silver_votes_frame(raw))))
    assert sorted(spark_rows(result)) == want


def test_ingest_restart_keeps_every_row_once(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/bronze_votes.parquet")
    paths = split_into_files(spark, raw, f"{scratch}/staged", 4, seed=3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    sink, checkpoint = f"{scratch}/bronze", f"{scratch}/checkpoint"
    arrive(paths, landing, [2, 0])
    ingest_stream(spark, f"{landing}/*", sink, checkpoint, max_files_per_trigger=1)
    ingest_stream(spark, f"{landing}/*", sink, checkpoint)
    arrive(paths, landing, [3, 1])
    ingest_stream(spark, f"{landing}/*", sink, checkpoint)
    cols = rules.BRONZE_VOTES_SCHEMA.fieldNames()
    got = sorted(map(repr, spark_rows(spark.read.parquet(sink).select(*cols))))
    assert got == sorted(map(repr, spark_rows(raw.select(*cols))))


def test_months_close_after_the_allowance_and_late_rows_drop(spark, scratch):
    def votes_file(name, times):
        rows = [(i, 1, 2, t, None, None, 2023) for i, t in enumerate(times)]
        spark.createDataFrame(rows, rules.BRONZE_VOTES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/staged/{name}")

    jan, feb, apr = dt.datetime(2023, 1, 10), dt.datetime(2023, 2, 10), dt.datetime(2023, 4, 2)
    votes_file("a", [jan, jan, feb])
    votes_file("b", [apr])
    votes_file("c", [jan, feb])
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    sink, checkpoint = f"{scratch}/monthly", f"{scratch}/checkpoint"
    for name in ("a", "b", "c"):
        shutil.copytree(f"{scratch}/staged/{name}", f"{landing}/{name}")
        out = run_monthly_counts(spark, vote_file_stream(spark, f"{landing}/*"), sink, checkpoint)
    got = sorted(tuple(r) for r in out.collect())
    # January and February closed once April's rows arrived; their late rows were dropped.
    assert got == [(2023, 1, 2), (2023, 2, 1)]


def test_retraction_and_replayed_batches(spark, scratch):
    from strata.sources.tables import TableStore
    from strata.streaming.vote_summary import SNAPSHOT, apply_batch

    store = TableStore(spark, scratch)

    def batch(rows):
        return spark.createDataFrame(
            [(i, p, t, c, None, None, sy) for i, p, t, c, sy in rows], rules.BRONZE_VOTES_SCHEMA
        )

    def summary():
        return sorted(tuple(r) for r in store.read(SNAPSHOT, "summary").collect())

    jan, feb, may = dt.datetime(2023, 1, 5), dt.datetime(2023, 2, 5), dt.datetime(2023, 5, 5)
    apply_batch(store, batch([(1, 10, 2, feb, 2023), (2, 10, 3, jan, 2023)]), 0)
    assert summary() == [(10, 2023, 1, 0, 1, 1), (10, 2023, 2, 1, 0, 1)]
    # An older row for vote 1 changes nothing; a newer one moves the vote to May, outside the months.
    apply_batch(store, batch([(1, 10, 3, jan, 2023)]), 1)
    assert summary() == [(10, 2023, 1, 0, 1, 1), (10, 2023, 2, 1, 0, 1)]
    apply_batch(store, batch([(1, 10, 2, may, 2023)]), 2)
    assert summary() == [(10, 2023, 1, 0, 1, 1)]
    # The same batch id again (a replay after a failure) is not applied twice.
    apply_batch(store, batch([(3, 11, 2, jan, 2023)]), 3)
    apply_batch(store, batch([(3, 11, 2, jan, 2023)]), 3)
    assert summary() == [(10, 2023, 1, 0, 1, 1), (11, 2023, 1, 1, 0, 1)]


def test_batches_of_a_new_checkpoint_are_applied(spark, scratch):
    """Batch numbers start at 0 again with another checkpoint; a batch applied twice counts once."""
    from strata.sources.tables import TableStore
    from strata.streaming.vote_summary import SNAPSHOT, apply_batch

    store, schema = TableStore(spark, scratch), "id bigint, post_id bigint, vote_type_id int, creation_date timestamp, user_id bigint, bounty_amount bigint, source_year int"
    for vote in (1, 2, 2):  # made-up votes on one post
        row = (vote, 9, 2, dt.datetime(2023, 1, vote), None, None, 2023)
        apply_batch(store, spark.createDataFrame([row], schema), 0)
    assert [r.total_votes for r in store.read(SNAPSHOT, "summary").collect()] == [2]

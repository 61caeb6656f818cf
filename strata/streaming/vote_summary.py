"""Monthly up, down and total votes per post, maintained while raw votes stream in.

The silver rules make a vote's contribution depend on every row seen for its id: the
newest row of each yearly slice wins within the slice, a slice whose newest row lies
outside January to April contributes nothing, and the newest of the remaining slice
winners is the vote.  A newer row can arrive before or after an older one, and long
after its creation time, so nothing may be dropped for lateness.

Each micro-batch is applied as a small batch job (``foreachBatch``) over two stored data
sets: ``state``, the current winner per (source_year, id), and ``summary``, the counts.
For the ids the batch touches, the old winners are read from the state, the new winners
are chosen from old winners plus the batch's rows, and the difference (the old vote's
counts retracted, the new vote's counts added) is added to the summary.  Both data sets
are committed together as one snapshot tagged with the batch id, so a batch replayed
after a failure is recognised and not applied twice.  Everything runs as Spark joins
and aggregations; no Python runs per row.

Each batch rewrites the state and the summary whole, so the cost of a batch grows with
the state (one row per vote id and slice) as well as with the batch; large triggers
(``maxFilesPerTrigger`` of many files) keep the number of rewrites small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import rules
from strata.functions.conditional import fill_unknown
from strata.operators.filters import filter_months
from strata.operators.latest import keep_latest
from strata.plans.silver import VOTE_TIE_ORDER
from strata.sources.tables import TableStore

SNAPSHOT = "streaming/vote_summary"
SUMMARY_SCHEMA = "post_id long, year int, month int, upvotes long, downvotes long, total_votes long"
STATE_COLUMNS = ("id", "post_id", "vote_type_id", "creation_date", "user_id", "bounty_amount", "source_year")
_COUNTS = ("upvotes", "downvotes", "total_votes")


def slice_winners(rows: DataFrame) -> DataFrame:
    """Newest row per (source_year, id), the rule of the per-slice deduplication."""
    return keep_latest(rows.select(*STATE_COLUMNS), ["source_year", "id"], ["creation_date", *VOTE_TIE_ORDER])


def vote_counts(winners: DataFrame, sign: int, first: int, last: int) -> DataFrame:
    """Signed counts of the silver votes that slice winners make (one per id at most)."""
    in_months = filter_months(winners, "creation_date", first, last)
    votes = keep_latest(in_months, ["id"], ["creation_date", "source_year"])
    post, vtype = fill_unknown("post_id"), fill_unknown("vote_type_id")
    valid = votes.filter((post != rules.UNKNOWN) & (vtype != rules.UNKNOWN))
    return valid.select(
        post.cast("long").alias("post_id"),
        F.year("creation_date").alias("year"),
        F.month("creation_date").alias("month"),
        (F.when(vtype.isin(list(rules.UPVOTE_TYPES)), 1).otherwise(0) * sign).cast("long").alias("upvotes"),
        (F.when(vtype.isin(list(rules.DOWNVOTE_TYPES)), 1).otherwise(0) * sign).cast("long").alias("downvotes"),
        F.lit(sign).cast("long").alias("total_votes"),
    )


def apply_batch(
    store: TableStore, batch: DataFrame, epoch_id: int, first: int = rules.FIRST_MONTH, last: int = rules.LAST_MONTH
) -> None:
    """Apply one micro-batch of raw votes to the stored state and summary.

    State and summary are committed together, so a batch that is applied again changes
    nothing, and batch numbers that start anew with another checkpoint do no harm.
    """
    spark = batch.sparkSession
    fresh = slice_winners(batch.filter(F.col("id").isNotNull() & F.col("creation_date").isNotNull()))
    if store.exists(SNAPSHOT):
        state, summary = store.read(SNAPSHOT, "state"), store.read(SNAPSHOT, "summary")
    else:
        state = spark.createDataFrame([], fresh.schema)
        summary = spark.createDataFrame([], SUMMARY_SCHEMA)
    touched = fresh.select("id").distinct()
    before = state.join(touched, "id", "left_semi").select(*STATE_COLUMNS)
    after = slice_winners(before.unionByName(fresh))
    delta = (
        vote_counts(before, -1, first, last)
        .unionByName(vote_counts(after, 1, first, last))
        .groupBy("post_id", "year", "month")
        .agg(*[F.sum(c).alias(c) for c in _COUNTS])
    )
    merged = summary.alias("o").join(delta.alias("d"), ["post_id", "year", "month"], "full_outer")
    new_summary = merged.select(
        "post_id",
        "year",
        "month",
        *[(F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("long").alias(c) for c in _COUNTS],
    ).filter(F.col("total_votes") != 0)
    new_state = state.join(touched, "id", "left_anti").select(*STATE_COLUMNS).unionByName(after)
    store.replace_parts(SNAPSHOT, {"state": new_state, "summary": new_summary}, tag=f"e{epoch_id}")


def run_vote_summary(
    spark: SparkSession,
    stream: DataFrame,
    lake_root: str,
    checkpoint: str,
    first: int = rules.FIRST_MONTH,
    last: int = rules.LAST_MONTH,
) -> DataFrame:
    """Process all available input into the stored summary; returns the summary."""
    store = TableStore(spark, lake_root)

    def each_batch(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        try:
            apply_batch(store, df, epoch_id, first, last)
        finally:
            df.unpersist()

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not store.exists(SNAPSHOT):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return store.read(SNAPSHOT, "summary")

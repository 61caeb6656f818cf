"""Mix sources to target weights: budgets flow down a tree, documents fill them.

The token budget is shared out from the root of a tree such as domain, language, source.
A node that cannot use its share leaves the shortage to its siblings; only what all of them
cannot use goes back up.  Each leaf then reads its documents in a seeded order, epoch by
epoch, and stops where its budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

BUCKET_BITS = 12


def _weight(node: Sequence[str], weights: Mapping[str | tuple[str, ...], float]) -> Column:
    """The weight of a node by its path from the root, or else by its own value; 1 for nodes without one."""

    def at(path: tuple[str, ...]) -> Column:
        return reduce(Column.__and__, [F.col(level) == value for level, value in zip(node[-len(path) :], path)])

    paths = {(key,) if isinstance(key, str) else tuple(key): w for key, w in weights.items()}
    known = [F.when(at(path), F.lit(float(w))) for path, w in sorted(paths.items(), key=lambda x: -len(x[0]))]
    return F.coalesce(*known, F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str | tuple[str, ...], float]], budget: float) -> DataFrame:
    """Add ``budget`` to a table of leaves with their levels and the tokens they can give (``room``).

    Siblings share their parent's budget by weight, each up to its room.  With siblings in
    order of room per weight, the share per unit of weight is the largest of what remains
    for each and those after it.
    """
    given = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent, node = list(levels[:depth]), list(levels[: depth + 1])
        siblings = given.groupBy(*node).agg(F.sum("room").alias("__room"), F.first("budget").alias("__budget")).withColumn("__weight", _weight(node, weights.get(level, {})))
        order = Window.partitionBy(*parent, F.lit(0)).orderBy(F.col("__room") / F.nullif("__weight", F.lit(0.0)), level)
        used = F.coalesce(F.sum(F.when(F.col("__weight") > 0, F.col("__room"))).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("__weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        share = F.when(F.col("__weight") > 0, (F.col("__budget") - used) / open_weight)
        siblings = siblings.withColumn("__share", share)
        unit = F.coalesce(F.max("__share").over(Window.partitionBy(*parent, F.lit(0))), F.lit(0.0))
        siblings = siblings.withColumn("__given", F.greatest(F.lit(0.0), F.least(F.col("__room").cast("double"), F.col("__weight") * unit)))
        given = given.drop("budget").join(siblings.select(*node, F.col("__given").alias("budget")), node)
    return given


def mix(
    documents: DataFrame,
    levels: Sequence[str] = ("domain", "lang", "source"),
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget_share: float = 0.8,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Choose documents (doc_id, text and the level columns) for a budget of tokens.

    The budget is ``budget_share`` of all tokens, which are words between ASCII white space.
    ``weights`` gives weights by level and value, such as ``{"lang": {"en": 3}}``, or by level and
    path from the root, such as ``{"lang": {("web", "en"): 3}}``, for a single node of the tree;
    others weigh 1, and a weight of 0 takes a node out.  A leaf repeats its documents up to ``max_epochs`` times.  The document at
    the end of its budget is in when at least half of it fits.

    Returns one row per chosen input row: doc_id, text_key (hash of the text), the levels,
    n_tokens and epochs (how often it is read).  A null level value is a node named "";
    a null text has no tokens and comes with its leaf's full epochs; repeated rows are
    chosen one by one; an empty table gives an empty result; other columns are ignored.
    """
    named = [F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in levels]
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")
    counted = stored(documents.select("doc_id", F.xxhash64("text").alias("text_key"), *named, n_tokens.alias("n_tokens")), "mix-documents")
    leaves = stored(counted.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).withColumn("room", F.col("tokens") * max_epochs), "mix-leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    given = leaf_budgets(leaves, levels, weights or {}, total * budget_share)
    full = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 1e-3) / F.col("tokens"))).otherwise(1)
    given = given.withColumn("full", full).withColumn("rest", F.floor(F.col("budget") + 1e-3 - F.col("full") * F.col("tokens")))
    given = stored(given.select(*levels, "full", "rest"), "mix-budgets")
    # The last epoch's order is by hash.  Sums over ranges of the hash find the range in
    # which the budget ends, and only that range of each leaf is sorted.
    ordered = (
        counted.join(given, list(levels)).withColumn("place", F.xxhash64(F.lit(seed), "full", "doc_id", "text_key"))
        .withColumn("bucket", F.shiftrightunsigned("place", 64 - BUCKET_BITS))
    )
    before = F.sum("in_bucket").over(Window.partitionBy(*levels).orderBy("bucket")) - F.col("in_bucket")
    ends = (
        ordered.groupBy(*levels, "rest", "bucket").agg(F.sum("n_tokens").alias("in_bucket")).withColumn("before", before)
        .filter("before <= rest").groupBy(*levels).agg(F.max(F.struct("bucket", "before")).alias("end"))
    )
    ordered = ordered.join(stored(ends, "mix-ends"), list(levels))
    within = F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy("place", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0))
    last = ordered.filter("bucket = end.bucket").withColumn("more", (within + F.col("end.before") - F.col("n_tokens") / 2 <= F.col("rest")).cast("int"))
    others = ordered.filter("bucket <> end.bucket").withColumn("more", F.expr("int(bucket < end.bucket)"))
    epochs = (F.col("full") + F.when(F.col("n_tokens") > 0, F.col("more")).otherwise(0)).cast("int")
    return others.unionByName(last).select("doc_id", "text_key", *levels, "n_tokens", epochs.alias("epochs")).filter("epochs > 0")


def mixed_documents(documents: DataFrame, levels: Sequence[str], **options) -> DataFrame:
    """The chosen documents, each as often as it is read; the input's columns without added levels."""
    chosen = mix(documents, levels, **options).groupBy("doc_id", "text_key").agg(F.max("epochs").alias("__epochs"))
    chosen = chosen.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "__epochs")
    mine = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    return documents.join(chosen, mine).withColumn("__epoch", F.explode(F.sequence(F.lit(1), F.col("__epochs")))).select(documents.columns)

"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node per linked node: columns node and root (roots point to themselves).

    ``links`` holds pairs (a, b) of comparable ids in any direction; repeated links and
    links of a node to itself do no harm, pairs with a null are ignored, and no links give
    an empty result.  Each step replaces links by links to smaller nodes without changing
    what is reachable, and the steps stop when every node links to its root alone.  A
    node's neighbours are only ever aggregated or joined, never gathered in one place.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.filter("a <> b").distinct(), "links")
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(stored(_lowest(both), "links-low"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "links-large")
        low = stored(_lowest(large), "links-low")
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)

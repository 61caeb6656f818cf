"""Identifiers in ordinary text, very short benchmark items, and weights of single tree nodes."""

from strata.llm import decontaminate, licences, mixing


def test_ordinary_words_are_no_licences():
    assert licences.evaluate("mit and more text") == (["mit"], 0.9)
    assert licences.evaluate("mit or apache-2.0 for all") == (["mit", "apache-2.0"], 0.9)
    assert licences.evaluate("licenseref-acme and gpl-2.0+ with font-exception-2.0") == (["licenseref-acme", "gpl-2.0+"], licences.UNKNOWN)
    assert licences.evaluate("see the file") is None and licences.evaluate("(more) or mit") is None
    assert licences.scan("SPDX-License-Identifier: MIT and more text", licences.automaton())[5:] == ("mit", 0.9)


def test_items_shorter_than_a_shingle_are_found(spark):
    texts = ["the quick brown fox jumps over it", "brown the quick fox", "a fox", None, "", "quick"]
    items = ["quick brown fox", "a fox", "Quick!", "fox brown", "the quick brown fox jumps over it", "", None]
    frames = [spark.createDataFrame(list(enumerate(x)), f"{name} bigint, text string") for name, x in (("doc_id", texts), ("item_id", items))]
    got = sorted((x.doc_id, x.item_id, x.containment) for x in decontaminate.contained_items(*frames).collect())
    assert got == [(0, 0, 1.0), (0, 2, 1.0), (0, 4, 1.0), (1, 2, 1.0), (2, 1, 1.0), (5, 2, 1.0)]


def test_single_nodes_have_weights_of_their_own(spark):
    leaves = spark.createDataFrame([(a, b, 1000) for a in "xy" for b in "pq"], "site string, lang string, room bigint")
    weights = {"lang": {"p": 3.0, ("y", "p"): 1.0}}
    got = {(r.site, r.lang): round(r.budget) for r in mixing.leaf_budgets(leaves, ["site", "lang"], weights, 800).collect()}
    assert got == {("x", "p"): 300, ("x", "q"): 100, ("y", "p"): 200, ("y", "q"): 200}

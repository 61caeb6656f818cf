"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from strata.plans import jobs
from tests.conftest import data_root, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_bounty_median_rank_bound(spark, folder):
    sf001 = os.path.join(data_root(), folder)
    con = duck(sf001)
    got = {r.source_year: r for r in jobs.bounty_median_approx(spark, sf001).collect()}
    for year, row in got.items():
        values = sorted(
            v for (v,) in con.sql(
                f"SELECT bounty_amount FROM bronze_votes WHERE source_year = {year} AND vote_type_id IN (8, 9) AND bounty_amount IS NOT NULL"
            ).fetchall()
        )
        n = len(values)
        assert row.bounties == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median]
        assert any(math.floor(0.4 * n) <= r <= math.ceil(0.6 * n) for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_posts_within_five_percent(spark, folder):
    sf001 = os.path.join(data_root(), folder)
    exact = {(r.year, r.month): r for r in jobs.monthly_vote_totals(spark, sf001).collect()}
    for r in jobs.approx_distinct_voted_posts(spark, sf001).collect():
        e = exact[(r.year, r.month)]
        assert r.votes == e.total_votes
        assert math.floor(0.95 * e.posts) <= r.posts_approx <= math.ceil(1.05 * e.posts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vote_count_quantiles_rank_bound(spark, folder):
    sf001 = os.path.join(data_root(), folder)
    summary = jobs.vote_summary(spark, sf001).collect()
    for row in jobs.vote_count_quantiles(spark, sf001).collect():
        t = sorted(r.total_votes for r in summary if r.year == row.year)
        n = len(t)
        assert row.rows == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(t) if v == value]
            assert any(math.floor((q - 0.01) * n) <= r <= math.ceil((q + 0.01) * n) for r in ranks), (q, value)

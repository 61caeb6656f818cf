"""A small hand-worked input with its expected silver and gold rows."""

from __future__ import annotations

import datetime as dt

import pytest

from strata import rules
from strata.plans.gold import vote_stats
from strata.plans.silver import clean_votes, silver_posts_frame, silver_votes_frame


def d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


POSTS = [
    # source_year, id, post_type_id, creation_date, last_activity_date, score
    (2022, 10, 1, d("2022-01-01"), d("2022-06-01"), 5),
    (2022, 10, 1, d("2022-01-01"), d("2022-02-01"), 1),
    (2023, 10, 1, d("2023-01-01"), None, 9),
    (2023, 11, 11, d("2023-04-01"), None, None),
    (2023, 12, 2, d("2023-02-01"), d("2023-02-01"), 0),
    (2023, 13, 1, d("2023-05-01"), None, 0),
    (2023, 1000000001, 1, d("2023-01-01"), None, 0),
    (2023, None, 1, d("2023-01-01"), None, 0),
]

VOTES = [
    # source_year, id, post_id, vote_type_id, creation_date, user_id, bounty_amount
    (2022, 1, 10, 3, d("2022-01-05"), None, None),
    (2022, 12, 10, 8, d("2022-02-01"), None, None),
    (2023, 1, 10, 2, d("2023-01-05"), 7, 500),
    (2023, 2, 10, 3, d("2023-01-06"), None, None),
    (2023, 2, 10, 2, d("2023-01-07"), None, None),
    (2023, 3, 10, 8, d("2023-01-08"), 7, 100),
    (2023, 4, 10, 9, d("2023-02-01"), 7, None),
    (2023, 5, 10, 33, d("2023-02-02"), None, None),
    (2023, 6, None, 2, d("2023-01-09"), None, None),
    (2023, 7, 10, None, d("2023-01-09"), None, None),
    (2023, 8, 10, 2, d("2023-03-01"), None, None),
    (2023, 8, 10, 2, d("2023-05-01"), None, None),
    (2023, 9, 10, 2, None, None, None),
    (2023, None, 10, 2, d("2023-01-10"), None, None),
    (2023, 10, 99, 2, d("2023-01-11"), None, None),
    (2023, 11, 11, 5, d("2023-04-30 23:59:59"), None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    post_fields = {f.name: f.dataType for f in rules.BRONZE_POSTS_SCHEMA.fields}
    rows = []
    for sy, pid, ptype, created, active, score in POSTS:
        values = dict.fromkeys(post_fields)
        values.update(
            source_year=sy, id=pid, post_type_id=ptype, creation_date=created, last_activity_date=active, score=score
        )
        rows.append(tuple(values[n] for n in post_fields))
    posts = spark.createDataFrame(rows, rules.BRONZE_POSTS_SCHEMA)
    votes = spark.createDataFrame(
        [(i, p, t, c, u, b, sy) for sy, i, p, t, c, u, b in VOTES], rules.BRONZE_VOTES_SCHEMA
    )
    return posts, votes


def test_silver_keeps_the_expected_keys(raw):
    posts, votes = raw
    assert sorted(r.Id for r in silver_posts_frame(posts).collect()) == [10, 11, 12]
    assert sorted(r.id for r in silver_votes_frame(votes).collect()) == [1, 2, 3, 4, 5, 6, 7, 10, 11, 12]


def test_silver_vote_values(raw):
    _, votes = raw
    got = {r.id: r for r in silver_votes_frame(votes).collect()}
    assert (got[1].vote_type_id_clean, got[1].user_id_clean, got[1].bounty_amount_clean) == (2, -1, None)
    assert (got[3].user_id_clean, got[3].bounty_amount_clean) == (7, 100)
    assert (got[4].user_id_clean, got[4].bounty_amount_clean) == (-1, 100)
    assert got[6].post_id_clean == -1 and got[7].vote_type_id_clean == -1
    assert got[12].bounty_amount_clean == 0
    assert got[11].user_id_clean == -1 and got[11].creation_date_str == "2023-04-30"
    assert {r.rank for r in got.values()} == {1}


def test_bounty_median_is_per_slice(raw):
    _, votes = raw
    cleaned = {(r.source_year, r.id): r for r in clean_votes(votes).collect()}
    assert cleaned[(2023, 4)].bounty_amount_clean == 100
    assert cleaned[(2022, 12)].bounty_amount_clean == 0


def test_gold_rows(raw):
    posts, votes = raw
    gold = vote_stats(silver_posts_frame(posts), silver_votes_frame(votes), year=None)
    got = sorted(
        (r.post_id, r.post_type, r.year, r.month, r.upvotes, r.downvotes, r.total_votes, r.score, r.upvote_pct, r.downvote_pct)
        for r in gold.collect()
    )
    assert got == [
        (10, "Question", 2022, 2, 0, 0, 1, 5, 0.0, 0.0),
        (10, "Question", 2023, 1, 2, 0, 3, 7, 0.667, 0.0),
        (10, "Question", 2023, 2, 0, 1, 2, 4, 0.0, 0.5),
        (11, "Other", 2023, 4, 0, 0, 1, None, 0.0, 0.0),
    ]
    only_2023 = vote_stats(silver_posts_frame(posts), silver_votes_frame(votes))
    assert only_2023.count() == 3

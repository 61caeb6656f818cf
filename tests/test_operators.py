"""Generic operators and column functions, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import year_range
from strata.functions.math import ratio_half_up
from strata.functions.text import decode_utf8, snake_case, tag_array
from strata.operators.combine import change_report, upsert_rows
from strata.operators.latest import keep_latest
from strata.operators.stats import approx_median, approx_quantiles, lower_median
from strata.plans.common import load_stamp
from strata.sources.bronze import normalize_column_names


def half_up(n: int, d: int, places: int = 3) -> float:
    if d <= 0:
        return 0.0
    scaled = Fraction(n, d) * 10**places
    return float(int(scaled + Fraction(1, 2))) / 10**places


def test_ratio_rounds_half_up_exactly(spark):
    pairs = [(n, d) for d in range(0, 120) for n in range(0, d + 1)] + [(201, 400), (1, 2000), (3, 2000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.r for r in df.select("n", "d", ratio_half_up("n", "d").alias("r")).collect()}
    assert got[(201, 400)] == 0.503
    for (n, d), value in got.items():
        assert value == half_up(n, d), (n, d, value)


def test_keep_latest_ignores_row_order_and_partitioning(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        k = rng.randrange(200)
        rows.append((k, rng.choice([None, 1, 2, 3]), rng.choice([None, 5, 6]), rng.choice([None, b"a", b"\xff", b"a\x00"])))
    rows += rows[:500]  # exact repeats
    expected = {}
    for k, t, v, b in rows:
        key = tuple((0, 0) if x is None else (1, x) for x in (t, v, b))
        if k not in expected or key > expected[k][0]:
            expected[k] = (key, (k, t, v, b))
    want = sorted(v[1] for v in expected.values())
    for parts in (1, 3, 7):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k int, t int, v int, b binary").repartition(parts)
        got = sorted(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in keep_latest(df, ["k"], ["t", "v"]).collect())
        assert got == want


def test_lower_median_matches_brute_force(spark):
    rng = random.Random(11)
    rows, groups = [], {}
    for g in range(40):
        values = [rng.choice([None, 0, 50, 100, 150, 200, 500]) for _ in range(rng.randrange(1, 30))]
        groups[g] = [v for v in values if v is not None]
        rows += [(g, v) for v in values]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: (r["count"], r.median) for r in lower_median(df, "v", ["g"]).collect()}
    for g, values in groups.items():
        if not values:
            assert g not in got
            continue
        s = sorted(values)
        want = next(v for v in s if 2 * sum(1 for x in s if x <= v) >= len(s))
        assert got[g] == (len(values), want)


def test_approximate_median_and_quantiles_stay_within_rank_error(spark):
    rng = random.Random(3)
    values = [rng.randrange(10_000) for _ in range(20_000)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v long").repartition(5)
    s = sorted(values)
    n = len(s)
    med = approx_median(df, "v", ["g"], 0.1).collect()[0].median
    ranks = [i + 1 for i, x in enumerate(s) if x == med]
    assert any(int(0.4 * n) <= r <= -(-6 * n // 10) for r in ranks)
    q = approx_quantiles(df, "v", ["g"], {"p90": 0.9}, 0.01).collect()[0]
    ranks = [i + 1 for i, x in enumerate(s) if x == q.p90]
    assert q.rows == n and any(int(0.89 * n) <= r <= -(-91 * n // 100) for r in ranks)


def test_snake_case_names():
    assert snake_case("Id") == "id"
    assert snake_case("PostTypeId") == "post_type_id"
    assert snake_case("LastEditorUserId") == "last_editor_user_id"
    assert snake_case("last_edit_date") == "last_edit_date"
    assert snake_case(snake_case("OwnerDisplayName")) == "owner_display_name"


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "PostId int, post_id int")
    with pytest.raises(ValueError):
        normalize_column_names(df)


def test_utf8_repair_matches_python(spark):
    rng = random.Random(5)
    # Made-up byte strings, many of them deliberately invalid UTF-8.
    samples = [bytes(rng.randrange(256) for _ in range(rng.randrange(0, 12))) for _ in range(400)]
    samples += [b"caf\xc3\xa9", b"\xe2\x82", b"a\xed\xa0\x80b", b"\xf0\x9f\x98\x80", b"\xf4\x90\x80\x80", b"  Name  "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, b binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8("b").alias("s")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == s.decode("utf-8", "replace"), s


def test_tags_between_angle_brackets(spark):
    cases = {
        "<a><b-c>": ["a", "b-c"],
        "<a><a><>": ["a"],
        "<a<b>": ["a<b", "b"],
        "x>y": [],
        "<C#><c#>": ["C#", "c#"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.tags for r in df.select("t", tag_array("t").alias("tags")).collect()}
    for k, want in cases.items():
        assert sorted(got[k]) == sorted(want), k


def test_upsert_replaces_matches_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "m")], "k int, v string")
    got = sorted(upsert_rows(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [(r.k, r.v) for r in got] == [(1, "a"), (2, "B"), (3, "C"), (None, "m"), (None, "n")]


def test_change_report_labels(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (4, "d", 2.0)], "k int, v string, x double")
    new = spark.createDataFrame([(1, "a", None), (2, "b", 1.5), (3, "c", 0.0)], "k int, v string, x double")
    got = {r.k: r.change for r in change_report(new, old, ["k"]).collect()}
    assert got == {1: "same", 2: "update", 3: "insert", 4: "keep"}


def test_time_literals_do_not_depend_on_the_python_zone(spark):
    old = os.environ.get("TZ")
    os.environ["TZ"] = "America/Los_Angeles"
    time.tzset()
    try:
        df = spark.range(1).select(F.expr("make_timestamp(2023, 1, 1, 0, 0, 0)").alias("t"))
        row = df.select(year_range("t", 2023).alias("a"), year_range("t", 2022).alias("b")).collect()[0]
        assert (row.a, row.b) == (True, False)
        text = spark.range(1).select(F.date_format(load_stamp(dt.datetime(2024, 5, 1, 12)), "yyyy-MM-dd HH:mm").alias("s"))
        assert text.collect()[0].s == "2024-05-01 12:00"
    finally:
        os.environ["TZ"] = old or "UTC"
        time.tzset()

"""Properties on generated inputs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions.text import decode_utf8, snake_case, tag_array

NAMES = st.text(alphabet=st.sampled_from("abcXYZ019_"), min_size=1, max_size=12)


@given(NAMES)
def test_snake_case_is_idempotent_and_lower(name):
    once = snake_case(name)
    assert snake_case(once) == once
    assert once == once.lower()
    assert once.replace("_", "") == name.replace("_", "").lower()


def python_tags(text: str) -> set[str]:
    found = set()
    for i, ch in enumerate(text):
        if ch == "<":
            j = text.find(">", i + 1)
            if j > i + 1:
                found.add(text[i + 1 : j])
    return found


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from("<>ab-é"), max_size=10), min_size=1, max_size=40))
def test_tags_match_a_direct_scan(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: set(r.tags) for r in df.select("i", tag_array("t").alias("tags")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_tags(t), t


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=16), min_size=1, max_size=60))
def test_utf8_repair_matches_python_on_generated_bytes(spark, blobs):
    # Generated byte strings, mostly invalid UTF-8 on purpose.
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8("b").alias("s")).collect()}
    for i, b in enumerate(blobs):
        assert got[i] == b.decode("utf-8", "replace")
        assert not re.search("[\ud800-\udfff]", got[i])

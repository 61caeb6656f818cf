"""Personal data: formats against plain regular expressions, and identifiers found by their surroundings."""

import random
import re

from strata.llm.personal import KINDS, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(x) for x in value if x.isdigit()]
    doubled = [x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
        "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected(text: str | None) -> list[tuple[int, int, int]]:
    found = ((m, kind) for kind, regex in PLAIN.items() for m in re.finditer(regex, text or ""))
    return sorted((m.start(), KINDS.index(kind), m.end()) for m, kind in found if valid(kind, m.group()))


def test_formats_match_plain_expressions(spark):
    # Made-up values, glued together at random so that matches touch, overlap and fail.
    chance = random.Random(5)
    parts = ["a.b@c.de", "@", "x_y", ".", "-", " ", "é", "\n", "😀", "1.2.3.4", "256", "0001", "+4", "(12) 34", "4111 1111-11111111", "79927398713", "+", "99999999999999999999"]
    texts = ["".join(chance.choices(parts, k=12)) for _ in range(800)]
    texts += [None, ""]
    rows = [(i, x, 1, "v") for i, x in enumerate(texts)] + [(3, texts[3], 1, "v"), (None, texts[4], 1, "v")]
    found = personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, row int, value string")).collect()
    got = sorted(((x.doc_id is None, x.doc_id), [tuple(y) for y in x.spans if y.kind < len(PLAIN)]) for x in found if x.doc_id is not None)
    assert got == sorted(((i is None, i), expected(x)) for i, x, *_ in rows if i is not None)
    assert [[tuple(y) for y in x.spans if y.kind < len(PLAIN)] for x in found if x.doc_id is None] == [expected(texts[4])]
    assert all(x.n_card == sum(y.kind == KINDS.index("card") for y in x.spans) for x in found)


def test_long_runs_take_linear_time(spark):
    texts = ["1" * 500_000, "a-" * 500_000, "a" * 1_000_000, "1 " * 200_000, "+1(" * 90_000, "1." * 200_000 + "x", "a@b" + ".c" * 500_000]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {x.doc_id: [tuple(y) for y in x.spans if y.kind == KINDS.index("email")] for x in rows}
    assert {i: x for i, x in found.items() if x} == {6: [(0, 0, 1_000_003)]}


def test_surroundings_reveal_identifiers_of_unknown_format(spark):
    # Made-up support notes.
    texts = [f"please call me at +1 (202) 555-01{i} today" for i in range(10, 30)]
    texts += [f"Contact: user{i}@example.org" for i in range(20)]
    texts += ["please call me at 555-0199x7 today", "member 555-0199x7 wrote", "Contact: KX-40417", "in the year 2024 we met", "the year 2024 again"]
    texts += [f"built in the year {i}" for i in range(1900, 1990)]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    found = {x.doc_id: [texts[x.doc_id][y.start : y.end] for y in x.spans if KINDS[y.kind] == "identifier"] for x in rows}
    assert {i: x for i, x in found.items() if x} == {40: ["555-0199x7"], 41: ["555-0199x7"], 42: ["KX-40417"]}


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

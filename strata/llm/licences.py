"""Licence scan: phrases and identifier tags by one automaton, expressions by a shunting-yard parser.

One pass of an Aho-Corasick automaton over a text's normalised words finds every notice
phrase and every place of an identifier tag.  The expression after a tag, such as
``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, is parsed and evaluated for how
freely it lets the text be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = str.maketrans({chr(x): chr(x + 32) for x in range(ord("A"), ord("Z") + 1)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Phrases counted as places of a licence, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Further notice phrases; they add labels only.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
    "licensed under the apache license": "apache",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "european union public license": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "academic free license": "afl",
    "open software license": "osl",
    "artistic license": "artistic",
    "isc license": "isc",
    "zlib license": "zlib",
    "bsd license": "bsd",
    "sil open font license": "ofl",
    "gnu free documentation license": "gfdl",
    "open database license": "odbl",
    "open data commons attribution license": "odc-by",
    "public domain dedication and license": "pddl",
    "python software foundation license": "psf",
    "postgresql license": "postgresql",
    "microsoft public license": "ms-pl",
    "server side public license": "sspl",
    "business source license": "busl",
    "elastic license": "elastic",
    "do what the fuck you want to public license": "wtfpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "for non commercial use only": "non-commercial",
    "for research purposes only": "research-only",
    "proprietary and confidential": "proprietary",
}
# Families of licence identifiers; versions and variants follow after a hyphen.
FAMILIES = set(
    "0bsd afl agpl apache apsl artistic blueoak bsd bsl busl bzip2 cc-by cc-pddc cc0 cddl cecill cpl curl ecl elastic epl eupl fsfap ftl gfdl gpl hpnd "
    "icu ijg imagemagick intel ipl isc jasper json lgpl libpng libtiff licenseref lppl mit mpl ms-pl ms-rl mulanpsl ncsa odbl odc-by ofl openssl osl pddl "
    "php postgresql psf python qpl ruby sissl sleepycat sspl tcl ucb unicode unlicense upl vim w3c wtfpl x11 zlib zpl".split()
)
TAG = "spdx license identifier"
TAG_TEXT = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")
EXPRESSION = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
# How freely a licence lets a text be used, from 0 to 1, by the start of its label.
FREEDOM = {
    "all-rights-reserved": 0.0, "proprietary": 0.0, "research-only": 0.1, "non-commercial": 0.2, "sspl": 0.3, "busl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.3, "agpl": 0.4, "gpl": 0.5, "cc-by-sa": 0.6, "lgpl": 0.7, "mpl": 0.7, "epl": 0.7,
    "cc-by": 0.9, "apache": 0.9, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0,
}
UNKNOWN = 0.1
EXCEPTION = 0.2  # what an exception adds
STRENGTH = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    """Freedom of a label by its longest known start."""
    return max(((len(x), value) for x, value in FREEDOM.items() if label.startswith(x)), default=(0, UNKNOWN))[1]


def known(identifier: str) -> bool:
    """Whether a word names a licence: a family, alone or with a version or variant."""
    base = identifier.rstrip("+")
    return any(base[:at] in FAMILIES for at in [*(i for i, x in enumerate(base) if x == "-"), len(base)])


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licences named in a lower-case expression and its freedom; None when it is malformed.

    ``or`` lets the reader choose the freer side, ``and`` binds to both, and ``with`` adds an
    exception to a licence.  The expression ends before the first word that is neither.
    """
    values: list[tuple[str, float]] = []
    waiting: list[str] = []
    labels: list[str] = []
    expect_value = True

    def apply() -> None:
        operator, (_, right), (name, left) = waiting.pop(), values.pop(), values.pop()
        values.append((name, max(left, right) if operator == "or" else min(left, right) if operator == "and" else min(1.0, left + EXCEPTION)))

    for token in EXPRESSION.findall(expression):
        if token == "(" or token not in STRENGTH and token != ")":
            if not expect_value:
                break  # ordinary text follows the expression
            if token == "(":
                waiting.append(token)
                continue
            if not ("exception" in token if waiting and waiting[-1] == "with" else known(token)):
                if not values or waiting[-1] == "(":
                    return None
                waiting.pop()  # "MIT and more text": the operator is text, too
                expect_value = False
                break
            values.append((token, freedom(token)))
            if not (waiting and waiting[-1] == "with"):
                labels.append(token)
            expect_value = False
        elif expect_value:
            return None
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        else:
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[token]:
                apply()
            waiting.append(token)
            expect_value = True
    if expect_value or "(" in waiting:
        return None
    while waiting:
        apply()
    return labels, values[0][1]


def automaton() -> ahocorasick.Automaton:
    """Finds phrases in words that are joined, begun and ended by single spaces."""
    found = ahocorasick.Automaton()
    for phrase in {**PHRASES, **NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str, phrases: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    text = text.translate(UPPER) if not text.isascii() else text.lower()
    words = WORD.findall(text)
    line = f" {' '.join(words)} "
    found = [(end, phrase) for end, phrase in phrases.iter(line)]
    if not found:
        return len(words), 0, None, None, "", "", 0.0
    base = [(end - len(phrase) - 1, PHRASES[phrase]) for end, phrase in found if phrase in PHRASES]
    starts = [line.count(" ", 0, at + 1) - 1 for at in ((min(base)[0], max(base)[0]) if base else ())]
    base_labels = {label for _, label in base}
    labels = base_labels | {NOTICES[phrase] for _, phrase in found if phrase in NOTICES}
    # A notice binds as it stands; a shorter label that a longer one refines doesn't count twice.
    scores = [freedom(x) for x in labels if not any(y != x and y.startswith(x) for y in labels)]
    if any(phrase == TAG for _, phrase in found):
        for expression in TAG_TEXT.findall(text):
            if result := evaluate(expression):
                labels |= set(result[0])
                scores.append(result[1])
    return len(words), len(base), *(starts or (None, None)), ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(scores, default=0.0)


COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
SCHEMA = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    phrases = automaton()
    for batch in batches:
        found = pd.DataFrame([scan(x or "", phrases) for x in batch["text"]], columns=COLUMNS).astype({"first_word": "Int64", "last_word": "Int64"})
        found.insert(0, "doc_id", batch["doc_id"].astype("Int64").values)
        yield found


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence notices and identifiers of every row of ``documents`` (doc_id, text).

    Returns one row per input row: doc_id, n_words, n_base (places of PHRASES), first_word
    and last_word (the smallest and largest word at which one starts, from 0, or null),
    base_labels, labels (with those of further notices and of tagged expressions; both
    sorted and joined by commas) and score: how freely the strictest of its notices lets
    the text be used, from 0 (not at all, or no notice) to 1.  A null text counts as empty;
    malformed expressions add nothing; repeated rows return as often as they came; other
    columns are ignored.
    """
    return documents.select("doc_id", "text").mapInPandas(_scan_batches, SCHEMA)

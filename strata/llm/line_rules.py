"""Quality rules from line frequencies: drop lines a host repeats everywhere, reject what is left empty.

Menus, banners and footers are lines that many documents of one host share.  Each line is
normalised and hashed, the distinct documents holding it are counted per host, and lines
above the limits are removed.  A document that loses too much of its text is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
NUMBER = re.compile(r"[0-9]+")
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = (
    "doc_id bigint, text_key bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, line array<bigint>, size array<int>, places array<array<int>>"
)


def repeated_words(words: list[str]) -> int:
    """Words inside windows of eight words that occur twice or more, first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def line_hash(line: str) -> int:
    """Signed 64-bit hash of a line without regard to case, spacing and numbers; 0 without a word."""
    words = WORD.findall(line)
    if not words:
        return 0
    return xxhash.xxh64_intdigest(NUMBER.sub("0", " ".join(words).lower())) - (1 << 63)


def measure(text: str) -> tuple:
    """Measures of one text, then its distinct lines: hash, words, line numbers."""
    words = WORD.findall(text)
    numbered = [(i, x) for i, x in enumerate(text.split("\n")) if WORD.search(x)]
    filled = [x for _, x in numbered]
    lines: dict[int, tuple[int, list[int]]] = {}
    for place, line in numbered:
        key = line_hash(line)
        size, places = lines.get(key) or (0, [])
        lines[key] = (size + len(WORD.findall(line)), [*places, place])
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(filled) - len(set(filled)), repeated_words(words),
        list(lines), *([x[i] for x in lines.values()] for i in range(2)),
    )


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = pd.DataFrame([measure(x or "") for x in batch.pop("text")], columns=[*MEASURES, "line", "size", "places"])
        yield pd.concat([batch.reset_index(drop=True), found], axis=1)


def line_rules(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = 20,
    max_share: float = 0.01,
    min_words: int = 20,
    min_left: float = 0.4,
    max_repeated: float = 0.3,
) -> DataFrame:
    """Judge every document of ``documents`` (doc_id, text and a host column).

    A line is removed when it stands in more than ``max_documents`` documents of its host
    and in more than ``max_share`` of them, unless these are copies of one document, which
    are a matter of deduplication.  So the documents must also differ beyond the same limits
    in their other text: each set of lines that the host does not share counts once, if it
    makes up at least ``min_left`` of its document.  A document fails the base rules with
    fewer than ``min_words`` words or more than ``max_repeated`` of them in repeated
    windows.  It is depleted when removal leaves less than ``min_left`` of its words.

    Returns one row per input row: doc_id, text_key (hash of the text), host, the five
    measures, removed (numbers of its removed lines, from 0, or null), words_left, base_failed and kept.
    A null text counts as empty and fails; rows without a host form one host; repeated
    rows are judged alike; an empty table gives an empty result; other columns are ignored.
    """
    narrow = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(host).cast("string").alias("host"), "text")
    measured = stored(
        narrow.mapInPandas(_measure_batches, SCHEMA).withColumn("row", F.monotonically_increasing_id()), "lines-measured"
    )
    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"), F.explode(F.arrays_zip("line", "size", "places")).alias("x"))
    lines = lines.select("row", "host", "x.*")
    hosts = measured.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(F.count("*").alias("of_host"))
    shared = (
        lines.groupBy("host", "line").agg(F.count("*").alias("n"))
        .filter(F.col("n") > max_documents)
        .join(hosts, "host").filter(F.col("n") > max_share * F.col("of_host"))
        .select("host", "line", F.greatest(F.lit(max_documents), max_share * F.col("of_host")).alias("limit"))
    )
    shared = stored(shared, "lines-shared")
    held = stored(lines.join(shared.select("host", "line"), ["host", "line"]), "lines-held")
    own = (
        held.groupBy("row").agg(F.sum("size").alias("lost"), F.bit_xor("line").alias("shared_key"))
        .join(measured.select("row", "n_words", F.aggregate("line", F.lit(0).cast("bigint"), lambda x, y: x.bitwiseXOR(y)).alias("key")), "row")
        .filter(F.col("n_words") - F.col("lost") >= min_left * F.col("n_words"))
        .select("row", F.col("key").bitwiseXOR(F.col("shared_key")).alias("own"))
    )
    texts = held.join(own, "row").select("host", "line", "own").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
    common = shared.join(texts, ["host", "line"]).filter(F.col("texts") > F.col("limit"))
    removed = (
        held.join(stored(common.select("host", "line"), "lines-common"), ["host", "line"])
        .groupBy("row").agg(F.flatten(F.collect_list("places")).alias("removed"), F.sum("size").alias("lost"))
    )
    n = F.col("n_words")
    base_failed = (n < min_words) | (F.col("n_repeat_words") > max_repeated * n)
    return (
        measured.drop("line", "size", "places").join(removed, "row", "left").drop("row")
        .withColumn("words_left", n - F.coalesce("lost", F.lit(0))).drop("lost")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= min_left * n))
    )


def apply_line_rules(documents: DataFrame, **limits) -> DataFrame:
    """The documents that pass ``line_rules``, without the removed lines; same columns, ``n_chars`` follows."""
    verdicts = line_rules(documents, **limits).filter("kept").dropDuplicates(["doc_id", "text_key"])
    verdicts = verdicts.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("removed").alias("__removed"))
    mine = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    left = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cut = documents.join(verdicts, mine).withColumn("text", text)
    if "n_chars" in documents.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cut.select(documents.columns)

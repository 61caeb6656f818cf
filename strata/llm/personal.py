"""Personal data in texts: known formats, and identifiers that stand where these stand.

Mail addresses, network addresses, card and phone numbers are found by their format.  They
are the seeds of a search for identifiers of unknown format: the words before a value are a
pattern, and values and patterns form a graph.  A value is taken for personal data when
most other values behind its patterns are; it then counts for its patterns in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

# Each format starts where a run of its characters starts, or where the last match ended, so that
# long runs are read once.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Words with a digit: what an identifier of unknown format can be.
FORMATS_AND_WORDS = FORMATS | {"identifier": r"(?<![A-Za-z0-9._/-])(?=[A-Za-z._/-]*+[0-9])[A-Za-z0-9]++(?:[._/-][A-Za-z0-9]++)*+"}
KINDS = list(FORMATS_AND_WORDS)
LEAST_DIGITS = 4  # of an identifier of unknown format
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _matches(text: Column, kind: str) -> Column:
    """Every match of a format: the characters between it and the one before, its value, and the words before it."""
    regex = FORMATS_AND_WORDS[kind]
    words = lambda gap: F.lower(F.regexp_replace(F.regexp_extract(F.right(gap, F.lit(60)), r"(\S+[ \t]+)?\S+[ \t]*$", 0), "[0-9]+", "0"))
    row = lambda value, gap: F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"), value.alias("value"), words(gap).alias("before"))
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(regex), F.lit(0)), F.split(text, regex, -1), row)
    return F.filter(pairs, lambda x: x["value"].isNotNull())  # the text behind the last match


def _valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    kind = lambda name: F.col("kind") == KINDS.index(name)
    return (
        F.when(kind("email"), True).when(kind("ip"), F.col("value").rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"))
        .when(kind("card"), n.between(12, 19) & F.call_function("luhn_check", digits)).when(kind("phone"), n.between(9, 15))
        .otherwise(n >= LEAST_DIGITS)
    )


def _spans(found: DataFrame) -> DataFrame:
    """Valid matches with their place in the text; words with a digit only where no known format matches."""
    rows = found.select("row", F.posexplode("matches").alias("at", "match")).select("row", "at", "match.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).filter(_valid())
    known = F.col("kind") < len(FORMATS)
    before, after = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))
    reach, following = F.max(F.when(known, F.col("end"))).over(before), F.min(F.when(known, F.col("start"))).over(after)
    placed = placed.withColumns({"known": known, "reach": F.coalesce(reach, F.lit(0)), "following": F.coalesce(following, F.col("end"))})
    return placed.filter("known OR (reach <= start AND following >= end)").select("row", "kind", "start", "end", F.lower("value").alias("value"), "before", "known")


def discovered(spans: DataFrame, rounds: int = 3, least_share: float = 0.6, prior: float = 2.0) -> DataFrame:
    """Values of unknown format that are personal data by their patterns, as a table of ``value``.

    A value's patterns are the last two words before it, in any text, and the last one alone if
    it is a label such as "tel:"; single words as "the" stand before anything.  Its score is the number of other known values behind these patterns over all other values
    there plus ``prior``; so three known ones are needed at least.
    """
    words = F.trim("before")
    patterns = F.array_compact(F.array(F.when(words.rlike(r"\s"), words), F.when(words.rlike(r"\p{L}\S*[^\p{L}\s.,]$"), F.substring_index(words, " ", -1))))
    links = spans.select("value", "known", F.explode(patterns).alias("pattern"))
    links = stored(links.groupBy("pattern", "value").agg(F.max("known").alias("known")), "pattern-links")
    for _ in range(rounds):
        sums = links.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("known").alias("n_known"))
        asked = links.filter("NOT known").join(sums, "pattern").groupBy("value")
        scores = asked.agg((F.sum("n_known") / (F.sum(F.col("n") - 1) + prior)).alias("score"))
        new = scores.filter(F.col("score") >= least_share).select("value", F.lit(True).alias("new"))
        links = stored(links.join(new, "value", "left").select("pattern", "value", (F.col("known") | F.coalesce("new", F.lit(False))).alias("known")), "pattern-links")
    return links.filter("known").select("value").distinct()


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in the texts of ``documents`` (doc_id, text).

    Returns one row per input row: doc_id, the number of mail addresses, network addresses,
    card and phone numbers (n_email, n_ip, n_card, n_phone), n_identifier for values found by
    their surroundings, and ``spans``, an array of start, kind and end (exclusive), in code
    points, by start and then kind; kinds are places in ``KINDS``.

    A null text counts as empty; rows without doc_id and repeated rows return as they came;
    an empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    matches = F.concat(*(_matches(text, kind) for kind in KINDS))
    # Stored at once, as the row numbers would differ if it were computed again.
    found = stored(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), matches.alias("matches")), "personal-matches")
    spans = stored(_spans(found), "personal-spans")
    values = discovered(spans)
    taken = spans.filter("known").unionByName(spans.filter("NOT known").join(values, "value", "left_semi"))
    counts = [F.count_if(F.col("kind") == i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    rows = taken.groupBy("row").agg(*counts, F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast(rows.schema["spans"].dataType)
    return found.select("doc_id", "row").join(rows, "row", "left").select(
        "doc_id", *(F.coalesce(f"n_{kind}", F.lit(0)).cast("bigint").alias(f"n_{kind}") for kind in KINDS), F.coalesce("spans", none).alias("spans")
    )


def span_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")

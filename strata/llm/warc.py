"""Web archives: write captures as WARC records, read archives back and assemble their transactions.

A capture is three records: the request, the response (or a revisit, when an equal payload
is archived already) and metadata.  Request and metadata name the response in their
WARC-Concurrent-To header; reading joins them through it into one nested row per capture.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000


def _record_id(kind: str, page_id: Column, digest: Column) -> Column:
    """A record's id, the same whenever it is computed."""
    name = F.md5(F.concat_ws(" ", F.lit(kind), page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the two line ends that close it; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{END}{name}: "), value) for name, value in headers]
    return F.concat(F.concat_ws("", F.lit("WARC/1.1"), *lines, F.lit(f"{END}Content-Length: "), F.octet_length(block)), F.lit(END + END), block)


def first_captures(pages: DataFrame, least: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Per payload of at least ``least`` bytes held by several pages: digest and the largest page_id."""
    large = pages.filter(F.octet_length("html") >= least).groupBy(F.sha1("html").alias("payload_digest"))
    return large.agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")


def write_archives(pages: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files below ``path``, one capture per row.

    The payload is the html in UTF-8.  Of captures with equal payloads of at least 1000
    bytes, the one with the largest page_id is the response and the others revisit it.  A
    null html is an empty payload; a null page_id never is the response others revisit
    unless all are null; a null url is archived as "urn:unknown"; an empty table writes no
    record.  ``records_per_file`` captures at most go to a file, as readers take whole files.
    """
    digest, page_id = F.col("payload_digest"), F.col("page_id")
    filled = pages.select("page_id", F.coalesce("url", F.lit("urn:unknown")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = filled.withColumn("payload_digest", F.sha1("html")).join(stored(first_captures(filled), "payloads"), "payload_digest", "left")
    revisits = F.col("first_id").isNotNull() & ~page_id.eqNullSafe(F.col("first_id"))
    response = _record_id("response", page_id, digest)
    target = F.regexp_replace("url", r"[\r\n]", "")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("html"), F.lit(END + END))
    common = [("WARC-Date", F.lit("2024-01-01T00:00:00Z")), ("WARC-Target-URI", target)]
    captures = F.concat_ws(
        END + END,
        _record(
            [("WARC-Type", F.lit("request")), ("WARC-Record-ID", _record_id("request", page_id, digest)), *common,
             ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/http; msgtype=request"))],
            F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{END}{END}")),
        ),
        _record(
            [("WARC-Type", F.when(revisits, "revisit").otherwise("response")), ("WARC-Record-ID", response), *common,
             ("WARC-Profile", F.when(revisits, REVISIT_PROFILE)), ("WARC-Refers-To", F.when(revisits, _record_id("response", F.col("first_id"), digest))),
             ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)), ("Content-Type", F.lit("application/http; msgtype=response"))],
            F.when(revisits, head).otherwise(F.concat(head, F.col("html"))),
        ),
        _record(
            [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _record_id("metadata", page_id, digest)), *common,
             ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/warc-fields"))],
            F.concat_ws("", F.concat(F.lit("page-id: "), page_id.cast("string"), F.lit(END))),
        ),
    )
    rows.select(captures.alias("value")).write.option("lineSep", END + END).option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive file."""
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").strip().split(END)[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers.get("content-length", 0))
        yield headers, content[end + 4 : at]
        at += 4


RECORDS = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary"
)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in head.decode("utf-8", "replace").split(END))
    return {name.strip().lower(): value.strip() for name, sep, value in pairs if sep}


def _record_row(headers: dict[str, str], block: bytes) -> tuple:
    """A record as a row of RECORDS; a response's digest and size are those of its payload as read."""
    kind, payload, digest, size = headers.get("warc-type"), None, None, None
    head, _, body = block.partition(b"\r\n\r\n") if "http" in headers.get("content-type", "") else (block, b"", b"")
    fields = _fields(head)
    if kind == "response":
        payload, digest, size = body, hashlib.sha1(body).hexdigest(), len(body)
    elif kind == "revisit":
        digest, size = headers.get("warc-payload-digest", "").rpartition(":")[2], int(fields.get("content-length", 0))
    ids = (headers.get(x) for x in ("warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri"))
    return kind, *ids, digest, size, fields, payload


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block in parse_records(content):
                rows.append(_record_row(headers, block))
                if len(rows) == 3000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files below ``path``."""
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(_read_batches, RECORDS)


def assemble(records: DataFrame, payloads: bool = True) -> DataFrame:
    """One nested row per capture: its response (or revisit), request and metadata records.

    Records belong together through the record they are concurrent to.  A part that is
    missing is null; records written twice count once; a request or metadata record whose
    response is not there still makes a row.  Without ``payloads``, bodies are left out.
    """
    columns = [x for x in records.columns if payloads or x != "payload"]
    of = {"response": ["response", "revisit"], "request": ["request"], "metadata": ["metadata"]}
    parts = [F.first(F.when(F.col("type").isin(kinds), F.struct(*columns)), ignorenulls=True).alias(name) for name, kinds in of.items()]
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(*parts)


def captured_pages(captures: DataFrame) -> DataFrame:
    """Page-level view of assembled captures: sizes, digests and what each revisit refers to.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the page_id of
    the response that a revisit names; null for responses.
    """
    rows = captures.select(
        F.col("metadata.fields")["page-id"].cast("bigint").alias("page_id"), F.col("response.payload_bytes"), F.col("response.payload_digest"),
        F.col("response.type").alias("record_type"), F.col("response.record_id"), F.col("response.refers_to").alias("refers_id"),
    )
    rows = stored(rows, "captures")
    named = rows.filter("refers_id IS NOT NULL").select(F.col("refers_id").alias("record_id")).distinct()
    named = stored(rows.join(named, "record_id", "left_semi").select(F.col("record_id").alias("refers_id"), F.col("page_id").alias("refers_to")), "captures-named")
    return rows.drop("record_id").join(named, "refers_id", "left").drop("refers_id")

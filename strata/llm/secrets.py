"""Secret scan that looks through layers of encoding.

A worklist starts with the text itself.  Each layer is searched for secrets and for encoded
runs (URL escapes, Unicode escapes, base64, compressed data); what a run decodes to is a
new layer, until nothing new appears.  Below one run of the text each layer counts once, so
no chain of encodings goes in circles.  A secret in a decoded layer is reported at every
encoded run of the text that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex"]

# Runs start after white space or the escape sign, so a long word is tried once, not from each letter.
URL_RUN = re.compile(r"(?<![^\s%])[^\s%]*(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
UNICODE_RUN = re.compile(r"(?<![^\s\\])[^\s\\]*(?:\\u[0-9A-Fa-f]{4}[^\s\\]*)+")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# A run that goes on over further lines, each of which holds nothing else.
WRAPPED_RUN = re.compile(r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++(?=[\x20\t]*+(?:[\r\n="']|\Z)))++={0,2}""")
# Bytes to which one run may inflate; a run that holds more is reported as base64-cut/unread.
MAX_INFLATED = 1 << 26


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret that stands openly in a text."""
    found = []
    lower = text.lower()
    if any(x in lower for x in ASSIGN_WORDS):
        found += [("assign", *x.span()) for x in ASSIGN.finditer(text) if len(x[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *x.span()) for x in ACCESS.finditer(text)]
    return found + [("hex", *x.span()) for x in HEX.finditer(text)]


def inflate(data: bytes) -> tuple[bytes, bool] | None:
    """Content of gzip or zlib data and whether it is whole; None for other data."""
    if data[:2] != b"\x1f\x8b" and not (len(data) > 2 and data[0] == 0x78 and (data[0] << 8 | data[1]) % 31 == 0):
        return None
    parts, room = [], MAX_INFLATED
    while True:  # gzip files may hold several streams
        stream = zlib.decompressobj(47)
        try:
            parts.append(stream.decompress(data, room))
        except zlib.error:
            return (b"".join(parts), False) if any(parts) else None
        room, data = room - len(parts[-1]), stream.unused_data
        if not stream.eof or data[:2] != b"\x1f\x8b" or room <= 0:
            whole = stream.eof and data[:2] != b"\x1f\x8b"
            return (b"".join(parts), whole) if whole or any(parts) else None


def decoded(run: str) -> bytes:
    """What a base64 run (either alphabet, padded or not, on one line or several) stands for."""
    body = "".join(run.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    body = body[: len(body) - (len(body) % 4 == 1)]  # a single last letter stands for no byte
    return base64.b64decode(body + "=" * (-len(body) % 4))


def readable(data: bytes) -> tuple[list[str], bool]:
    """Decoded data as text after undoing any compression, and whether it is whole.

    Secrets are ASCII, so bytes that are no UTF-8 are read as Latin-1, and UTF-16 is read by
    leaving out its zero bytes.
    """
    whole, seen = True, set()
    while data not in seen and (content := inflate(data)) is not None:
        seen.add(data)
        data, whole = content[0], whole and content[1]
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return [text, text.replace("\0", "")] if "\0" in text else [text], whole


def layers_in(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Encoding, start, end and content of every encoded run of a text."""
    if "%" in text:
        for run in URL_RUN.finditer(text):
            yield "url", *run.span(), unquote_to_bytes(run[0]).decode("utf-8", "replace")
    if "\\u" in text:
        for run in UNICODE_RUN.finditer(text):
            units = UNICODE.sub(lambda x: chr(int(x[1], 16)), run[0])
            yield "unicode", *run.span(), units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    wrapped = 0  # end of the last run over several lines
    blocks = WRAPPED_RUN.finditer(text) if "\n" in text else iter(())
    block = next(blocks, None)
    for run in BASE64_RUN.finditer(text):
        while block and block.start() <= run.start():
            contents, whole = readable(decoded(block[0]))
            for content in contents:
                yield "base64" if whole else "base64-cut", *block.span(), content
            wrapped, block = block.end(), next(blocks, None)
        contents, whole = readable(decoded(run[0]))
        if whole or run.start() >= wrapped:  # one line of compressed data is never whole
            for content in contents:
                yield "base64" if whole else "base64-cut", *run.span(), content


def hidden(content: str, name: str, scanned: dict[str, tuple]) -> Iterator[tuple[str, Counter]]:
    """Encodings and secrets of every layer below an encoded run; ``scanned`` keeps what is known of each content."""
    todo, seen = [(f"{name}/", content)], set()
    while todo:
        chain, content = todo.pop()
        if content in seen:
            continue
        seen.add(content)
        if content not in scanned:
            secrets = Counter((kind, content[first:last]) for kind, first, last in secrets_in(content))
            scanned[content] = secrets, [(inner, more) for inner, _, _, more in layers_in(content)]
        secrets, layers = scanned[content]
        if chain.endswith("base64-cut/"):
            secrets = secrets + Counter([("unread", "")])
        yield chain, secrets
        todo += [(f"{chain}{inner}/", more) for inner, more in layers]


def spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text; those inside encoded runs carry the encodings, as in base64/assign."""
    found: dict[tuple[str, int, int], None] = dict.fromkeys(secrets_in(text))
    scanned: dict[str, tuple] = {}
    wrapped = 0  # end of the last run over several lines that holds a secret
    for name, start, end, content in layers_in(text):
        if name == "base64" and end <= wrapped and "\n" not in text[start:end]:
            continue
        known = None
        for chain, secrets in hidden(content, name, scanned):
            if secrets and known is None:  # an escape elsewhere in a run leaves its open secrets as they are
                known = Counter((kind, text[start + first : start + last]) for kind, first, last in secrets_in(text[start:end]))
            for kind, _ in secrets - known if secrets else ():
                found[f"{chain}{kind}", start, end] = None
                if name.startswith("base64") and "\n" in text[start:end]:
                    wrapped = end
    order = {x: i for i, x in enumerate(KINDS)}
    return sorted(found, key=lambda x: (x[1], order.get(x[0], len(order)), x[0], x[2]))


def _joined(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def report(text: str) -> tuple:
    """Counts of open secrets by kind, the hash of their spans, and all spans."""
    found = spans(text)
    base = [x for x in found if x[0] in KINDS]
    counts = [sum(x[0] == kind for x in base) for kind in KINDS]
    return *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(found)


COLUMNS = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]


def _report_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = pd.DataFrame([report(x or "") for x in batch["text"]], columns=COLUMNS)
        found.insert(0, "doc_id", batch["doc_id"].astype("Int64").values)
        yield found


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every row of ``documents`` (doc_id, text).

    Returns one row per input row: doc_id, n_assign, n_access and n_hex (open secrets by
    kind), base_sha256 (hash of their spans) and spans, all as kind:start:end in code
    points with the end excluded, by start and kind, joined by commas.  A null text counts
    as empty; repeated rows return as often as they came; other columns are ignored.
    """
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInPandas(_report_batches, schema)

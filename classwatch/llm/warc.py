"""WARC derivatives: metadata and plain-text records for archived responses.

Each response record gives a ``metadata`` record with what its headers and markup say
(status, every HTTP header, title, language, links) and, if it is text, a ``conversion``
record with its plain text. Both name the response in WARC-Refers-To, keep its URI, date
and payload digest, and have digests of their own, so a derivative can be traced to the
bytes that it came from. The conversion also stands in the metadata record, which links
all three.

Record ids are made from the response's id, so a repeated run gives the same records and
repeated rows give equal ones. A null or malformed response counts as one with an empty
body. Responses that aren't text, and those with an unknown encoding, have no conversion.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classwatch.llm.markup import CLOSE, OPEN, RAW_TEXT, TEXT, attributes, decoded, tokens

CRLF = "\r\n"
FOLD = re.compile(r"\r\n[ \t]+")
CHUNK = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
#: Elements whose content isn't shown, and those that begin and end a line.
HIDDEN = frozenset("script style head noscript template".split())
BREAKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section nav header footer blockquote pre title".split())
LANGUAGE = re.compile(r"[\w-]+")
CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w-]+)")

COLUMNS = (
    "source_id string, record_id string, warc_type string, refers_to string, target_uri string, "
    "block_digest string, content_length long, record string"
)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def unchunked(body: bytes) -> bytes:
    """Join the parts of a chunked body; what isn't chunked stays as it is."""
    parts, at = [], 0
    while (m := CHUNK.match(body, at)) and (size := int(m[1], 16)):
        parts.append(body[m.end() : m.end() + size])
        at = m.end() + size + 2
    return b"".join(parts) if parts else body


def http_parts(content: bytes) -> tuple[str, list[tuple[str, str]], bytes | None]:
    """Status line, headers with lower-case names, and the decoded body (None if it can't be decoded)."""
    head, _, body = content.partition(b"\r\n\r\n")
    first, *lines = FOLD.sub(" ", head.decode("latin-1")).split(CRLF)
    if not first.startswith("HTTP/"):
        return "", [], b""
    fields = [(k.strip().lower(), v.strip()) for k, found, v in (x.partition(":") for x in lines) if found]
    headers = dict(fields)
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = unchunked(body)
    packed = headers.get("content-encoding", "identity").lower()
    try:
        if packed in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif packed == "deflate":
            body = zlib.decompress(body)
        elif packed not in ("identity", ""):
            return first, fields, None
    except (OSError, EOFError, zlib.error):
        return first, fields, None
    return first, fields, body


def read_page(page: str) -> tuple[str, str, str, list[str]]:
    """The visible text of a page, one line per block, its title, its language and its links."""
    parts, hidden, title, heading, language, links = [], None, None, "", "", []
    for kind, name, text in tokens(page):
        if kind == RAW_TEXT:
            parts.append(" " if name in ("!", "script", "style") else text)
            heading = text if name == "title" else heading
            continue
        if kind == TEXT:
            parts.append(text)
            continue
        if kind == OPEN and name == "a":
            links += [v for k, v in attributes(text).items() if k == "href"]
        elif kind == OPEN and name == "html" and not language:
            found = attributes(text)
            language = found.get("lang") or found.get("xml:lang", "")
        elif kind == CLOSE and name == "title" and title is None:
            title = decoded(heading)
        if name in BREAKS:
            parts.append("\n")
        elif name in HIDDEN:
            if kind == OPEN:
                hidden = hidden or (name, len(parts))
            elif hidden and hidden[0] == name:
                parts[hidden[1] :] = [" "]
                hidden = None
    lines = (" ".join(line.split()) for line in decoded("".join(parts)).split("\n"))
    shown = "\n".join(filter(None, lines))
    tag = LANGUAGE.match(language)
    return shown, title or "", tag[0] if tag else "", links


def one_line(value: str) -> str:
    return " ".join(value.split())


def record(kind: str, response: dict, content_type: str, block: str) -> dict:
    """One record with its headers, as a row of ``COLUMNS``."""
    source = response["record_id"] or ""
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
    raw = block.encode("utf-8", "replace")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Refers-To": source,
        "WARC-Target-URI": one_line(response["target_uri"] or ""),
        "WARC-Date": response["date"] or "",
        "WARC-Block-Digest": digest(raw),
        "Content-Type": content_type,
        "Content-Length": str(len(raw)),
    }
    head = CRLF.join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v)])
    return {
        "source_id": response["record_id"],
        "record_id": name,
        "warc_type": kind,
        "refers_to": response["record_id"],
        "target_uri": response["target_uri"],
        "block_digest": headers["WARC-Block-Digest"],
        "content_length": len(raw),
        "record": f"{head}{CRLF}{CRLF}{raw.decode()}",
    }


def derive(response: dict) -> list[dict]:
    """The metadata record of a response and, if it is text, its conversion."""
    status, headers, body = http_parts(response["content"] or b"")
    kind = dict(headers).get("content-type", "")
    textual = body is not None and ("html" in kind or kind.startswith("text/") or not kind)
    page, made, title, language, links = "", [], "", "", []
    if textual:
        charset = CHARSET.search(kind) or CHARSET.search(body[:1024].decode("latin-1"))
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            page = body.decode("utf-8", "replace")
        marked = "html" in kind or not kind
        shown, title, language, links = read_page(page)
        made.append(record("conversion", response, "text/plain; charset=utf-8", shown if marked else page))
    fields = [
        ("source-status", status),
        ("source-payload-digest", response["payload_digest"] or digest(body or b"")),
        *((f"source-{one_line(k)}", v) for k, v in headers),
        ("title", title),
        ("language", language),
        *(("conversion", x["record_id"]) for x in made),
    ]
    base = response["target_uri"] or ""
    for link in dict.fromkeys(links):
        try:
            fields.append(("outlink", urljoin(base, link)))
        except ValueError:
            fields.append(("outlink", link))
    # a header may be sent without a value; other fields without one say nothing
    block = "".join(f"{k}: {one_line(v)}{CRLF}" for k, v in fields if v or (status and k.startswith("source-")))
    return [record("metadata", response, "application/warc-fields", block), *made]


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records for rows (record_id, target_uri, date, payload_digest, content).

    ``content`` is the block of the response record: the HTTP message as it was received.
    """
    plain = ["record_id", "target_uri", "date", "payload_digest"]
    source = responses.select(*[F.col(c).cast("string") for c in plain], F.col("content").cast("binary"))
    names = [x.split()[0] for x in COLUMNS.split(", ")]
    types = pa.schema([(n, pa.int64() if n == "content_length" else pa.string()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = [x for r in batch.slice(start, 500).to_pylist() for x in derive(r)]
                yield pa.RecordBatch.from_pylist(rows, schema=types)

    return source.mapInArrow(run, COLUMNS)


def save(records: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Write records as WARC files to a new folder, one file per partition."""
    ended = records.select(F.concat("record", F.lit(CRLF)).alias("value"))
    ended.write.mode("errorifexists").option("lineSep", CRLF).option("compression", compression or "none").text(path)

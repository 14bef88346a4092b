"""Derive metadata and plain-text records from the HTTP responses of a crawl.

Each response gives a ``metadata`` record with its status, header lines and links and,
if it is a readable page or text, a ``conversion`` record with its text. Both refer to the
response and keep its address, time and payload digest. ``write_records`` stores them as WARC files.
"""

from __future__ import annotations

import base64
import codecs
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.markup import declared_charset, text_and_links
from logwarden.llm.tables import let

HEAD_END = re.compile(rb"\r?\n\r?\n")
CHARSET = re.compile(r";\s*charset\s*=\s*[\"']?([^\s\"';]+)", re.I)
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
#: The characters that Unicode calls white space.
WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

DERIVED = ("warc_type string, http_status int, http_headers array<string>, links array<string>, text string, "
           "payload_digest string")


def _unchunk(body: bytes) -> bytes:
    """The body behind the chunked transfer coding."""
    out, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        n, at = int(size[1], 16), size.end()
        if n == 0:
            return b"".join(out)
        if body[at + n: at + n + 2] != b"\r\n":
            break
        out.append(body[at: at + n])
        at += n + 2
    raise ValueError("damaged chunks")


def decoded_body(body: bytes, codings: list[str]) -> bytes | None:
    """``body`` with its codings undone, last first; None if one is unknown or the body is damaged."""
    try:
        for coding in reversed(codings):
            if coding == "chunked":
                body = _unchunk(body)
            elif coding in ("gzip", "x-gzip"):
                body = gzip.decompress(body) if body else body
            elif coding not in ("", "identity"):
                return None
    except (ValueError, OSError, EOFError, zlib.error):
        return None
    return body


def decoded_text(body: bytes, names: Iterator[str | None]) -> str:
    """``body`` in the first charset of ``names`` that exists, else UTF-8; bad bytes become U+FFFD."""
    for name in names:
        try:
            known = codecs.lookup(name.strip()).name if name else None
            if known in ("iso8859-1", "ascii", "cp1252"):
                # On the web these names mean windows-1252, whose five gaps are control characters.
                return re.sub("[\x80-\x9f]", lambda m: m[0].encode("latin-1").decode("cp1252", "ignore") or m[0],
                              body.decode("latin-1"))
            if known:
                return body.decode(known, "replace")
        except (LookupError, ValueError):
            continue
    return body.decode("utf-8", "replace")


def _charsets(content_type: str, body: bytes, is_page: bool) -> Iterator[str | None]:
    given = CHARSET.search(content_type)
    yield given and given[1]
    declared = declared_charset(body.decode("latin-1")) if is_page else None
    yield "utf-8" if declared and declared.lower().startswith("utf-16") else declared


def derive(payload: bytes | None) -> list[tuple]:
    """The metadata row of a response and, if it has readable text, its conversion row."""
    payload = payload or b""
    blank = HEAD_END.search(payload)
    head, body = (payload[: blank.start()], payload[blank.end():]) if blank else (payload, b"")
    first, *lines = [x.rstrip("\r") for x in head.decode("utf-8", "replace").split("\n")]
    status = re.match(r"HTTP/\S+\s+(\d{3})\b", first)
    fields: dict[str, list[str]] = {}
    for name, _, value in (x.partition(":") for x in lines):
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    codings = [x.strip().lower() for name in ("content-encoding", "transfer-encoding")
               for value in fields.get(name, []) for x in value.split(",")]
    kind = fields.get("content-type", [""])[0]
    media = kind.partition(";")[0].strip().lower()
    content = decoded_body(body, codings) if media in ("text/html", "text/plain") else None
    text, links = None, []
    if content:
        text = decoded_text(content, _charsets(kind, content, media == "text/html")).removeprefix("\uFEFF")
        if media == "text/html":
            text, links = text_and_links(text)
        text = WHITE.sub(" ", text).strip(" ")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    about = ("metadata", int(status[1]) if status else None, lines, links, None, digest)
    return [about] if text is None else [about, ("conversion", None, None, None, text, digest)]


def derive_records(responses: DataFrame) -> DataFrame:
    """One or two rows for each row of ``response_id, target_uri, captured_at, payload``; other columns are left out.

    ``payload`` is a response as received. A null or damaged one gives a metadata row without status,
    headers or links as far as they can't be read. Only HTML and plain text with a body
    that decodes have a conversion row; its text may be empty. Repeated responses give repeated rows.
    """
    kept = {"response_id": "refers_to", "target_uri": "target_uri", "captured_at": "captured_at"}
    schema = ", ".join(f"{new} {responses.schema[old].dataType.simpleString()}" for old, new in kept.items()) + ", " + DERIVED
    types = [pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string(), pa.string()]
    names = [*kept.values(), *[x.split()[0] for x in DERIVED.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 64):
                part = b.slice(at, 64)
                rows = [(k, *x) for k, payload in enumerate(part.column("payload")) for x in derive(payload.as_py())]
                places, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([*[part.column(c).take(pa.array(places)) for c in kept], *[
                    pa.array(c, t) for c, t in zip(columns, types)]], names)

    return responses.select(*kept, "payload").mapInArrow(run, schema)


def _urn(*parts: Column) -> Column:
    """A record id in the form of a UUID that depends on ``parts`` alone."""
    return let(F.md5(F.concat_ws(" ", *parts)), lambda h: F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[
        F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">")))


def write_records(derived: DataFrame, path: str) -> None:
    """Write derived rows as gzip-compressed WARC/1.1 files into the new folder ``path``.

    A metadata block lists the status, each header line as ``http-header`` and each link as ``outlink``.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    # A line break inside a link would end its field.
    each = lambda name, values: F.array_join(F.transform(values, lambda v: line(name, F.regexp_replace(v, r"[\r\n]+", " "))), "")
    block = F.coalesce("text", F.concat(F.coalesce(line("http-status", F.col("http_status").cast("string")), F.lit("")),
                                        each("http-header", F.col("http_headers")), each("outlink", F.col("links"))))
    of = F.coalesce(F.col("refers_to").cast("string"), F.lit(""))
    utc = F.to_utc_timestamp("captured_at", F.current_timezone())
    mime = F.when(F.col("warc_type") == "metadata", "application/warc-fields").otherwise("text/plain; charset=utf-8")
    fields = [("WARC-Type", F.col("warc_type")), ("WARC-Record-ID", _urn(of, "warc_type")), ("WARC-Refers-To", _urn(of)),
              ("WARC-Refers-To-Response", F.col("refers_to").cast("string")), ("WARC-Target-URI", F.col("target_uri")),
              ("WARC-Date", F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Source-Payload-Digest", F.col("payload_digest")),
              ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(F.col("block").cast("binary"), 256))),
              ("Content-Type", mime), ("Content-Length", F.octet_length("block").cast("string"))]
    record = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line(n, v), F.lit("")) for n, v in fields], F.lit("\r\n"),
                      F.col("block"), F.lit("\r\n"))
    derived.withColumn("block", block).select(record.alias("record")).write.text(path, compression="gzip", lineSep="\r\n")

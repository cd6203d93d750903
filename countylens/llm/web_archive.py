"""Derivatives of web-archive responses: a metadata and a plain-text record for each.

A response record holds an HTTP answer as it came over the network.  For each
one, two linked records are derived: ``metadata`` with the answer's status,
headers, links and the source's digests, and ``conversion`` with the page's text.
Both refer to the response by its id and repeat its target and date, and every
record carries a digest of its own block.  Record ids follow from the source's
id, so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylens.llm.html_text import page_blocks

VERSION = "WARC/1.1"
RECORDS_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
    "content_type string, block_digest string, source_headers map<string,string>, block string"
)
LINK = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9._-]+)", re.I)

CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
#: Bytes unpacked at a time.
PIECE = 1 << 16


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_id(source_id: str, record_type: str) -> str:
    """The id of a record derived from a source record."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type}:{source_id}')}>"


def join_chunks(body: bytes) -> bytes:
    """A body sent in chunks, without their sizes; what follows a damaged size stays as it is."""
    parts, at = [], 0
    while found := CHUNK_SIZE.match(body, at):
        size, at = int(found[1], 16), found.end()
        if not size:
            return b"".join(parts)
        parts.append(body[at : at + size])
        at += size
        at += 2 if body.startswith(b"\r\n", at) else int(body.startswith(b"\n", at))
    return b"".join([*parts, body[at:]])


def unpack(body: bytes, raw: bool) -> bytes:
    """A gzip body with all its members, a zlib or, if ``raw``, a bare deflate body, up to the first damaged byte.

    Archives often store pages unpacked under their old headers; those stay as they are.
    """
    zipped = body.startswith(b"\x1f\x8b")
    wrapped = zipped or len(body) > 1 and body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0
    if not wrapped and not raw:
        return body
    parts, at = [], 0
    member = zlib.decompressobj(47 if wrapped else -15)
    while at < len(body):
        piece, before = body[at : at + PIECE], member.copy()
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            if not wrapped and body.lstrip().startswith(b"<"):
                return body
            try:
                for byte in piece:
                    parts.append(before.decompress(bytes([byte])))
            except zlib.error:
                break
        at += len(piece) - len(member.unused_data)
        if member.eof:
            if not (zipped and body.startswith(b"\x1f\x8b", at)):
                break
            member = zlib.decompressobj(47)
    return b"".join(parts)


def read_answer(block: bytes) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers and decoded body of an HTTP answer.

    Chunks are joined and compressed bodies unpacked; a body that is damaged or in an unknown
    character set is read as far as it goes.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, found, value in (line.partition(":") for line in lines) if found]
    named = {name.lower(): value for name, value in headers}
    coding = [part.strip() for part in named.get("transfer-encoding", "").lower().split(",")]
    if "chunked" in coding:
        body = join_chunks(body)
    for name in [*coding, *(part.strip() for part in named.get("content-encoding", "").lower().split(","))]:
        if name in ("gzip", "x-gzip", "deflate"):
            body = unpack(body, name == "deflate")
    charset = CHARSET.search(named.get("content-type", "")) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return status, headers, body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return status, headers, body.decode("utf-8", "replace")


def derive(headers: dict[str, str], block: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    source_id = headers.get("WARC-Record-ID", "")
    ids = {kind: derived_id(source_id, kind) for kind in ("metadata", "conversion")}
    status, http_headers, body = read_answer(block)
    fields = [("http-status", status), *((f"http-{name.lower()}", value) for name, value in http_headers)]
    fields += [(f"source-{name[5:].lower()}", headers[name]) for name in ("WARC-Block-Digest", "WARC-Payload-Digest") if name in headers]
    fields += [("conversion", ids["conversion"]), *(("outlink", link.strip("\"'")) for link in LINK.findall(body))]
    one_line = lambda value: re.sub(r"[\r\n]+", " ", value)
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {one_line(value)}\r\n" for name, value in fields)),
        "conversion": ("text/plain; charset=utf-8", "\n".join(part["text"] for part in page_blocks(body))),
    }
    return [
        (ids[kind], kind, source_id, headers.get("WARC-Target-URI"), headers.get("WARC-Date"), content_type,
         digest(text.encode("utf-8", "replace")), list(headers.items()), text)
        for kind, (content_type, text) in blocks.items()
    ]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``headers`` (map of WARC headers) and ``block`` (binary).

    Rows of another record type than ``response`` are left out.  Missing headers
    and null blocks count as empty and still give both records; repeated rows
    give repeated records with equal ids.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS_SCHEMA.split(", ")]
        kinds = [pa.string()] * 7 + [pa.map_(pa.string(), pa.string()), pa.string()]
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = [
                    record
                    for headers, block in zip(part.column(0), part.column(1))
                    for record in derive({k: v for k, v in headers.as_py() or [] if v is not None}, block.as_py() or b"")
                ]
                columns = list(zip(*rows)) or [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    of_type = F.coalesce(F.element_at("headers", "WARC-Type"), F.lit("response"))
    return responses.where(of_type == "response").select("headers", "block").mapInArrow(convert, RECORDS_SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as compressed WARC files.

    A record ends with two line breaks, which is what the text writer puts
    after each row; it needs no more than the record's headers and block.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    text = F.concat(
        F.lit(f"{VERSION}\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")), F.coalesce(line("WARC-Target-URI", F.col("target_uri")), F.lit("")),
        F.coalesce(line("WARC-Date", F.col("warc_date")), F.lit("")), line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"),
    )
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)

"""Metadata of archived web pages, read from their HTML as browsers read it.

Titles, descriptions and links come from the page's tags only: what stands in
comments, scripts, styles and other raw text is passed over, whatever it looks
like.  Scripts do not run, so ``noscript`` content counts.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from countylens.llm.html_text import page_blocks
from countylens.sources.tables import table_path
from countylens.workspace import fresh_dir

#: Elements whose content is text without tags.
RAW_TEXT = {"script", "style", "xmp", "iframe", "noembed", "noframes", "textarea", "title"}
#: Elements with titles of their own, which are not the page's.
DRAWINGS = {"svg", "math"}

MARKUP = re.compile(r"<(?:(!--)|([!?]|/(?![A-Za-z]))|(/?)([A-Za-z][^\t\n\f\r />]*))")
COMMENT_END = re.compile(r"--!?>")
NAME = re.compile(r"[\t\n\f\r /]*([^\t\n\f\r />][^\t\n\f\r />=]*)[\t\n\f\r ]*(=?)[\t\n\f\r ]*")
UNQUOTED = re.compile(r"[^\t\n\f\r >]*")
TAG_END = re.compile(r"[\t\n\f\r /]*>")
IN_SCRIPT = re.compile(r"<!--|-->|<(/?)script(?=[\t\n\f\r />])", re.I)
#: A named reference in an attribute needs its semicolon before a letter, digit or equals sign.
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z][A-Za-z0-9]*+(?:;|(?!=))))")

PAGE = pa.struct([("title", pa.string()), ("description", pa.string()), ("links", pa.list_(pa.string()))])


def attribute_text(value: str) -> str:
    """An attribute's value with its character references decoded."""
    return REFERENCE.sub(lambda found: html5.get(found[1], found[0]) if found[1] else html.unescape(found[0]), value)


def attributes(page: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes that follow a tag's name, the first of each name, and where the tag ends; -1 if it never does."""
    found: dict[str, str] = {}
    while not (end := TAG_END.match(page, at)):
        name = NAME.match(page, at)
        if not name:
            return found, -1
        at, value = name.end(), ""
        if name[2] and page[at : at + 1] in ('"', "'"):
            close = page.find(page[at], at + 1)
            if close < 0:
                return found, -1
            value, at = page[at + 1 : close], close + 1
        elif name[2]:
            word = UNQUOTED.match(page, at)
            value, at = word[0], word.end()
        found.setdefault(name[1].lower(), value)
    return found, end.end()


def raw_text_end(page: str, at: int, name: str) -> int:
    """Where the closing tag of a raw-text element starts; the page's end without one.

    A script may hold a whole script element inside a comment of its own.
    """
    if name != "script":
        close = re.compile(rf"</{name}(?=[\t\n\f\r />])", re.I).search(page, at)
        return close.start() if close else len(page)
    commented = nested = False
    while found := IN_SCRIPT.search(page, at):
        at = found.end()
        if found[0] == "<!--":
            commented, at = True, at - (0 if commented else 2)  # its dashes may end it too
        elif found[0] == "-->":
            commented = nested = False
        elif found[1] and not nested:
            return found.start()
        else:
            nested = commented and not found[1]
    return len(page)


def tags(page: str) -> Iterator[tuple[str, dict[str, str], str]]:
    """Name, attributes and raw text of every opening tag; closing tags have a leading slash."""
    at, drawing = 0, 0
    while found := MARKUP.search(page, at):
        at = found.end()
        if found[1]:
            if page.startswith((">", "->"), at):
                at = page.index(">", at) + 1
                continue
            end = COMMENT_END.search(page, at)
            at = end.end() if end else len(page)
            continue
        if found[2]:
            end = page.find(">", at)
            at = end + 1 if end >= 0 else len(page)
            continue
        name = found[4].lower()
        named, at = attributes(page, at)
        if at < 0:
            return
        if name in DRAWINGS:
            closed = page[at - 2] == "/"
            drawing = max(0, drawing - 1) if found[3] else drawing + (not closed)
        if found[3]:
            continue
        if name == "plaintext":
            return
        if name == "title" and drawing:
            continue
        text = ""
        if name in RAW_TEXT:
            end = raw_text_end(page, at, name)
            text, at = page[at:end], end
        yield name, named, text


def read_page(page: str) -> dict[str, str | list[str] | None]:
    """Title, description and links of an HTML page."""
    title = described = None
    links = []
    for name, named, text in tags(page.replace("\r\n", "\n").replace("\r", "\n")):
        if name == "a" and "href" in named:
            links.append(attribute_text(named["href"]))
        elif name == "title" and title is None:
            title = " ".join(re.findall(r"[^\t\n\f\r ]+", html.unescape(text)))
        elif name == "meta" and described is None and attribute_text(named.get("name", "")).lower() == "description":
            described = named
    content = described.get("content") if described else None
    return {"title": title, "description": None if content is None else attribute_text(content), "links": links}


@F.arrow_udf(from_arrow_type(PAGE))
def page_metadata(body: pa.Array) -> pa.Array:
    return pa.array([None if page.as_py() is None else read_page(page.as_py()) for page in body], PAGE)


@F.arrow_udf(StringType())
def page_text(body: pa.Array) -> pa.Array:
    return pa.array([None if page.as_py() is None else "\n".join(part["text"] for part in page_blocks(page.as_py()))
                     for page in body], pa.string())


def header(name: str) -> Column:
    """Value of the first header of a name, in any case; null without one."""
    return F.get(F.filter("headers", lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def content_type() -> Column:
    return F.lower(F.btrim(F.substring_index(header("content-type"), ";", 1), F.lit(" \t")))


def html_body() -> Column:
    """The body of an HTML response, null for any other."""
    return F.when(content_type() == "text/html", F.col("body"))


def metadata_records(responses: DataFrame) -> DataFrame:
    """Each response without its body, with what its headers and its page say.

    Every row gives one record, repeated rows too.  Title, description and links
    are null unless the response is an HTML page with a body; an empty page has
    an empty list of links.
    """
    page = page_metadata(html_body())
    kept = [name for name in responses.columns if name != "body"]
    return responses.select(
        *kept, content_type().alias("content_type"), header("location").alias("location"),
        F.sha1("body").alias("body_sha1"), page.alias("page"),
    ).select(*kept, "content_type", "location", "body_sha1", "page.title", "page.description", "page.links")


def page_texts(responses: DataFrame) -> DataFrame:
    """``response_id`` and ``text`` of every HTML page and plain text, one block a line."""
    plain = F.when(content_type() == "text/plain", F.col("body"))
    texts = responses.select("response_id", F.coalesce(page_text(html_body()), plain).alias("text"))
    return texts.where(F.col("text").isNotNull())


def index_responses(responses: DataFrame, out_dir: str) -> DataFrame:
    """Write the metadata records and the page texts as two tables under ``out_dir``; return the records."""
    spark = responses.sparkSession
    page_texts(responses).write.parquet(os.path.join(out_dir, "texts"))
    records = metadata_records(responses)
    records.write.parquet(os.path.join(out_dir, "metadata"))
    return spark.read.schema(records.schema).parquet(os.path.join(out_dir, "metadata"))


def page_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata records of all archived responses."""
    columns = ["response_id", "target_uri", "fetched_at", "http_status", "headers", "body"]
    responses = spark.read.parquet(table_path(data_dir, "web_responses")).select(*columns)
    return index_responses(responses, fresh_dir(spark, "page-index"))

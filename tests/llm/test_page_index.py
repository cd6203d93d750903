"""What pages say about themselves; all pages are made up for the tests."""

from __future__ import annotations

import datetime
import hashlib

import pytest

from countylens.llm.page_index import index_responses, read_page

SCHEMA = ("response_id long, target_uri string, fetched_at timestamp, http_status int, "
          "headers array<struct<name: string, value: string>>, body string")


@pytest.mark.parametrize("page,links", [
    ("<a href=/a>x</a><A HREF='/b'>y</A><a title='a > b' href=\"/c\">", ["/a", "/b", "/c"]),
    ("<!-- <a href=no> --><a href=1><!--><a href=2><!---><a href=3><!-- --!><a href=4>", ["1", "2", "3", "4"]),
    ("<script>'<a href=no>'</script ><a href=1>", ["1"]),
    ("<script><!-- <script></script><a href=no> --></script><a href=1>", ["1"]),
    ("<script><!--></script><a href=1>", ["1"]),
    ("<style><a href=no></style><textarea><a href=no></textarea><noscript><a href=1></noscript>", ["1"]),
    ("<a><a href><a href=''><a href=1 href=2><a  href = 3 >", ["", "", "1", "3"]),
    ("<a href='?a=1&copy=2&amp;b&lt;&notin;&#233;&unknown;&copy'>", ["?a=1&copy=2&b<∉é&unknown;©"]),
    ("<abbr href=no></a href=no><? <a href=no><!x <a href=no></ <a href=no><a href=1>", ["1"]),
    ("<a href=1/><a/href=2><a href='3\r\n4'><a href='never closed>", ["1/", "2", "3\n4"]),
    ("1 < 2 <a href=1>< a href=no><plaintext><a href=no>", ["1"]),
    ("<a href=1><!-- open <a href=no>", ["1"]),
    ("", []),
])
def test_links(page, links):
    assert read_page(page)["links"] == links


@pytest.mark.parametrize("page,title,description", [
    ("<TITLE lang=en>\n Women&#8217;s <b>health\t</b> </TITLE><title>b</title>", "Women’s <b>health </b>", None),
    ("<svg><title>drawing</title></svg><title></title>", "", None),
    ("<!-- <title>no</title> --><META content='a &amp; b' name=Description /><meta name=description content=c>", None, "a & b"),
    ("<meta name=description><meta name=description content=c><title>open", "open", None),
])
def test_title_and_description(page, title, description):
    found = read_page(page)
    assert (found["title"], found["description"]) == (title, description)


def test_long_damaged_pages_take_linear_time():
    for part in ("<a href=", "<!--", "<script>", "<a '", "</", "&amp", "<svg ", "< "):
        read_page(part * 100_000)


def test_records_of_all_responses(spark, tmp_path):
    when = datetime.datetime(2026, 1, 1)
    page = "<title>Hours</title><p>Open today</p><a href=/>Home</a>"
    rows = [
        (1, "u", when, 200, [("CONTENT-type", " Text/HTML ; charset=x"), ("Content-Type", "text/plain")], page),
        (2, "u", when, 302, [("location", "/New"), ("Content-Type", "text/html")], None),
        (3, None, None, None, None, page),
        (4, "u", when, 200, [("Content-Type", "text/plain")], "a\nb"),
        (4, "u", when, 200, [("Content-Type", "text/plain")], "a\nb"),
    ]
    found = index_responses(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"))
    records = sorted((r.response_id, r.content_type, r.location, r.body_sha1, r.title, r.links) for r in found.collect() if r.response_id < 4)
    sha1 = hashlib.sha1(page.encode()).hexdigest()
    assert records == [(1, "text/html", None, sha1, "Hours", ["/"]), (2, "text/html", "/New", None, None, None),
                       (3, None, None, sha1, None, None)]
    assert found.count() == 5
    texts = {r.response_id: r.text for r in spark.read.parquet(str(tmp_path / "out" / "texts")).collect()}
    assert texts.keys() == {1, 4} and "Open today" in texts[1] and texts[4] == "a\nb"
    empty = index_responses(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert empty.count() == 0 and empty.columns == found.columns

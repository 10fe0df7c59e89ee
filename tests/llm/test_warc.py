"""Derived archive records: text extraction, links between records and exact bytes."""

from __future__ import annotations

import base64
import hashlib
import time
from html.parser import HTMLParser

from textpulse.llm import warc
from textpulse.llm.tables import corpus_table

PAGE = ('<!DOCTYPE html><html lang="en"><head><title>A &amp; B</title><style>p{}</style></head>'
        "<body><!-- note --><script>var t='</p>';</script><p>One  <b>two</b>&nbsp;3 &lt; 4"
        '<br>next<a href="/x?a=1&amp;b=2">link</a><a href=plain>more</a><script>open')


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    head, rest = data.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    headers = dict(line.split(": ", 1) for line in lines)
    size = int(headers["Content-Length"])
    assert rest[size:] == b"\r\n\r\n"
    return headers, rest[:size]


def test_text_and_fields():
    assert warc.plain_text(PAGE) == "One two 3 < 4\nnextlinkmore"
    assert warc.page_fields(PAGE) == ("title: A & B\r\nlanguage: en\r\noutlink: /x?a=1&b=2\r\n"
                                      "outlink: plain\r\n")


def test_head_ends_without_its_end_tag():
    head = '<title>A</title><meta name=d content="x > y"><style>p{}</style>'
    for page in (f"<html><head>{head}<body>One<p>two", f"<head>{head}<p>One</p>two",
                 f"{head}<p>One</p>two", f"<head>{head}</head><body><p>One</p>two"):
        assert warc.plain_text(page) == "One\ntwo"


def test_records_refer_to_their_response(spark):
    rows = [(1, "http://a.example/\r\nX: 1", PAGE, "x"), (2, None, None, "x"), (2, None, None, "x"),
            (None, "http://b.example/", "", "x"), (3, "http://c.example/", "<p>ü</p>" * 20000, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, block string")
    known = warc.with_record_ids(pages, "page_id", "url", "html")
    found = warc.derived_records(known, "page_id", "response_id", "url", "html").collect()
    assert len(found) == 2 * len(rows)
    for row in found:
        headers, block = read_record(bytes(row.record))
        assert block.decode() == row.block
        assert headers["WARC-Refers-To"] == row.refers_to and headers["WARC-Type"] == row.record_type
        assert headers["WARC-Block-Digest"] == \
            "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        page = next(html for key, _, html, _ in rows if key == row.page_id) or ""
        assert headers["WARC-Source-Payload-Digest"] == warc.digest(page.encode())
    assert len({r.refers_to for r in found}) == 4
    assert len({r.record_id for r in found}) == 8
    assert warc.derived_records(known.limit(0), "page_id", "response_id", "url",
                                "html").collect() == []


def test_captures_of_one_page_keep_their_own_dates_and_headers(spark):
    """The address in the headers is made up for the test."""
    rows = [(1, "2024-03-05T10:00:00Z", {"WARC-IP-Address": "192.0.2.1", "ETag": None}),
            (2, None, None)]
    pages = spark.createDataFrame([(i, "http://a.example/", "<p>x", d, h) for i, d, h in rows],
                                  "id int, url string, html string, at string, "
                                  "head map<string, string>")
    found = warc.derived_records(warc.with_record_ids(pages, "id", "url", "html"), "id",
                                 "response_id", "url", "html", date="at", headers="head").collect()
    assert len({r.refers_to for r in found}) == 2
    for row in found:
        headers, _ = read_record(bytes(row.record))
        assert headers.get("WARC-Refers-To-Date") == rows[row.id - 1][1]
        assert headers.get("WARC-Source-IP-Address") == ("192.0.2.1" if row.id == 1 else None)
        assert "WARC-Source-ETag" not in headers


class Words(HTMLParser):
    """Words outside of elements that a page doesn't show."""

    def __init__(self, page: str):
        super().__init__()
        self.hidden, self.words = 0, []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in HIDDEN_TAGS

    def handle_endtag(self, tag):
        self.hidden -= tag in HIDDEN_TAGS

    def handle_data(self, data):
        if not self.hidden:
            self.words += data.split()


HIDDEN_TAGS = {"script", "style", "noscript", "template", "title"}


def test_stored_pages_keep_the_words_of_a_plain_parser(spark, small_dir):
    pages = [r.html for r in corpus_table(spark, small_dir, "pages").collect() if r.html]
    assert pages
    for page in pages:
        joined = "".join(Words(page).words)
        assert "".join(warc.plain_text(page).split()) == joined


def test_time_grows_with_the_page_only():
    for part in ("<meta ", "<a ", "<title>", "<title", '<a href="', '<meta "', "<html ", "</"):
        page = part * (4_000_000 // len(part))
        start = time.perf_counter()
        warc.plain_text(page)
        warc.page_fields(page)
        assert time.perf_counter() - start < 20

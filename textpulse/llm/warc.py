"""Metadata and plain-text records derived from web archive responses.

Every response gives a ``metadata`` record (title, language, links) and a ``conversion`` record
(the page as plain text). Both name the response that they refer to and keep its address, date
and payload digest, so a text can be traced back to the archived page.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.tables import corpus_table

#: What a page doesn't show. The tags around the head may be left out, so its elements are listed.
#: No expression here looks beyond the next tag for an end that may be missing, or else it takes
#: all up to there, so the time grows with the page only.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)"
                    r"|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(?:meta|link|base)\b(?:[^<>\"']|\"[^<\"]*\"|'[^<']*')*>", re.I | re.S)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|"
                   r"blockquote|pre|title|main|aside|hr)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
TITLE = re.compile(r"<title\b[^<>]*>", re.I)
TITLE_END = re.compile(r"</title\s*>", re.I)
LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z0-9-]+)", re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'<>]+))", re.I)

RECORDS = ("array<struct<record_type:string,record_id:string,refers_to:string,"
           "headers:map<string,string>,block:string,record:binary>>")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """An identifier that depends only on what it names, so a rerun gives the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def plain_text(page: str) -> str:
    """Visible text of a page: blocks on lines of their own, single spaces, no empty lines. What
    looks like a tag but never ends is text."""
    shown = HIDDEN.sub(" ", page)
    last = shown.rfind(">") + 1
    text = html.unescape(TAG.sub("", BREAK.sub("\n", shown[:last])) + shown[last:])
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    """The text of the first title element; None if there is none or it never ends."""
    begin = TITLE.search(page)
    end = begin and TITLE_END.search(page, begin.end())
    return page[begin.end():end.start()] if end else None


def page_fields(page: str) -> str:
    """Title, language and links of a page, as ``name: value`` lines."""
    one_line = lambda value: " ".join(html.unescape(value).split())
    fields = [("title", title) for title in [page_title(page)] if title is not None]
    fields += [("language", m[1]) for m in [LANGUAGE.search(page)] if m]
    fields += [("outlink", a or b or c) for a, b, c in LINK.findall(page)]
    return "".join(f"{name}: {one_line(value)}\r\n" for name, value in fields)


def derive(response: str, address: str | None, date: str | None, payload: str | None,
           headers: dict[str, str] | None, created: str) -> list[dict]:
    """The metadata and the conversion record of one response; a null page counts as empty."""
    page = payload or ""
    source = {"WARC-Refers-To": response, "WARC-Target-URI": address,
              "WARC-Refers-To-Target-URI": address, "WARC-Refers-To-Date": date,
              "WARC-Source-Payload-Digest": digest(page.encode())}
    source |= {f"WARC-Source-{name.removeprefix('WARC-')}": value
               for name, value in (headers or {}).items()}
    source = {name: value for name, value in source.items() if value is not None}
    records = []
    for kind, media, block in (("metadata", "application/warc-fields", page_fields(page)),
                               ("conversion", "text/plain; charset=utf-8", plain_text(page))):
        data = block.encode()
        own = record_id(kind, response)
        described = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Date": created, **source,
                     "Content-Type": media, "WARC-Block-Digest": digest(data),
                     "Content-Length": str(len(data))}
        records.append({"record_type": kind, "record_id": own, "refers_to": response,
                        "headers": described, "block": block})
    return records


def record_bytes(headers: dict[str, str], block: str) -> bytes:
    """A record as it stands in an archive file. Line breaks in header values become spaces."""
    lines = [f"{name}: {' '.join(value.splitlines())}" for name, value in headers.items()]
    return ("\r\n".join(["WARC/1.1", *lines, "", ""]) + block + "\r\n\r\n").encode()


def derived_records(responses: DataFrame, key: str, record: str, address: str, payload: str,
                    date: str | None = None, headers: str | None = None) -> DataFrame:
    """Two rows per response: ``key``, ``record_type``, ``record_id``, ``refers_to``,
    ``headers``, ``block`` and ``record``, the bytes for an archive file.

    The arguments name the columns with the response's key, record identifier, address, page,
    date and own headers, a map whose entries are kept as ``WARC-Source-...``. What is null is
    left out of the records. Repeated responses give repeated records.
    """
    created = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    kind = pa.struct([("record_type", pa.string()), ("record_id", pa.string()),
                      ("refers_to", pa.string()), ("headers", pa.map_(pa.string(), pa.string())),
                      ("block", pa.string()), ("record", pa.binary())])

    @F.arrow_udf(RECORDS)
    def derived(*columns: pa.Array) -> pa.Array:
        rows = []
        for response, address, date, page, own in zip(*(c.to_pylist() for c in columns)):
            records = derive(response, address, date, page, dict(own or ()), created)
            rows.append([r | {"headers": list(r["headers"].items()),
                              "record": record_bytes(r["headers"], r["block"])} for r in records])
        return pa.array(rows, pa.list_(kind))

    dates = F.col(date).cast("string") if date else F.lit(None).cast("string")
    own = F.col(headers) if headers else F.lit(None).cast("map<string,string>")
    return responses.select(F.col(key), F.inline(derived(
        F.col(record), F.col(address), dates, F.col(payload), own)))


def with_record_ids(pages: DataFrame, key: str, address: str, payload: str,
                    record: str = "response_id") -> DataFrame:
    """Stored pages with the identifier of their response record, made from key, address and page,
    so captures of one page that differ in their key are told apart."""
    @F.arrow_udf("string")
    def identified(keys: pa.Array, addresses: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array([record_id("response", k.as_py(), a.as_py(),
                                   digest((p.as_py() or "").encode()))
                         for k, a, p in zip(keys, addresses, pages)], pa.string())

    return pages.withColumn(record, identified(F.col(key).cast("string"), F.col(address),
                                               F.col(payload)))


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain text of every stored web page, as linked archive records."""
    pages = with_record_ids(corpus_table(spark, data_dir, "pages"), "page_id", "url", "html")
    return derived_records(pages, "page_id", "response_id", "url", "html")

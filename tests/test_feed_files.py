"""Feeds stored as files give the rows of the same feeds stored in a table."""

from __future__ import annotations

import os

from textpulse.plans import news
from textpulse.sources.feeds import feed_items, news_from_feed_files, news_from_feeds

# Made-up feeds for the test: odd but valid ones, and one that breaks off after an item.
ODD = {
    1: """<?xml version="1.0"?><!-- <item><title>no</title></item> -->
<rss version="2.0"><channel><title>t</title>
<item><title>A &amp; B</title><description><![CDATA[<b>x</b> </item> y]]></description></item>
<item><title>C</title></item><item><description> q </description><link>u</link></item>
<item><description></description></item></channel></rss>""",
    2: """<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>E</title>
<link rel="self" href="s"/><link href="own"/><summary>sum</summary>
<updated>2024-03-03T18:18:49Z</updated></entry><entry><title>F</title></entry></feed>""",
    3: "<rss><channel><item><title>G</title></item><item><title>broken</channel></rss>",
    4: "<rss><channel><title>none</title></channel></rss>",
}


def written(folder, docs) -> str:
    for doc in docs:
        path = folder / f"company={doc.company.strip().upper()}" / f"{doc.fetch_id}.xml"
        path.parent.mkdir(exist_ok=True, parents=True)
        path.write_text(doc.xml)
        os.utime(path, (doc.fetched_at.timestamp(),) * 2)
    return str(folder)


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_files_give_the_rows_of_the_table(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/feed_docs.parquet")
    folder = written(tmp_path / "feeds", docs.collect())
    found = news_from_feed_files(spark, folder)
    assert not found.isEmpty()
    assert rows_of(found) == rows_of(news_from_feeds(docs))
    assert rows_of(news.news_from_feeds(spark, small_dir, files=folder)) == rows_of(found)


def test_odd_files(spark, tmp_path):
    docs = spark.createDataFrame(
        [(key, "ABC", xml) for key, xml in ODD.items()], "fetch_id bigint, company string, "
        "xml string").selectExpr("*", "timestamp'2024-03-04 05:00:00' AS fetched_at")
    found = news_from_feed_files(spark, written(tmp_path / "feeds", docs.collect()))
    assert rows_of(found) == rows_of(news_from_feeds(docs))
    assert feed_items(docs).count() == 6


def test_a_large_file_keeps_its_order(spark, tmp_path):
    path = tmp_path / "company=ABC" / "7.xml"
    path.parent.mkdir()
    items = "".join(f"<item><title>{i}</title></item>" for i in range(50_000))
    path.write_text(f"<rss><channel>{items}</channel></rss>")
    found = news_from_feed_files(spark, str(tmp_path))
    assert found.count() == 50_000
    assert found.where("CAST(pos AS string) <> title OR fetch_id <> 7").isEmpty()

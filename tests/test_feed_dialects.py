"""Feeds, replies and JSON lines in forms that real sources use. All content is made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from textpulse.functions.text import city_state
from textpulse.sources import articles, feeds, keyed, raw_posts

TIME = dt.datetime(2024, 3, 3, 18, 18, 49)
RSS = "<rss><channel><item><title>t</title><link>l</link><pubDate>{}</pubDate></item></channel></rss>"
ATOM = ('<feed><entry><title>t</title>{}<updated>2024-03-03T18:18:49Z</updated></entry>'
        "</feed>")


def parsed(spark, *documents):
    rows = spark.createDataFrame([(i, "abc", None, x) for i, x in enumerate(documents)],
                                 "fetch_id bigint, company string, fetched_at timestamp, xml string")
    return {r.fetch_id: r for r in feeds.parse_feed_docs(rows).collect()}


def utc(value: dt.datetime | None) -> dt.datetime | None:
    return value and value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_feed_dates(spark):
    dates = ("Sun, 03 Mar 2024 18:18:49 +0000", "Sun, 03 Mar 2024 18:18:49 GMT",
             "3 Mar 2024 20:18:49 +0200", "Sun, 03 Mar 24 18:18:49 GMT", "soon")
    found = parsed(spark, *map(RSS.format, dates))
    assert [utc(found[i]["items"][0].published) for i in range(5)] == [TIME] * 4 + [None]


def test_entry_links_and_prefixes(spark):
    links = '<link rel="alternate" href="page"/><link rel="self" href="feed"/>'
    plain = ATOM.format(links)
    prefixed = plain.replace("</", "</a:").replace("<", "<a:").replace("<a:/a:", "</a:")
    prefixed = prefixed.replace("<a:feed>", '<a:feed xmlns:a="http://www.w3.org/2005/Atom">')
    found = parsed(spark, plain, ATOM.format('<link rel="self" href="feed"/><link href="page"/>'),
                   prefixed, ATOM.format('<link rel="self" href="feed"/>'), ATOM.format(""))
    assert [found[i]["items"][0].link for i in range(5)] == ["page", "page", "page", "feed", None]
    assert utc(found[2]["items"][0].published) == TIME


def test_only_white_space_and_comments_surround_the_root(spark):
    feed = RSS.format("x")
    found = parsed(spark, feed + " text", feed + "<!-- end -->\n", " " * 200_000 + feed,
                   feed + "<rss/>", "<feed/>", "<!-- a -->\n<?xml-stylesheet x?> " + feed)
    assert [found[i].kind for i in range(6)] == [None, "rss", "rss", None, "atom", "rss"]


def test_what_stands_before_the_root(spark):
    feed = RSS.format("x")
    subset = '<!DOCTYPE rss [<!ELEMENT rss ANY> <!ENTITY a "b">]>'
    found = parsed(spark, "<!-- a -->" * 200_000 + feed, subset + feed, "<!DOCTYPE rss>" + feed,
                   "<?xml version='1.0'?>" "<!-- <feed> -->" + feed)
    assert [found[i].kind for i in range(4)] == ["rss"] * 4


def test_prefixes_in_cdata_stay(spark):
    feed = ('<a:feed xmlns:a="http://www.w3.org/2005/Atom"><a:entry><a:title>t</a:title>'
            "<a:summary><![CDATA[<a:b>x</a:b>]]></a:summary></a:entry></a:feed>")
    assert parsed(spark, feed)[0]["items"][0].description == "<a:b>x</a:b>"


def test_article_dates(spark):
    dates = {"2024-03-05T13:22:10+0000": 5, "2024-03-05T13:22:10Z": 5, "2024-03-05": 5,
             "2024-03-05T13:22:10+00:00": 5, "2024-03-05T23:30:00-01:00": 6,
             "2024-03-05T13:22:10.123Z": 5, "2024-03-05T13:22:10": 5, "March": None}
    reply = json.dumps({"docs": [{"_id": d, "pub_date": d} for d in dates]})
    rows = spark.createDataFrame([(1, None, "q", reply), (2, None, "q", reply + " x")],
                                 "request_id bigint, requested_at timestamp, q string, json string")
    found = {r.article_id: r.pub_date for r in articles.articles_from_json(rows).collect()}
    assert found == {d: day and dt.date(2024, 3, day) for d, day in dates.items()}
    assert [r.request_id for r in articles.response_rejects(rows).collect()] == [2]


POST = json.dumps({
    "id_str": "1", "text": "é", "retweeted": False, "retweet_count": 1,
    "user": {"followers_count": 1, "lang": "en"},
    "place": {"country_code": "US", "place_type": "city", "full_name": "a", "name": "a"}})


@pytest.mark.parametrize("line,reason", [
    (POST, None), (f" {POST}\n", None), (POST + " xyz", "malformed"), (POST * 2, "malformed"),
    (POST + "]", "malformed"), (f"{POST},5", "malformed"), ("", "malformed"),
    (f"[{POST}]", "not_object"), ("null", "not_object")])
def test_a_raw_line_is_one_json_value(spark, line, reason):
    rows = spark.createDataFrame([(None, line)], "received_at timestamp, json string")
    assert raw_posts.classify_raw_posts(rows).first().reason == reason


def test_keyed_values(spark):
    value = {"id": "1", "text": "t", "retweet_count": 1, "followerCount": 1, "lang": "en",
             "hashtags": ["b"], "retweet": False, "countryCode": "US", "stateCode": "", "city": ""}
    texts = [json.dumps(value), json.dumps(value) + "{}"]
    texts += [json.dumps(value | {"hashtags": tags}) for tags in ([], ["b", None], [None])]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                                 "key string, value string")
    found = {r.key: r.reason for r in keyed.classify_keyed_json(rows).collect()}
    assert found == {"0": None, "1": "malformed", "2": None, "3": "schema_mismatch",
                     "4": "schema_mismatch"}


def test_place_name_with_many_commas(spark):
    rows = spark.createDataFrame([("city", "a", "a, B" + " ," * 5000), ("city", "a", "," * 5000)],
                                 "kind string, name string, full string")
    found = rows.select(*city_state(*(rows[c] for c in rows.columns))).collect()
    assert [tuple(r) for r in found] == [("a", "B"), ("", "")]

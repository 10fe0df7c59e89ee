"""Posts of all sources in one table, against merging them in plain Python."""

from __future__ import annotations

import datetime as dt
import json

from tests.compare import as_multiset, norm
from textpulse.plans import ingest, inputs
from textpulse.sources.keyed import posts_from_keyed_json
from textpulse.sources.raw_posts import classify_raw_posts
from textpulse.sources.statuses import posts_from_status
from textpulse.sources.tables import read_table

EARLIEST = dt.datetime(1900, 1, 1)
VALUES = ("text", "retweet_count", "follower_count", "lang", "hashtags", "retweet")


def plain_merge(spark, data_dir):
    """Id to its sources and all posts that may stand for it; withdrawn ids are left out."""
    found, gone = {}, set()

    def add(rank, post, received, country):
        values = norm((post.asDict().get("ts"), *(post[c] for c in VALUES), country,
                       post.state_code, post.city))
        order = (-rank, received or EARLIEST, post.retweet_count)
        sources, best, posts = found.get(post.id, (set(), order, []))
        if order > best:
            best, posts = order, []
        found[post.id] = (sources | {rank}, best, posts + [values] * (order == best))

    table = lambda name: inputs.table(spark, data_dir, name)
    for post in posts_from_status(table("statuses"), keep=("received_at",)).collect():
        add(0, post, post.received_at, post.country_code)
    for row in classify_raw_posts(table("raw_posts")).collect():
        if row.reason is None:
            country = json.loads(row.json)["place"].get("country")
            add(1, row._post, row.received_at, country if isinstance(country, str) else "")
        elif row.reason == "notice" and "delete" in json.loads(row.json):
            gone.add(json.loads(row.json)["delete"]["status"]["id_str"])
    for post in posts_from_keyed_json(table("keyed_posts")).collect():
        add(2, post, None, post.country_code)
    return {i: (sources, posts) for i, (sources, _, posts) in found.items() if i not in gone}


def test_one_row_per_post_from_its_first_source(spark, data_dir):
    want = plain_merge(spark, data_dir)
    rows = ingest.posts_all_sources(spark, data_dir).collect()
    assert len(rows) == len({r.id for r in rows}) == len(want)
    for row in rows:
        sources, posts = want[row.id]
        assert row.sources == [("stream", "archive", "export")[i] for i in sorted(sources)]
        assert norm(tuple(row)[2:]) in posts


def test_merging_in_parts_changes_nothing(spark, small_dir, tmp_path):
    names = ("statuses", "raw_posts", "keyed_posts")
    parts = {name: read_table(spark, small_dir, name).randomSplit([0.5, 0.5], seed=4)
             for name in names}
    for i in (0, 1):
        for name in names:
            parts[name][i].write.parquet(f"{tmp_path}/{i}/{name}.parquet")
    results = []
    for order in ((0, 1), (1, 0, 1)):
        for i in order:
            table = ingest.posts_all_sources(spark, f"{tmp_path}/{i}", f"{tmp_path}/{order}")
        results.append(as_multiset(table.select("id", "sources", "ts", "retweet_count").collect()))
    whole = ingest.posts_all_sources(spark, small_dir)
    results.append(as_multiset(whole.select("id", "sources", "ts", "retweet_count").collect()))
    assert results[0] == results[1] == results[2]

"""Streaming jobs equal their batch meaning, including across a stop and restart."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
import time
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.compare import as_multiset, diff
from textpulse.operators import posts as post_ops
from textpulse.plans import inputs
from textpulse.sources.statuses import posts_from_status
from textpulse.sources.tables import stream_folder
from textpulse.streaming import news as stream_news
from textpulse.streaming import posts as stream_posts
from textpulse.streaming.runner import await_all

PARTS = 4


def split_table(src: Path, name: str, parts: int = PARTS) -> list[Path]:
    """Write a stored table as ``parts`` files of consecutive rows, oldest first."""
    table = pq.read_table(src / f"{name}.parquet")
    out = Path(tempfile.mkdtemp(prefix=f"stream-src-{name}-"))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = out / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
        time.sleep(0.05)
    return files


def landing(files: list[Path]) -> Path:
    folder = Path(tempfile.mkdtemp(prefix="stream-landing-"))
    for f in files:
        shutil.copy(f, folder / f.name)
        time.sleep(0.05)
    return folder


def add_files(folder: Path, files: list[Path]) -> None:
    for f in files:
        shutil.copy(f, folder / f.name)
        time.sleep(0.05)


@pytest.fixture(scope="module")
def status_files(data_dir):
    return split_table(Path(data_dir), "statuses")


def lexicon(data_dir):
    lines = pq.read_table(f"{data_dir}/lexicon_lines.parquet").to_pylist()
    entries = []
    for row in lines:
        parts = row["line"].split("\t")
        if len(parts) >= 2 and parts[0] and brute.re.fullmatch(r"[+-]?[0-9]+", parts[1]):
            score = int(parts[1])
            if -2**31 <= score < 2**31:
                entries.append((row["line_no"], parts[0], score))
    matched, unique = defaultdict(int), {}
    for line_no, word, score in sorted(entries):
        matched[word] += score
        unique[word] = score
    return matched, unique


def stream_rows(data_dir):
    """Status rows that the stream keeps: place, not a retweet, text and language present."""
    rows = pq.read_table(f"{data_dir}/statuses.parquet").to_pylist()
    return [r for r in rows if r["place"] is not None and r["is_retweet"] is False
            and r["text"] is not None and r["user"]["lang"] is not None]


def matched_score(text, matched):
    hits = [matched[t] for t in brute.tokens(text) if t in matched]
    return (sum(hits), len(hits) > 0)


def test_post_ingest_survives_restart(spark, data_dir, status_files, tmp_path):
    source = landing(status_files[:2])
    folder = str(tmp_path / "job")
    await_all(stream_posts.start_post_ingest(
        stream_folder(spark, str(source), "statuses", 1), folder))
    add_files(source, status_files[2:])
    await_all(stream_posts.start_post_ingest(
        stream_folder(spark, str(source), "statuses", 1), folder))
    result = spark.read.parquet(f"{folder}/posts").collect()
    expected = (post_ops.stream_ready(posts_from_status(inputs.statuses(spark, data_dir)))
                .collect())
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_running_total_and_scored_batches(spark, data_dir, status_files, tmp_path):
    matched, _ = lexicon(data_dir)
    kept = [r for r in stream_rows(data_dir) if r["user"]["lang"] != "en"]
    scores = [matched_score(r["text"], matched) for r in kept]
    source = landing(status_files[:1])
    folder = str(tmp_path / "job")
    words = inputs.matched_words(spark, data_dir)
    await_all(stream_posts.start_post_sentiment(stream_folder(spark, str(source), "statuses", 1),
                                                words, folder),
              stream_posts.start_running_total(stream_folder(spark, str(source), "statuses", 1),
                                               words, folder))
    add_files(source, status_files[1:])
    await_all(stream_posts.start_post_sentiment(stream_folder(spark, str(source), "statuses", 1),
                                                words, folder),
              stream_posts.start_running_total(stream_folder(spark, str(source), "statuses", 1),
                                               words, folder))
    total = stream_posts.read_total(spark, folder).first()[0]
    assert total == sum(s for s, _ in scores)
    scored = spark.read.parquet(f"{folder}/scored_posts").collect()
    assert len(scored) == sum(1 for _, hit in scores if hit)
    by_id = Counter(str(r["id"]) for r in kept)
    own = {}
    for r, (s, hit) in zip(kept, scores):
        if hit:
            own[(str(r["id"]), r["text"])] = s
    for row in scored:
        s = own[(row.id, row.text)]
        if s:
            assert row.sentiment % s == 0 and 1 <= row.sentiment // s <= by_id[row.id]
        else:
            assert row.sentiment == 0


def test_interval_sentiment(spark, data_dir, status_files, tmp_path):
    matched, _ = lexicon(data_dir)
    expected = defaultdict(lambda: [0, 0])
    for r in stream_rows(data_dir):
        if r["user"]["lang"] == "en":
            continue
        s, hit = matched_score(r["text"], matched)
        if hit:
            ts = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            start = ts.replace(second=ts.second - ts.second % 10, microsecond=0)
            expected[start][0] += 1
            expected[start][1] += s
    rows = [(k, k + dt.timedelta(seconds=10), v[0], v[1]) for k, v in expected.items()]
    source = landing(status_files[:2])
    folder = str(tmp_path / "job")
    words = inputs.matched_words(spark, data_dir)
    await_all(stream_posts.start_interval_sentiment(
        stream_folder(spark, str(source), "statuses", 1), words, folder))
    add_files(source, status_files[2:])
    await_all(stream_posts.start_interval_sentiment(
        stream_folder(spark, str(source), "statuses", 1), words, folder))
    result = stream_posts.read_intervals(spark, folder).collect()
    assert as_multiset(result) == as_multiset(rows), diff(result, rows)


def test_dedup_keeps_first_arrival(spark, data_dir, status_files, tmp_path):
    rows = pq.read_table(f"{data_dir}/statuses.parquet").to_pylist()
    first = {}
    for r in rows:
        if r["id"] not in first or r["received_at"] < first[r["id"]]["received_at"]:
            first[r["id"]] = r
    expected = [(r["id"], r["ts"], r["received_at"], r["text"], r["retweet_count"])
                for r in first.values()]
    source = landing(status_files[:2])
    folder = str(tmp_path / "job")
    await_all(stream_posts.start_post_dedup(stream_folder(spark, str(source), "statuses", 1),
                                            folder))
    add_files(source, status_files[2:])
    await_all(stream_posts.start_post_dedup(stream_folder(spark, str(source), "statuses", 1),
                                            folder))
    result = spark.read.parquet(f"{folder}/first_arrivals").drop("batch_id").collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


@pytest.mark.parametrize("lateness", [None, "30 days"])
def test_hashtag_windows(spark, data_dir, status_files, tmp_path, lateness):
    counts = Counter()
    quarter = dt.timedelta(minutes=15)
    epoch = dt.datetime(1970, 1, 1)
    for r in pq.read_table(f"{data_dir}/statuses.parquet").to_pylist():
        ts = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        tags = {h["text"] for h in r["hashtag_entities"] if h["text"]}
        latest = epoch + ((ts - epoch) // quarter) * quarter
        for k in range(4):
            start = latest - k * quarter
            for tag in tags:
                counts[(start, start + dt.timedelta(hours=1), tag)] += 1
    expected = [(*k, v) for k, v in counts.items()]
    source = landing(status_files)
    folder = str(tmp_path / "job")
    await_all(stream_posts.start_hashtag_windows(
        stream_folder(spark, str(source), "statuses", 2), folder, lateness=lateness))
    result = stream_posts.read_hashtag_windows(spark, folder).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_country_emotion(spark, data_dir, status_files, tmp_path):
    _, unique = lexicon(data_dir)
    totals = defaultdict(lambda: [0, 0, 0])
    for r in stream_rows(data_dir):
        scores = [unique[t] for t in brute.tokens(r["text"]) if t in unique]
        t = totals[r["place"]["country"] or ""]
        t[0] += sum(scores)
        t[1] += sum(abs(s) for s in scores)
        t[2] += 1
    expected = [(k, *v) for k, v in totals.items()]
    source = landing(status_files)
    folder = str(tmp_path / "job")
    await_all(stream_posts.start_country_emotion(
        stream_folder(spark, str(source), "statuses", 1), inputs.unique_words(spark, data_dir),
        folder))
    result = stream_posts.read_country_emotion(spark, folder).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_raw_ingest_and_news_streams_equal_batch(spark, data_dir, tmp_path):
    from textpulse.plans import news as news_plans
    from textpulse.sources.articles import (ARTICLE_FIELDS, articles_from_json,
                                            latest_articles)
    from textpulse.sources.raw_posts import posts_from_json

    raw_files = split_table(Path(data_dir), "raw_posts")
    folder = str(tmp_path / "raw")
    await_all(stream_posts.start_raw_ingest(
        stream_folder(spark, str(landing(raw_files)), "raw_posts", 1), folder))
    result = spark.read.parquet(f"{folder}/posts").drop("batch_id").collect()
    expected = posts_from_json(inputs.table(spark, data_dir, "raw_posts")).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)
    quarantined = spark.read.parquet(f"{folder}/quarantine").count()
    assert quarantined + len(result) == pq.read_metadata(f"{data_dir}/raw_posts.parquet").num_rows

    feed_files = split_table(Path(data_dir), "feed_docs")
    folder = str(tmp_path / "feeds")
    await_all(stream_news.start_company_news_totals(
        stream_folder(spark, str(landing(feed_files)), "feed_docs", 1),
        inputs.matched_words(spark, data_dir), folder))
    result = stream_news.read_company_totals(spark, folder).collect()
    expected = news_plans.company_news_sentiment_frame(spark, data_dir).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)

    reply_files = split_table(Path(data_dir), "search_responses")
    folder = str(tmp_path / "articles")
    await_all(stream_news.start_article_upsert(
        stream_folder(spark, str(landing(reply_files)), "search_responses", 1), folder))
    result = stream_news.article_table(spark, folder).rows().select(*ARTICLE_FIELDS).collect()
    expected = latest_articles(articles_from_json(
        inputs.table(spark, data_dir, "search_responses"))).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_keyed_roundtrip_keeps_posts(spark, data_dir):
    from textpulse.sources import keyed

    posts = posts_from_status(inputs.statuses(spark, data_dir))
    back = keyed.posts_from_keyed_json(keyed.posts_to_keyed_json(posts), value_col="json")
    expected = posts.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).drop("ts")
    result, want = back.collect(), expected.collect()
    assert as_multiset(result) == as_multiset(want), diff(result, want)

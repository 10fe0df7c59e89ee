"""Archive scoring, keyed import, quantile sketches and the polarity model against their
plain-Python statements."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.compare import as_multiset, diff
from tests.conftest import data_root
from tests.test_streaming import lexicon
from textpulse.plans import ingest, lexicon as lexicon_plans, model, posts


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    return str(data_root() / request.param)


def test_post_archive_sentiment(spark, tables):
    matched, _ = lexicon(tables)
    lines = pq.read_table(f"{tables}/raw_posts.parquet", columns=["json"]).column(0).to_pylist()
    kept = []
    for line in lines:
        post, _ = brute.raw_post(line)
        if post is not None and post[7] is not True and post[5] != "en":
            kept.append(post)
    per_id, hit = defaultdict(int), set()
    for p in kept:
        for t in brute.tokens(p[2]):
            if t in matched:
                per_id[p[0]] += matched[t]
                hit.add(p[0])
    expected = [(*p, per_id[p[0]]) for p in kept if p[0] in hit]
    result = ingest.post_archive_sentiment(spark, tables).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_posts_from_keyed_json(spark, tables):
    values = pq.read_table(f"{tables}/keyed_posts.parquet", columns=["value"]).column(0).to_pylist()
    fields = (("id", str), ("text", str), ("retweet_count", int), ("followerCount", int),
              ("lang", str), ("hashtags", list), ("retweet", bool), ("countryCode", str),
              ("stateCode", str), ("city", str))
    expected = []
    for value in values:
        try:
            v = brute.parse_json(value)
        except (ValueError, RecursionError):
            continue
        if not isinstance(v, dict):
            continue
        ok = True
        for name, typ in fields:
            x = v.get(name)
            if x is None:
                ok = False
            elif typ is int:
                ok = ok and isinstance(x, int) and not isinstance(x, bool) and -2**63 <= x < 2**63
            elif typ is list:
                ok = ok and isinstance(x, list) and all(isinstance(e, str) or e is None for e in x)
            else:
                ok = ok and isinstance(x, typ)
        if ok:
            expected.append((v["id"], v["text"], v["retweet_count"], v["followerCount"], v["lang"],
                             tuple(sorted({e for e in v["hashtags"] if e is not None})),
                             v["retweet"], v["countryCode"], v["stateCode"], v["city"]))
    result = ingest.posts_from_keyed_json(spark, tables).collect()
    assert as_multiset(result) == as_multiset(expected), diff(result, expected)


def test_quantiles_within_rank_error(spark, data_dir):
    _, unique = lexicon(data_dir)
    groups = defaultdict(list)
    for r in pq.read_table(f"{data_dir}/statuses.parquet").to_pylist():
        groups[r["user"]["lang"]].append(sum(unique.get(t, 0) for t in brute.tokens(r["text"])))
    result = {r.lang: r for r in posts.approx_sentiment_quantiles(spark, data_dir).collect()}
    assert set(result) == set(groups)
    for lang, values in groups.items():
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(result[lang], name)
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n


def test_polarity_model_beats_baselines(spark, data_dir, tmp_path):
    predictions = model.post_polarity_model(spark, data_dir, str(tmp_path / "job")).collect()
    metrics = spark.read.parquet(str(tmp_path / "job/metrics")).first()
    assert metrics.rows == len(predictions) and metrics.accuracy >= metrics.sign_accuracy - 0.02
    labelled = {r.status_id: r for r in lexicon_plans.labelled_statuses(spark, data_dir).collect()}
    assert predictions and all(p.status_id % 5 == 0 for p in predictions)
    held_out = [s for s in labelled if s % 5 == 0]
    assert sorted(p.status_id for p in predictions) == sorted(held_out)
    n = len(predictions)
    accuracy = sum(p.predicted == p.label for p in predictions) / n
    majority = max(Counter(p.label for p in predictions).values()) / n
    sign = sum((labelled[p.status_id].sentiment > 0) - (labelled[p.status_id].sentiment < 0)
               == p.label for p in predictions) / n
    assert accuracy >= max(majority, sign) - 0.02, (accuracy, majority, sign)


def test_merges_are_idempotent_and_order_free(spark, data_dir):
    from textpulse.operators import news as news_ops
    from textpulse.operators.posts import latest_of, latest_snapshots, snapshot_rows
    from textpulse.plans import inputs

    statuses = inputs.statuses(spark, data_dir)
    first, second = statuses.randomSplit([0.5, 0.5], seed=7)
    forward = latest_of(latest_snapshots(first).unionByName(snapshot_rows(second)))
    backward = latest_of(latest_snapshots(second).unionByName(snapshot_rows(first)))
    replay = latest_of(forward.unionByName(snapshot_rows(statuses)))
    want = as_multiset(latest_snapshots(statuses).collect())
    for table in (forward, backward, replay):
        assert as_multiset(table.collect()) == want

    sightings = news_ops.news_item_sightings(inputs.news(spark, data_dir))
    a, b = sightings.randomSplit([0.5, 0.5], seed=3)
    once = news_ops.news_items(news_ops.merge_sightings(None, sightings)).collect()
    twice = news_ops.news_items(news_ops.merge_sightings(
        news_ops.merge_sightings(news_ops.merge_sightings(None, b), a), sightings)).collect()
    assert as_multiset(once) == as_multiset(twice)


def test_keyed_export_job_reads_back(spark, data_dir):
    from pyspark.sql import functions as F

    from textpulse.sources import keyed
    from textpulse.sources.statuses import posts_from_status

    pairs = ingest.posts_to_keyed_json(spark, data_dir)
    assert pairs.columns == ["key", "json"]
    back = keyed.posts_from_keyed_json(pairs, value_col="json").collect()
    source = posts_from_status(
        spark.read.parquet(f"{data_dir}/statuses.parquet")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()).drop("ts").collect()
    assert as_multiset(back) == as_multiset(source), diff(back, source)


def test_author_burst_report(spark, tables):
    import datetime as dt
    import math

    latest = {}
    for r in pq.read_table(f"{tables}/statuses.parquet").to_pylist():
        order = (r["received_at"], r["retweet_count"])
        if r["id"] not in latest or order > latest[r["id"]][0]:
            latest[r["id"]] = (order, r)
    hourly = Counter()
    for _, r in latest.values():
        ts = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        hourly[(r["user"]["id"], ts.replace(minute=0, second=0, microsecond=0))] += 1
    per_user = defaultdict(list)
    for (user, _), n in hourly.items():
        per_user[user].append(n)
    want = []
    for (user, hour), n in hourly.items():
        counts = sorted(per_user[user])
        median = counts[math.ceil(0.5 * len(counts)) - 1]
        if n >= 5 and n > 3 * median:
            want.append((user, hour, n, median, len(counts), n / median))
    got = posts.author_burst_report(spark, tables).collect()
    assert as_multiset(got) == as_multiset(want), diff(got, want)


def test_word_list_load_reports_malformed_lines(spark, small_dir, tmp_path):
    lexicon_plans.lexicon_load(spark, small_dir, str(tmp_path)).collect()
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert rejected and spark.read.parquet(str(tmp_path / "metrics")).first()[0] == rejected

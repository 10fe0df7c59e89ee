"""The emotion cube and company keywords against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

from tests import brute
from tests.compare import norm
from textpulse.functions.text import utc_hour_start
from textpulse.plans import inputs, news, posts


def test_emotion_cube(spark, data_dir):
    scores = {r.word: r.score for r in inputs.unique_lexicon(spark, data_dir).collect()}
    totals = {}
    rows = inputs.posts(spark, data_dir).select(
        "lang", "country_code", utc_hour_start(posts.F.col("ts")).alias("hour"), "text").collect()
    for r in rows:
        found = [scores.get(t, 0) for t in brute.tokens(r.text or "")]
        for flags in product((True, False), repeat=3):
            key = flags + tuple(value if flag else None for flag, value in zip(flags, r))
            total = totals.setdefault(norm(key), [0, 0, 0])
            for i, value in enumerate((1, sum(found), sum(map(abs, found)))):
                total[i] += value
    cube = posts.emotion_cube(spark, data_dir).collect()
    assert {norm(tuple(r)[:6]): list(r)[6:] for r in cube} == totals and len(cube) == len(totals)


def test_company_news_keywords(spark, data_dir):
    items = news.distinct_news_items(spark, data_dir).collect()
    sizes, held, every = Counter(r.company for r in items), Counter(), Counter()
    for r in items:
        for word in set(brute.tokens(f"{r.title or ''} {r.description or ''}")):
            held[r.company, word] += 1
            every[word] += 1
    want = {}
    for company, n in sizes.items():
        scored = []
        for (owner, word), k in held.items():
            j, m = every[word] - k, len(items) - n
            if owner == company and k * m > j * n:
                p = (k + j) / (n + m)
                other = j * math.log(j / (m * p)) if j else 0
                scored.append((round(-2 * (k * math.log(k / (n * p)) + other), 7), word, k, j))
        for rank, (score, word, k, j) in enumerate(sorted(scored)[:20], 1):
            want[company, word] = rank, k, j, -score
    found = {(r.company, r.word): (r["rank"], r["items"], r.other_items, round(r.score, 7))
             for r in news.company_news_keywords(spark, data_dir).collect()}
    assert found == want

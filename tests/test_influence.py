"""Author influence against PageRank in NumPy."""

from __future__ import annotations

import re
import tempfile

import numpy as np

from textpulse.plans.influence import author_influence
from textpulse.sources.tables import STATUSES, read_table


def plain_influence(statuses) -> dict[str, tuple[int, float]]:
    names, links = {}, set()
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    for r in statuses:
        if r.user.screen_name:
            author = names.setdefault(lower(r.user.screen_name), len(names))
            for name in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", r.text or ""):
                links.add((author, names.setdefault(lower(name), len(names))))
    links = np.array(sorted(link for link in links if link[0] != link[1])).reshape(-1, 2)
    n = len(names)
    degree = np.bincount(links[:, 0], minlength=n)
    x = np.full(n, 1 / n)
    for _ in range(300):
        passed = np.bincount(links[:, 1], (x / np.maximum(degree, 1))[links[:, 0]], minlength=n)
        x = 0.15 / n + 0.85 * (passed + x[degree == 0].sum() / n)
    mentioned = np.bincount(links[:, 1], minlength=n)
    return {name: (int(mentioned[i]), float(x[i])) for name, i in names.items()}


def check(found, want):
    rows = found.collect()
    assert len(rows) == len(want)
    for r in rows:
        assert r.mentioned_by == want[r.name][0]
        assert abs(r.influence - want[r.name][1]) < 1e-9
    assert abs(sum(r.influence for r in rows) - 1) < 1e-9


def test_influence_equals_plain_version(spark, small_dir):
    check(author_influence(spark, small_dir),
          plain_influence(read_table(spark, small_dir, "statuses").collect()))


def test_names_chains_and_silent_accounts(spark, tmp_path):
    """The posts are made up for the test."""
    texts = {"Ann": "hi @BOB and @bob, x@carl @ann", "bob": "RT @Carl: @dora_1!", "eve": None,
             "": "@ann", "Carl": "@carl"}
    rows = [(i, None, None, text, False, 0, (i, name, 1, "en"), None, [])
            for i, (name, text) in enumerate(texts.items())] * 2
    folder = tempfile.mkdtemp(dir=tmp_path)
    table = spark.createDataFrame(rows, STATUSES)
    table.write.parquet(f"{folder}/statuses.parquet")
    found = author_influence(spark, folder)
    check(found, plain_influence(table.collect()))
    assert {r.name: r.mentioned_by for r in found.collect()} == {
        "ann": 0, "bob": 1, "carl": 1, "dora_1": 1, "eve": 0}
    table.limit(0).write.parquet(f"{folder}/none/statuses.parquet")
    assert author_influence(spark, f"{folder}/none").collect() == []

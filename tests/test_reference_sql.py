"""Every query with reference SQL returns exactly the rows that SQL states, at sf0.01 and on
the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import as_multiset, diff, duck
from tests.conftest import data_root
from textpulse.plans import articles, ingest, lexicon, model, news, posts, totals
from textpulse.plans.reference_sql import APPROXIMATE, REFERENCE_SQL
from textpulse.streaming import news as stream_news
from textpulse.streaming import posts as stream_posts

JOB_MODULES = (posts, news, ingest, articles, lexicon, totals, model, stream_posts, stream_news)


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    """The regular data set and a small copy with nulls, repeated rows and repeated keys."""
    return str(data_root() / request.param)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - set(APPROXIMATE)))
def test_matches_reference(spark, tables, name):
    data_dir = tables
    result = job(name)(spark, data_dir)
    expected = duck(data_dir).execute(REFERENCE_SQL[name])
    assert [c[0] for c in expected.description] == result.columns
    duck_rows = expected.fetchall()
    spark_rows = result.collect()
    assert as_multiset(spark_rows) == as_multiset(duck_rows), diff(spark_rows, duck_rows)


@pytest.mark.parametrize("name", sorted(APPROXIMATE))
def test_estimate_within_bound(spark, data_dir, name):
    bound = APPROXIMATE[name]
    result = {r[0]: r[1] for r in job(name)(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in duck(data_dir).execute(REFERENCE_SQL[name]).fetchall()}
    assert set(result) == set(exact)
    for key, value in exact.items():
        assert abs(result[key] - value) <= bound * value, key

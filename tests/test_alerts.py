"""Sentiment alerts against plain statistics over the daily values."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from textpulse.plans import alerts, posts


@pytest.mark.parametrize("days,band", [(7, 2.0), (3, 0.5)])
def test_alerts_match_plain_statistics(spark, data_dir, days, band):
    series: dict = {}
    for r in alerts.daily_company_sentiment(spark, data_dir).collect():
        series.setdefault((r.symbol, r.source), {})[r.day] = r.sentiment
    want = {}
    for key, values in series.items():
        for day, value in values.items():
            past = [values[d] for i in range(1, days + 1)
                    if (d := day - dt.timedelta(days=i)) in values]
            if len(past) > 1:
                mean, deviation = statistics.mean(past), statistics.stdev(past)
                if abs(value - mean) > band * deviation * (1 + 1e-9):
                    want[(*key, day)] = (value, pytest.approx(mean), pytest.approx(deviation))
    found = alerts.company_sentiment_alerts(spark, data_dir, days, band).collect()
    assert {(r.symbol, r.source, r.day): (r.sentiment, r.average, r.deviation)
            for r in found} == want
    assert len(found) == len(want) > 0


def test_daily_post_values_add_up(spark, data_dir):
    totals: dict = {}
    for r in alerts.daily_company_sentiment(spark, data_dir).where("source = 'posts'").collect():
        totals[r.symbol] = totals.get(r.symbol, 0) + r.sentiment
    want = {r.symbol: r.sentiment for r in posts.company_post_sentiment(spark, data_dir).collect()
            if r.posts}
    assert totals == want

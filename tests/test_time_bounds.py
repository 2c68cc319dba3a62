"""Time bounds of feeds, stale prices after news, and re-run days, on hand-made rows.

All articles, prices and responses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickerlens.operators import feeds
from tickerlens.plans import archive
from tickerlens.sources.schemas import RATE_TICKS

T0 = dt.datetime(2025, 2, 3, 12, 0)


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_feed_time_bounds(spark):
    feed = [{"url": f"https://n.example/{m}", "time_published": f"20250203T12{m:02}30"} for m in (0, 1, 2)] + [{"url": "https://n.example/x"}]
    heads = [{"url": "https://n.example/old", "publishedAt": "2025-02-03T12:00:00Z"}, {"url": "https://n.example/new", "publishedAt": "2025-02-03T12:00:01Z"}]
    responses = spark.createDataFrame(
        [(1, "sentimentfeed", 200, json.dumps({"feed": feed})), (2, "headlines", 200, json.dumps({"articles": heads}))],
        "response_id long, provider string, http_status int, body string",
    )
    checked = feeds.validate_feed_responses(responses)
    text = spark.createDataFrame([], "url string, content string")
    noon = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    urls = lambda rows: {r.url.rsplit("/", 1)[1] for r in rows.collect()}
    assert urls(feeds.normalize_sentimentfeed(checked, text)) == {"0", "1", "2", "x"}
    # Bounds of 12:01:45 and 12:02:50 are cut to 12:01 and 12:02.
    assert urls(feeds.normalize_sentimentfeed(checked, text, noon + 105, noon + 170)) == {"1"}
    assert urls(feeds.normalize_headlines(checked, text, noon)) == {"new"}


def test_post_feed_keeps_posts_created_after_the_bound(spark):
    posts = [{"id": "1", "url": "https://b.example/1", "created_at": "2025-02-03T12:00:00Z"}, {"id": "2", "url": "https://b.example/2", "created_at": "2025-02-03T12:00:01Z"}]
    responses = spark.createDataFrame([(1, "postboard", 200, json.dumps({"results": posts}))], "response_id long, provider string, http_status int, body string")
    details = spark.createDataFrame(
        [(i, f"https://b.example/{i}", T0, T0, f"https://n.example/{i}", "text") for i in (1, 2)],
        "fetch_id long, url string, fetched_at timestamp, post_time timestamp, article_url string, description string",
    )
    text = spark.createDataFrame([], "url string, content string")
    checked = feeds.validate_feed_responses(responses)
    noon = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    ids = lambda after: sorted(r.id for r in feeds.normalize_postboard(checked, details, text, after).collect())
    assert ids(None) == [1, 2]
    assert ids(noon) == [2]


def test_rerun_day_without_followed_coins_becomes_empty(spark, scratch):
    def land(symbol: str, minutes: int) -> None:
        millis = int(_at(minutes).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        row = {"symbol": symbol, "id": symbol.lower(), "priceUsd": "1.5", "timestamp": millis}
        ticks = spark.createDataFrame([[row.get(f.name) for f in RATE_TICKS]], RATE_TICKS)
        archive.land_rate_ticks(ticks, f"{scratch}/raw")

    land("BTC", 0)
    land("ETH", 1440)
    assert archive.curate_rates_archive(spark, f"{scratch}/raw", f"{scratch}/table").count() == 2
    land("XRP", 0)  # the first day is delivered again, now without a followed coin
    again = archive.curate_rates_archive(spark, f"{scratch}/raw", f"{scratch}/table")
    assert [r.symbol for r in again.collect()] == ["ETH"]

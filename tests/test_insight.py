"""Jobs that set news beside prices, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tickerlens.operators.feeds import missing_articles
from tickerlens.plans import insight
from tickerlens.sources.schemas import TABLES

HOUR = 3_600_000
DAY = dt.datetime(2025, 2, 1)
START = 1_738_368_000_000  # the same day in epoch milliseconds


def _store(spark, root, **tables):
    """Write each table from rows given as dictionaries; columns left out are NULL."""
    for name, rows in tables.items():
        schema = TABLES[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")


def _tick(msg_id, at, price, symbol="BTC", **more):
    return {"msg_id": msg_id, "timestamp": at, "priceUsd": price, "symbol": symbol, "id": symbol.lower(), **more}


def test_latest_version_of_an_article(spark, scratch):
    row = lambda i, day, content: {"article_id": i, "day": day, "content": content}
    _store(spark, scratch, news_articles=[row("a", "1", "longest text"), row("a", "2", "old"), row("a", "2", "newer"), row("a", "2", None), row("b", "1", None)])
    got = {r.article_id: (r.day, r.content, r.landing_count, r.version_count) for r in insight.current_articles(spark, scratch).collect()}
    assert got == {"a": ("2", "newer", 4, 4), "b": ("1", None, 1, 1)}


def test_versions_of_repeated_and_missing_articles(spark, scratch):
    row = lambda i, day, content: {"article_id": i, "day": day, "content": content}
    rows = [row("a", "1", "x"), row("a", "1", "x"), row("a", "1", "x "), row("b", None, ""), row("b", None, None), row(None, "1", None), row(None, "1", None)]
    _store(spark, scratch, news_articles=rows)
    got = insight.current_articles(spark, scratch)
    # Texts are no shuffle keys, which would send each of them several times.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not any("content#" in keys for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan))
    found = {r.article_id: (r.day, r.content, r.landing_count, r.version_count) for r in got.collect()}
    assert found == {"a": ("1", "x ", 3, 2), "b": (None, "", 2, 2), None: ("1", None, 2, 1)}


def test_scorecard_takes_the_first_price_within_reach(spark, scratch):
    at = lambda s: DAY + dt.timedelta(seconds=s)
    served = lambda s, lr, **more: {"batch_id": 1, "written_at": DAY, "end_window": at(s), "start_window": DAY, "currency": "BTC", "prediction_lr": lr, "prediction_arf": 12.0, "real_previous_value": 9.0, **more}
    ticks = [_tick(3, START + 119_999, "50"), _tick(2, START + 125_000, "10"), _tick(1, START + 125_000, "11"), _tick(4, START + 126_000, "99"), _tick(5, START + 320_000, "7"), _tick(6, START + 610_000, "0")]
    _store(spark, scratch, rate_ticks=ticks, forecast_batches=[served(120, 13.0), served(300, 1.0), served(600, 1.0), served(124, None)])
    (row,) = insight.forecast_scorecard(spark, scratch).collect()
    assert (row.currency, row.day, row.forecast_count, row.scored_count) == ("BTC", DAY.date(), 4, 1)
    assert (row.rmse_lr, row.rmse_arf, row.rmse_last_price) == (2.0, 1.0, 2.0)


def test_price_moves_one_hour_after_the_news(spark, scratch):
    tones = [1, -1, 1, 1, -1]
    prices = [100.0]
    for tone in [0, *tones]:
        prices.append(prices[-1] * (1 + tone / 10))
    news = [{"article_id": str(h), "content": "Bitcoin good" if t > 0 else "Bitcoin bad", "timestamp": START + (h + 1) * HOUR} for h, t in enumerate(tones)]
    _store(
        spark,
        scratch,
        news_articles=news,
        sentiment_lexicon=[{"word": "good", "weight": 1.0}, {"word": "bad", "weight": -1.0}],
        rate_ticks=[_tick(h, START + h * HOUR, str(p)) for h, p in enumerate(prices)],
    )
    got = {(r.asset, r.lag_hours): r for r in insight.sentiment_lead_lag(spark, scratch).collect()}
    assert len(got) == 147
    assert got["Bitcoin", 1].pair_count == 5 and got["Bitcoin", 1].correlation == pytest.approx(1.0)
    assert got["Bitcoin", 0].correlation < 0.5
    assert (got["Doge", 1].pair_count, got["Doge", 1].correlation) == (0, None)


def test_digest_counts_whole_words_only(spark, scratch):
    catalog = [
        {"asset_id": "btc", "symbol": "BTC", "name": "", "asset_type": "crypto", "aliases": ["BTC", "Bitcoin", None, ""]},
        {"asset_id": "cash", "symbol": "BCH", "name": "", "asset_type": "crypto", "aliases": ["Bitcoin Cash", "$BCH"]},
        {"asset_id": "none", "symbol": "N", "name": "", "asset_type": "crypto", "aliases": ["ether", "₿"]},
    ]
    texts = ["Bitcoin's good BTC", "whether BTCs Bitcoiné", "a Bitcoin Cash, bad", "x$BCH", "in $BCH.", "one ₿ more"]
    _store(
        spark,
        scratch,
        asset_catalog=catalog,
        news_articles=[{"article_id": str(i), "title": t, "content": "good" if i == 0 else None, "timestamp": START} for i, t in enumerate(texts)],
        sentiment_lexicon=[{"word": "good", "weight": 1.0}],
        rate_ticks=[_tick(1, START, "4"), _tick(2, START, "5"), _tick(3, START + 5, "8"), _tick(4, START + 9, "NaN")],
    )
    got = {r.asset_id: tuple(r)[2:] for r in insight.asset_daily_digest(spark, scratch).collect()}
    day = DAY.date()
    assert got == {"btc": (day, 2, 0.5, 4.0, 8.0, 1.0), "cash": (day, 2, 0.0, None, None, None), "none": (day, 1, 0.0, None, None, None)}


def test_missing_articles_of_a_range(spark):
    at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    rows = [("digest", "u1", 100), ("digest", "u1", 110), ("digest", "u2", 90), ("digest", "known", 100), ("sentimentfeed", "u1", 61), ("sentimentfeed", "u2", 121), ("searchscrape", "u3", 100), ("digest", None, 100)]
    df = spark.createDataFrame([(p, u, str(s), at(s), "") for p, u, s in rows], "provider string, url string, title string, published_at timestamp, content string")
    known = spark.createDataFrame([("digest", "known"), ("headlines", "u1")], "provider string, url string")
    got = {(r.provider, r.url, r.title) for r in missing_articles(df, known, 90, 150).collect()}
    assert got == {("digest", "u1", "110"), ("sentimentfeed", "u1", "61")}

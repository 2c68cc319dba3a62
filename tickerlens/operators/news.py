"""News articles: coin mentions, curation and simple profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.parsing import epoch_millis
from tickerlens.functions.text import contains_any, contains_ignore_case

# Case-sensitive keywords per coin used by the curated news table and the
# sentiment jobs.
COIN_KEYWORDS = {
    "bitcoin": ("BTC", "Bitcoin"),
    "ethereum": ("ETH", "Ethereum"),
    "dogecoin": ("DOGE", "Dogecoin"),
}

# Ticker of each coin followed in the news.
COIN_SYMBOLS = {"bitcoin": "BTC", "ethereum": "ETH", "dogecoin": "DOGE"}

# Keywords flagged one by one by the streaming jobs, with their flag names.
STREAM_KEYWORDS = {
    "has_btc": "BTC",
    "has_bitcoin_lower": "bitcoin",
    "has_bitcoin": "Bitcoin",
    "has_eth": "ETH",
    "has_ethereum": "Ethereum",
    "has_ether": "ether",
}

# Words searched case-insensitively in content and title by the exploration
# jobs, and the ticker each stands for.
SEARCH_ASSETS = {"Bitcoin": "BTC", "Ethereum": "ETH", "Doge": "DOGE"}


def mentions(coin: str, text: Column | None = None) -> Column:
    """Whether ``text`` (default: ``content``) mentions ``coin`` by one of its
    case-sensitive keywords."""
    return contains_any(F.col("content") if text is None else text, COIN_KEYWORDS[coin])


def bitcoin_articles(news: DataFrame) -> DataFrame:
    """Articles whose content contains ``BTC`` or ``Bitcoin``; NULL content never passes."""
    return news.where(mentions("bitcoin"))


def tag_mentions(news: DataFrame, coins: Mapping[str, Sequence[str]] = COIN_KEYWORDS) -> DataFrame:
    """Adds ``mentions_<coin>``: a non-NULL boolean per coin."""
    return news.select(
        "*",
        *[F.coalesce(contains_any(F.col("content"), kws), F.lit(False)).alias(f"mentions_{c}") for c, kws in coins.items()],
    )


def curate_news(news: DataFrame, coins: Sequence[str] = ("bitcoin",)) -> DataFrame:
    """Raw articles to the curated news table: articles mentioning any of ``coins``,
    with mention flags for all coins and the publication time in UTC."""
    tagged = tag_mentions(news)
    keep = None
    for c in coins:
        keep = F.col(f"mentions_{c}") if keep is None else keep | F.col(f"mentions_{c}")
    return tagged.where(keep).select(
        "article_id",
        "content",
        epoch_millis(F.col("timestamp")).alias("time_stamp"),
        "mentions_bitcoin",
        "mentions_ethereum",
        "mentions_dogecoin",
    )


def keyword_flags(news: DataFrame, keywords: Mapping[str, str] = STREAM_KEYWORDS) -> DataFrame:
    """One case-sensitive substring flag per keyword; NULL content gives NULL flags."""
    return news.select("article_id", *[F.col("content").contains(k).alias(name) for name, k in keywords.items()])


def _search_hit(word: str) -> Column:
    content = F.coalesce(contains_ignore_case(F.col("content"), word), F.lit(False))
    title = F.coalesce(contains_ignore_case(F.col("title"), word), F.lit(False))
    return content | title


def asset_matches(news: DataFrame, assets: Sequence[str] = tuple(SEARCH_ASSETS)) -> DataFrame:
    """One row per article and asset word found in its content or title, case ignored.

    Keeps every input column plus ``asset``.
    """
    hits = F.array(*[F.when(_search_hit(a), F.lit(a)) for a in assets])
    return news.select("*", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("asset"))


def mention_counts(news: DataFrame, assets: Sequence[str] = tuple(SEARCH_ASSETS)) -> DataFrame:
    """Articles mentioning each asset word; every asset gets a row, 0 if none.

    One pass with one count per asset, then turned into rows.
    """
    counts = news.agg(*[F.count_if(_search_hit(a)).alias(f"n{i}") for i, a in enumerate(assets)])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("asset"), F.col(f"n{i}").alias("article_count")) for i, a in enumerate(assets)])
        ).alias("r")
    ).select("r.asset", F.col("r.article_count").cast("bigint").alias("article_count"))


def language_counts(news: DataFrame) -> DataFrame:
    """Articles per non-NULL language, most frequent first."""
    return (
        news.where(F.col("language").isNotNull())
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .orderBy(F.desc("article_count"), "language")
    )


def article_total(news: DataFrame) -> DataFrame:
    return news.agg(F.count(F.lit(1)).alias("article_count"))

"""Declared schemas of the raw tables.

Numbers that travel as text on the price topic stay strings here and are
parsed by ``functions.parsing``; epoch numbers are milliseconds unless a
column says otherwise.
"""

from pyspark.sql import types as T

RATE_TICKS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("currencySymbol", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("changePercent24Hr", T.StringType()),
        T.StructField("supply", T.StringType()),
        T.StructField("priceUsd", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Fields of one price message as it travels on the price topic.
RATE_MESSAGE_FIELDS = [
    "id",
    "symbol",
    "currencySymbol",
    "type",
    "changePercent24Hr",
    "supply",
    "priceUsd",
    "timestamp",
]

SNAPSHOT_ELEMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("currencySymbol", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("rateUsd", T.StringType()),
    ]
)

RATE_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("data", T.ArrayType(SNAPSHOT_ELEMENT)),
    ]
)

NEWS_ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

FEED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

FORECAST_VALUE_COLUMNS = [
    "prediction_arf",
    "rolling_rmse_arf",
    "prediction_lr",
    "rolling_rmse_lr",
    "real_previous_value",
    "prediction_previous_value_lr",
    "prediction_previous_value_arf",
]

FORECAST_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("start_window", T.TimestampType()),
        T.StructField("end_window", T.TimestampType()),
        T.StructField("currency", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FORECAST_VALUE_COLUMNS]
)

ASSET_CATALOG = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("currency_symbol", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TABLES = {
    "rate_ticks": RATE_TICKS,
    "rate_polls": RATE_POLLS,
    "news_articles": NEWS_ARTICLES,
    "feed_responses": FEED_RESPONSES,
    "web_pages": WEB_PAGES,
    "forecast_batches": FORECAST_BATCHES,
    "asset_catalog": ASSET_CATALOG,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

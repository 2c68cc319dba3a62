"""Stored provider responses: validation, item extraction and normalized article rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.parsing import epoch_seconds, parse_compact_utc, parse_decimal, parse_iso_utc, timestamp_seconds_double

# Name of the array holding the items in each provider's response body.
LIST_FIELDS = {"digest": "Data", "sentimentfeed": "feed", "headlines": "articles", "postboard": "results"}

_S = T.StringType()

ITEM_SCHEMAS = {
    "digest": T.StructType(
        [T.StructField(n, t) for n, t in [("id", _S), ("published_on", T.LongType()), ("title", _S), ("url", _S), ("body", _S), ("tags", _S), ("lang", _S), ("source", _S)]]
    ),
    "sentimentfeed": T.StructType(
        [T.StructField(n, _S) for n in ("title", "url", "time_published", "summary", "overall_sentiment_score", "overall_sentiment_label")]
    ),
    "headlines": T.StructType(
        [
            T.StructField("source", T.StructType([T.StructField("id", _S), T.StructField("name", _S)])),
            *[T.StructField(n, _S) for n in ("author", "title", "description", "url", "publishedAt", "content")],
        ]
    ),
    "postboard": T.StructType(
        [
            *[T.StructField(n, _S) for n in ("id", "title", "url", "created_at", "published_at")],
            T.StructField("currencies", T.ArrayType(T.StructType([T.StructField("code", _S), T.StructField("title", _S), T.StructField("slug", _S)]))),
        ]
    ),
}


def _list_json(provider: Column, body: Column) -> Column:
    out = None
    for p, field in LIST_FIELDS.items():
        branch = F.try_variant_get(body, f"$[0].{field}", "array<variant>")
        out = F.when(provider == p, branch) if out is None else out.when(provider == p, branch)
    return out


def validate_feed_responses(responses: DataFrame) -> DataFrame:
    """Status of every stored response, the first that applies:
    ``http_error`` (status not 200), ``bad_json`` (no body or not one JSON
    object), ``missing_list`` (no list field, or not an array), ``empty``,
    else ``ok``.  ``item_count`` is the list length for ok and empty."""
    body = F.col("body")
    # Inside brackets, anything but one JSON value fails to parse or gives more or fewer elements.
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    values = F.try_variant_get(parsed, "$", "array<variant>")
    is_object = F.coalesce((F.size(values) == 1) & F.schema_of_variant(F.get(values, F.lit(0))).startswith("OBJECT"), F.lit(False))
    items = _list_json(F.col("provider"), parsed)
    n = F.when(items.isNotNull(), F.size(items))
    status = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(body.isNull() | ~is_object, "bad_json")
        .when(n.isNull(), "missing_list")
        .when(n == 0, "empty")
        .otherwise("ok")
    )
    return responses.select("*", status.alias("status")).select(
        "*", F.when(F.col("status").isin("ok", "empty"), n).cast("int").alias("item_count")
    )


def provider_items(validated: DataFrame, provider: str) -> DataFrame:
    """``response_id`` and one ``item`` struct per list element of the provider's ok responses."""
    schema = T.StructType([T.StructField(LIST_FIELDS[provider], T.ArrayType(ITEM_SCHEMAS[provider]))])
    ok = validated.where((F.col("provider") == provider) & (F.col("status") == "ok"))
    parsed = ok.select("response_id", F.from_json("body", schema).alias("b"))
    return parsed.select("response_id", F.explode(F.col(f"b.{LIST_FIELDS[provider]}")).alias("item")).where(
        F.col("item").isNotNull()
    )


def all_item_urls(validated: DataFrame) -> DataFrame:
    """Distinct non-NULL item URLs of ok responses of all providers, read in
    one pass: each response is parsed with its own provider's item shape."""
    url_lists = None
    for p, field in LIST_FIELDS.items():
        schema = T.StructType([T.StructField(field, T.ArrayType(T.StructType([T.StructField("url", T.StringType())])))])
        urls = F.from_json("body", schema)[field]["url"]
        url_lists = F.when(F.col("provider") == p, urls) if url_lists is None else url_lists.when(F.col("provider") == p, urls)
    ok = validated.where(F.col("status") == "ok")
    return ok.select(F.explode(url_lists).alias("url")).where(F.col("url").isNotNull()).distinct()


def attach_page_text(items: DataFrame, page_text: DataFrame, url_col: str = "url", out: str = "content") -> DataFrame:
    """Adds the page text of ``url_col`` from a one-row-per-URL table; '' when
    the URL has no good fetch (or is NULL)."""
    pt = page_text.select(F.col("url").alias("_pt_url"), F.col("content").alias("_pt_content"))
    return (
        items.join(pt, items[url_col] == pt["_pt_url"], "left")
        .withColumn(out, F.coalesce(F.col("_pt_content"), F.lit("")))
        .drop("_pt_url", "_pt_content")
    )


def published_between(rows: DataFrame, time: Column, after: int | None, until: int | None = None) -> DataFrame:
    """Rows whose ``time`` lies after ``after`` and not after ``until`` (epoch
    seconds).  Without bounds all rows stay, also those without a time."""
    if after is not None:
        rows = rows.where(time > F.timestamp_seconds(F.lit(after)))
    if until is not None:
        rows = rows.where(time <= F.timestamp_seconds(F.lit(until)))
    return rows


def normalize_digest(validated: DataFrame, page_text: DataFrame, after_seconds: int = 0) -> DataFrame:
    items = provider_items(validated, "digest").where(
        F.col("item.url").isNotNull() & (F.col("item.published_on") > F.lit(after_seconds))
    )
    rows = items.select(
        "response_id",
        F.col("item.url").alias("url"),
        F.col("item.title").alias("title"),
        epoch_seconds(F.col("item.published_on")).alias("timestamp"),
    )
    return attach_page_text(rows, page_text)


def normalize_sentimentfeed(validated: DataFrame, page_text: DataFrame, after: int | None = None, until: int | None = None) -> DataFrame:
    """Items as article rows; the provider takes its time bounds in full minutes."""
    minute = lambda s: None if s is None else s // 60 * 60
    items = provider_items(validated, "sentimentfeed").where(F.col("item.url").isNotNull())
    rows = items.select(
        "response_id",
        F.col("item.url").alias("url"),
        F.col("item.title").alias("title"),
        parse_compact_utc(F.col("item.time_published")).alias("timestamp"),
        parse_decimal(F.col("item.overall_sentiment_score")).alias("sentiment_score"),
        F.col("item.overall_sentiment_label").alias("sentiment_label"),
    )
    return attach_page_text(published_between(rows, F.col("timestamp"), minute(after), minute(until)), page_text)


def normalize_headlines(validated: DataFrame, page_text: DataFrame, after: int | None = None) -> DataFrame:
    items = provider_items(validated, "headlines").where(F.col("item.url").isNotNull())
    rows = items.select(
        "response_id",
        F.col("item.url").alias("url"),
        F.col("item.title").alias("title"),
        F.col("item.source.name").alias("source_name"),
        F.col("item.content").alias("content_partial"),
        parse_iso_utc(F.col("item.publishedAt")).alias("timestamp"),
    )
    return attach_page_text(published_between(rows, F.col("timestamp"), after), page_text).select(
        "response_id", "url", "title", "source_name", "content_partial", "content", "timestamp"
    )


def join_asset_codes(currencies: Column) -> Column:
    """Codes each followed by one space, in list order; '' for a missing or empty list."""
    return F.coalesce(F.array_join(F.transform(currencies, lambda c: F.concat(c["code"], F.lit(" "))), ""), F.lit(""))


def normalize_postboard(
    validated: DataFrame, post_details: DataFrame, page_text: DataFrame, after: int | None = None
) -> DataFrame:
    """Aggregator posts, created after ``after`` if given, followed to the real
    article through their latest post page."""
    items = provider_items(validated, "postboard").where(F.col("item.url").isNotNull())
    items = published_between(items, parse_iso_utc(F.col("item.created_at")), after)
    latest_post = post_details.groupBy(F.col("url").alias("_post_url")).agg(
        F.max_by(F.struct("post_time", "article_url", "description"), F.struct("fetched_at", "fetch_id")).alias("p")
    )
    rows = items.join(latest_post, items["item.url"] == latest_post["_post_url"], "inner").select(
        "response_id",
        F.col("item.title").alias("title"),
        F.col("item.created_at").alias("timestamp"),
        F.col("item.id").try_cast("bigint").alias("id"),
        F.col("p.article_url").alias("url"),
        join_asset_codes(F.col("item.currencies")).alias("crypto"),
        F.col("p.description").alias("content_partial"),
        timestamp_seconds_double(F.col("p.post_time")).alias("publish_timestamp"),
    )
    return attach_page_text(rows, page_text).select(
        "response_id", "title", "timestamp", "id", "url", "crypto", "content_partial", "content", "publish_timestamp"
    )


def merged_news_rows(
    digest: DataFrame,
    sentimentfeed: DataFrame,
    headlines: DataFrame,
    postboard: DataFrame,
    search: DataFrame,
) -> DataFrame:
    """All providers' rows in one shape: provider, url, title, published_at, content."""
    def shape(df: DataFrame, provider: str, title: Column, published: Column) -> DataFrame:
        return df.select(F.lit(provider).alias("provider"), "url", title.alias("title"), published.alias("published_at"), "content")

    return (
        shape(digest, "digest", F.col("title"), F.col("timestamp"))
        .unionByName(shape(sentimentfeed, "sentimentfeed", F.col("title"), F.col("timestamp")))
        .unionByName(shape(headlines, "headlines", F.col("title"), F.col("timestamp")))
        .unionByName(shape(postboard, "postboard", F.col("title"), parse_iso_utc(F.col("timestamp"))))
        .unionByName(shape(search, "searchscrape", F.lit(None).cast("string"), F.col("timestamp")))
    )


def feed_top_n(rows: DataFrame, n: int = 100, exclude: tuple[str, ...] = ("searchscrape",)) -> DataFrame:
    """Per provider and UTC day, the ``n`` newest distinct URLs.

    A URL keeps its newest time; ties go to the smaller URL.  The rank filter
    lets Spark keep only the top ``n`` per group on each map task before the
    shuffle, so a crowded day costs ``n`` rows per task.
    """
    from pyspark.sql import Window

    newest = (
        rows.where(F.col("published_at").isNotNull() & ~F.col("provider").isin(*exclude))
        .groupBy("provider", "url")
        .agg(F.max("published_at").alias("published_at"))
        .withColumn("day", F.to_date("published_at"))
    )
    w = Window.partitionBy("provider", "day").orderBy(F.desc("published_at"), F.asc_nulls_last("url"))
    return (
        newest.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("provider", "day", F.col("rank").cast("int").alias("rank"), "url", "published_at")
    )


def missing_articles(rows: DataFrame, archived: DataFrame, after: int, until: int) -> DataFrame:
    """Articles of ``rows`` published after ``after`` and up to ``until`` (epoch
    seconds) whose provider and URL are not in ``archived``, each once.

    The sentiment feed takes its bounds in full minutes.
    """
    bound = lambda s: F.when(F.col("provider") == "sentimentfeed", F.lit(s // 60 * 60)).otherwise(F.lit(s))
    wanted = rows.where(
        F.col("url").isNotNull()
        & F.col("provider").isin(*LIST_FIELDS)
        & (F.col("published_at") > F.timestamp_seconds(bound(after)))
        & (F.col("published_at") <= F.timestamp_seconds(bound(until)))
    )
    newest = wanted.groupBy("provider", "url").agg(F.max_by(F.struct("title", "published_at", "content"), "published_at").alias("row"))
    return newest.select("provider", "url", "row.*").join(archived.select("provider", "url"), ["provider", "url"], "left_anti")

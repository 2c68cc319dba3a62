"""Price ticks: curation, validation, snapshots and simple exploration views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.parsing import (
    epoch_millis,
    parse_decimal,
    parse_finite_decimal,
)
from tickerlens.operators.ordered import positions, time_chunk
from tickerlens.sources.schemas import RATE_MESSAGE_FIELDS

# Coins the curated tables and the forecaster follow.
TRACKED_SYMBOLS = ("BTC", "ETH", "DOGE")


def filter_symbols(df: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS, col: str = "symbol") -> DataFrame:
    """Keep rows whose symbol equals one of ``symbols`` exactly (case and spaces matter)."""
    return df.where(F.col(col).isin(*symbols))


def filter_asset_type(df: DataFrame, kind: str = "crypto", col: str = "type") -> DataFrame:
    """Keep rows of one asset type, for example crypto rather than fiat."""
    return df.where(F.col(col) == F.lit(kind))


def derive_scaled(df: DataFrame, col: str, factor: float, out: str) -> DataFrame:
    """Adds ``out = col * factor``."""
    return df.withColumn(out, F.col(col) * F.lit(factor))


def filter_time_range(df: DataFrame, col: str, after=None, until=None) -> DataFrame:
    """Rows strictly after ``after`` and, when given, at or before ``until``."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(col) > F.lit(after))
    if until is not None:
        cond = cond & (F.col(col) <= F.lit(until))
    return df.where(cond)


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Fill NULLs of numeric columns only; text columns stay NULL."""
    return df.na.fill(value)


def curate_rates(
    ticks: DataFrame,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    fill_missing_numbers: bool = False,
) -> DataFrame:
    """Raw price messages to the curated rates table.

    Keeps the followed symbols, parses the price text (NULL when it is not a
    number) and turns epoch milliseconds into a UTC timestamp.  A missing
    poll time stays NULL unless ``fill_missing_numbers`` asks for the old
    behaviour of filling numeric NULLs with 0 first.
    """
    src = fill_numeric_nulls(ticks) if fill_missing_numbers else ticks
    return filter_symbols(src, symbols).select(
        "id",
        "symbol",
        parse_decimal(F.col("priceUsd")).alias("rateusd"),
        epoch_millis(F.col("timestamp")).alias("time_stamp"),
    )


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def validate_rate_ticks(ticks: DataFrame) -> DataFrame:
    """Status of every price message: the first problem found, else ``ok``.

    Order of checks: missing timestamp, missing symbol (NULL or blank),
    unusable price (NULL, not a number, or NaN), then redelivery: a message
    whose payload equals that of a message with a smaller ``msg_id`` is a
    ``duplicate``.  Copies are found by grouping on the payload and taking
    the smallest ``msg_id`` (a partial aggregate, so even a huge group of
    copies shrinks before the shuffle); only repeated payloads are joined back.
    """
    payload = RATE_MESSAGE_FIELDS
    first = ticks.groupBy(*payload).agg(F.min("msg_id").alias("_first_id"), F.count("*").alias("_copies")).where("_copies > 1")
    first = first.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(payload)], "_first_id")
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(payload)]
    joined = ticks.join(first, cond, "left")
    price = parse_decimal(F.col("priceUsd"))
    status = (
        F.when(F.col("timestamp").isNull(), "missing_timestamp")
        .when(_blank(F.col("symbol")), "missing_symbol")
        .when(price.isNull() | F.isnan(price), "bad_price")
        .when(F.col("msg_id") > F.col("_first_id"), "duplicate")
        .otherwise("ok")
    )
    return joined.select(*ticks.columns, status.alias("status"))


def split_snapshot(polls: DataFrame) -> DataFrame:
    """One row per asset of each rates snapshot, all with the snapshot's time."""
    return (
        polls.select("poll_id", "timestamp", F.posexplode("data").alias("_pos", "e"))
        .where(F.col("e").isNotNull())
        .select(
            "poll_id",
            (F.col("_pos") + 1).cast("int").alias("position"),
            epoch_millis(F.col("timestamp")).alias("snapshot_time"),
            F.col("e.id").alias("id"),
            F.col("e.symbol").alias("symbol"),
            F.col("e.currencySymbol").alias("currencySymbol"),
            F.col("e.type").alias("type"),
            parse_decimal(F.col("e.rateUsd")).alias("rate_usd"),
        )
    )


def crypto_rates_after_cutoff(ticks: DataFrame, cutoff_ms: int = 1701500000000) -> DataFrame:
    """Crypto rows strictly after a cutoff, labelled with their UTC hour ``MM-dd-HH``."""
    return filter_asset_type(ticks, "crypto").where(F.col("timestamp") > F.lit(cutoff_ms)).select(
        "msg_id",
        "symbol",
        parse_decimal(F.col("priceUsd")).alias("price"),
        "timestamp",
        F.date_format(epoch_millis(F.col("timestamp")), "MM-dd-HH").alias("date_label"),
    )


def usable_ticks(
    ticks: DataFrame,
    symbols: Sequence[str] = TRACKED_SYMBOLS,
    time_col: str = "timestamp",
) -> DataFrame:
    """Ticks of the followed symbols with a time and a finite price.

    Returns ``symbol, msg_id, ts, price`` plus the raw columns needed later.
    ``time_col`` is ``timestamp`` (poll time, epoch ms) or ``arrived_at``.
    """
    price = parse_finite_decimal(F.col("priceUsd"))
    ts = epoch_millis(F.col("timestamp")) if time_col == "timestamp" else F.col(time_col)
    return (
        filter_symbols(ticks, symbols)
        .where(F.col(time_col).isNotNull() & price.isNotNull())
        .select("symbol", "msg_id", ts.alias("ts"), price.alias("price"))
    )


def number_ticks(clean: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Number each coin's ticks (``symbol, msg_id, ts, price``) in time order.

    Numbering is by poll time, then ``msg_id``; it runs per (coin, hour) in
    parallel and is shifted by the counts of earlier hours.
    """
    numbered = positions(clean, ["symbol"], ["ts", "msg_id"], time_chunk(F.col("ts"), chunk_seconds))
    return numbered.select("symbol", "position", "msg_id", "ts", "price")


def price_series(ticks: DataFrame, symbols: Sequence[str] = TRACKED_SYMBOLS, chunk_seconds: int = 3600) -> DataFrame:
    """Each coin's crypto ticks numbered in time order, the data behind price charts."""
    return number_ticks(usable_ticks(filter_asset_type(ticks, "crypto"), symbols), chunk_seconds)


def late_arrivals(ticks: DataFrame, delay_seconds: float = 15.0) -> DataFrame:
    """Messages that reached the broker more than ``delay_seconds`` after their poll time.

    These are the rows a stream with that watermark delay may drop as late.
    """
    event_time = epoch_millis(F.col("timestamp"))
    delay = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(event_time)).cast("double") / F.lit(1_000_000.0)
    return (
        ticks.where(F.col("timestamp").isNotNull())
        .select("msg_id", "symbol", event_time.alias("event_time"), "arrived_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > F.lit(float(delay_seconds)))
    )


def distinct_symbols(ticks: DataFrame) -> DataFrame:
    """Distinct symbol values of crypto rows, compared exactly; NULL is one value."""
    return filter_asset_type(ticks, "crypto").select("symbol").distinct()


def _distinct_with_null(c: str) -> Column:
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0))


def distinct_counts(ticks: DataFrame) -> DataFrame:
    """Exact number of distinct symbols and poll times among crypto rows (NULL counts once)."""
    return filter_asset_type(ticks, "crypto").agg(
        _distinct_with_null("symbol").cast("bigint").alias("symbol_count"),
        _distinct_with_null("timestamp").cast("bigint").alias("timestamp_count"),
    )

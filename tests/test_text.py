"""Sentence labels, mention tags and parsing on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerlens.functions.parsing import epoch_millis, parse_compact_utc, parse_decimal, parse_iso_utc
from tickerlens.functions.text import label_histogram, majority_label, positive_share
from tickerlens.operators.feeds import join_asset_codes
from tickerlens.operators.news import asset_matches, curate_news
from tickerlens.operators.sentiment import Lexicon


def test_label_summaries(spark):
    df = spark.createDataFrame(
        [(["positive", "negative", "positive"],), (["positive", "negative"],), (["neutral", "neutral", "positive"],), ([],)],
        "labels array<string>",
    )
    got = df.select(positive_share("labels").alias("s"), majority_label("labels").alias("m"), label_histogram("labels").alias("h")).collect()
    assert [None if r.s is None else round(r.s, 6) for r in got] == [0.666667, 0.5, 0.333333, None]
    assert [r.m for r in got] == ["positive", "negative", "neutral", None]
    assert [[(h.label, h["count"]) for h in r.h] for r in got][2] == [("neutral", 2), ("positive", 1)]
    assert got[3].h == []


def test_sentences_and_tokens(spark):
    lex = spark.createDataFrame([("good", 1.0), ("bad", -1.0), ("caf", 5.0), (None, 1.0)], "word string, weight double")
    texts = ["Good news! BTC. It was bad... Bad bad good? café", "", "NO LOWER CASE. 123", None]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, content string")
    got = {r.n: r.labels for r in Lexicon(lex).with_labels(df).collect()}
    assert got == {0: ["positive", "negative", "negative", "positive"], 1: [], 2: [], 3: None}


def test_mentions_examples(spark):
    rows = [("1", "BTC and Ethereum rise", ""), ("2", "bitcoin falls", ""), ("3", "Dogecoin only", ""), ("4", "whether or not", ""), ("5", None, None)]
    news = spark.createDataFrame(rows, "article_id string, content string, title string").withColumn("timestamp", F.lit(1704067200123))
    kept = {r.article_id: r for r in curate_news(news).collect()}
    assert set(kept) == {"1"}
    assert kept["1"].mentions_ethereum and not kept["1"].mentions_dogecoin
    matches = sorted((r.article_id, r.asset) for r in asset_matches(news).collect())
    assert matches == [("1", "Ethereum"), ("2", "Bitcoin"), ("3", "Doge")]


def test_parsing_examples(spark):
    df = spark.createDataFrame(
        [("42000.5", 1704067200123, "2024-01-13T10:15:00Z", "20240113T101500"), ("n/a", None, "junk", "junk"), ("NaN", 0, None, None), ("1,234.50", 1, "2024-01-13T10:15:00.5Z", "")],
        "p string, ms long, iso string, compact string",
    )
    got = df.select(parse_decimal(F.col("p")).alias("p"), epoch_millis(F.col("ms")).alias("t"), parse_iso_utc(F.col("iso")).alias("i"), parse_compact_utc(F.col("compact")).alias("c")).collect()
    assert got[0].p == 42000.5 and got[1].p is None and got[2].p != got[2].p and got[3].p is None
    assert got[0].t == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert got[0].i == got[0].c == dt.datetime(2024, 1, 13, 10, 15)
    assert got[1].i is None and got[1].c is None
    assert got[3].i == dt.datetime(2024, 1, 13, 10, 15, 0, 500000)


def test_asset_codes(spark):
    df = spark.createDataFrame([([("BTC",), ("ETH",)],), (None,), ([],)], "c array<struct<code:string>>")
    assert [r.x for r in df.select(join_asset_codes(F.col("c")).alias("x")).collect()] == ["BTC ETH ", "", ""]

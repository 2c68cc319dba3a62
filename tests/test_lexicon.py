"""Lexicon scores against word-by-word sums, for a small and a large lexicon."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tickerlens.operators import sentiment as S
from tickerlens.sources import tables


def _label(score):
    return "positive" if score > 0 else "negative" if score < 0 else "neutral"


def test_scores_match_sums_by_hand_and_ignore_unused_words(spark, small_dir):
    news = tables.news_articles(spark, small_dir).select("article_id", "content")
    lex = tables.sentiment_lexicon(spark, small_dir)
    unused = spark.range(60_000).select(F.concat(F.lit("unused"), F.col("id").cast("string")).alias("word"), F.lit(1.0).alias("weight"))
    weights = {r.word: r.weight for r in lex.collect()}
    labels, polarity = Counter(), Counter()
    for r in news.collect():
        spoken = [s for s in re.split("[.!?]", r.content or "") if re.search("[a-z]", s)]
        if r.content is not None:
            scores = [sum(weights.get(w, 0.0) for w in re.findall("[a-z]+", s.lower())) for s in spoken]
            labels[r.article_id, tuple(map(_label, scores))] += 1
        known = [weights[w] for w in re.findall("[a-z]+", (r.content or "").lower()) if w in weights]
        polarity[r.article_id, round(sum(known) / len(known) if known else 0.0, 9)] += 1
    for table in (lex, lex.unionByName(unused)):
        lexicon = S.Lexicon(table)
        assert Counter((r.article_id, tuple(r.labels)) for r in S.sentence_sentiment(news, lexicon).collect()) == labels
        assert Counter((r.article_id, round(r.polarity, 9)) for r in S.document_polarity(news, lexicon).collect()) == polarity


def test_small_news_files_share_a_micro_batch(spark, tmp_path):
    from tickerlens.plans.archive import article_sentiment_stream
    from tickerlens.sources.schemas import NEWS_ARTICLES

    # Made-up articles, each in a file of its own.
    texts = {"a": "Bitcoin is good. Bitcoin waits.", "b": "Bitcoin is bad.", "c": "No coin here.", "d": "BTC. BTC!"}
    for key, text in texts.items():
        row = tuple({"article_id": key, "content": text}.get(name) for name in NEWS_ARTICLES.names)
        spark.createDataFrame([row], NEWS_ARTICLES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/news_articles.parquet")
    spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "word string, weight double").write.parquet(f"{tmp_path}/sentiment_lexicon.parquet")
    got = {r.article_id: r.sentiment for r in article_sentiment_stream(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {"a": "neutral", "b": "negative", "d": None}
    assert len(list((tmp_path / "out" / "labels").glob("batch=*"))) == 1

"""The sentiment model learnt from the sentiment feed's labels."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tickerlens.operators.feeds import validate_feed_responses
from tickerlens.operators.sentiment import Lexicon, learned_article_sentiment
from tickerlens.operators.tone import ToneModel, labelled_items, learn_tone
from tickerlens.plans import news
from tests.conftest import data_root


def _examples(spark, rows):
    return spark.createDataFrame(rows, "polarity double, label string")


def test_weak_tone_is_neutral(spark):
    rows = [(x / 10, "positive" if x > 10 else "negative" if x < -10 else "neutral") for x in range(-30, 31)]
    model = learn_tone(_examples(spark, [*rows, (None, "positive"), (0.0, None), (9.0, "unknown")]), penalty=0.0001)
    tones = spark.createDataFrame([(-2.5,), (-0.2,), (0.0,), (0.2,), (2.5,)], "t double")
    got = [r[0] for r in tones.select(model.label(F.col("t"))).collect()]
    assert got == ["negative", "neutral", "neutral", "neutral", "positive"]


def test_no_examples_and_one_label(spark):
    one = spark.range(1)
    for rows, want in (([], "neutral"), ([(1.0, "positive"), (-1.0, "positive")], "positive")):
        assert one.select(learn_tone(_examples(spark, rows)).label(F.lit(-3.0))).first()[0] == want


def test_repeated_and_incomplete_items(spark):
    # Made-up provider items for the test.
    item = {"url": "u1", "title": "Gains", "summary": "a rally", "overall_sentiment_label": "Somewhat-Bullish"}
    feed = [item, item, {**item, "url": None}, {**item, "url": "u2", "overall_sentiment_label": "Mixed"},
            {"url": "u3", "overall_sentiment_label": "Bearish"}, {**item, "url": "u4", "title": None, "overall_sentiment_label": "Neutral"}]
    body = json.dumps({"feed": feed})
    rows = [(n, "sentimentfeed", 200, body) for n in (1, 2)] + [(3, "sentimentfeed", 500, None)]
    responses = spark.createDataFrame(rows, "response_id long, provider string, http_status int, body string")
    got = sorted(map(tuple, labelled_items(validate_feed_responses(responses)).collect()))
    assert got == [("u1", "Gains. a rally", "positive"), ("u4", "a rally", "neutral")]


def test_sentences_are_labelled_in_order(spark):
    lexicon = Lexicon(spark.createDataFrame([("good", 2.0), ("fair", 0.1), ("bad", -2.0)], "word string, weight double"))
    model = ToneModel({"neutral": (0.0, 1.0), "positive": (1.0, 0.0), "negative": (-1.0, 0.0)})
    text = "Bitcoin is bad. It is fair! good good? nothing known."
    articles = spark.createDataFrame(
        [("a", text, 1), ("a", text, 1), ("b", None, 2), ("c", "BITCOIN 100", 3), ("d", "Bitcoin", None)],
        "article_id string, content string, timestamp long",
    ).withColumn("title", F.lit("Bitcoin")).withColumn("language", F.lit("en"))
    got = {r.article_id: (r.labels, r.sentiment) for r in learned_article_sentiment(articles, lexicon, model).collect()}
    assert got["a"] == (["negative", "neutral", "positive", "neutral"], "neutral")
    assert got["d"] == (["neutral"], "neutral")


def test_model_beats_the_lexicon_on_unseen_items(spark):
    card = news.sentiment_model_scorecard(spark, os.path.join(data_root(), "sf0.1")).collect()
    total, lexicon, model = (sum(r[c] for r in card) for c in ("item_count", "lexicon_correct", "model_correct"))
    assert total > 400
    assert model > lexicon + 0.05 * total

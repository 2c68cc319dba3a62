"""Lexicon sentiment: sentence labels, article labels and windowed indices.

Texts are split into words, joined to the lexicon table (``word, weight``)
and summed back, whatever the lexicon's size; Spark picks the join from the
table's measured size.  Only known words leave the map side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.parsing import epoch_millis
from tickerlens.functions.text import label_histogram, majority_label, polarity_label, positive_share, sentences, tokens
from tickerlens.operators.news import asset_matches, bitcoin_articles
from tickerlens.operators.tone import ToneModel
from tickerlens.session import materialize


class Lexicon:
    """A sentiment lexicon: a table of words and their weights.

    Scores are sums in text order, so they do not depend on how rows are spread.
    """

    def __init__(self, table: DataFrame):
        self.table = table.where(F.col("word").isNotNull() & F.col("weight").isNotNull()).select("word", "weight")

    def with_labels(self, df: DataFrame, text: str = "content", out: str = "labels") -> DataFrame:
        """Adds one label per sentence of ``text``, in order: the sign of its
        summed word weights.  NULL text gives NULL."""
        return self._label_sentences(df, text, out, _in_order(), polarity_label)

    def with_learned_labels(self, df: DataFrame, model: ToneModel, text: str = "content", out: str = "labels") -> DataFrame:
        """Adds one label per sentence of ``text``, in order: what ``model``
        makes of the mean weight of its known words.  NULL text gives NULL."""
        return self._label_sentences(df, text, out, _mean_weight(), model.label)

    def _label_sentences(self, df: DataFrame, text: str, out: str, score: Column, label: Callable[[Column], Column]) -> DataFrame:
        texts = _numbered(df)
        spoken = texts.select("_row", F.posexplode(sentences(F.col(text))).alias("_sentence", "_said"))
        words = spoken.select("_row", "_sentence", F.posexplode(tokens(F.col("_said"))).alias("_at", "word"))
        # Unknown words add nothing; the first word stays, so that no sentence is lost.
        telling = words.join(self.table, "word", "left").where(F.col("weight").isNotNull() | (F.col("_at") == 0))
        scores = telling.groupBy("_row", "_sentence").agg(score.alias("_score"))
        labelled = F.struct("_sentence", label(F.col("_score")).alias("label"))
        labels = scores.groupBy("_row").agg(F.array_sort(F.collect_list(labelled))["label"].alias("_labels"))
        found = F.coalesce(F.col("_labels"), F.array().cast("array<string>"))
        return texts.join(labels, "_row", "left").withColumn(out, F.when(F.col(text).isNotNull(), found)).drop("_row", "_labels")

    def with_polarity(self, df: DataFrame, text: str = "content", out: str = "polarity") -> DataFrame:
        """Adds the mean weight of the known words of ``text`` (0 when none)."""
        texts = _numbered(df)
        words = texts.select("_row", F.posexplode(tokens(F.col(text))).alias("_at", "word"))
        means = words.join(self.table, "word").groupBy("_row").agg((_in_order() / F.count("weight")).alias("_mean"))
        return texts.join(means, "_row", "left").withColumn(out, F.coalesce("_mean", F.lit(0.0))).drop("_row", "_mean")


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with a row number, written once so that every later use sees the same numbers."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")


def _in_order() -> Column:
    """Sum of the known words' weights in text order."""
    known = F.when(F.col("weight").isNotNull(), F.struct("_at", "weight"))
    return F.aggregate(F.array_sort(F.collect_list(known)), F.lit(0.0), lambda total, x: total + x["weight"])


def _mean_weight() -> Column:
    """Mean weight of the known words, 0 when there are none."""
    return F.coalesce(F.try_divide(_in_order(), F.count("weight")), F.lit(0.0))


def sentence_sentiment(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Label of every sentence of every article with text."""
    return lexicon.with_labels(news.where(F.col("content").isNotNull()).select("article_id", "content")).select(
        "article_id", "labels"
    )


def article_sentiment(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Majority sentence label of each Bitcoin article."""
    labelled = lexicon.with_labels(bitcoin_articles(news).select("article_id", "content", "timestamp"))
    return labelled.select(
        "article_id", F.col("content").alias("text"), "timestamp", majority_label(F.col("labels")).alias("sentiment")
    )


def learned_article_sentiment(news: DataFrame, lexicon: Lexicon, model: ToneModel) -> DataFrame:
    """Each Bitcoin article's sentence labels by a learned model, and the most
    frequent of them.  Articles without text have neither."""
    labelled = lexicon.with_learned_labels(bitcoin_articles(news).select("article_id", "content", "timestamp"), model)
    return labelled.select("article_id", "timestamp", "labels", majority_label(F.col("labels")).alias("sentiment"))


def sentence_label_histogram(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count of each sentence label per Bitcoin article, in first-seen order."""
    labelled = lexicon.with_labels(bitcoin_articles(news).select("article_id", "content"))
    return labelled.select("article_id", label_histogram(F.col("labels")).alias("histogram"))


def scored_bitcoin_articles(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Bitcoin articles with a publication time, each with its positive-sentence share."""
    articles = bitcoin_articles(news).where(F.col("timestamp").isNotNull()).select("content", "timestamp")
    return lexicon.with_labels(articles).select(
        epoch_millis(F.col("timestamp")).alias("ts"), positive_share(F.col("labels")).alias("score")
    )


def window_average(scored: DataFrame, size: str, time_col: str = "ts", value_col: str = "score") -> DataFrame:
    """Plain mean of non-NULL values per epoch-aligned tumbling window."""
    return (
        scored.groupBy(F.window(time_col, size).alias("w"))
        .agg(F.avg(value_col).alias("avg_sentiment"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_sentiment")
    )


def sentiment_index(news: DataFrame, lexicon: Lexicon, size: str = "2 minutes") -> DataFrame:
    """Average positive-sentence share of Bitcoin articles per tumbling window."""
    return window_average(scored_bitcoin_articles(news, lexicon), size)


def document_polarity(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One signed tone score per article (mean known-word weight) and its label."""
    scored = lexicon.with_polarity(news.select("article_id", "content"))
    return scored.select("article_id", "polarity", polarity_label(F.col("polarity")).alias("label"))


def drop_neutral(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Removes rows labelled neutral."""
    return df.where(F.col(label_col) != "neutral")


def sentiment_distribution(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Positive and negative articles per asset word; neutral ones are left out."""
    scored = lexicon.with_polarity(news.select("content", "title")).withColumn(
        "label", polarity_label(F.col("polarity"))
    )
    return (
        drop_neutral(asset_matches(scored))
        .groupBy("asset", "label")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )


def provider_tone(news: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Mean document polarity and article counts per provider and UTC day of
    publication, to compare the providers' tone over time.

    Articles without a publication time are left out; duplicates count.
    ``positive_count`` and ``negative_count`` count articles by polarity sign.
    """
    dated = news.where(F.col("timestamp").isNotNull()).select(
        "provider", F.to_date(epoch_millis(F.col("timestamp"))).alias("day"), "content"
    )
    scored = lexicon.with_polarity(dated)
    return scored.groupBy("provider", "day").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.avg("polarity").alias("mean_polarity"),
        F.count_if(F.col("polarity") > 0).alias("positive_count"),
        F.count_if(F.col("polarity") < 0).alias("negative_count"),
    )

"""Jobs over the news archive: mentions, profiles and lexicon sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.text import polarity_label
from tickerlens.operators import news as N
from tickerlens.operators import profile as P
from tickerlens.operators import sentiment as S
from tickerlens.operators import tone
from tickerlens.operators.feeds import validate_feed_responses
from tickerlens.session import materialize, use_utc
from tickerlens.sources import tables


def _lexicon(spark: SparkSession, root: str):
    return S.Lexicon(tables.sentiment_lexicon(spark, root))


def curated_news(spark: SparkSession, root: str) -> DataFrame:
    """Bitcoin articles with mention flags for the three coins."""
    use_utc(spark)
    return N.curate_news(tables.news_articles(spark, root))


def keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive flag per coin keyword of the streaming jobs."""
    return N.keyword_flags(tables.news_articles(spark, root))


def article_asset_matches(spark: SparkSession, root: str) -> DataFrame:
    """Which of Bitcoin, Ethereum and Doge each article mentions, case ignored."""
    return N.asset_matches(tables.news_articles(spark, root)).select("article_id", "asset")


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Articles per asset word, before neutral ones are removed."""
    return N.mention_counts(tables.news_articles(spark, root))


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Articles per language, most frequent first."""
    return N.language_counts(tables.news_articles(spark, root))


def article_total(spark: SparkSession, root: str) -> DataFrame:
    """All archived articles, with or without a language."""
    return N.article_total(tables.news_articles(spark, root))


def news_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw news archive."""
    return P.null_profile(tables.news_articles(spark, root))


def news_empty_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding the placeholder "" per column of the news archive."""
    return P.placeholder_profile(tables.news_articles(spark, root))


def sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon label of every sentence of every article."""
    return S.sentence_sentiment(tables.news_articles(spark, root), _lexicon(spark, root))


def article_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Majority sentence label of each Bitcoin article."""
    return S.article_sentiment(tables.news_articles(spark, root), _lexicon(spark, root))


def sentence_label_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sentence label counts per Bitcoin article in first-seen order."""
    return S.sentence_label_histogram(tables.news_articles(spark, root), _lexicon(spark, root))


def sentiment_index(spark: SparkSession, root: str, size: str = "2 minutes") -> DataFrame:
    """Average positive-sentence share of Bitcoin articles per two-minute window."""
    use_utc(spark)
    return S.sentiment_index(tables.news_articles(spark, root), _lexicon(spark, root), size)


def document_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Signed tone score and label of every article."""
    return S.document_polarity(tables.news_articles(spark, root), _lexicon(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative articles per asset word."""
    return S.sentiment_distribution(tables.news_articles(spark, root), _lexicon(spark, root))


def sentiment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment windows as keyless JSON messages for the sentiment topic."""
    from tickerlens.functions.json import window_score_message

    use_utc(spark)
    idx = sentiment_index(spark, root)
    return window_score_message(idx)


def provider_tone(spark: SparkSession, root: str) -> DataFrame:
    """Mean article polarity and counts per provider and UTC day."""
    use_utc(spark)
    return S.provider_tone(tables.news_articles(spark, root), _lexicon(spark, root))


def _labelled_tones(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment feed's items with the provider's label and the lexicon's polarity."""
    items = tone.labelled_items(validate_feed_responses(tables.feed_responses(spark, root)))
    return materialize(_lexicon(spark, root).with_polarity(items).select("url", "label", "polarity"), "labelled-tones")


def learned_sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentence labels and majority label of every Bitcoin article, by a model
    learnt from the sentiment feed's own labels."""
    model = tone.learn_tone(_labelled_tones(spark, root))
    return S.learned_article_sentiment(tables.news_articles(spark, root), _lexicon(spark, root), model)


def sentiment_model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Whether learning pays: per label of the sentiment feed, the items that
    the lexicon's sign and the learned model label rightly.

    Each item is judged by a model that has not seen it: items fall into two
    halves by their URL, and each half is labelled by the other's model.
    """
    items = _labelled_tones(spark, root)
    half = F.crc32("url") % 2
    cards = [
        tone.label_scorecard(items.where(half == k), tone.learn_tone(items.where(half != k)), polarity_label(F.col("polarity")))
        for k in (0, 1)
    ]
    counts = ("item_count", "lexicon_correct", "model_correct")
    return cards[0].unionByName(cards[1]).groupBy("label").agg(*(F.sum(c).alias(c) for c in counts))

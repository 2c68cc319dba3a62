"""A sentiment model learnt from the labels that a news provider gives its items.

A lexicon alone calls nearly every text positive or negative, because its words
seldom cancel out.  The model learns how much tone a text needs before readers
call it anything but neutral.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.text import NEGATIVE, NEUTRAL, POSITIVE
from tickerlens.operators.feeds import provider_items

LABELS = (NEUTRAL, POSITIVE, NEGATIVE)
#: Labels of the sentiment feed and what they mean here.
FEED_LABELS = {
    "Bearish": NEGATIVE,
    "Somewhat-Bearish": NEGATIVE,
    "Neutral": NEUTRAL,
    "Somewhat-Bullish": POSITIVE,
    "Bullish": POSITIVE,
}


@dataclass(frozen=True)
class ToneModel:
    """Per label, the slope and intercept that turn a text's tone into a score."""

    terms: dict[str, tuple[float, float]]

    def label(self, tone: Column) -> Column:
        """The label with the highest score; stays a plain SQL expression."""
        scored = [
            F.struct((F.lit(slope) * tone + F.lit(intercept)).alias("score"), F.lit(label).alias("label"))
            for label, (slope, intercept) in self.terms.items()
        ]
        return F.array_max(F.array(*scored))["label"]


def labelled_items(validated: DataFrame) -> DataFrame:
    """``url, content, label`` of the sentiment feed's items, each URL once.

    The same item comes back in many responses.  Items without a URL, a text or
    a known label are left out.
    """
    item = F.col("item")
    meaning = F.create_map(*(F.lit(x) for pair in FEED_LABELS.items() for x in pair))
    rows = provider_items(validated, "sentimentfeed").select(
        item["url"].alias("url"),
        F.concat_ws(". ", item["title"], item["summary"]).alias("content"),
        F.try_element_at(meaning, item["overall_sentiment_label"]).alias("label"),
    )
    whole = rows.where(F.col("url").isNotNull() & (F.col("content") != "") & F.col("label").isNotNull())
    return whole.groupBy("url").agg(F.max(F.struct("content", "label")).alias("i")).select("url", "i.*")


def learn_tone(examples: DataFrame, penalty: float = 0.01) -> ToneModel:
    """Fit a multinomial logistic regression of ``label`` on ``polarity``.

    Without examples every text is neutral.  Labels that no example has are
    never given.
    """
    known = examples.where(F.col("label").isin(*LABELS) & F.col("polarity").isNotNull())
    seen = {row["label"] for row in known.select("label").distinct().collect()}
    labels = [label for label in LABELS if label in seen]
    if len(labels) < 2:
        return ToneModel({label: (0.0, 0.0) for label in labels or [NEUTRAL]})
    number = F.array_position(F.array(*map(F.lit, labels)), F.col("label")) - 1
    rows = VectorAssembler(inputCols=["polarity"], outputCol="features").transform(
        known.select("polarity", number.cast("double").alias("label"))
    )
    fitted = LogisticRegression(family="multinomial", regParam=penalty).fit(rows)
    slopes, intercepts = fitted.coefficientMatrix.toArray()[:, 0], fitted.interceptVector.toArray()
    return ToneModel({label: (float(a), float(b)) for label, a, b in zip(labels, slopes, intercepts)})


def label_scorecard(scored: DataFrame, model: ToneModel, by_sign: Column) -> DataFrame:
    """Per true label, how many items there are and how many the lexicon's sign
    (``by_sign``) and the learned model get right."""
    return scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(by_sign == F.col("label")).alias("lexicon_correct"),
        F.count_if(model.label(F.col("polarity")) == F.col("label")).alias("model_correct"),
    )

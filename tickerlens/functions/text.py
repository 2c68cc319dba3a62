"""Text expressions: keyword tests, sentences, tokens and lexicon scores.

Sentences are the maximal runs of characters other than ``.``, ``!`` and
``?`` that hold at least one ASCII lower-case letter.  Tokens are the
maximal runs of ``a-z`` after lower-casing; every other character
separates tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_END = "[.!?]"
TOKEN_PATTERN = r"[a-z]+"

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Case-sensitive substring test for any keyword; NULL text gives NULL."""
    out = None
    for k in keywords:
        hit = text.contains(k)
        out = hit if out is None else (out | hit)
    return out


def contains_ignore_case(text: Column, word: str) -> Column:
    """Substring test ignoring the case of ASCII letters; NULL text gives NULL."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in word)
    return text.rlike("(?i)" + escaped)


def sentences(text: Column) -> Column:
    return F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike("[a-z]"))


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def polarity_label(score: Column) -> Column:
    """Above 0 positive, below 0 negative, otherwise neutral."""
    return F.when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def positive_share(labels: Column) -> Column:
    """Share of ``positive`` labels; NULL for an empty list."""
    positives = F.size(F.filter(labels, lambda x: x == F.lit(POSITIVE)))
    return F.try_divide(positives.cast("double"), F.size(labels).cast("double"))


def label_histogram(labels: Column) -> Column:
    """Distinct labels with their counts, in the order labels first appear."""
    return F.transform(
        F.array_distinct(labels),
        lambda l: F.struct(
            l.alias("label"),
            F.size(F.filter(labels, lambda x: x == l)).cast("int").alias("count"),
        ),
    )


def majority_label(labels: Column) -> Column:
    """Most frequent label; ties go to the alphabetically first; empty gives NULL."""
    ranked = F.transform(
        label_histogram(labels), lambda h: F.struct((-h["count"]).alias("neg"), h["label"].alias("label"))
    )
    return F.array_min(ranked)["label"]

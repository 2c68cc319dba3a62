"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted on one feature after another, in turns, and then on
the pairs that still explain most.  The trees of a feature add up to one
lookup table, so a score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickerlens.llm.labels import held_out, training_sample
from tickerlens.llm.tables import table

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 5
ROUNDS, RATE = 60, 0.2
#: Least sum of second derivatives in a leaf, and what is added to it.
LEAST_LEAF, RIDGE = 1.0, 1.0
THRESHOLD = 0.5
NAMES = ["words", "word length", "distinct words", "distinct lines", "most frequent word", "upper case", "digits", "punctuation", "symbols", "bars", "line length"]
UPPER, DIGIT = np.arange(65, 91), np.arange(48, 58)
PUNCTUATION, SYMBOLS = np.frombuffer(b".,;:!?'\"()-", np.uint8), np.frombuffer(b"#*$%&<>=+~^_{}[]\\/@", np.uint8)


def describe(text: str | None) -> np.ndarray:
    """The features of a text, in the order of ``NAMES``."""
    raw = (text or "").encode()
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size = max(len(words), 1), max(len(raw), 1)
    kinds, at = np.unique(np.fromiter(map(hash, words), np.int64), return_counts=True)
    return np.array([
        np.log1p(len(words)), len(raw) / n, len(kinds) / n, len(set(lines)) / max(len(lines), 1), at.max(initial=0) / n,
        count[UPPER].sum() / size, count[DIGIT].sum() / size, count[PUNCTUATION].sum() / size, count[SYMBOLS].sum() / size,
        count[124] / size, np.log1p(len(raw) / max(len(lines), 1)),
    ])


@F.pandas_udf(ArrayType(DoubleType()))
def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield batch.map(lambda text: describe(text).tolist(), na_action=None)


@dataclass
class AdditiveModel:
    """Cut points and lookup tables of single features and of pairs."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for j, (cuts, values) in enumerate(zip(self.cuts, self.tables)):
            total += values[np.searchsorted(cuts, x[:, j], "right")]
        for (a, b), values in self.pairs.items():
            total += values[np.searchsorted(self.pair_cuts[a], x[:, a], "right"), np.searchsorted(self.pair_cuts[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _leaf(g: np.ndarray, h: np.ndarray) -> float:
    return -g.sum() / (h.sum() + RIDGE)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """Values by bin of a shallow tree on summed derivatives, and its gain."""
    worth = lambda gs, hs: gs**2 / (hs + RIDGE)
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = worth(left_g, left_h) + worth(g.sum() - left_g, h.sum() - left_h) - worth(g.sum(), h.sum())
    gain = np.where((left_h >= LEAST_LEAF) & (h.sum() - left_h >= LEAST_LEAF), gain, 0)
    if depth == 0 or not len(gain) or gain.max() <= 0:
        return np.full(len(g), _leaf(g, h)), 0.0
    at = int(gain.argmax()) + 1
    (low, a), (high, b) = _tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)
    return np.concatenate([low, high]), float(gain.max()) + a + b


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Like ``_tree`` on two features: one cut on the first, then one on the second on either side."""
    best = (np.full(g.shape, 0.0), 0.0)
    for at in range(1, len(g)):
        halves = [_tree(g[s].sum(0), h[s].sum(0), 1) for s in (slice(0, at), slice(at, None))]
        if (gain := sum(x[1] for x in halves)) > best[1]:
            best = (np.vstack([np.tile(v, (n, 1)) for (v, _), n in zip(halves, (at, len(g) - at))]), gain)
    return best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost tables on ``x`` (rows by features) for the labels ``y``.  Without rows every score is a half."""
    edges = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
    cuts, pair_cuts = edges(BINS), edges(PAIR_BINS)
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts], pair_cuts, {})
    if not len(y):
        return model
    bins = [np.searchsorted(c, x[:, j], "right") for j, c in enumerate(cuts)]
    wide = [np.searchsorted(c, x[:, j], "right") for j, c in enumerate(pair_cuts)]
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - y, p * (1 - p)

    for _ in range(ROUNDS):
        for j, at in enumerate(bins):
            g, h = slopes()
            values, _ = _tree(np.bincount(at, g, len(cuts[j]) + 1), np.bincount(at, h, len(cuts[j]) + 1))
            model.tables[j] += RATE * values
            total += RATE * values[at]

    def summed(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(pair_cuts[a]) + 1, len(pair_cuts[b]) + 1)
        return tuple(np.bincount(wide[a] * shape[1] + wide[b], s, shape[0] * shape[1]).reshape(shape) for s in slopes())

    gains = {pair: _pair_tree(*summed(*pair))[1] for pair in combinations(range(len(cuts)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    for _ in range(ROUNDS // 2):
        for a, b in chosen:
            values, _ = _pair_tree(*summed(a, b))
            model.pairs[a, b] = model.pairs.get((a, b), 0) + RATE * values
            total += RATE * values[wide[a], wide[b]]
    return model


def train(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on the features of a bounded sample; only the features come to the driver."""
    sample = training_sample(docs, labels, "quality", TRAINING_ROWS)
    rows = sample.select(F.xxhash64("doc_id").alias("place"), described("text").alias("x"), "target").toPandas().sort_values("place")
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, len(NAMES)), rows["target"].to_numpy(float))


def quality_scores(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with the estimated chance that the text is good, in column ``name``.

    NULL and empty texts are scored like a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([describe(text) for text in batch], float).reshape(-1, len(NAMES))
            yield pd.Series(shared.value.score(x))

    return docs.withColumn(name, score("text"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` less those that are more likely bad than good, by a model learnt from ``labels``."""
    return quality_scores(docs, train(docs, labels), "_quality").where(F.col("_quality") >= THRESHOLD).drop("_quality")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, root, "documents")
    model = train(docs, table(spark, root, "labels"))
    return quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

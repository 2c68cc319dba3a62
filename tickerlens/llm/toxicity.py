"""Toxicity scores by logistic regression, trained with FTRL-proximal.

Features are hashed words, word pairs and pairs that skip a word, besides the
beginnings of words, which inflected and compound forms share.  Every
coordinate has its own learning rate, and the L1 penalty leaves few weights,
which are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickerlens.llm.labels import held_out, training_sample
from tickerlens.llm.tables import table

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 8_000
BITS = 20
EPOCHS = 4
#: The penalty L1 drops features that few documents have.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.01
#: Bytes of a word's beginning.
STEMS = (6, 7)
THRESHOLD = 0.7
#: Lower-cases letters, keeps digits and bytes beyond ASCII, and blanks all that lies between words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Words hashed at once, so that a very long text needs little memory.
BLOCK = 1 << 18


def features(text: str | None) -> Iterator[np.ndarray]:
    """Hashed features of a text, block by block; blocks overlap by two words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    for start in range(0, len(words), BLOCK):
        block = words[max(start - 2, 0) : start + BLOCK]
        h = np.fromiter(map(crc32, block), np.uint64)
        lengths = np.fromiter(map(len, block), np.int64)
        stems = []
        for size in STEMS:
            stem = h + np.uint64(size)  # shorter words are their own beginning
            stem[lengths > size] = [crc32(w[:size]) + size for w in block if len(w) > size]
            stems.append(stem)
        odd = np.uint64(0x9E3779B97F4A7C15)
        grams = [h * odd, (h[:-1] * np.uint64(31) + h[1:] + np.uint64(1)) * odd, (h[:-2] * np.uint64(37) + h[2:] + np.uint64(2)) * odd]
        yield np.concatenate([*grams, *(stem * odd for stem in stems)]) >> np.uint64(64 - BITS)


def _distinct(found: Iterable[np.ndarray]) -> np.ndarray:
    """Each feature once, in ascending order.  Sorting is much faster here than ``np.unique``, which hashes."""
    at = np.sort(np.concatenate([np.empty(0, np.uint64), *found]).astype(np.int64))
    return at[np.diff(at, prepend=-1) > 0]


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(examples: pd.DataFrame) -> dict[int, float]:
    """Weights that are not zero, by feature; the last feature is the intercept.

    Rows are visited in a fixed order, so the same rows give the same weights.
    """
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    examples = examples.sort_values(["place", "text"])
    rows = [np.append(_distinct(features(t)), size) for t in examples["text"]]

    def weights(z: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Weights of features in ascending order up to the intercept, which has no L1 penalty."""
        lasso = np.full(len(z), L1)
        lasso[-1] = 0
        w = np.zeros(len(z))
        kept = np.flatnonzero(np.abs(z) > lasso)
        z, root, lasso = z[kept], root[kept], lasso[kept]
        w[kept] = -(z - np.sign(z) * lasso) / ((BETA + root) / ALPHA + L2)
        return w

    for _ in range(EPOCHS):
        for at, target in zip(rows, examples["target"]):
            z_at, n_at = z[at], n[at]
            root = np.sqrt(n_at)
            w = weights(z_at, root)
            g = _sigmoid(w.sum()) - target
            n_at += g * g
            z[at] = z_at + (g - (np.sqrt(n_at) - root) / ALPHA * w)
            n[at] = n_at
    w = weights(z, np.sqrt(n))
    return {int(i): float(w[i]) for i in np.flatnonzero(w)}


def train(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Fit on a bounded sample in one task.  Without labelled rows every score is a half."""
    sample = training_sample(docs, labels, "toxic", TRAINING_ROWS).select(F.xxhash64("doc_id").alias("place"), "text", "target")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            found = fit(pd.concat(rows).fillna({"text": ""}))
            yield pd.DataFrame({"feature": list(found), "weight": list(found.values())})

    return {r.feature: r.weight for r in sample.repartition(1).mapInPandas(learn, "feature long, weight double").collect()}


def toxicity_scores(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``docs`` with ``score``, the estimated chance that the text is toxic.

    Each feature counts once per text.  NULL and empty texts get the score of no features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros((1 << BITS) + 1)
        dense[list(shared.value)] = list(shared.value.values())
        used = dense != 0

        def one(text: str | None) -> float:
            at = _distinct(found[used[found]] for found in features(text))
            return float(_sigmoid(dense[-1] + dense[at].sum()))

        for batch in batches:
            yield batch.map(one, na_action=None).astype(float)

    return docs.withColumn("score", score("text"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, root, "documents")
    weights = train(docs, table(spark, root, "labels"))
    return toxicity_scores(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

"""Language-model scores by stupid backoff over word pairs.

Texts are dealt into bundles.  A bundle asks once for each different word and
word pair in it how often the whole corpus holds them, however often they occur
in the bundle.  The questions are spread by hash, added up, and answered in the
order in which they were asked, so that an answer is a plain list of counts.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from tickerlens.llm.tables import ROW, table, with_row_key
from tickerlens.llm.words import BASE, split_words

#: Factor for a pair that occurs nowhere else.
BACKOFF = 0.4
BLANKS = b" \t\n\v\f\r"
#: Stands before the first word of every text.
START = np.uint64(0x5851F42D4C957F2D)
#: Stands for all words together; below every hash.
ALL = np.uint64(0)
#: Bytes of text in a bundle, which one task handles at once.
BUNDLE_BYTES = 8 << 20
ASKED = "bundle long, part int, hashes binary, n binary, ends binary"
ANSWERED = "bundle long, part int, n binary, ends binary"


class _Pairs(NamedTuple):
    """Every word of a bundle with the one before it, as places in ``hashes``."""

    hashes: np.ndarray  #: ``ALL`` and the different words and pairs, in order
    pair: np.ndarray
    before: np.ndarray
    word: np.ndarray
    text: np.ndarray  #: number of the text that holds the word
    first: np.ndarray  #: True if the word begins its text


def _pairs(texts: pa.ChunkedArray) -> _Pairs:
    words = split_words(pa.concat_arrays(texts.cast(pa.binary()).chunks or [pa.array([], pa.binary())]), BLANKS)
    word = words.hashes()
    first = np.append(True, words.text[1:] != words.text[:-1])[: len(word)]
    pair = np.where(first, START, np.roll(word, 1)) * BASE + word
    single = np.zeros(len(words.distinct), np.uint64)
    single[words.codes] = word
    hashes, place = np.unique(np.concatenate([[ALL, START], single, pair]), return_inverse=True)
    at = place[2 : 2 + len(single)][words.codes]
    return _Pairs(hashes, place[2 + len(single) :], np.where(first, place[1], np.roll(at, 1)), at, words.text, first)


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The 64-bit numbers between each two ``cuts`` as one value: all first bytes, then all second ones and so on.

    Small numbers and ordered hashes then have long runs of equal bytes, which shuffles compress well.
    """
    return pa.array([values[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in pairwise(cuts)], pa.binary())


def _unpacked(packed: pa.ChunkedArray) -> np.ndarray:
    split = (np.frombuffer(value.as_buffer(), np.uint8).reshape(8, -1) for value in packed)
    return np.concatenate([part.T.copy().view(np.int64).ravel() for part in split])


def _ask(bundle: pa.Table, parts: int) -> pa.Table:
    """The bundle's words and pairs with their counts in it, a row for each part of the hashes.

    ``ends`` counts the texts that end with a word.
    """
    own = _pairs(bundle["text"])
    size = len(own.hashes)
    n = np.bincount(np.concatenate([own.pair, own.word, own.before[own.first]]), minlength=size)
    n[0] = len(own.word)
    ends = np.bincount(own.word[np.roll(own.first, -1)], minlength=size)
    part = (own.hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    held, starts = np.unique(part, return_index=True)
    cuts = np.append(starts, size)
    columns = [_packed(values, cuts) for values in (own.hashes, n, ends)]
    name = pa.array(np.full(len(held), bundle["bundle"][0].as_py()))
    return pa.table([name, pa.array(held.astype(np.int32)), *columns], names=["bundle", "part", "hashes", "n", "ends"])


def _answer(asked: pa.Table) -> pa.Table:
    """Counts over all bundles of the words and pairs of one part, in the order asked."""
    _, place = np.unique(_unpacked(asked["hashes"]), return_inverse=True)
    cuts = np.append(0, np.cumsum(pc.binary_length(asked["hashes"]).to_numpy() // 8))
    total = lambda name: _packed(np.bincount(place, _unpacked(asked[name])).astype(np.int64)[place], cuts)
    return pa.table([asked["bundle"], asked["part"], total("n"), total("ends")], names=["bundle", "part", "n", "ends"])


def _score(bundle: pa.Table, answers: pa.Table, keys: list[str]) -> pa.Table:
    own = _pairs(bundle["text"])
    answers = answers.sort_by("part")
    n, ends = _unpacked(answers["n"]), _unpacked(answers["ends"])
    both, ahead = n[own.pair], (n - ends)[own.before]
    follows = (both - 1) / np.maximum(ahead - 1, 1)
    alone = BACKOFF * np.maximum(n[own.word] - 1, 0.5) / n[0]
    value = np.log(np.where(both > 1, follows, alone))
    n_words = np.bincount(own.text, minlength=len(bundle))
    score = np.bincount(own.text, value, len(bundle)) / np.maximum(n_words, 1)
    return bundle.select(keys).append_column("n_words", pa.array(n_words)).append_column("score", pa.array(score, mask=n_words == 0))


def corpus_scores(docs: DataFrame, keys: list[str], bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """One row per document: ``keys``, ``n_words`` and ``score``, the mean log-likelihood of its words.

    A word is scored by how often it follows the word before it in the rest of
    the corpus: its own occurrence does not count.  A pair seen nowhere else
    falls back to the word's share of the corpus, a word seen nowhere else to
    half an occurrence.  Texts without words, NULL ones included, have no score.
    Documents are dealt by ``keys``, so these should differ.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = size // bundle_bytes + 1
    bundle = F.pmod(F.xxhash64(*keys), F.lit(bundles)).alias("bundle")
    dealt = docs.select(*keys, F.lower("text").alias("text"), bundle).groupBy("bundle")

    asked = dealt.applyInArrow(lambda texts: _ask(texts, bundles), ASKED)
    answers = asked.groupBy("part").applyInArrow(_answer, ANSWERED)
    schema = docs.select(*keys).schema.add("n_words", LongType()).add("score", DoubleType())
    return dealt.cogroup(answers.groupBy("bundle")).applyInArrow(lambda texts, counts: _score(texts, counts, keys), schema)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document under the whole corpus."""
    docs = with_row_key(table(spark, root, "documents"))
    return corpus_scores(docs, ["doc_id", *ROW]).select("doc_id", "n_words", "score")

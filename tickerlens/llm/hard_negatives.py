"""Mine hard negatives: vectors of another label that score high, but below the positives.

Every vector is cut into segments that are summed up by their mean and their
deviation from it.  The inner product of two segments is the product of the
means, times the length, give or take the product of the deviations.  These
bounds rule out most pairs that cannot matter; what is left is bounded again
with segments of half the length, and only then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these hundredths of the positive's score.
LOW, HIGH = 30, 90
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Segments of a vector, from coarse to fine.
SEGMENTS = (4, 8, 16)
#: Anchors that are searched for together, and rows that are scored at once.
ANCHORS, ROWS = 8192, 1024
#: Up to this share of pairs left by the bounds are scored one by one.
SPARSE = 0.05


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, width: int | None = None) -> Vectors:
        """Rows with an id, a label and a vector of finite numbers, scaled; vectors are cut or filled with zeros to ``width``."""
        ids, labels, lists = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in map(batch.column, range(3)))
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        row, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        place = np.arange(len(flat)) - starts[row]
        values = np.zeros((len(sizes), width if width is not None else int(sizes.max(initial=0))))
        fits = place < values.shape[1]
        values[row[fits], place[fits]] = np.floor(flat[fits] * SCALE)
        whole = np.ones(len(sizes), bool)
        whole[row[~np.isfinite(flat)]] = False
        for column in (ids, labels, lists):
            whole &= column.is_valid().to_numpy(zero_copy_only=False)
        return cls(ids.fill_null(0).to_numpy()[whole], labels.fill_null(0).to_numpy()[whole], values[whole])

    def __getitem__(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])

    def summary(self, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean, times the root of the length, and deviation of each segment."""
        parts = np.array_split(self.values, min(segments, max(self.values.shape[1], 1)), axis=1)
        means = [p.sum(1) / max(p.shape[1], 1) ** 0.5 for p in parts]
        rest = [np.maximum((p * p).sum(1) - m * m, 0) ** 0.5 for p, m in zip(parts, means)]
        return np.stack(means, 1), np.stack(rest, 1)


@dataclass
class Search:
    """What to look for: for each anchor one or more score ranges, and the best rows in each."""

    anchors: Vectors
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int

    def _scores(self, rows: Vectors, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of all pairs that can matter, and which ones these are."""
        anchors = self.anchors
        possible = (anchors.labels[:, None] == rows.labels) == self.same_label
        possible &= anchors.ids[:, None] != rows.ids
        largest = np.sqrt((anchors.values**2).sum(1).max(initial=0) * (rows.values**2).sum(1).max(initial=0))
        slack = 0.5 + 1e-9 * largest
        wanted_low, wanted_high = least.min(1)[:, None] - slack, self.high.max(1)[:, None] + slack
        for segments in SEGMENTS:
            if np.isinf(wanted_low).all():  # nothing found yet, so nothing can be ruled out
                break
            (mean, spread), (means, spreads) = anchors.summary(segments), rows.summary(segments)
            middle, give = mean @ means.T, spread @ spreads.T
            possible &= (middle + give >= wanted_low) & (middle - give <= wanted_high)
            if possible.mean() <= SPARSE:
                break
        if largest >= 2**53:  # beyond the whole numbers that floating point holds exactly
            return anchors.values.astype(np.int64) @ rows.values.astype(np.int64).T, possible
        if possible.mean() > SPARSE:
            return anchors.values @ rows.values.T, possible
        scores = np.zeros(possible.shape)
        a, b = np.nonzero(possible)
        for i in range(0, len(a), 1 << 16):
            a_, b_ = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
            scores[a_, b_] = np.einsum("ij,ij->i", anchors.values[a_], rows.values[b_])
        return scores, possible

    def run(self, batches: Iterator[Vectors]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Range number, score and row id of the best ``count`` rows of each range, among ``batches``."""
        ranges = self.low.shape[1]
        least = self.low.copy()
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        for rows in batches:
            scores, possible = self._scores(rows, least)
            found = [held]
            for k in range(ranges):
                fits = possible & (scores >= least[:, k, None]) & (scores <= self.high[:, k, None])
                if fits.shape[1] > self.count:
                    best = np.where(fits, scores, -np.inf)
                    fits &= best >= np.partition(best, -self.count, axis=1)[:, -self.count, None]
                a, b = np.nonzero(fits)
                found.append((a * ranges + k, scores[a, b].astype(np.int64), rows.ids[b]))
            key, score, ids = map(np.concatenate, zip(*found))
            order = np.lexsort((ids, -score, key))
            key, score, ids = key[order], score[order], ids[order]
            rank = np.arange(len(key)) - np.searchsorted(key, key)
            full = rank == self.count - 1
            least.reshape(-1)[key[full]] = score[full]
            held = key[rank < self.count], score[rank < self.count], ids[rank < self.count]
        return held


def _best(rows: DataFrame, search: Search) -> DataFrame:
    """``key, rank, score, vec_id``: the best rows of each range, over all of ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        width = wanted.anchors.values.shape[1]

        def parts() -> Iterator[Vectors]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    yield Vectors.read(batch.slice(start, ROWS), width)

        yield pa.RecordBatch.from_arrays(list(map(pa.array, wanted.run(parts()))), names=["key", "score", "vec_id"])

    found = rows.select("vec_id", "label", "embedding").mapInArrow(find, "key long, score long, vec_id long")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= search.count)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` have ``vec_id``, ``label`` and ``embedding``.  An
    anchor's positives are the best scored rows of its label with another id;
    its negatives the best rows of other labels that score ``low`` to ``high``
    hundredths of a positive.  Ties go to the smaller id.  Rows without an id or a
    label or with a missing or infinite component take no part, a shorter vector
    counts as filled with zeros, and repeated rows stand for themselves.

    Anchors are searched for in blocks, each sent to all tasks; a task returns
    only the best rows that it has seen.
    """
    kinds = ["anchor_id long", "positive_id long", "rank int", "negative_id long", "positive_score long", "negative_score long"]
    anchors = anchors.select("vec_id", "label", "embedding")
    blocks = -(-anchors.count() // ANCHORS)
    results = [rows.sparkSession.createDataFrame([], ", ".join(kinds))]
    for block in range(blocks):
        own = Vectors.read(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())
        free = np.full((len(own.ids), 1), np.inf)
        first = _best(rows, Search(own, -free, free, True, positives)).select("key", "rank", "score", "vec_id").toArrow()
        key, rank, score, ids = (first[c].to_numpy() for c in ("key", "rank", "score", "vec_id"))
        # Ranges of the negatives' scores, empty where an anchor has fewer positives.
        least, most = np.full((len(own.ids), positives), np.inf), np.full((len(own.ids), positives), -np.inf)
        least[key, rank - 1], most[key, rank - 1] = -(-low * score // 100), high * score // 100
        found = _best(rows, Search(own, least, most, False, negatives))
        pairs = rows.sparkSession.createDataFrame(
            pa.table({"key": key * positives + rank - 1, "anchor_id": own.ids[key], "positive_id": ids, "positive_score": score})
        )
        found = found.join(pairs, "key").withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        results.append(found.select(*(kind.split()[0] for kind in kinds)))
    return reduce(DataFrame.unionAll, results)

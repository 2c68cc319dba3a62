"""An online forest that grows with the data and starts over when it drifts.

A coin's price windows pass one by one.  For each, the forest first forecasts
the change of the last price from the earlier prices, then learns it, then
forecasts the next change.  Its trees grow from split statistics kept in their
leaves; a tree that has become worse than repeating the last price is replaced
by a younger one.  All trees of a coin are updated together with array
operations, so a window costs one row and one step, whatever their number.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Feature values are compared with these, in standard deviations from their mean.
THRESHOLDS = np.array([-1.0, 0.0, 1.0])
#: Mean weight of a window in a tree (online bagging).
BAGGING = 6.0
#: Levels of a tree, features it can split by, and windows a leaf takes in between two tries to split.
DEPTH, FEATURES, GRACE = 4, 5, 20
#: Risk of a wrong split, and the margin below which two splits are as good as each other.
RISK, TIE = 0.01, 0.05
#: Excess errors, in mean price changes, that warn of drift and that prove it; and the slack per window.
WARNING, DRIFT, SLACK = 10.0, 25.0, 0.01
#: Share of the newest window in running means.
FADE = 0.01


class Forest:
    """Trees of one coin: each tree is followed by a younger one that can replace it."""

    def __init__(self, features: int, trees: int = 50, seed: int = 42):
        random = np.random.default_rng(seed)
        self.trees, self.seen = trees, 0
        self.mean, self.square, self.change = np.zeros(features), np.zeros(features), 0.0
        chosen = np.stack([random.permutation(features)[: min(FEATURES, features)] for _ in range(2 * trees)])
        #: For each tree, the tests (feature and threshold) that it can split by.
        self.tests = (chosen[:, :, None] + features * np.arange(len(THRESHOLDS))).reshape(2 * trees, -1)
        self.weights = random.poisson(BAGGING, (1009, 2 * trees)).astype(float)
        nodes, tests = 2 ** (DEPTH + 1) - 1, self.tests.shape[1]
        #: The test that splits a node and its left child.  A leaf has a last test that nothing passes, and itself as child.
        self.split = np.full((2 * trees, nodes), tests)
        self.left = np.tile(np.arange(nodes), (2 * trees, 1))
        self.row = np.arange(2 * trees)
        #: Weight, sum and sum of squares of the changes in each leaf, and of those that pass each test.
        self.total = np.zeros((2 * trees, nodes, 3))
        self.passed = np.zeros((2 * trees, nodes, tests, 3))
        self.waiting = np.zeros((2 * trees, nodes))
        #: Running excess over the error of repeating the last price, and the drift test on it.
        self.excess, self.sum, self.least = np.zeros(trees), np.zeros(trees), np.zeros(trees)
        self.warned = np.zeros(trees, bool)

    def _leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf that ``x`` reaches in each tree, and the tests it passes; missing values pass none."""
        spread = np.sqrt(np.maximum(self.square - self.mean**2, 1e-300))
        passes = np.zeros((len(self.row), self.tests.shape[1] + 1), bool)
        passes[:, :-1] = ((x - self.mean) / spread > THRESHOLDS[:, None]).ravel().take(self.tests)
        first, tests = self.row * self.split.shape[1], self.row * passes.shape[1]
        node = first
        for _ in range(DEPTH):
            node = first + self.left.take(node) + passes.take(tests + self.split.take(node))
        return node - first, passes[:, :-1]

    def _values(self, node: np.ndarray) -> np.ndarray:
        """Mean change in each tree's leaf, drawn towards zero as far as it can be chance."""
        weight, total, squares = self.total[self.row[: self.trees], node[: self.trees]].T
        weight = np.maximum(weight, 1e-9)
        mean = total / weight
        square = mean * mean
        chance = (4 * BAGGING) * np.maximum(squares / weight - square, 0) / weight
        return mean * np.maximum(1 - chance / np.maximum(square, 1e-300), 0)

    def _vote(self, values: np.ndarray) -> float:
        """The forecasts of the trees that lately beat repeating the last price, weighed by how much."""
        weight = np.maximum(-self.excess, 0)
        return float(values @ weight) / max(weight.sum(), 1e-9)

    def step(self, now: np.ndarray, change: float, ahead: np.ndarray) -> tuple[float, float]:
        """Forecast the change that follows ``now``, learn it, and forecast the one that follows ``ahead``."""
        node, passes = self._leaves(now)
        values = self._values(node)
        before = self._vote(values)
        self._watch(values, change)
        self._learn(node, passes, change)
        self._scale(now, change)
        return before, self._vote(self._values(self._leaves(ahead)[0]))

    def _scale(self, x: np.ndarray, change: float) -> None:
        """Follow the mean and spread of the features and the size of the changes."""
        self.seen += 1
        fade = max(FADE, 1 / self.seen)
        known = ~np.isnan(x)
        self.mean[known] += fade * (x - self.mean)[known]
        self.square[known] += fade * (x**2 - self.square)[known]
        self.change += fade * (abs(change) - self.change)

    def _learn(self, node: np.ndarray, passes: np.ndarray, change: float) -> None:
        row, weight = self.row, self.weights[self.seen % len(self.weights)]
        added = weight[:, None] * np.array([1.0, change, change * change])
        self.total[row, node] += added
        self.passed[row, node] += passes[:, :, None] * added[:, None]
        waiting = self.waiting[row, node] + weight
        self.waiting[row, node] = waiting
        for tree in np.flatnonzero((waiting >= GRACE * BAGGING) & (node < self.split.shape[1] // 2)):
            self._try_split(tree, node[tree])

    def _try_split(self, tree: int, node: int) -> None:
        """Split a leaf if one test reduces the deviation clearly more than the next best."""
        self.waiting[tree, node] = 0
        total, right = self.total[tree, node], self.passed[tree, node]
        left = total - right

        def deviation(sums: np.ndarray) -> np.ndarray:
            weight = np.maximum(sums[..., 0], 1e-9)
            return sums[..., 0] * np.sqrt(np.maximum(sums[..., 2] / weight - (sums[..., 1] / weight) ** 2, 0))

        gain = deviation(total) - deviation(left) - deviation(right)
        gain[np.minimum(left[:, 0], right[:, 0]) < GRACE * BAGGING] = 0
        best = int(gain.argmax())
        second = np.delete(gain, best).max(initial=0)
        margin = math.sqrt(math.log(1 / RISK) * BAGGING / (2 * total[0]))
        if gain[best] > 0 and (second / gain[best] < 1 - margin or margin < TIE):
            self.split[tree, node], self.left[tree, node] = best, 2 * node + 1
            self.total[tree, 2 * node + 1], self.total[tree, 2 * node + 2] = left[best], right[best]

    def _watch(self, values: np.ndarray, change: float) -> None:
        """Replace trees whose error has grown beyond that of repeating the last price (Page-Hinkley test)."""
        excess = (np.abs(values - change) - abs(change)) / max(self.change, 1e-300)
        self.excess += FADE * (excess - self.excess)
        self.sum += excess - SLACK
        self.least = np.minimum(self.least, self.sum)
        risen = self.sum - self.least
        warned = risen > WARNING
        for tree in np.flatnonzero(warned & ~self.warned):
            self._restart(tree + self.trees)
        self.warned = warned
        for tree in np.flatnonzero(risen > DRIFT):
            younger = tree + self.trees
            for state in (self.tests, self.split, self.left, self.total, self.passed, self.waiting):
                state[tree] = state[younger]
            self._restart(younger)
            self.excess[tree] = self.sum[tree] = self.least[tree] = 0

    def _restart(self, tree: int) -> None:
        self.split[tree], self.left[tree] = self.tests.shape[1], np.arange(self.left.shape[1])
        for state in (self.total, self.passed, self.waiting):
            state[tree] = 0

    def dump(self) -> bytes:
        return pickle.dumps(self.__dict__)

    @classmethod
    def load(cls, state: bytes) -> Forest:
        forest = cls.__new__(cls)
        forest.__dict__ = pickle.loads(state)
        return forest


def relative(lags: np.ndarray) -> np.ndarray:
    """Lags as differences from the newest one, which every forecast starts from."""
    return lags[..., :-1] - lags[..., -1:]


def online_forest(lags: DataFrame, trees: int = 50, seed: int = 42, inputs: tuple[str, ...] = ()) -> DataFrame:
    """Prequential forecasts per coin, in window order.

    ``lags`` comes from ``windows.lag_features``; ``inputs`` names further
    number columns to learn from, which can be NULL.  Returns ``end_window,
    currency, prediction_previous_value`` (forecast of the window's last price
    from what came before), ``real_previous_value`` and ``prediction`` (the
    next price, after learning the window).  Windows of a coin are read one
    after another and never held together, so its history can be of any length.
    """
    columns = ["end_window", "currency", "train_features", "target", "next_features", *inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coin, forest = None, None
        for batch in batches:
            coins, last = batch["currency"].to_pylist(), batch["target"].to_numpy()
            more = [batch[name].cast(pa.float64()).to_numpy(zero_copy_only=False) for name in inputs]
            sides = [batch[name].flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("train_features", "next_features")]
            now, ahead = (np.column_stack([relative(side), *more]) for side in sides)
            base, next_base = (side[:, -1] for side in sides)
            found = np.zeros((batch.num_rows, 2))
            for i, name in enumerate(coins):
                if forest is None or name != coin:
                    coin, forest = name, Forest(now.shape[1], trees, seed)
                found[i] = forest.step(now[i], last[i] - base[i], ahead[i])
            values = [pa.array(base + found[:, 0]), batch["target"], pa.array(next_base + found[:, 1])]
            names = ["end_window", "currency", "prediction_previous_value", "real_previous_value", "prediction"]
            yield pa.RecordBatch.from_arrays([batch["end_window"], batch["currency"], *values], names=names)

    # A given number of partitions keeps small coins from being merged into one task, and four times the usual one
    # makes it rare that two large coins share one.
    tasks = 4 * int(lags.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lags.select(*columns).repartition(tasks, "currency").sortWithinPartitions("currency", "end_window")
    kinds = "end_window timestamp, currency string, prediction_previous_value double, real_previous_value double, prediction double"
    return ordered.mapInArrow(run, kinds)

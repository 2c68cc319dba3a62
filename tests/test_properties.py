"""Results do not depend on input order or on how the input is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.crosscheck import canon
from tickerlens.operators import rates as R
from tickerlens.operators.sentiment import Lexicon, sentiment_index
from tickerlens.sources import tables


def _bag(df):
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def _shuffled(df, n):
    return df.repartition(n, F.rand(seed=n)).sortWithinPartitions(F.rand(seed=n + 1))


def test_price_series_ignores_input_order(spark, small_dir):
    ticks = tables.rate_ticks(spark, small_dir)
    assert _bag(R.price_series(_shuffled(ticks, 6))) == _bag(R.price_series(ticks))

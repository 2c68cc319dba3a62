"""Array expressions for price windows: linear trend and lag padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(a: Column) -> Column:
    return F.try_divide(array_sum(a), F.size(a).cast("double"))


def linear_trend(y: Column) -> Column:
    """Least-squares line through ``(i, y[i])``, i = 1..m, evaluated at m + 1.

    Closed form: ``sum((6i - 2m - 4) * y[i]) / (m (m - 1))`` for m >= 2 and
    ``y[1]`` for m = 1; NULL for an empty or NULL array.  Needs no solver
    and runs inside one projection.
    """
    m = F.size(y)
    # Weights are made once per row; a lambda that names ``m`` would build ``y`` again for each value.
    weights = F.sequence(2 - 2 * m, 4 * m - 4, F.lit(6))
    weighted = F.zip_with(y, weights, lambda v, w: w.cast("double") * v)
    return (
        F.when(m == 1, F.element_at(y, 1))
        .when(m >= 2, array_sum(weighted) / (m * (m - 1)).cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def pad_left_with_mean(values: Column, n: int) -> Column:
    """Left-pad ``values`` with copies of their mean up to ``n`` values.

    Longer arrays are kept whole.  ``[2, 4]`` with ``n = 4`` gives
    ``[3, 3, 2, 4]``.
    """
    missing = F.greatest(F.lit(n) - F.size(values), F.lit(0))
    return F.concat(F.array_repeat(array_mean(values), missing), values)


def last_n(values: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them if fewer)."""
    size = F.size(values)
    return F.when(size > n, F.slice(values, size - n + 1, n)).otherwise(values)

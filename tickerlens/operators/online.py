"""Online least squares over price windows, trained window by window per coin.

The learner is prequential: for each window it first forecasts the window's
last price from the earlier windows only, is scored on it, then learns it and
forecasts the next price.  Its state after window ``t`` is a sum over earlier
windows (sufficient statistics), so instead of replaying each coin
sequentially it is computed with exact running sums per (coin, hour) plus
carried chunk totals: the work stays parallel however long a coin's history is.

Features are the padded lag features of each window expressed relative to
the newest lag, and targets are the change from it, which keeps the
arithmetic well conditioned whatever a coin's price level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.ordered import running_totals, time_chunk

N_LAGS = 10


def _relative(features: Column, k: int) -> list[Column]:
    """Differences of the first ``k`` lags from the newest lag."""
    last = F.element_at(features, -1)
    return [F.element_at(features, i + 1) - last for i in range(k)]


def _ls_inputs(lags: DataFrame) -> tuple[DataFrame, list[str]]:
    k = N_LAGS - 2
    z = _relative(F.col("train_features"), k) + [F.lit(1.0)]
    d = F.col("target") - F.element_at("train_features", -1)
    cols = [F.col("end_window"), F.col("currency"), F.col("train_features"), F.col("target"), F.col("next_features")]
    stat_cols = []
    for i in range(len(z)):
        for j in range(i, len(z)):
            cols.append((z[i] * z[j]).alias(f"a_{i}_{j}"))
            stat_cols.append(f"a_{i}_{j}")
    for i in range(len(z)):
        cols.append((z[i] * d).alias(f"b_{i}"))
        stat_cols.append(f"b_{i}")
    cols.append(F.lit(1).alias("n"))
    stat_cols.append("n")
    return lags.select(*cols), stat_cols


def _ls_predict_udf(ridge: float):
    """Vectorized forecast: solve each row's ridge system and apply it.

    The body is self-contained (numpy and pandas only), so it ships to the
    Python workers by value.
    """

    @F.pandas_udf("double")
    def predict(a: pd.Series, b: pd.Series, n: pd.Series, z: pd.Series, base: pd.Series) -> pd.Series:
        import numpy as np
        import pandas as pd

        out = base.to_numpy(dtype=float).copy()
        trained = n.to_numpy() > 0
        if trained.any():
            b_m = np.stack(b[trained].to_numpy())
            z_m = np.stack(z[trained].to_numpy())
            dim = b_m.shape[1]
            upper = np.triu_indices(dim)
            m = np.zeros((len(b_m), dim, dim))
            m[:, upper[0], upper[1]] = np.stack(a[trained].to_numpy())
            m = m + np.transpose(m, (0, 2, 1)) - m * np.eye(dim)
            per_sample = np.trace(m, axis1=1, axis2=2) / (dim * n[trained].to_numpy())
            m = m + (ridge * per_sample + 1e-12)[:, None, None] * np.eye(dim)
            theta = np.linalg.solve(m, b_m[:, :, None])[:, :, 0]
            out[trained] = out[trained] + np.einsum("ij,ij->i", theta, z_m)
        return pd.Series(out)

    return predict


def prequential_least_squares(lags: DataFrame, ridge: float = 100.0, chunk_seconds: int = 3600) -> DataFrame:
    """Prequential online least squares per coin on lag features.

    Before learning window ``t`` the model is the ridge-regularised least
    squares fit on all earlier windows; with no earlier window it forecasts
    the newest lag.  The ridge prior weighs as much as ``ridge`` average
    samples, pulling early models toward "no change" and fading as windows
    accumulate.  Returns ``prediction_previous_value`` (forecast of the
    window's last price), ``real_previous_value`` and ``prediction`` (the
    next price, after learning the window).
    """
    k = N_LAGS - 2
    dim = k + 1
    base, stat_cols = _ls_inputs(lags)
    tot = running_totals(base, ["currency"], ["end_window"], stat_cols, time_chunk(F.col("end_window"), chunk_seconds))
    a_names = [c for c in stat_cols if c.startswith("a_")]
    b_names = [c for c in stat_cols if c.startswith("b_")]
    after_a = F.array(*[F.col(f"{c}_total").cast("double") for c in a_names])
    after_b = F.array(*[F.col(f"{c}_total").cast("double") for c in b_names])
    before_a = F.array(*[(F.col(f"{c}_total") - F.col(c)).cast("double") for c in a_names])
    before_b = F.array(*[(F.col(f"{c}_total") - F.col(c)).cast("double") for c in b_names])
    z_now = F.array(*(_relative(F.col("train_features"), k) + [F.lit(1.0)]))
    z_next = F.array(*(_relative(F.col("next_features"), k) + [F.lit(1.0)]))
    predict = _ls_predict_udf(ridge)
    return tot.select(
        "end_window",
        "currency",
        predict(before_a, before_b, F.col("n_total") - 1, z_now, F.element_at("train_features", -1)).alias("prediction_previous_value"),
        F.col("target").alias("real_previous_value"),
        predict(after_a, after_b, F.col("n_total"), z_next, F.element_at("next_features", -1)).alias("prediction"),
    )

"""ARIMA(p, 1, 0) without constant, fitted by conditional least squares.

With ``d_t = y_t - y_(t-1)`` over the training rows, ``phi`` minimises
``sum_t (d_t - sum_j phi_j d_(t-j))^2`` over every t that has all p lags.  The
moments come from a tall-skinny QR per series (see ``lstsq``), so the fit is an
aggregate over the rows rather than a loop.  The path forecast runs from the
end of training and never looks at holdout readings.  When fewer than p usable
rows exist, or the solution is not finite, the series falls back to its
training mean.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.lstsq import RCOND, fit_min_norm
from gridcast.operators.sequence import with_previous

AR_ORDER = 5
LAG_COLUMNS = [f"d_lag{j}" for j in range(1, AR_ORDER + 1)]


def _diff_rows(split: DataFrame, keys: Sequence[str], p: int) -> DataFrame:
    """Training rows with their previous ``p + 1`` readings by ``fpos``."""
    train = split.where("is_train").select(*keys, "fpos", "value", "train_rows")
    return with_previous(train, keys, "fpos", "value", p + 1, "_prev")


def fit_arima(split: DataFrame, keys: Sequence[str], p: int = AR_ORDER, rcond: float = RCOND) -> DataFrame:
    """Per key: ``phi``, ``last_level``, ``last_diffs``, ``train_mean``, ``is_fallback``.

    Also ``training_rows`` and ``usable_lag_rows`` (rows with all lags).
    """
    keys = list(keys)
    rows = _diff_rows(split, keys, p)
    # ys = y_(t-p-1) .. y_t ; d_(t-j) = ys[p+1-j] - ys[p-j]
    ys = F.concat(F.col("_prev"), F.array(F.col("value")))
    usable = rows.where(F.size("_prev") == p + 1).withColumn("_ys", ys)
    lagged = usable.select(
        *keys,
        *[(F.col("_ys")[p + 1 - j] - F.col("_ys")[p - j]).alias(LAG_COLUMNS[j - 1]) for j in range(1, p + 1)],
        (F.col("_ys")[p + 1] - F.col("_ys")[p]).alias("d_t"),
    )
    fit = fit_min_norm(lagged, keys, LAG_COLUMNS[:p], "d_t", rcond).select(
        *keys, F.col("coef").alias("_phi")
    )
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.count_if(F.size("_prev") == p + 1).alias("usable_lag_rows"),
        F.avg("value").alias("train_mean"),
        F.max_by(F.concat(F.col("_prev"), F.array(F.col("value"))), F.col("fpos")).alias("_last_ys"),
    )
    j = stats.join(fit, keys, "left")
    finite = F.forall("_phi", lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    fallback = (F.col("usable_lag_rows") < p) | F.col("_phi").isNull() | ~finite
    diffs = F.expr(f"transform(sequence(size(_last_ys) - {p} + 1, size(_last_ys)), i -> _last_ys[i - 1] - _last_ys[i - 2])")
    return j.select(
        *keys,
        F.when(~fallback, F.col("_phi")).alias("phi"),
        F.try_element_at("_last_ys", F.lit(-1)).alias("last_level"),
        F.when(~fallback, diffs).alias("last_diffs"),
        "train_mean",
        fallback.alias("is_fallback"),
        "training_rows",
        "usable_lag_rows",
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _levels(phi: pd.Series, level: pd.Series, diffs: pd.Series, steps: pd.Series) -> pd.Series:
    """Levels of so many steps after ``level``; ``diffs`` are the last differences, oldest first."""

    def one(phi, level, diffs, steps):
        if phi is None:
            return None
        newest = deque(reversed(diffs), maxlen=len(diffs))
        path = []
        for _ in range(int(steps)):
            step = sum(c * d for c, d in zip(phi, newest, strict=True))
            newest.appendleft(step)
            level += step
            path.append(level)
        return path

    return pd.Series([one(*row) for row in zip(phi, level, diffs, steps, strict=True)], dtype=object)


def arima_path(fit: DataFrame, steps: Column) -> DataFrame:
    """Add ``path``: predicted levels for steps 1..``steps`` after training.

    ``steps`` is a column expression (e.g. holdout size + horizon).  A fallback
    series predicts its training mean at every step.
    """
    path = _levels("phi", "last_level", "last_diffs", steps)
    mean = F.array_repeat("train_mean", steps.cast("int"))
    return fit.withColumn("path", F.when(F.col("is_fallback"), mean).otherwise(path))


def arima_holdout(split: DataFrame, fit: DataFrame, sizes: DataFrame, keys: Sequence[str], horizon: int = 7) -> DataFrame:
    """Holdout predictions of one multi-step path, plus the path itself for forecasting."""
    keys = list(keys)
    paths = arima_path(fit.join(sizes.select(*keys, "train_rows", "test_rows"), keys), F.col("test_rows") + horizon)
    test = split.where(~F.col("is_train")).select(*keys, "fpos", "ts", "value")
    steps = paths.select(*keys, "train_rows", "is_fallback", F.posexplode("path").alias("_i", "predicted")).select(
        *keys, (F.col("train_rows") + F.col("_i") + 1).alias("fpos"), "predicted", "is_fallback"
    )
    return test.join(steps, [*keys, "fpos"]).select(
        *keys,
        "fpos",
        "ts",
        F.col("value").alias("actual"),
        "predicted",
        F.lit("ARIMA").alias("model"),
        "is_fallback",
    ), paths

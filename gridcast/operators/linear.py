"""Linear regression of the reading on the six standardised features.

The fit is ordinary least squares with an intercept.  Features are centred on
the training rows by the scaler, so the intercept is the training mean of the
target and the slopes solve the centred problem.  Within one calendar year the
calendar features are linearly dependent (day of year = 7 x week + weekday +
c), so the minimum-norm solution is taken, with a relative singular value
cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.calendar import FEATURES
from gridcast.operators.lstsq import RCOND, fit_min_norm

Z_COLUMNS = [f"z{i}" for i in range(len(FEATURES))]


def _z_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col("z")[i].alias(c) for i, c in enumerate(Z_COLUMNS)])


def fit_linear(scaled: DataFrame, scaler: DataFrame, keys: Sequence[str], rcond: float = RCOND) -> DataFrame:
    """Per key: ``intercept``, ``coef`` (six values, feature order) and ``rank``."""
    keys = list(keys)
    train = _z_columns(scaled.where("is_train").join(scaler.select(*keys, "y_mean"), keys)).withColumn(
        "_yc", F.col("value") - F.col("y_mean")
    )
    fit = fit_min_norm(train, keys, Z_COLUMNS, "_yc", rcond)
    return fit.join(scaler.select(*keys, "y_mean"), keys).select(
        *keys, F.col("y_mean").alias("intercept"), "coef", "rank"
    )


def linear_predict(intercept: Column, coef: Column, z: Column, n: int = len(FEATURES)) -> Column:
    """``intercept + coef . z``, summed in feature order."""
    acc = intercept
    for i in range(n):
        acc = acc + coef[i] * z[i]
    return acc


def linear_holdout(scaled: DataFrame, fit: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-step-ahead predictions of each holdout row from its own (actual) lags."""
    keys = list(keys)
    test = scaled.where(~F.col("is_train")).join(fit, keys)
    return test.select(
        *keys,
        "fpos",
        "ts",
        F.col("value").alias("actual"),
        linear_predict(F.col("intercept"), F.col("coef"), F.col("z")).alias("predicted"),
    )

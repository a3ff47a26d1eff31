"""Model features, the chronological split and per-series standardisation.

Rows, not days, are the clock: ``lag_1`` is the previous row's reading and
``rolling_7`` the mean of the seven rows before, whatever gaps or repeated
dates the series has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import FEATURES, calendar_columns
from gridcast.operators.anomaly import exact_mean
from gridcast.operators.sequence import with_previous

# Share of each series' feature rows used for training; the rest is the holdout.
TRAIN_RATIO = 0.7
LAGS = 7


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the four calendar features of the row's date."""
    return df.withColumns(calendar_columns(F.to_date(ts)))


def with_lags(series: DataFrame, keys: Sequence[str], k: int = LAGS) -> DataFrame:
    """Add ``lag_1`` (null at pos 1) and ``rolling_7`` (null until seven rows precede)."""
    prev = with_previous(series, keys, "pos", "value", k, "_prev")
    return prev.withColumn("lag_1", F.try_element_at("_prev", F.lit(-1))).withColumn(
        "rolling_7", F.when(F.size("_prev") == k, sum((F.get("_prev", F.lit(i)) for i in range(k)), F.lit(0.0)) / k)
    ).drop("_prev")


def feature_rows(series: DataFrame, keys: Sequence[str], k: int = LAGS) -> DataFrame:
    """Model-ready rows: calendar parts, lags, incomplete rows dropped, ``fpos`` renumbered.

    Lags are computed before rows are dropped, so a kept row may lag a dropped
    one.  A row is dropped in its first ``k`` positions or when one of its
    line's extra fields is empty (``has_null_extra``).
    """
    feats = with_lags(with_calendar(series), keys, k)
    kept = feats.where((F.col("pos") > k) & ~F.coalesce(F.col("has_null_extra"), F.lit(False)))
    return kept.withColumn("fpos", F.row_number().over(Window.partitionBy(*keys).orderBy("pos")).cast("bigint"))


def chronological_split(features: DataFrame, keys: Sequence[str], ratio: float = TRAIN_RATIO) -> DataFrame:
    """Mark the leading ``floor(m * ratio)`` of each key's m feature rows as training.

    Also adds their number, ``train_rows``, and that of the others,
    ``test_rows``.  The product is taken in double precision, so 90 rows give
    62 training rows.
    """
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    n_train = F.floor(F.col("_m").cast("double") * F.lit(float(ratio))).cast("bigint")
    sized = features.withColumn("_m", m).withColumn("train_rows", n_train).withColumn("test_rows", F.col("_m") - F.col("train_rows"))
    return sized.drop("_m").withColumn("is_train", F.col("fpos") <= F.col("train_rows"))


def fit_scaler(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation of each feature over training rows.

    A standard deviation of exactly zero becomes one.  Also returns the
    training mean of the target, which the linear fit centres on.
    """
    train = split.where("is_train")
    aggs = []
    for f in FEATURES:
        sd = F.when(F.min(f) == F.max(f), F.lit(0.0)).otherwise(F.stddev_pop(f))
        aggs += [exact_mean(f).alias(f"_m_{f}"), sd.alias(f"_s_{f}")]
    stats = train.groupBy(*keys).agg(*aggs, exact_mean("value").alias("y_mean"), F.count(F.lit(1)).alias("n_train"))
    scale = [F.when(F.col(f"_s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{f}")) for f in FEATURES]
    return stats.select(
        *keys,
        F.array(*[F.col(f"_m_{f}") for f in FEATURES]).alias("mean"),
        F.array(*scale).alias("scale"),
        "y_mean",
        "n_train",
    )


def standardize(x: list[Column], mean: Column, scale: Column) -> Column:
    """``(x - mean) / scale`` element by element, as an array in feature order."""
    return F.array(*[(x[i] - mean[i]) / scale[i] for i in range(len(x))])


def scaled_features(split: DataFrame, scaler: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Standardise training and holdout rows alike with the key's training scaler."""
    j = split.join(scaler.select(*keys, "mean", "scale"), list(keys))
    z = standardize([F.col(f) for f in FEATURES], F.col("mean"), F.col("scale"))
    return j.withColumn("z", z).drop("mean", "scale")

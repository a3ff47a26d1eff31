"""Two-sigma anomaly detection against each series' own band.

The band is the mean plus and minus ``n_sigma`` sample standard deviations of
all of a series' values (filled values, outliers and repeated dates included).
A value strictly outside the band is an anomaly; a value on a bound is normal.
The band is one partial aggregate per key, so a hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.rounding import round_even

N_SIGMA = 2.0


def exact_mean(value: str) -> Column:
    """Average that equals the values where they are all the same.

    A sum of equal doubles divided by their number can differ from them in the
    last digit, which would put every reading of a stuck meter outside its band.
    """
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def anomaly_bounds(series: DataFrame, keys: Sequence[str], value: str = "value", n_sigma: float = N_SIGMA) -> DataFrame:
    """Per key: ``n``, ``mean``, sample ``sd``, ``upper`` and ``lower``, unrounded."""
    sd = F.when((F.min(value) == F.max(value)) & (F.count(value) > 1), F.lit(0.0)).otherwise(F.stddev_samp(value))
    g = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), exact_mean(value).alias("mean"), sd.alias("sd"))
    return g.withColumn("upper", F.col("mean") + F.lit(n_sigma) * F.col("sd")).withColumn(
        "lower", F.col("mean") - F.lit(n_sigma) * F.col("sd")
    )


def anomaly_overlay(series: DataFrame, bounds: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Every value with its key's band and an anomaly flag and type."""
    j = series.join(bounds.select(*keys, "mean", "upper", "lower"), list(keys))
    v = F.col(value)
    return j.withColumn("is_anomaly", (v > F.col("upper")) | (v < F.col("lower"))).withColumn(
        "type", F.when(v > F.col("upper"), "HIGH").when(v < F.col("lower"), "LOW")
    ).withColumn("deviation", v - F.col("mean"))


def detect_anomalies(series: DataFrame, bounds: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Only the values strictly outside their band, with type and deviation."""
    return anomaly_overlay(series, bounds, keys, value).where("is_anomaly")


def anomaly_summary(anomalies: DataFrame, bounds: DataFrame, keys: Sequence[str], order: str = "pos") -> DataFrame:
    """Count, rounded limits and mean, and the anomaly list in date order, per key.

    Keys without anomalies keep a row with count 0 and an empty list.  The list
    holds at most the key's anomalies, which are by definition a small share of
    its values (at most a quarter, by Chebyshev's bound for two sigma).
    """
    keys = list(keys)
    items = anomalies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(
            F.collect_list(F.struct(F.to_date("ts").alias("date"), F.col(order).alias("_o"),
                                    round_even(F.col("value")).alias("kwh"), F.col("type")))
        ).alias("_items"),
    )
    j = bounds.join(items, keys, "left")
    return j.select(
        *keys,
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        round_even(F.col("upper")).alias("upper_limit"),
        round_even(F.col("lower")).alias("lower_limit"),
        round_even(F.col("mean")).alias("mean"),
        F.transform(
            F.coalesce(F.col("_items"), F.array()), lambda s: F.struct(s["date"].alias("date"), s["kwh"].alias("kwh"), s["type"].alias("type"))
        ).alias("items"),
    )

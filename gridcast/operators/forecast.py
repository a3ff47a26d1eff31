"""Seven-day forecasts and the displays built on them.

The linear forecast is recursive: each step's calendar features come from its
date, ``lag_1`` is the previous (unrounded) prediction and ``rolling_7`` the
mean of a seven-value buffer that drops its oldest value as each prediction is
appended.  The recursion is a fold over the horizon on one row per series, so
it stays in the JVM.  The ARIMA forecast continues the holdout path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import CALENDAR, calendar_columns
from gridcast.functions.rounding import round_even, round_half_away, round_half_up
from gridcast.operators.evaluate import ARIMA, LINEAR

HORIZON = 7
BAND = 0.05


def future_calendar(features: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """The ``horizon`` days after each key's last feature row, with calendar features."""
    last = features.groupBy(*keys).agg(F.to_date(F.max("ts")).alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("date", F.date_add("_last", F.col("step")))
    return steps.select(*keys, F.col("step").cast("int").alias("step"), "date", *[
        c.alias(n) for n, c in calendar_columns(F.col("date")).items()
    ])


def forecast_seed(features: DataFrame, sizes: DataFrame, keys: Sequence[str], k: int = 7) -> DataFrame:
    """The last ``k`` feature-row readings, oldest first, and the last reading.

    Only the trailing rows (``fpos > m - k``) are gathered, so each list holds at
    most ``k`` values.
    """
    keys = list(keys)
    tail = features.join(sizes.select(*keys, "feature_rows"), keys).where(
        F.col("fpos") > F.col("feature_rows") - k
    )
    g = tail.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("fpos", "value"))).alias("_t"))
    return g.select(
        *keys,
        F.transform("_t", lambda s: s["value"]).alias("buffer"),
        F.element_at("_t", -1)["value"].alias("last_value"),
    )


def forecast_linear(
    seed: DataFrame, scaler: DataFrame, fit: DataFrame, calendar: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Recursive linear forecast, one row per key and step, unrounded."""
    keys = list(keys)
    per_key = (
        seed.join(scaler.select(*keys, "mean", "scale"), keys)
        .join(fit.select(*keys, "intercept", "coef"), keys)
        .join(calendar.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("step", "date", *CALENDAR))).alias("_cal")), keys)
    )

    def z(i, x):
        return f"(({x}) - mean[{i}]) / scale[{i}]"

    def pred(c):
        feats = [f"{c}.day_of_year", f"{c}.day_of_week", f"{c}.month", f"{c}.week_of_year", "acc.lag",
                 "aggregate(acc.buf, 0D, (s, x) -> s + x) / size(acc.buf)"]
        terms = " + ".join(f"coef[{i}] * {z(i, f)}" for i, f in enumerate(feats))
        return f"(intercept + {terms})"

    p = pred("c")
    fold = (
        "aggregate(_cal, named_struct('lag', last_value, 'buf', buffer, 'out', cast(array() as array<double>)), "
        f"(acc, c) -> named_struct('lag', {p}, 'buf', slice(concat(acc.buf, array({p})), 2, size(acc.buf)), "
        f"'out', concat(acc.out, array({p}))), acc -> acc.out)"
    )
    out = per_key.select(*keys, "_cal", F.expr(fold).alias("_path"))
    return out.select(*keys, F.posexplode("_path").alias("_i", "forecast"), "_cal").select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.col("_cal")[F.col("_i")]["date"].alias("date"),
        "forecast",
    )


def forecast_arima(paths: DataFrame, sizes: DataFrame, calendar: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """Steps ``k+1 .. k+horizon`` of each non-fallback ARIMA path, k being the holdout size."""
    keys = list(keys)
    p = paths.where(~F.col("is_fallback")).select(*keys, "path", "test_rows")
    j = calendar.select(*keys, "step", "date").join(p, keys)
    return j.select(*keys, "step", "date", F.col("path")[(F.col("test_rows") + F.col("step") - 1).cast("int")].alias("forecast"))


def forecast_best(
    best: DataFrame, forecasts: dict[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Each key's forecast from its winning model, rounded to two places.

    An ARIMA winner that fell back to its training mean cannot forecast, so the
    linear forecast is used while ``model`` still says ARIMA; ``produced_by``
    names the model that computed the numbers.  Only the winner's rows are
    kept, by a semi-join on the winner table.
    """
    keys = list(keys)
    b = best.select(
        *keys,
        "model",
        F.when((F.col("model") == ARIMA) & F.col("is_fallback"), F.lit(LINEAR)).otherwise(F.col("model")).alias(
            "produced_by"
        ),
    )
    parts = []
    for name, fc in forecasts.items():
        parts.append(fc.select(*keys, "step", "date", "forecast").withColumn("produced_by", F.lit(name)))
    allfc = parts[0]
    for p in parts[1:]:
        allfc = allfc.unionByName(p)
    j = allfc.join(b, [*keys, "produced_by"])
    return j.select(*keys, "step", "date", round_even(F.col("forecast")).alias("forecast"), "model", "produced_by")


def next_day(best_fc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first forecast step of each key."""
    return best_fc.where(F.col("step") == 1).select(*keys, "date", "forecast", "model")


def forecast_band(best_fc: DataFrame, keys: Sequence[str], band: float = BAND) -> DataFrame:
    """Fixed +/- ``band`` around each forecast, ordered for negative forecasts."""
    lo = F.col("forecast") * F.lit(1 - band)
    hi = F.col("forecast") * F.lit(1 + band)
    return best_fc.select(*keys, "step", "date", "forecast", F.least(lo, hi).alias("lower"), F.greatest(lo, hi).alias("upper"))


def forecast_summary(best_fc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Peak, average (1 place, halves away from zero) and start date per key."""
    g = best_fc.groupBy(*keys).agg(
        F.max("forecast").alias("peak"),
        F.avg("forecast").alias("_avg"),
        F.min_by("date", "step").alias("start_date"),
        F.first("model").alias("model"),
    )
    return g.select(*keys, "peak", round_half_away(F.col("_avg"), 1).alias("average"), "start_date", "model")


def forecast_pct_of_peak(best_fc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each day as a percentage of the key's peak forecast; null when the peak is 0."""
    peak = F.max("forecast").over(Window.partitionBy(*keys))
    pct = F.when(peak != 0, round_half_away(F.col("forecast") / peak * F.lit(100.0), 1))
    return best_fc.select(*keys, "step", "date", pct.alias("pct"))


def forecast_day_labels(best_fc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Weekday name, month-day, weekend and first-day flags and a whole number per day."""
    return best_fc.select(
        *keys,
        "step",
        F.date_format("date", "EEE").alias("day_name"),
        F.date_format("date", "MM-dd").alias("month_day"),
        (F.weekday("date") >= 5).alias("is_weekend"),
        (F.col("step") == 1).alias("is_first"),
        round_half_up(F.col("forecast")).alias("whole"),
    )


def recent_with_forecast(features: DataFrame, sizes: DataFrame, best_fc: DataFrame, keys: Sequence[str], n: int = 60) -> DataFrame:
    """The last ``n`` feature rows followed by the forecast days, as one sequence."""
    keys = list(keys)
    s = sizes.select(*keys, "feature_rows")
    recent = features.join(s, keys).where(F.col("fpos") > F.col("feature_rows") - n).select(
        *keys, F.col("fpos").alias("seq"), F.lit("actual").alias("kind"), F.to_date("ts").alias("date"),
        F.col("value").alias("kwh"),
    )
    fut = best_fc.join(s, keys).select(
        *keys, (F.col("feature_rows") + F.col("step")).cast("bigint").alias("seq"), F.lit("forecast").alias("kind"),
        "date", F.col("forecast").alias("kwh"),
    )
    recent = recent.join(best_fc.select(*keys).distinct(), keys, "left_semi")
    return recent.unionByName(fut)


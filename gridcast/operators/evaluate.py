"""Holdout scoring: error metrics, winner selection, ranking and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Model names and their fixed order; an equal score goes to the earlier model.
LINEAR = "Linear Regression"
ARIMA = "ARIMA"
FOREST = "Random Forest"
MODEL_ORDER = {LINEAR: 1, ARIMA: 2, FOREST: 3}


def label_model(df: DataFrame, name: str) -> DataFrame:
    """Tag holdout predictions with a model name and its order."""
    return df.withColumn("model", F.lit(name)).withColumn("model_order", F.lit(MODEL_ORDER[name]))


def backtest(parts: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union of each model's holdout predictions on the same split."""
    cols = [*keys, "model", "model_order", "fpos", "ts", "actual", "predicted"]
    frames = [label_model(df, name).select(*cols) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def model_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """MAE, RMSE and R-squared per key and model, unrounded.

    R-squared is ``1 - SSE/SST`` about the holdout mean; with a constant
    holdout (SST = 0) it is 1 for a perfect fit and 0 otherwise.  SST uses the
    mean-centred form computed by a single aggregate pass.
    """
    err = F.col("actual") - F.col("predicted")
    g = predictions.groupBy(*keys, "model", "model_order").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (
        F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    )
    return g.select(*keys, "model", "model_order", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def best_model(metrics: DataFrame, fit_flags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lowest unrounded RMSE per key; a tie goes to the earlier model.

    ``is_fallback`` is true when ARIMA wins on its training-mean fallback.
    """
    keys = list(keys)
    pick = F.min_by(
        F.struct("model", "mae", "rmse", "r2"), F.struct("rmse", "model_order")
    ).alias("_best")
    best = metrics.groupBy(*keys).agg(pick).select(*keys, "_best.*")
    j = best.join(fit_flags.select(*keys, F.col("is_fallback").alias("_fb")), keys, "left")
    return j.select(
        *keys, "model", "mae", "rmse", "r2",
        ((F.col("model") == ARIMA) & F.coalesce(F.col("_fb"), F.lit(False))).alias("is_fallback"),
    )


def leaderboard(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the models of each key by RMSE (ties by model order) and mark the best."""
    w = Window.partitionBy(*keys).orderBy("rmse", "model_order")
    return metrics.select(
        *keys, "model", F.row_number().over(w).cast("int").alias("rank"), "rmse"
    ).withColumn("is_best", F.col("rank") == 1)


def actual_vs_predicted(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per holdout row with each model's prediction in its own column."""
    keys = list(keys)
    wide = predictions.groupBy(*keys, "fpos").agg(
        F.first(F.to_date("ts")).alias("date"),
        F.first("actual").alias("actual"),
        F.max(F.when(F.col("model") == LINEAR, F.col("predicted"))).alias("linear"),
        F.max(F.when(F.col("model") == ARIMA, F.col("predicted"))).alias("arima"),
        F.max(F.when(F.col("model") == FOREST, F.col("predicted"))).alias("forest"),
    )
    return wide.select(*keys, "fpos", "date", "actual", "linear", "arima", "forest")


def metric_comparison(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, model and metric (MAE, RMSE, R2)."""
    m = metrics.select(*keys, "model", F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R2"))
    return m.unpivot([*keys, "model"], ["MAE", "RMSE", "R2"], "metric", "value")


def win_counts(best: DataFrame) -> DataFrame:
    """How many series each model wins across the whole fleet, and its share."""
    total = F.sum("meters").over(Window.partitionBy())
    g = best.groupBy("model").agg(
        F.count(F.lit(1)).alias("meters"), F.count_if(F.col("is_fallback")).alias("fallback_wins")
    )
    return g.withColumn("share", F.col("meters") / total)


def error_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of RMSE per model (mergeable sketch)."""
    return metrics.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rmse", 0.5, accuracy).alias("p50"),
        F.percentile_approx("rmse", 0.9, accuracy).alias("p90"),
    )

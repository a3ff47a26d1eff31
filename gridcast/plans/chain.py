"""The modelling chain of one or many series, stage by stage.

``SeriesChain`` wraps a clean series table (key columns, ``pos``, ``ts``,
``value``, ``has_null_extra``) and exposes every later stage as a
lazily built DataFrame: features, split, scaler, the three models, their
holdout scores, the winner, anomalies and forecasts.  Each stage is defined
once, so every job that asks for it gets the same plan; the forest, the only
Python-side model, is materialised once per chain with a reliable checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators import anomaly as an
from gridcast.operators import arima as ar
from gridcast.operators import evaluate as ev
from gridcast.operators import features as fe
from gridcast.operators import forecast as fc
from gridcast.operators import forest as fo
from gridcast.operators import linear as li
from gridcast.operators.clean import MIN_ROWS, gated, series_sizes
from gridcast.session import materialize

# Smallest holdout a series needs to be scored.
MIN_TEST_ROWS = 2


class SeriesChain:
    """All stages of the forecasting and anomaly chain for a keyed series table."""

    def __init__(
        self,
        series: DataFrame,
        keys: Sequence[str],
        min_rows: int = MIN_ROWS,
        n_trees: int = fo.N_TREES,
        max_depth: int = fo.MAX_DEPTH,
        seed: int = fo.SEED,
    ):
        self.series = series
        self.keys = list(keys)
        self.min_rows = min_rows
        self.n_trees, self.max_depth, self.seed = n_trees, max_depth, seed

    # ---- gate, features and split -------------------------------------------------
    @cached_property
    def sizes(self) -> DataFrame:
        return series_sizes(self.series, self.keys)

    @cached_property
    def gated_series(self) -> DataFrame:
        return gated(self.series, self.keys, self.min_rows)

    @cached_property
    def features(self) -> DataFrame:
        return fe.feature_rows(self.gated_series, self.keys)

    @cached_property
    def split_sizes(self) -> DataFrame:
        """Feature, training and holdout counts per gated key (read from the written split)."""
        return self.split.groupBy(*self.keys).agg(
            F.count(F.lit(1)).alias("feature_rows"),
            F.first("train_rows").alias("train_rows"),
            F.first("test_rows").alias("test_rows"),
        )

    @cached_property
    def split(self) -> DataFrame:
        return materialize(fe.chronological_split(self.features, self.keys))

    def status(self, universe: DataFrame | None = None) -> DataFrame:
        """Gate result per key; ``universe`` lists keys to report even without data."""
        k = self.keys
        base = universe.select(*k).distinct() if universe is not None else self.sizes.select(*k)
        j = base.join(self.sizes, k, "left").join(self.split_sizes.select(*k, "feature_rows", "test_rows"), k, "left")
        clean = F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint")
        big = clean >= self.min_rows
        feat = F.when(big, F.coalesce(F.col("feature_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        test = F.when(big, F.coalesce(F.col("test_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        status = (
            F.when(clean == 0, "no_data")
            .when(clean < self.min_rows, "too_small")
            .when(test < MIN_TEST_ROWS, "no_holdout")
            .otherwise("ok")
        )
        return j.select(*k, clean.alias("clean_rows"), feat.alias("feature_rows"), test.alias("test_rows"), status.alias("status"))

    @cached_property
    def ok_keys(self) -> DataFrame:
        return self.split_sizes.where(F.col("test_rows") >= MIN_TEST_ROWS).select(*self.keys)

    @cached_property
    def ok_split(self) -> DataFrame:
        return self.split.join(self.ok_keys, self.keys, "left_semi")

    @cached_property
    def ok_sizes(self) -> DataFrame:
        return self.split_sizes.join(self.ok_keys, self.keys, "left_semi")

    @cached_property
    def scaler(self) -> DataFrame:
        return fe.fit_scaler(self.ok_split, self.keys)

    @cached_property
    def scaled(self) -> DataFrame:
        return materialize(fe.scaled_features(self.ok_split, self.scaler, self.keys))

    # ---- models -------------------------------------------------------------------
    @cached_property
    def linear_fit(self) -> DataFrame:
        return materialize(li.fit_linear(self.scaled, self.scaler, self.keys), "linear")

    @cached_property
    def linear_holdout(self) -> DataFrame:
        return li.linear_holdout(self.scaled, self.linear_fit, self.keys)

    @cached_property
    def arima_fit(self) -> DataFrame:
        return materialize(ar.fit_arima(self.ok_split, self.keys), "arima")

    @cached_property
    def _arima(self):
        return ar.arima_holdout(self.ok_split, self.arima_fit, self.ok_sizes, self.keys)

    @property
    def arima_holdout(self) -> DataFrame:
        return self._arima[0]

    @property
    def arima_paths(self) -> DataFrame:
        return self._arima[1]

    @cached_property
    def forest_outputs(self) -> DataFrame:
        future = (
            self.future_calendar.join(self.scaler.select(*self.keys, "mean", "scale"), self.keys)
            .join(self.seed_buffer, self.keys)
        )
        out = fo.forest_outputs(self.scaled, future, self.keys, self.n_trees, self.max_depth, self.seed)
        return materialize(out)

    @cached_property
    def forest_fit(self) -> DataFrame:
        return self.forest_outputs.where(F.col("kind") == "fit").select(*self.keys, "train_rows", "min_fit", "max_fit")

    @cached_property
    def forest_holdout(self) -> DataFrame:
        pred = self.forest_outputs.where(F.col("kind") == "holdout").select(*self.keys, "fpos", "predicted")
        test = self.scaled.where(~F.col("is_train")).select(*self.keys, "fpos", "ts", F.col("value").alias("actual"))
        return test.join(pred, [*self.keys, "fpos"]).select(*self.keys, "fpos", "ts", "actual", "predicted")

    @cached_property
    def forecast_forest(self) -> DataFrame:
        pred = self.forest_outputs.where(F.col("kind") == "forecast").select(
            *self.keys, "step", F.col("predicted").alias("forecast")
        )
        return self.future_calendar.select(*self.keys, "step", "date").join(pred, [*self.keys, "step"])

    # ---- scoring ------------------------------------------------------------------
    def backtest(self, with_forest: bool = True) -> DataFrame:
        parts = {ev.LINEAR: self.linear_holdout, ev.ARIMA: self.arima_holdout.drop("model", "is_fallback")}
        if with_forest:
            parts[ev.FOREST] = self.forest_holdout
        return ev.backtest(parts, self.keys)

    def metrics(self, with_forest: bool = True) -> DataFrame:
        return ev.model_metrics(self.backtest(with_forest), self.keys)

    def best(self, with_forest: bool = True) -> DataFrame:
        return ev.best_model(self.metrics(with_forest), self.arima_fit, self.keys)

    # ---- forecasts ----------------------------------------------------------------
    @cached_property
    def future_calendar(self) -> DataFrame:
        return fc.future_calendar(self.ok_split, self.keys)

    @cached_property
    def seed_buffer(self) -> DataFrame:
        return fc.forecast_seed(self.ok_split, self.ok_sizes, self.keys)

    @cached_property
    def forecast_linear(self) -> DataFrame:
        return fc.forecast_linear(self.seed_buffer, self.scaler, self.linear_fit, self.future_calendar, self.keys)

    @cached_property
    def forecast_arima(self) -> DataFrame:
        return fc.forecast_arima(self.arima_paths, self.ok_sizes, self.future_calendar, self.keys)

    def forecast_best(self, with_forest: bool = True, best: DataFrame | None = None) -> DataFrame:
        """The forecast of each series' winner; ``best`` gives the winners if they are known already."""
        forecasts = {ev.LINEAR: self.forecast_linear, ev.ARIMA: self.forecast_arima}
        if with_forest:
            forecasts[ev.FOREST] = self.forecast_forest
        return fc.forecast_best(self.best(with_forest) if best is None else best, forecasts, self.keys)

    # ---- anomalies ----------------------------------------------------------------
    @cached_property
    def bounds(self) -> DataFrame:
        return an.anomaly_bounds(self.gated_series, self.keys)

    @cached_property
    def overlay(self) -> DataFrame:
        return an.anomaly_overlay(self.gated_series, self.bounds, self.keys)

    @cached_property
    def anomalies(self) -> DataFrame:
        return self.overlay.where("is_anomaly")

    @cached_property
    def anomaly_summary(self) -> DataFrame:
        return an.anomaly_summary(self.anomalies, self.bounds, self.keys)

    @cached_property
    def feature_bounds(self) -> DataFrame:
        b = an.anomaly_bounds(self.split, self.keys)  # the written feature rows
        return b.where(F.col("n") >= 2)

    @cached_property
    def feature_anomalies(self) -> DataFrame:
        return an.detect_anomalies(self.split, self.feature_bounds, self.keys)


"""Every stage of the chain on made-up series against plain Python, and displays and exports against hand-made values."""

import datetime
import json
import math

import numpy as np
import pytest

from gridcast.operators import anomaly, evaluate, forecast
from gridcast.operators.clean import with_bucket
from gridcast.operators.forest import grow_forest
from gridcast.plans import meters
from gridcast.plans.chain import SeriesChain

START = datetime.date(2023, 9, 20)
SERIES = "k int, pos long, ts timestamp_ntz, value double, has_null_extra boolean"
FORECAST = "k int, step int, date date, forecast double, model string, produced_by string"


def readings(key, n):
    dice = np.random.default_rng(key)
    weekly = np.tile([50, 52, 51, 49, 55, 20, 15], n // 7 + 1)[:n]
    values = np.round(weekly + np.arange(n) * 0.1 + dice.normal(0, 3, n), 1)
    values[n // 2] = 190.0
    return values.tolist()


VALUES = {1: readings(1, 110), 2: readings(2, 20)}


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        (k, i + 1, datetime.datetime.combine(START, datetime.time()) + datetime.timedelta(i), v, False)
        for k, values in VALUES.items()
        for i, v in enumerate(values)
    ]
    return SeriesChain(with_bucket(spark.createDataFrame(rows, SERIES)), ["k"], min_rows=20, n_trees=8, max_depth=4)


def calendar(day):
    return [day.timetuple().tm_yday, day.weekday(), day.month, day.isocalendar().week]


class Plain:
    """The chain of one series without gaps."""

    def __init__(self, values):
        self.y = np.array(values)
        n = len(values)
        self.x = np.array([[*calendar(START + datetime.timedelta(i)), values[i - 1], np.mean(values[i - 7 : i])] for i in range(7, n)])
        self.target = self.y[7:]
        self.n_train = math.floor((n - 7) * 0.7)
        train = self.x[: self.n_train]
        self.mean, self.scale = train.mean(axis=0), train.std(axis=0)
        self.scale[self.scale == 0] = 1
        self.z = (self.x - self.mean) / self.scale
        y = self.target[: self.n_train]
        self.intercept = y.mean()
        self.coef = np.linalg.lstsq(self.z[: self.n_train], y - y.mean(), rcond=1e-10)[0]
        self.last = START + datetime.timedelta(n - 1)

    def linear(self, z):
        return self.intercept + z @ self.coef

    def rolled(self, predict):
        buffer, out = list(self.y[-7:]), []
        for i in range(1, 8):
            x = [*calendar(self.last + datetime.timedelta(i)), buffer[-1], np.mean(buffer)]
            out.append(float(predict((np.array(x) - self.mean) / self.scale)))
            buffer = buffer[1:] + out[-1:]
        return out


PLAIN = {k: Plain(v) for k, v in VALUES.items()}


def columns(df, *names, order):
    """Per series the wanted columns in order."""
    rows = sorted(df.collect(), key=lambda r: (r.k, r[order]))
    return {k: [np.array([r[n] for r in rows if r.k == k]) for n in names] for k in VALUES}


def test_features_and_scaling(chain):
    scaler = {r.k: r for r in chain.scaler.collect()}
    found = columns(chain.scaled, "z", "value", "is_train", order="fpos")
    for k, p in PLAIN.items():
        assert np.allclose(scaler[k]["mean"], p.mean) and np.allclose(scaler[k]["scale"], p.scale)
        z, value, is_train = found[k]
        assert np.allclose(z, p.z) and value.tolist() == p.target.tolist() and is_train.sum() == p.n_train


def test_linear_predictions_and_forecast(chain):
    predicted = columns(chain.linear_holdout, "predicted", "actual", order="fpos")
    ahead = columns(chain.forecast_linear, "forecast", "date", order="step")
    seed = {r.k: r for r in chain.seed_buffer.collect()}
    for k, p in PLAIN.items():
        assert np.allclose(predicted[k][0], p.linear(p.z[p.n_train :]), atol=1e-6)
        assert predicted[k][1].tolist() == p.target[p.n_train :].tolist()
        assert seed[k].buffer == VALUES[k][-7:] and seed[k].last_value == VALUES[k][-1]
        assert np.allclose(ahead[k][0], p.rolled(p.linear), atol=1e-6)
        assert ahead[k][1].tolist() == [p.last + datetime.timedelta(i) for i in range(1, 8)]


def test_arima_fit_and_its_fallback(chain):
    fits = {r.k: r for r in chain.arima_fit.collect()}
    predicted = columns(chain.arima_holdout, "predicted", order="fpos")
    y = PLAIN[1].target[: PLAIN[1].n_train]
    d = np.diff(y)
    lags = np.stack([d[5 - j : len(d) - j] for j in range(1, 6)], axis=1)
    phi = np.linalg.lstsq(lags, d[5:], rcond=None)[0]
    assert not fits[1].is_fallback and np.allclose(fits[1].phi, phi) and fits[1].last_level == y[-1]
    path = d.tolist()
    for _ in predicted[1][0]:
        path.append(float(phi @ path[-1:-6:-1]))
    assert np.allclose(predicted[1][0], y[-1] + np.cumsum(path[len(d) :]))
    # The short series has three rows with all lags: too few for five coefficients.
    mean = PLAIN[2].target[: PLAIN[2].n_train].mean()
    assert fits[2].is_fallback and fits[2].phi is None and np.allclose(predicted[2][0], mean)
    assert {r.k for r in chain.forecast_arima.collect()} == {1}


def test_forest_predictions_and_forecast(chain):
    predicted = columns(chain.forest_holdout, "predicted", order="fpos")
    ahead = columns(chain.forecast_forest, "forecast", order="step")
    for k, p in PLAIN.items():
        forest = grow_forest(p.z[: p.n_train], p.target[: p.n_train], n_trees=8, max_depth=4)
        assert np.allclose(predicted[k][0], forest.predict(p.z[p.n_train :]))
        assert np.allclose(ahead[k][0], p.rolled(lambda z: forest.predict(z)[0]))


def test_backtest_puts_all_models_on_the_same_days(chain):
    rows = chain.backtest().collect()
    for k, p in PLAIN.items():
        for model, order in evaluate.MODEL_ORDER.items():
            days = sorted((r.fpos, r.actual) for r in rows if (r.k, r.model, r.model_order) == (k, model, order))
            assert days == list(enumerate(p.target[p.n_train :].tolist(), p.n_train + 1))


def test_ranking_and_layouts_of_scores(spark):
    day = datetime.datetime(2024, 1, 1)
    names = list(evaluate.MODEL_ORDER)
    scores = [(1, m, i, 1.0 * i, r, 0.5) for i, (m, r) in enumerate(zip(names, (3.0, 2.0, 2.0)), 1)]
    metrics = spark.createDataFrame(scores, "k int, model string, model_order int, mae double, rmse double, r2 double")
    ranks = {r.model: (r["rank"], r.is_best) for r in evaluate.leaderboard(metrics, ["k"]).collect()}
    assert ranks == {"ARIMA": (1, True), "Random Forest": (2, False), "Linear Regression": (3, False)}
    long = {(r.model, r.metric): r.value for r in evaluate.metric_comparison(metrics, ["k"]).collect()}
    assert len(long) == 9 and long["ARIMA", "MAE"] == 2.0 and long["Linear Regression", "RMSE"] == 3.0 and long["ARIMA", "R2"] == 0.5
    rows = [(1, m, 5, day, 10.0, 1.0 * i) for i, m in enumerate(names)] + [(1, "ARIMA", 6, day, 11.0, 7.0)]
    predictions = spark.createDataFrame(rows, "k int, model string, fpos long, ts timestamp_ntz, actual double, predicted double")
    wide = sorted(tuple(r) for r in evaluate.actual_vs_predicted(predictions, ["k"]).collect())
    assert wide == [(1, 5, day.date(), 10.0, 0.0, 1.0, 2.0), (1, 6, day.date(), 11.0, None, 7.0, None)]


def test_anomaly_summary_and_overlay(chain):
    summary = {r.k: r for r in chain.anomaly_summary.collect()}
    overlay = columns(chain.overlay, "value", "is_anomaly", "type", order="pos")
    for k, values in VALUES.items():
        mean, sd = np.mean(values), np.std(values, ddof=1)
        outside = [(i, v) for i, v in enumerate(values) if abs(v - mean) > 2 * sd]
        row = summary[k]
        assert row["count"] == len(outside) > 0
        assert np.allclose([row["mean"], row.upper_limit, row.lower_limit], [mean, mean + 2 * sd, mean - 2 * sd], atol=0.00501)
        expected = [(START + datetime.timedelta(i), v, "HIGH" if v > mean else "LOW") for i, v in outside]
        assert [tuple(x) for x in row["items"]] == expected
        assert overlay[k][0].tolist() == values
        assert np.flatnonzero(overlay[k][1]).tolist() == [i for i, _ in outside]
        assert [t for t in overlay[k][2] if t] == [t for *_, t in expected]


def test_a_calm_series_has_a_summary_without_anomalies(spark):
    rows = [(1, i, datetime.datetime(2024, 1, i), 5.0 + i % 2) for i in range(1, 11)]
    series = spark.createDataFrame(rows, "k int, pos long, ts timestamp_ntz, value double")
    bounds = anomaly.anomaly_bounds(series, ["k"])
    (row,) = anomaly.anomaly_summary(anomaly.detect_anomalies(series, bounds, ["k"]), bounds, ["k"]).collect()
    assert (row["count"], row["items"], row["mean"]) == (0, [], 5.5)


@pytest.fixture(scope="module")
def week(spark):
    """A made-up forecast from Friday on."""
    kwh = [10.25, -3.5, 20.0, 0.0, 7.5, 2.5, 1.0]
    friday = datetime.date(2024, 3, 1)
    return spark.createDataFrame(
        [(1, i, friday + datetime.timedelta(i - 1), v, "ARIMA", "ARIMA") for i, v in enumerate(kwh, 1)], FORECAST
    )


def in_order(df, *names):
    return [tuple(r[n] for n in names) for r in sorted(df.collect(), key=lambda r: r.step)]


def test_displays_of_a_forecast(spark, week):
    band = in_order(forecast.forecast_band(week, ["k"]), "lower", "upper")
    assert np.allclose(band[:2], [(9.7375, 10.7625), (-3.675, -3.325)]) and band[3] == (0.0, 0.0)
    (summary,) = forecast.forecast_summary(week, ["k"]).collect()
    assert (summary.peak, summary.average, summary.start_date) == (20.0, 5.4, datetime.date(2024, 3, 1))
    # 100 * 10.25 / 20 lies just below 51.25 in binary.
    assert [p for (p,) in in_order(forecast.forecast_pct_of_peak(week, ["k"]), "pct")] == [51.2, -17.5, 100.0, 0.0, 37.5, 12.5, 5.0]
    labels = in_order(forecast.forecast_day_labels(week, ["k"]), "day_name", "month_day", "is_weekend", "is_first", "whole")
    assert labels[:3] == [("Fri", "03-01", False, True, 10), ("Sat", "03-02", True, False, -3), ("Sun", "03-03", True, False, 20)]
    assert [whole for *_, whole in labels[3:]] == [0, 8, 3, 1]


def test_recent_readings_run_on_into_the_forecast(spark, week):
    rows = [(k, i, datetime.datetime(2023, 12, 1) + datetime.timedelta(i), 1.0 * i) for k in (1, 2) for i in range(1, 91)]
    features = spark.createDataFrame(rows, "k int, fpos long, ts timestamp_ntz, value double")
    sizes = spark.createDataFrame([(1, 90), (2, 90)], "k int, feature_rows long")
    found = sorted(forecast.recent_with_forecast(features, sizes, week, ["k"]).collect(), key=lambda r: r.seq)
    assert [r.seq for r in found] == list(range(31, 98)) and {r.k for r in found} == {1}
    assert [r.kind for r in found] == ["actual"] * 60 + ["forecast"] * 7
    assert found[59].kwh == 90.0 and found[59].date == datetime.date(2024, 2, 29) and found[60].kwh == 10.25


def test_documents_and_summaries_agree_with_their_parts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    chain = meters.Landing(spark, base).chain(n_trees=10)
    best = {r.meter_id: r for r in chain.best().collect()}
    days = {(r.meter_id, r.step): r for r in chain.forecast_best().collect()}
    anomalies = {r.meter_id: r for r in chain.anomaly_summary.collect()}
    for r in meters.documents(chain, spark.read.parquet(f"{base}/meters.parquet")).collect():
        doc = json.loads(r.json)
        assert doc["status"] == r.status and (doc["best_model"] is None) == (r.status != "ok")
        if r.meter_id in anomalies:
            assert doc["anomalies"]["count"] == anomalies[r.meter_id]["count"] == len(doc["anomalies"]["anomalies"])
        if r.status == "ok":
            assert doc["best_model"] == best[r.meter_id].model and doc["best_metrics"]["rmse"] == best[r.meter_id].rmse
            assert [d["kwh"] for d in doc["forecast"]] == [days[r.meter_id, i].forecast for i in range(1, 8)]
            assert doc["next_day"] == doc["forecast"][0] and len(doc["models"]) == 3
    on_features = {r.meter_id: r["count"] for r in chain.feature_anomalies.groupBy("meter_id").count().collect()}
    summaries = meters.summaries(chain).collect()
    assert {r.meter_id for r in summaries} == best.keys()
    for r in summaries:
        first = days[r.meter_id, 1]
        assert (r.best_model, r.rmse, r.next_date) == (first.model, best[r.meter_id].rmse, first.date)
        assert abs(r.next_kwh - first.forecast) <= 0.00501 and r.feature_anomaly_count == on_features.get(r.meter_id, 0)

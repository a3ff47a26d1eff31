import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridcast.operators.evaluate import model_metrics
from gridcast.operators.forest import grow_forest
from gridcast.operators.lstsq import fit_min_norm, solve_min_norm
from gridcast.plans.chain import SeriesChain
from gridcast.operators.clean import with_bucket


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1, "m", 1, 1.0, 3.0), (1, "m", 1, 2.0, 2.0), (1, "m", 1, 3.0, 1.0)],
                               "k int, model string, model_order int, actual double, predicted double")
    r = model_metrics(df, ["k"]).collect()[0]
    assert abs(r.mae - 4 / 3) < 1e-12
    assert abs(r.rmse - np.sqrt(8 / 3)) < 1e-12
    assert abs(r.r2 - (-3.0)) < 1e-12


def test_constant_target_r2(spark):
    df = spark.createDataFrame([(1, "m", 1, 5.0, 5.0)] * 3 + [(2, "m", 1, 5.0, 6.0)] * 3,
                               "k int, model string, model_order int, actual double, predicted double")
    got = {r.k: r.r2 for r in model_metrics(df, ["k"]).collect()}
    assert got == {1: 1.0, 2: 0.0}


def _series(values, start="2023-02-01", key=1):
    ts = pd.date_range(start, periods=len(values), freq="D")
    return [(key, i + 1, t.to_pydatetime(), float(v), False) for i, (t, v) in enumerate(zip(ts, values))]


def _chain(spark, rows):
    df = spark.createDataFrame(rows, "k int, pos long, ts timestamp_ntz, value double, has_null_extra boolean")
    return SeriesChain(with_bucket(df), ["k"], n_trees=20)


def test_singular_linear_fit_matches_lstsq(spark):
    # February to December of one year: day of year = 7 * week + weekday + c, so rank 5.
    rng = np.random.default_rng(3)
    vals = np.round(500 + 100 * np.sin(np.arange(330) / 20) + rng.normal(0, 20, 330), 1)
    chain = _chain(spark, _series(vals))
    fit = chain.linear_fit.collect()[0]
    sc = chain.scaled.where("is_train").orderBy("fpos").toPandas()
    z = np.stack(sc["z"].to_numpy())
    y = sc["value"].to_numpy()
    zc = z - z.mean(axis=0)
    coef, _, rank, _ = np.linalg.lstsq(zc, y - y.mean(), rcond=1e-10)
    assert fit.rank == rank == 5
    assert np.allclose(fit.coef, coef, atol=1e-6)
    assert abs(fit.intercept - y.mean()) < 1e-9


def test_tsqr_matches_direct_svd():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(300, 4))
    a[:, 3] = a[:, 0] + a[:, 1]
    y = rng.normal(size=300)
    blocks = [np.linalg.qr(np.column_stack([a[i:i + 70], y[i:i + 70]]), mode="r") for i in range(0, 300, 70)]
    coef, rank = solve_min_norm(np.vstack(blocks), 4)
    exp, _, r, _ = np.linalg.lstsq(a, y, rcond=1e-10)
    assert rank == r == 3
    assert np.allclose(coef, exp, atol=1e-9)


def test_arima_path_ignores_holdout(spark):
    rng = np.random.default_rng(5)
    vals = np.round(300 + np.cumsum(rng.normal(0, 5, 200)), 1)
    a = _chain(spark, _series(vals))
    changed = vals.copy()
    changed[-40:] += 1000
    b = _chain(spark, _series(changed))
    pa = a.arima_holdout.orderBy("fpos").toPandas()["predicted"].to_numpy()
    pb = b.arima_holdout.orderBy("fpos").toPandas()["predicted"].to_numpy()
    assert np.array_equal(pa, pb)
    fa = a.forecast_arima.orderBy("step").toPandas()["forecast"].to_numpy()
    fb = b.forecast_arima.orderBy("step").toPandas()["forecast"].to_numpy()
    assert np.array_equal(fa, fb)


def test_constant_series(spark):
    chain = _chain(spark, _series([100.0] * 40))
    assert chain.anomalies.count() == 0
    best = chain.best(True).collect()[0]
    assert best.model == "Linear Regression" and best.r2 == 1.0
    fc = chain.forecast_best(True).toPandas()
    assert (fc["forecast"] == 100.0).all() and len(fc) == 7


def test_forest_laws():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 6))
    y = np.where(x[:, 0] > 0, 10.0, -10.0) + rng.normal(0, 0.1, 200)
    f1 = grow_forest(x, y, n_trees=30, max_depth=10, seed=42)
    f2 = grow_forest(x, y, n_trees=30, max_depth=10, seed=42)
    p1, p2 = f1.predict(x), f2.predict(x)
    assert np.array_equal(p1, p2)
    assert p1.min() >= y.min() and p1.max() <= y.max()
    test = np.zeros((2, 6))
    test[0, 0], test[1, 0] = 2.0, -2.0
    p = f1.predict(test)
    assert p[0] > 8 and p[1] < -8
    flat = grow_forest(x, np.full(200, 3.5), n_trees=10)
    assert np.all(flat.predict(x) == 3.5)


def test_anomaly_both_tails(spark):
    vals = [100.0] * 28 + [400.0, -200.0]
    chain = SeriesChain(with_bucket(spark.createDataFrame(_series(vals, "2023-01-01"),
                                                           "k int, pos long, ts timestamp_ntz, value double, has_null_extra boolean")), ["k"])
    b = chain.bounds.collect()[0]
    assert abs(b.sd - 78.78385) < 1e-4
    got = sorted(r.type for r in chain.anomalies.collect())
    assert got == ["HIGH", "LOW"]
    assert chain.anomalies.where(F.col("type") == "HIGH").collect()[0].value == 400.0


def test_all_series_are_solved_together(spark, capsys):
    dice = np.random.default_rng(5)
    data = {k: dice.normal(size=(n, 4)) for k, n in {1: 90, 2: 2, 3: 30, 4: 1}.items()}
    data[3][:, 1] = 2 * data[3][:, 0]  # singular
    data[4][:] = 0
    rows = spark.createDataFrame([(k, *map(float, r)) for k, a in data.items() for r in a], "k int, a double, b double, c double, y double")
    fit = fit_min_norm(rows.repartition(3), ["k"], ["a", "b", "c"], "y")
    found = {r.k: (r["coef"], r["rank"]) for r in fit.collect()}
    assert found.keys() == data.keys()
    for k, a in data.items():
        coef, _, rank, _ = np.linalg.lstsq(a[:, :3], a[:, 3], rcond=1e-10)
        np.testing.assert_allclose(found[k][0], coef, atol=1e-9)
        assert found[k][1] == rank
    capsys.readouterr()
    fit.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out  # no call for each series

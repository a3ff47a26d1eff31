"""A stuck meter repeats one reading whose sum is not exact in binary."""

import datetime

import numpy as np
import pytest

from gridcast.operators.clean import clean_series
from gridcast.operators.forest import grow_forest
from gridcast.plans.chain import SeriesChain

READINGS = [12.3, 0.1, 57.7, 33.3]


@pytest.fixture(scope="module")
def chain(spark):
    first = datetime.datetime(2023, 1, 1)
    rows = [
        (m, m, day, first, first + datetime.timedelta(days=day), value, False)
        for m, value in enumerate(READINGS)
        for day in range(60)
    ]
    parsed = spark.createDataFrame(
        rows,
        "meter_id bigint, upload_id bigint, line_no int, received_at timestamp, ts timestamp_ntz, value double, "
        "has_null_extra boolean",
    )
    return SeriesChain(clean_series(parsed), ["meter_id"], n_trees=5)


def test_no_day_is_an_anomaly(chain):
    assert chain.anomalies.count() == 0
    assert chain.feature_anomalies.count() == 0
    assert {r.meter_id: r["mean"] for r in chain.bounds.collect()} == dict(enumerate(READINGS))


def test_the_linear_model_wins_with_a_perfect_fit(chain):
    best = {r.meter_id: (r.model, r.rmse, r.r2) for r in chain.best(True).collect()}
    assert best == {m: ("Linear Regression", 0.0, 1.0) for m in range(len(READINGS))}


def test_the_forest_returns_the_reading(chain):
    assert {(r.meter_id, r.predicted) for r in chain.forest_holdout.collect()} == set(enumerate(READINGS))
    assert {(r.meter_id, r.forecast) for r in chain.forecast_forest.collect()} == set(enumerate(READINGS))


def _grown(x, y, weight, depth):
    """One regression tree by trying every cut."""
    mean = (weight * y).sum() / weight.sum()
    best, cut = 1e-9, None
    for f in range(x.shape[1] if depth else 0):
        for t in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= t
            sums = [((weight * y)[part].sum(), weight[part].sum()) for part in (left, ~left)]
            gain = sum(s * s / w for s, w in sums) - mean * mean * weight.sum()
            if gain > best + 1e-9:
                best, cut = gain, (f, t)
    if cut is None:
        return mean
    left = x[:, cut[0]] <= cut[1]
    return (*cut, *(_grown(x[part], y[part], weight[part], depth - 1) for part in (left, ~left)))


def _predicted(tree, row):
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def test_every_value_can_split_a_node():
    dice = np.random.default_rng(0)
    x = dice.normal(size=(150, 3))
    y = x[:, 0] ** 2 + np.sin(3 * x[:, 1]) + dice.normal(size=150) * 0.1
    draws = np.random.default_rng(42)
    expected = []
    for _ in range(3):
        weight = np.bincount(draws.integers(0, 150, 150), minlength=150)
        drawn = weight > 0
        tree = _grown(x[drawn], y[drawn], weight[drawn].astype(float), 4)
        expected.append([_predicted(tree, row) for row in x])
    assert np.allclose(grow_forest(x, y, n_trees=3, max_depth=4).predict(x), np.mean(expected, axis=0), atol=1e-12)

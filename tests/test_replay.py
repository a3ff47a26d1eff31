"""Each month's forecast equals that of models trained anew on everything before the month."""

import datetime

import numpy as np
import pandas as pd
import pytest

from gridcast.functions.calendar import FEATURES
from gridcast.operators.clean import with_bucket
from gridcast.operators.lstsq import stacked_factors
from gridcast.plans.chain import SeriesChain

SCHEMA = "k int, pos long, ts timestamp_ntz, value double, has_null_extra boolean"


def _series():
    """Made-up readings: a noisy year and a half, a stuck meter, a gap over a month's end and a repeated day."""
    dice = np.random.default_rng(8)
    days = pd.date_range("2022-11-03", periods=500)
    noisy = 900 + 80 * np.sin(np.arange(500) / 30) + dice.normal(0, 15, 500)
    gap = [d for d in days[:200] if d.date() not in {datetime.date(2023, 1, 31), datetime.date(2023, 2, 1)}]
    gap.insert(120, gap[120])
    return {1: (days, noisy), 2: (days[:100], np.full(100, 12.3)), 3: (gap, dice.normal(-5, 2, len(gap))), 4: (days[:28], noisy[:28])}


def _features(spark, series):
    rows = [(k, i + 1, d.to_pydatetime(), float(v), False) for k, (days, values) in series.items()
            for i, (d, v) in enumerate(zip(days, values, strict=True))]
    return SeriesChain(with_bucket(spark.createDataFrame(rows, SCHEMA)), ["k"]).features


def _calendar(day):
    return [day.timetuple().tm_yday, day.weekday(), day.month, day.isocalendar()[1]]


def _trained_anew(train, origin):
    """Both forecasts from the training rows alone."""
    x, y = train[FEATURES].to_numpy(float), train["value"].to_numpy()
    mean, scale = x.mean(axis=0), np.where(np.ptp(x, axis=0) == 0, 1, x.std(axis=0))
    coef = np.linalg.lstsq((x - mean) / scale, y - y.mean(), rcond=1e-10)[0]
    diffs = np.diff(y)
    phi = np.linalg.lstsq(np.stack([diffs[5 - j:len(diffs) - j] for j in range(1, 6)], axis=1), diffs[5:], rcond=1e-10)[0]
    buffer, level, recent, out = list(y[-7:]), y[-1], list(diffs[-5:]), {}
    for step in range(1, 8):
        day = origin + datetime.timedelta(days=step - 1)
        now = np.array([*_calendar(day), buffer[-1], np.mean(buffer)])
        buffer = [*buffer[1:], y.mean() + coef @ ((now - mean) / scale)]
        recent = [*recent[1:], phi @ recent[::-1]]
        level += recent[-1]
        out["Linear Regression", step, day], out["ARIMA", step, day] = buffer[-1], level
    return out


def test_factors_of_mixed_groups():
    dice = np.random.default_rng(2)
    group = dice.permutation(np.repeat(np.arange(5), [1, 3, 64, 65, 700]))
    a = dice.normal(size=(len(group), 4))
    r, owner = stacked_factors(a, group)
    for g in range(5):
        mine, rows = r[owner == g], a[group == g]
        assert len(mine) == 4 and np.allclose(mine.T @ mine, rows.T @ rows)

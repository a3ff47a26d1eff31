"""Outages, estimates, yearly comparisons and alerts on arrival against plain Python."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest

from gridcast.plans import arrivals, days, meters
from gridcast.plans.landing import Landing
from gridcast.session import shared_path, write_table
from gridcast.sources.landed import validate_uploads

DAY = datetime.timedelta(1)


def plain_outages(known):
    for meter, values in known.items():
        dates = sorted(values)
        for a, b in zip(dates, dates[1:]):
            if b - a > DAY:
                yield meter, a + DAY, b - DAY


def test_scope_of_outages(spark):
    dice, start = random.Random(1), datetime.date(2023, 1, 1)
    site = {m: "AB"[m % 2] for m in range(14)}
    known = defaultdict(dict)
    for m in site:
        first, last = dice.randint(0, 60), dice.randint(70, 160)
        for i in range(first, last):
            if dice.random() > 0.2 and not (site[m] == "A" and 50 < i < 58) and not (m == 3 and 65 < i < 140):
                known[m][start + i * DAY] = 1.0
    rows = [(m, d, v) for m, values in known.items() for d, v in values.items()]
    table = spark.createDataFrame(rows, "meter_id bigint, reading_date date, value double")
    sites = spark.createDataFrame(list(site.items()), "meter_id bigint, site_code string")
    expected = []
    for m, a, b in plain_outages(known):
        others = [o for o in known if o != m and site[o] == site[m] and min(known[o]) <= b and max(known[o]) >= a]
        counts = [sum(a <= d <= b for d in known[o]) for o in others]
        expected.append((m, a, b, (b - a).days + 1, site[m], len(others), counts.count(0), sum(counts)))
    assert sorted(tuple(r) for r in days.scope_of_outages(table, sites).collect()) == sorted(expected)


def test_alerts_on_arrival(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    L = Landing(spark, base)
    found = {(r.upload_id, r.line_no): r for r in arrivals.alerts_on_arrival(spark, base).collect()}
    today = {(r.upload_id, r.line_no) for r in L.chain().anomalies.collect()}
    accepted = {r.upload_id for r in validate_uploads(L.uploads).where("accepted").collect()}
    files = defaultdict(list)
    for r in L.uploads.collect():
        if r.upload_id in accepted:
            files[r.meter_id].append((r.received_at, r.upload_id))
    lines = defaultdict(list)
    for r in meters.parsed_lines(spark, base).where("ts is not null").collect():
        lines[r.upload_id].append((r.line_no, r.value))
    expected = {}
    for arrived in files.values():
        seen = []
        for _, upload in sorted(arrived):
            # The clean series of the files before: gaps repeat the last value, those at the start the first one.
            values, last = [], next((v for v in seen if v is not None), None)
            for v in seen:
                last = v if v is not None else last
                values.append(last)
            if last is not None and len(values) >= 30:
                mean, sd = np.mean(values), np.std(values, ddof=1)
                for line, v in lines[upload]:
                    if v is not None and abs(v - mean) > 2 * sd:
                        expected[upload, line] = (v, "HIGH" if v > mean else "LOW", mean - 2 * sd, mean + 2 * sd)
            seen += [v for _, v in sorted(lines[upload], key=lambda x: x[0])]
    assert found.keys() == expected.keys() and len(expected) > 20
    for key, (value, kind, lower, upper) in expected.items():
        r = found[key]
        assert (r.value, r.type, r.stands) == (value, kind, key in today)
        assert (r.lower, r.upper) == (pytest.approx(lower), pytest.approx(upper))


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _two_years(spark):
    start = datetime.date(2022, 1, 1)
    rows = [(m, start + i * DAY, float(i)) for m in (1, 2) for i in range(0, 600, m)]
    table = spark.createDataFrame(rows, "meter_id bigint, reading_date date, value double")
    return write_table(table, shared_path(spark, "two-years"))


def test_estimates_take_one_shuffle_and_no_join(spark, capsys):
    found = days.completed(_two_years(spark))
    plan = _plan(found, capsys)
    assert plan.count("Exchange") == plan.count("FileScan") == 1 and "Join" not in plan
    assert found.count() == 600 + 599 and found.where("estimated").count() == 299


def test_values_meet_those_of_the_year_before_without_a_join(spark, capsys):
    pairs = days.paired_by_year(_two_years(spark))
    plan = _plan(pairs, capsys)
    assert plan.count("Exchange") == plan.count("FileScan") == 1 and "Join" not in plan
    assert pairs.count() == 236 + 118 and pairs.where("value - value_before != 364").count() == 0


def test_outages_sort_the_history_once(spark, capsys):
    sites = spark.createDataFrame([(1, "A"), (2, "A")], "meter_id bigint, site_code string")
    found = days.scope_of_outages(_two_years(spark), sites)
    # All that follows starts from days that know their site and the day before them.
    assert "value:double" not in _plan(found, capsys)
    assert found.count() == 299

"""Bucketed order operators must equal the single-window definitions."""

import random

import pandas as pd
from pyspark.sql import functions as F

from gridcast.operators.clean import clean_series
from gridcast.operators.features import with_lags


def _rows(n_keys=3, n=900, seed=7):
    rnd = random.Random(seed)
    out = []
    for k in range(n_keys):
        base = pd.Timestamp("2019-12-20")
        for i in range(n):
            upload = 100 * k + i // 150  # six files per key
            day = base + pd.Timedelta(days=rnd.randint(0, 1400))  # spans several year buckets
            v = None if rnd.random() < 0.2 else float(rnd.randint(-50, 500))
            out.append((k, upload, i % 150 + 1, (pd.Timestamp("2024-01-01") + pd.Timedelta(hours=upload)).to_pydatetime(), day.to_pydatetime(), v, False))
    return out


def _brute_clean(pdf):
    pdf = pdf.sort_values(["received_at", "upload_id", "line_no"]).copy()
    res = []
    for k, g in pdf.groupby("key"):
        g = g.copy()
        g["filled"] = g["value"].isna()
        g["value"] = g["value"].ffill().bfill()
        g = g.dropna(subset=["value"]).sort_values(["ts", "received_at", "upload_id", "line_no"], kind="stable")
        g["pos"] = range(1, len(g) + 1)
        g["lag_1"] = g["value"].shift(1)
        g["rolling_7"] = g["value"].shift(1).rolling(7).mean()
        res.append(g)
    return pd.concat(res)


def test_fill_number_and_lags_match_brute_force(spark):
    rows = _rows()
    schema = "key int, upload_id int, line_no int, received_at timestamp, ts timestamp_ntz, value double, has_null_extra boolean"
    df = spark.createDataFrame(rows, schema).repartition(5)
    s = clean_series(df, ["key"])
    got = with_lags(s, ["key"]).toPandas().sort_values(["key", "pos"]).reset_index(drop=True)
    exp = _brute_clean(pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(", ")]))
    exp = exp.sort_values(["key", "pos"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got["upload_id"].to_numpy() == exp["upload_id"].to_numpy()).all()
    assert (got["line_no"].to_numpy() == exp["line_no"].to_numpy()).all()
    assert (got["value"].to_numpy() == exp["value"].to_numpy()).all()
    assert (got["filled"].to_numpy() == exp["filled"].to_numpy()).all()
    pd.testing.assert_series_equal(got["lag_1"], exp["lag_1"], check_names=False)
    pd.testing.assert_series_equal(got["rolling_7"], exp["rolling_7"], check_names=False, atol=1e-9)


def test_fill_in_file_order_not_date_order(spark):
    # Jan 3 = 30, Jan 2 = null, Jan 1 = 10 in file order: the gap takes 30.
    rows = [(1, 1, 1, "2023-01-03", 30.0), (1, 1, 2, "2023-01-02", None), (1, 1, 3, "2023-01-01", 10.0)]
    df = spark.createDataFrame(rows, "key int, upload_id int, line_no int, d string, value double")
    df = df.withColumn("ts", F.to_timestamp_ntz("d")).withColumn("received_at", F.current_timestamp())
    got = [r.value for r in clean_series(df, ["key"]).orderBy("pos").collect()]
    assert got == [10.0, 30.0, 30.0]

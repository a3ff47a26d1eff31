"""The whole run's tables, the CSV files and ARIMA's path."""

import csv
import os

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridcast.operators.arima import arima_path
from gridcast.plans import meters
from gridcast.session import write_table


def test_run_writes_tables_that_agree(spark, data_dir, tmp_path):
    base, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "run")
    status = {r.meter_id: r for r in meters.write_meter_run(spark, base, out).collect()}
    table = {n: spark.read.parquet(f"{out}/{n}") for n in os.listdir(out)}
    assert set(table) == {"clean_series", "features", "predictions", "metrics", "anomalies", "forecasts", "status"}
    assert len(status) == spark.read.parquet(f"{base}/meters.parquet").count()

    def counts(name):
        return {r.meter_id: r["count"] for r in table[name].groupBy("meter_id").count().collect()}

    rows, found, features, days = map(counts, ("clean_series", "anomalies", "features", "forecasts"))
    ok = {m for m, r in status.items() if r.status == "ok"}
    assert ok and set(days) == ok and set(days.values()) == {7}
    for meter, r in status.items():
        assert r.clean_rows == rows.get(meter, 0)
        assert r.anomaly_count == (found.get(meter, 0) if r.clean_rows >= 30 else None)
        assert (r.best_model is None) == (r.next_kwh is None) == (meter not in ok)
        assert (meter in features) == (r.clean_rows >= 30)
    best = table["metrics"].where(F.col("meter_id").isin(list(ok))).groupBy("meter_id").agg(F.min("rmse").alias("rmse"))
    assert {r.meter_id: r.rmse for r in best.collect()} == {m: status[m].best_rmse for m in ok}
    with pytest.raises(AnalysisException):
        write_table(table["status"], f"{out}/status")


def test_arima_path_matches_recursion(spark):
    phi, level, diffs = [0.5, -0.2, 0.1, 0.05, -0.3], 40.0, [1.0, -2.0, 0.5, 3.0, -1.5]
    rows = [(1, phi, level, diffs, 9.0, False), (2, None, 7.0, None, 9.0, True)]
    schema = "k int, phi array<double>, last_level double, last_diffs array<double>, train_mean double, is_fallback boolean"
    got = {r.k: r.path for r in arima_path(spark.createDataFrame(rows, schema), F.lit(40)).collect()}
    for _ in range(40):
        diffs.append(float(np.dot(phi, diffs[-1:-6:-1])))
    assert np.allclose(got[1], level + np.cumsum(diffs[5:]), atol=1e-12)
    assert got[2] == [9.0] * 40

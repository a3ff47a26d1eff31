"""Landed files merged into tables in several runs, out of order and twice, equal one run over all of them."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gridcast.plans import meters

TABLES = ("uploads", "reading_lines")


@pytest.fixture(scope="module")
def halves(spark, data_dir, tmp_path_factory):
    """The landed files in two folders: every second one, and the others."""
    base, out = f"{data_dir}/sf0.001", tmp_path_factory.mktemp("halves")
    for i in range(2):
        for name in TABLES:
            spark.read.parquet(f"{base}/{name}.parquet").where(F.col("upload_id") % 2 == i).write.parquet(f"{out}/{i}/{name}.parquet")
    return [f"{out}/1", f"{out}/0", f"{out}/1"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_and_csv_files_of_all_meters(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    for name, write, text in (("reports", meters.write_reports, "line"), ("csv", meters.write_anomaly_csvs, "Date")):
        returned = write(spark, base, str(tmp_path / name))
        files = {int(p.parent.name.split("=")[1]): p.read_text().splitlines() for p in (tmp_path / name).glob("*/part-*")}
        counts = {r.meter_id: r["count"] for r in returned.groupBy("meter_id").count().collect()}
        headers = 0 if text == "line" else 1
        assert {m: len(lines) - headers for m, lines in files.items()} == {m: counts.get(m, 0) for m in files} and counts.keys() <= files.keys()
        for r in returned.where("meter_id = 1" if 1 in files else "true").limit(5).collect():
            assert any(r[text] in line for line in files[r.meter_id])

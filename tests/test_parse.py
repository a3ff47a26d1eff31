from pyspark.sql import functions as F

from gridcast.functions.parse import parse_iso_timestamp, parse_reading
from gridcast.sources.landed import validate_uploads


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_reading_rules(spark):
    vals = ["12.5", " 7 ", "1.2e3", "-3", "+4.0", "NaN", "inf", "12d", "1,200", "abc", "", None, "０", "5.", ".5", "1e999"]
    got = [r[0] for r in _one_col(spark, vals).select(parse_reading(F.col("t"))).collect()]
    assert got[:5] == [12.5, 7.0, 1200.0, -3.0, 4.0]
    assert got[5:] == [None] * 11


def test_date_rules(spark):
    vals = ["2023-01-05", " 2023-01-05 ", "2023-01-05 00:00:00", "2023-01-05T06:30", "2023-02-30", "2021-13-01",
            "01/05/2023", "not-a-date", "", None]
    got = [r[0] for r in _one_col(spark, vals).select(parse_iso_timestamp(F.col("t")).cast("string")).collect()]
    assert got[:4] == ["2023-01-05 00:00:00", "2023-01-05 00:00:00", "2023-01-05 00:00:00", "2023-01-05 06:30:00"]
    assert got[4:] == [None] * 6


def test_texts_that_only_look_like_plain_dates_or_numbers_give_null(spark):
    dates = ["12345-1-01", "2023-01-1 ", "2023-01-1T", "+2023-1-01", "2023-1-1 1", "2023-01-0１"]
    assert [r[0] for r in _one_col(spark, dates).select(parse_iso_timestamp(F.col("t"))).collect()] == [None] * 6
    numbers = ["1.e5", "0x1p3", "0X1P3", "1..5", "1 5", "9" * 400]
    assert [r[0] for r in _one_col(spark, numbers).select(parse_reading(F.col("t"))).collect()] == [None] * 6


def test_upload_validation_rules(spark):
    rows = [
        (1, 10, "a.csv", [" date ", "kWh"]),
        (2, 10, "b.CSV", ["KWH", "Date", "Site"]),
        (3, 10, "c.txt", ["Date", "KWH"]),
        (4, 10, "d.csv.bak", ["Date", "KWH"]),
        (5, 10, "csv", ["Date", "KWH"]),
        (6, 10, "e.csv", ["Reading Date", "KWH"]),
        (7, 10, "f.csv", ["Date", "Usage (kWh)"]),
    ]
    df = spark.createDataFrame(rows, "upload_id long, meter_id long, file_name string, header array<string>")
    df = df.withColumn("received_at", F.current_timestamp())
    got = {r.upload_id: (r.accepted, r.reason, r.date_field, r.value_field) for r in validate_uploads(df).collect()}
    assert got[1] == (True, None, 1, 2)
    assert got[2] == (True, None, 2, 1)
    assert got[3][1] == got[4][1] == got[5][1] == "bad_extension"
    assert got[6][1] == "missing_date"
    assert got[7][1] == "missing_kwh"

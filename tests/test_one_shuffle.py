"""Steps on one series share a shuffle, and read the lines once."""

import datetime

from gridcast.operators.clean import clean_series
from gridcast.operators.features import chronological_split, feature_rows
from gridcast.plans import landing, meters
from gridcast.plans.history import history_rows, merge_history
from gridcast.session import shared_path, write_table
from gridcast.sources.landed import parsed_lines


def _landed(spark):
    at = datetime.datetime(2024, 1, 1)
    uploads = spark.createDataFrame(
        [(1, 7, "a.csv", at, ["Date", "KWH"])], "upload_id long, meter_id long, file_name string, received_at timestamp, header array<string>"
    )
    lines = [(1, i, f"2023-01-{i:02d}", str(i), None, None) for i in range(1, 31)]
    lines = spark.createDataFrame(lines + lines[:3], "upload_id long, line_no int, f1 string, f2 string, f3 string, f4 string")
    return uploads, write_table(lines, shared_path(spark, "lines"))


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_series_features_and_split_take_one_shuffle_by_file_and_one_by_meter(spark, capsys):
    uploads, lines = _landed(spark)
    split = chronological_split(feature_rows(clean_series(parsed_lines(uploads, lines)), ["meter_id"]), ["meter_id"])
    plan = _plan(split, capsys)
    assert plan.count("FileScan parquet") == 1
    # By file for the lines and for the uploads, then by meter.
    assert plan.count("Exchange hashpartitioning") == 3
    assert split.count() == 23
    assert split.where("is_train").count() == 16


def test_history_passes_over_landed_copies_by_itself(spark):
    uploads, lines = _landed(spark)
    merged = lambda distinct: merge_history(history_rows(parsed_lines(uploads, lines, distinct)))
    assert merged(False).count() == 30
    assert merged(False).exceptAll(merged(True)).count() == 0


def test_the_latest_line_of_a_day_counts(spark):
    _, lines = _landed(spark)
    at = datetime.datetime(2024, 1, 1)
    # File 3 came last and file 2 with file 1; file 4 is another meter's.
    files = [(1, 7, at), (2, 7, at), (3, 7, at + datetime.timedelta(1)), (4, 8, at)]
    uploads = spark.createDataFrame(
        [(u, m, "a.csv", t, ["Date", "KWH"]) for u, m, t in files],
        "upload_id long, meter_id long, file_name string, received_at timestamp, header array<string>",
    )
    more = [(2, 1, "2023-01-01", "50"), (2, 9, "2023-01-02", "51"), (3, 1, "2023-01-02", "60"), (3, 2, "2023-01-02", "61"), (4, 1, "2023-01-01", "70")]
    more = spark.createDataFrame([(*x, None, None) for x in more], lines.schema)
    lines = write_table(lines.union(more), shared_path(spark, "lines"))
    merged = merge_history(history_rows(parsed_lines(uploads, lines, False)))
    found = {(r.meter_id, r.reading_date.day): r.value for r in merged.collect()}
    assert (len(found), found[7, 1], found[7, 2], found[7, 3], found[8, 1]) == (31, 50, 61, 3, 70)


def test_a_series_is_numbered_and_counted_in_one_pass(spark, capsys):
    plan = _plan(clean_series(parsed_lines(*_landed(spark)), copies=False), capsys)
    assert plan.count("- Window [") == 2  # in order of arrival, then by date


def test_a_filter_on_readings_parses_no_text_twice(spark, capsys):
    uploads, lines = _landed(spark)
    plan = _plan(history_rows(parsed_lines(uploads, lines, distinct=False)), capsys)
    assert plan.count("RLIKE") == 2  # the date's pattern and the reading's


def test_series_counts_landed_copies_once(spark):
    uploads, lines = _landed(spark)
    series = lambda distinct: clean_series(parsed_lines(uploads, lines, distinct).drop("date_text"), copies=not distinct)
    assert series(False).count() == 30
    assert series(False).exceptAll(series(True)).count() == 0


def test_tasks_grow_with_the_lines(spark, monkeypatch, tmp_path):
    uploads, lines = _landed(spark)
    write_table(uploads, f"{tmp_path}/uploads.parquet")
    write_table(lines, f"{tmp_path}/reading_lines.parquet")
    landed = lambda: landing.Landing(spark, str(tmp_path))
    assert landed().tasks is None
    monkeypatch.setattr(landing, "LINES_PER_TASK", 2)
    assert landed().tasks == 17
    assert landed().history().rdd.getNumPartitions() == 17
    assert landed().history().count() == landed().series().count() == 30


def test_jobs_that_read_the_series_once_share_its_shuffle(spark, capsys, tmp_path):
    uploads, lines = _landed(spark)
    write_table(uploads, f"{tmp_path}/uploads.parquet")
    write_table(lines, f"{tmp_path}/reading_lines.parquet")
    rows = {
        meters.feature_table: 23, meters.calendar_features: 30, meters.lag_features: 30, meters.anomaly_bounds: 1,
        meters.dataset_profile: 1, meters.duplicate_dates: 0,
    }
    for job, n in rows.items():
        found = job(spark, str(tmp_path))
        # From the landed lines on, without a written series between.
        assert "f1:string" in _plan(found, capsys)
        assert found.count() == n

"""Landed input: one row per uploaded file and one row per data line.

``uploads`` lists each landed file with its header; ``reading_lines`` holds the
file's data lines as text fields ``f1``..``f4``, field K belonging to the K-th
header name.  This module validates files and turns lines into typed readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.parse import parse_iso_timestamp, parse_reading, strip_blanks

FIELD_COLUMNS = ["f1", "f2", "f3", "f4"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table stored as Parquet under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Accept or reject each file by its name and header.

    A file is accepted when the text after its last dot is 'csv' in any case
    and its trimmed, upper-cased header names include DATE and KWH.  The first
    failing check gives ``reason``; ``date_field`` and ``value_field`` are the
    1-based positions of those names.  Each row is judged on its own, so this
    is a narrow projection with no shuffle.
    """
    names = F.transform("header", lambda h: F.upper(strip_blanks(h)))
    ext = F.lower(F.regexp_extract("file_name", r"\.([^.]*)$", 1))
    date_pos = F.array_position(names, "DATE").cast("int")
    kwh_pos = F.array_position(names, "KWH").cast("int")
    ok_ext = F.col("file_name").contains(".") & (ext == "csv")
    reason = (
        F.when(~ok_ext, "bad_extension")
        .when(date_pos == 0, "missing_date")
        .when(kwh_pos == 0, "missing_kwh")
    )
    return uploads.select(
        "upload_id",
        "meter_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason.isNull(), date_pos).alias("date_field"),
        F.when(reason.isNull(), kwh_pos).alias("value_field"),
        F.size("header").cast("int").alias("n_fields"),
        "received_at",
    )


def _field_at(pos):
    """The text of field number ``pos`` (1-based) among f1..f4."""
    expr = F.lit(None).cast("string")
    for i, c in enumerate(FIELD_COLUMNS, start=1):
        expr = F.when(pos == i, F.col(c)).otherwise(expr)
    return expr


def spread(rows: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Shuffle ``rows`` by ``key``, to so many tasks or as many as Spark sees fit."""
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def accepted_lines(uploads: DataFrame, lines: DataFrame, distinct: bool = True, tasks: int | None = None) -> DataFrame:
    """Distinct lines of accepted files, with their raw date and value texts.

    Exact landed copies of a line share ``(upload_id, line_no)`` and count once;
    without ``distinct`` they stay, for steps to which copies make no difference.
    The lines are shuffled once by ``upload_id``, which serves both the
    de-duplication and the join.  A task keeps its share of the file table in
    memory, so the lines needn't be sorted.  ``tasks`` is their number, if given.
    """
    valid = validate_uploads(uploads).where("accepted").drop("accepted", "reason")
    lines = lines.select("upload_id", "line_no", *FIELD_COLUMNS)
    if distinct or tasks:
        lines = spread(lines, "upload_id", tasks)
    if distinct:
        lines = lines.distinct()
    joined = lines.join(valid.hint("shuffle_hash"), "upload_id")
    extra_null = F.lit(False)
    for i, c in enumerate(FIELD_COLUMNS, start=1):
        is_extra = (F.lit(i) <= F.col("n_fields")) & (F.lit(i) != F.col("date_field")) & (
            F.lit(i) != F.col("value_field")
        )
        extra_null = extra_null | (is_extra & F.col(c).isNull())
    return joined.select(
        "upload_id",
        "line_no",
        "meter_id",
        "received_at",
        _field_at(F.col("date_field")).alias("date_text"),
        _field_at(F.col("value_field")).alias("value_text"),
        extra_null.alias("has_null_extra"),
    )


def parse_lines(accepted: DataFrame) -> DataFrame:
    """Add the parsed reading time ``ts`` and numeric reading ``value``.

    Both come from a generated row: a filter on plain columns would be moved
    below them and parse each text a second time.
    """
    read = F.struct(parse_iso_timestamp(F.col("date_text")).alias("ts"), parse_reading(F.col("value_text")).alias("value"))
    return accepted.select("*", F.inline(F.array(read)))


def parsed_lines(uploads: DataFrame, lines: DataFrame, distinct: bool = True, tasks: int | None = None) -> DataFrame:
    """Every (distinct) line of an accepted file as a reading date and a number."""
    return parse_lines(accepted_lines(uploads, lines, distinct, tasks))

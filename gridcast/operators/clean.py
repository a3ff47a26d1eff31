"""Cleaning: drop unreadable dates, fill missing readings, order each series.

The clean series of a key is its lines with a valid date, readings filled in
arrival order (the order files and lines arrived, not the date order), then
numbered 1..n by date.  Nothing is de-duplicated or resampled: repeated dates
and missing days stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.sequence import fill_in_arrival_order

# Smallest number of clean rows a series needs before it is modelled.
MIN_ROWS = 30


def with_bucket(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the ordered bucket used to spread one series over several tasks."""
    return df.withColumn("bucket", F.year(ts))


def clean_series(
    parsed: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    arrival: Sequence[str] = ("received_at", "upload_id", "line_no"),
    copies: bool = False,
) -> DataFrame:
    """Turn parsed lines into each key's clean, numbered series.

    Input needs ``ts``, ``value`` and the key columns and those of ``arrival``,
    the order in which lines came.  Output keeps them and adds ``filled`` (the
    line's own value was null), ``pos`` (1..n per key by ``ts``, then arrival
    order) and ``clean_rows`` (the key's n).  Keys whose readings are all
    missing drop out, as do rows without a key.  With ``copies``, lines may have
    landed more than once and count once: copies follow each other in arrival
    order, so this takes no shuffle or table of its own.
    """
    rows = parsed.where(F.col("ts").isNotNull()).dropna(subset=list(keys))
    if copies:
        line = F.struct(*arrival, *(c for c in ("ts", "value", "has_null_extra") if c in rows.columns))
        rows = rows.withColumn("_copy", line.eqNullSafe(F.lag(line).over(Window.partitionBy(*keys).orderBy(*arrival))))
    filled = fill_in_arrival_order(rows, keys, arrival, "value", "_filled_value")
    if copies:
        # Copies make no difference to the fill.
        filled = filled.where(~F.col("_copy")).drop("_copy")
    filled = (
        filled.withColumn("filled", F.col("value").isNull())
        .withColumn("value", F.col("_filled_value"))
        .drop("_filled_value")
        .where(F.col("value").isNotNull())
    )
    by_date = Window.partitionBy(*keys).orderBy(*dict.fromkeys(["ts", *arrival]))
    # In the order of the numbers too, so that one pass over the series gives both.
    series = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return filled.withColumns(
        {"pos": F.row_number().over(by_date).cast("bigint"), "clean_rows": F.count(F.lit(1)).over(series)}
    )


def series_sizes(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clean row count per key (a partial aggregate; hot keys are combined map-side)."""
    return series.groupBy(*keys).agg(F.count(F.lit(1)).alias("clean_rows"))


def gated(series: DataFrame, keys: Sequence[str], min_rows: int = MIN_ROWS) -> DataFrame:
    """Keep only keys with at least ``min_rows`` clean rows (exactly ``min_rows`` passes)."""
    if "clean_rows" not in series.columns:
        series = series.withColumn("clean_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return series.where(F.col("clean_rows") >= min_rows).drop("clean_rows")

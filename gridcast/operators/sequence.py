"""Order-dependent building blocks: fill, number and look back within each series.

A series (a meter's readings, a file's lines) is sorted in one task, which
spills to disk if need be.  Windows over the same keys share one shuffle, so a
chain of these steps moves the rows once.  Numbering can also go bucket by
bucket, for input such as large files that no single task should sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def fill_in_arrival_order(df: DataFrame, keys: Sequence[str], arrival: Sequence[str], value: str, out: str) -> DataFrame:
    """Fill null ``value`` in the order of the columns ``arrival`` within each key.

    A null takes the last non-null value before it; leading nulls take the
    first non-null value of the key; a key with no value at all keeps nulls.
    """
    order = Window.partitionBy(*keys).orderBy(*_cols(arrival))
    before = F.last(value, ignorenulls=True).over(order.rowsBetween(_UNB, 0))
    first = F.first(value, ignorenulls=True).over(order.rowsBetween(_UNB, _UNF))
    return df.withColumn(out, F.coalesce(before, first))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    out: str,
) -> DataFrame:
    """Number each key's rows 1..n by ``order``, one bucket per task.

    ``bucket`` must not decrease along ``order`` (a calendar year of a time
    ordered series, for example).  Rows are numbered inside their bucket and
    shifted by the row count of the key's earlier buckets, taken from a small
    per-bucket count table.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNB, -1)
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = df.withColumn("_i", F.row_number().over(w))
    return numbered.join(offsets, [*keys, bucket]).withColumn(
        out, (F.col("_offset") + F.col("_i")).cast("bigint")
    ).drop("_offset", "_i")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, value: str, k: int, out: str) -> DataFrame:
    """Attach the ``k`` values preceding each row in ``order`` within its key.

    ``out`` is an array, oldest first, shorter than ``k`` near the start of a series.
    """
    rows = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.array_compact(F.array(*[F.lag(value, i).over(rows) for i in range(k, 0, -1)])))

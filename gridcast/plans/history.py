"""One reading per meter and day: the latest-received file wins.

The merge is an aggregate keyed by (meter, day) whose winner is the line with
the greatest (received_at, upload_id, line_no).  That rule is associative and
commutative, so merging batches in any order or replaying a batch gives the
same table.  Few days have more than one line, so rows are shuffled as they
are, by meter, and sorted once; joins by meter after it need no other shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.sources.keyed_table import KeyedTable
from gridcast.sources.landed import spread

HISTORY = "meter_id bigint, reading_date date, value double, upload_id bigint, line_no int, received_at timestamp"


def history_rows(parsed: DataFrame) -> DataFrame:
    """Candidate history rows: parsed lines with a date and a reading (no filling)."""
    return parsed.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select(
        "meter_id", F.to_date("ts").alias("reading_date"), "value", "upload_id", "line_no", "received_at"
    )


def merge_history(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Keep the winning line per (meter_id, reading_date)."""
    win = F.max(F.struct("received_at", "upload_id", "line_no", "value")).alias("_w")
    won = spread(rows, "meter_id", tasks).groupBy("meter_id", "reading_date").agg(win)
    return won.select("meter_id", "reading_date", *(f"_w.{c}" for c in ("value", "upload_id", "line_no", "received_at")))


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """The history table under ``path``; give it rows with ``merge(rows, merge_history)``."""
    return KeyedTable(spark, path, "meter_id", HISTORY)


def merge_steps(rows: DataFrame) -> DataFrame:
    """Keep, of the lines received at one instant for a meter's day, the one that counts."""
    won = F.max_by(F.struct("value", "upload_id", "line_no"), F.struct("upload_id", "line_no")).alias("_w")
    return rows.groupBy("meter_id", "reading_date", "received_at").agg(won).select(
        "meter_id", "reading_date", "_w.*", "received_at"
    )


def revisions(steps: DataFrame) -> DataFrame:
    """The spans of time in which each day had one value, from everything that was received for it.

    Steps that repeat the value before them start no span, but stay in the table: a file that
    is processed late may put another value between.
    """
    day = Window.partitionBy("meter_id", "reading_date").orderBy("valid_from")
    steps = steps.withColumnRenamed("received_at", "valid_from").withColumn("before", F.lag("value").over(day))
    changed = steps.where(~F.col("value").eqNullSafe(F.col("before")))
    return changed.select(
        "meter_id", "reading_date", "valid_from", F.lead("valid_from").over(day).alias("valid_to"), "value", "upload_id"
    )

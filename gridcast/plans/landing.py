"""Loading the landed tables and building the per-meter clean series once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators.clean import clean_series
from gridcast.plans.chain import SeriesChain
from gridcast.plans.history import history_rows, merge_history
from gridcast.session import materialize
from gridcast.sources.landed import parsed_lines, read_table, spread

METER = ["meter_id"]
LINES_PER_TASK = 1_000_000
SMALL_TASKS = 8  # input for so few tasks is small


def tasks_for(lines: DataFrame) -> int | None:
    """How many tasks share ``lines``; none for small input, where Spark joins small tasks.

    Shuffled lines are compressed well, so by their size alone Spark would give a task more of
    them than its memory holds.
    """
    tasks = lines.count() // LINES_PER_TASK + 1
    return max(tasks, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if tasks > SMALL_TASKS else None


class Landing:
    """The landed tables under one folder and the meter chain built from them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @property
    def lines(self) -> DataFrame:
        return self.table("reading_lines")

    @cached_property
    def tasks(self) -> int | None:
        """How many tasks share the lines."""
        return tasks_for(self.lines)

    def parsed(self, distinct: bool = True) -> DataFrame:
        """The lines of accepted files; landed copies of a line count once if ``distinct``."""
        return parsed_lines(self.uploads, self.lines, distinct, self.tasks)

    def history(self) -> DataFrame:
        """One reading per meter and day; the merge passes over landed copies of a line by itself."""
        return merge_history(history_rows(self.parsed(distinct=False)), self.tasks)

    def series_rows(self) -> DataFrame:
        """The clean series as a step of a longer plan, whose steps by meter then share its shuffle."""
        # The texts are parsed by now, so they need not travel through the fill.
        rows = self.parsed(distinct=False).drop("date_text", "value_text").where("ts is not null")
        return clean_series(spread(rows, "meter_id", self.tasks), METER, copies=True)

    def series(self) -> DataFrame:
        """The clean series, written once for all jobs that read it."""
        if "_series" not in self._cache:
            self._cache["_series"] = materialize(self.series_rows())
        return self._cache["_series"]

    def chain(self, written: bool = True, **kw) -> SeriesChain:
        """The meter chain; with ``written`` false for jobs that read the series only once, for its features say."""
        return SeriesChain(self.series() if written else self.series_rows(), METER, **kw)

    def meter_sites(self) -> DataFrame:
        """Each meter with its building and site code (dimension tables, joined by key)."""
        m = self.table("meters").select("meter_id", "building_id", "meter_kind")
        b = self.table("buildings").select("building_id", "site_id")
        s = self.table("sites").select("site_id", "site_code")
        return m.join(b, "building_id").join(s, "site_id").select("meter_id", "building_id", "site_code", "meter_kind")


def clean_series_columns(series: DataFrame) -> DataFrame:
    """The published clean series columns."""
    return series.select("meter_id", "pos", "ts", "value", "filled", "upload_id", "line_no")


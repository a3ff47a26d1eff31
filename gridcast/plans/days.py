"""Jobs on the merged history of one reading per meter and day: outages, estimates and comparisons by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.plans.landing import Landing
from gridcast.session import materialize

SPAN_DAYS = 32  # outages meet in blocks of so many days


def _history(L: Landing) -> DataFrame:
    return L.history().select("meter_id", "reading_date", "value")


def outages(days: DataFrame) -> DataFrame:
    """The longest runs of days without a value, from days with one and the last such day ``before`` each."""
    gaps = days.where(F.datediff("reading_date", "before") > 1)
    return gaps.select(
        "meter_id",
        F.date_add("before", 1).alias("outage_start"),
        F.date_sub("reading_date", 1).alias("outage_end"),
        (F.datediff("reading_date", "before") - 1).alias("outage_days"),
        "site_code",
    )


def scope_of_outages(history: DataFrame, meter_sites: DataFrame) -> DataFrame:
    """What the other meters of a site reported during each outage.

    Readings and meters in service are counted from running totals per site and day.  A meter is silent
    for a whole outage if it lies within an outage of its own; equal outages of a site are counted once
    with their number, and meet only those that cover a common block of days.
    """
    before = F.lag("reading_date").over(Window.partitionBy("meter_id").orderBy("reading_date")).alias("before")
    known = history.select("meter_id", "reading_date", before).join(meter_sites.select("meter_id", "site_code"), "meter_id")
    # Written, as it is read several times; sorting and joining all days is done by then.
    known = materialize(known, "known-days")
    found = outages(known)

    service = known.groupBy("site_code", "meter_id").agg(F.min("reading_date").alias("first"), F.max("reading_date").alias("last"))
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    # A meter has gone on the day after its last reading.
    events = (
        known.groupBy("site_code", F.col("reading_date").alias("day")).agg(F.count(F.lit(1)).alias("readings"))
        .select("site_code", "day", "readings", zero.alias("begun"), zero.alias("gone"))
        .union(service.select("site_code", "first", zero, one, zero))
        .union(service.select("site_code", F.date_add("last", 1), zero, zero, one))
    )
    daily = events.groupBy("site_code", "day").agg(*(F.sum(c).alias(c) for c in ("readings", "begun", "gone")))
    # Days of the calendar on which nothing happened have the totals of the day before.
    ends = daily.groupBy("site_code").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy("site_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = ends.join(daily, ["site_code", "day"], "left").select(
        "site_code", "day", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("readings", "begun", "gone"))
    )
    spans = found.groupBy("site_code", "outage_start", "outage_end").agg(F.count(F.lit(1)).alias("meters"))
    block = lambda day: F.floor(F.unix_date(day) / SPAN_DAYS)
    around = spans.select(
        "site_code", F.col("outage_start").alias("from"), F.col("outage_end").alias("to"), F.col("meters").alias("silent"),
        F.explode(F.sequence(block(F.col("outage_start")), block(F.col("outage_end")))).alias("block"),
    )
    covered = spans.withColumn("block", block(F.col("outage_start"))).join(around, ["site_code", "block"])
    covered = covered.where((F.col("from") <= F.col("outage_start")) & (F.col("to") >= F.col("outage_end")))
    silent = covered.groupBy("site_code", "outage_start", "outage_end").agg(F.sum("silent").alias("silent"))

    at = lambda day, name: totals.select("site_code", F.col("day").alias(day), *(F.col(c).alias(f"{name}_{c}") for c in ("readings", "begun", "gone")))
    spans = silent.withColumn("day_before", F.date_sub("outage_start", 1))
    spans = spans.join(at("outage_end", "end"), ["site_code", "outage_end"]).join(at("day_before", "before"), ["site_code", "day_before"])
    spans = spans.join(totals.select("site_code", F.col("day").alias("outage_start"), F.col("gone").alias("start_gone")), ["site_code", "outage_start"])
    counted = spans.select(
        "site_code", "outage_start", "outage_end",
        (F.col("end_begun") - F.col("start_gone") - 1).alias("other_meters"),
        (F.col("silent") - 1).alias("silent_meters"),
        (F.col("end_readings") - F.col("before_readings")).alias("other_readings"),
    )
    return found.join(counted, ["site_code", "outage_start", "outage_end"]).select(
        "meter_id", "outage_start", "outage_end", "outage_days", "site_code", "other_meters", "silent_meters", "other_readings"
    )


def outage_scope(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's outages, and whether the rest of its site was silent too."""
    L = Landing(spark, base)
    sites = L.meter_sites().groupBy("meter_id").agg(F.min("site_code").alias("site_code"))
    return scope_of_outages(_history(L), sites)


def completed(history: DataFrame) -> DataFrame:
    """A value for every day between a meter's first and last, ``estimated`` where none is known.

    An estimate is the median of what is known one and two weeks before and after, the same weekdays,
    and of the line between the known days around the gap.
    """
    by_day = Window.partitionBy("meter_id").orderBy("reading_date")
    # Readings without a meter tell nothing about one.
    known = F.struct("reading_date", F.when(F.col("meter_id").isNotNull(), F.col("value")).alias("value"))
    spans = history.select("meter_id", known.alias("before"), F.lead(known).over(by_day).alias("after"))
    # Each known day is followed by the days up to the next known one.
    last = F.coalesce(F.date_sub("after.reading_date", 1), "before.reading_date")
    days = spans.select("*", F.explode(F.sequence("before.reading_date", last)).alias("reading_date"))
    days = days.withColumn("value", F.when(F.col("reading_date") == F.col("before.reading_date"), F.col("before.value")))
    days = days.withColumn("weeks", F.array(*(F.lag("value", i).over(by_day) for i in (-14, -7, 7, 14))))
    share = F.datediff("reading_date", "before.reading_date") / F.datediff("after.reading_date", "before.reading_date")
    line = F.col("before.value") + (F.col("after.value") - F.col("before.value")) * share
    guesses = F.sort_array(F.array_compact(F.array_append("weeks", line)))
    middle = lambda i: F.get(guesses, F.floor((F.size(guesses) - i) / 2).cast("int"))
    estimate = F.when(F.col("value").isNull(), (middle(1) + middle(0)) / 2)
    return days.select("meter_id", "reading_date", F.coalesce("value", estimate).alias("kwh"), F.col("value").isNull().alias("estimated"))


def complete_daily_load(spark: SparkSession, base: str) -> DataFrame:
    """A reading for every meter and day, the missing ones estimated."""
    return completed(_history(Landing(spark, base)))


def paired_by_year(history: DataFrame) -> DataFrame:
    """The days on which a meter has a value and had one 364 days earlier, ``value_before``."""
    year_before = Window.partitionBy("meter_id").orderBy(F.unix_date("reading_date")).rangeBetween(-364, -364)
    return history.withColumn("value_before", F.first("value").over(year_before)).where("value_before is not null")


def building_year_on_year(spark: SparkSession, base: str) -> DataFrame:
    """Each building's consumption by month against the same weekdays a year (364 days) earlier.

    Only days on which a meter has a value in both years count.
    """
    L = Landing(spark, base)
    buildings = L.table("meters").groupBy("meter_id").agg(F.min("building_id").alias("building_id"))
    pairs = paired_by_year(_history(L)).join(buildings, "meter_id")
    month = F.trunc("reading_date", "month").alias("month")
    # By meter first: the number of meters is then a plain count.
    by_meter = pairs.groupBy("building_id", month, "meter_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("value").alias("kwh"), F.sum("value_before").alias("kwh_before")
    )
    found = by_meter.groupBy("building_id", "month").agg(
        F.count(F.lit(1)).alias("meters"), F.sum("days").alias("meter_days"), F.sum("kwh").alias("kwh"), F.sum("kwh_before").alias("kwh_before")
    )
    size = F.abs("kwh_before")
    return found.withColumn("change_pct", F.when(size >= 0.05, 100 * (F.col("kwh") - F.col("kwh_before")) / size))

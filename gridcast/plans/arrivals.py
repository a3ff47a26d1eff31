"""Alerts as they were raised when each file arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.anomaly import N_SIGMA
from gridcast.operators.clean import MIN_ROWS
from gridcast.plans.landing import Landing
from gridcast.session import materialize
from gridcast.sources.landed import validate_uploads


def bands_before(series: DataFrame, files: DataFrame) -> DataFrame:
    """The band that each file of a meter met: that of the clean readings of the files before it.

    Every file adds a few sums to those before it, so no reading is looked at twice.  A gap at the start of a
    meter's readings is filled from its first known one, so it counts from the file on that has this one.
    """
    order = F.struct("received_at", "upload_id")
    rows = series.select("meter_id", order.alias("file"), "value", "filled")
    start = rows.groupBy("meter_id").agg(
        F.min(F.when(~F.col("filled"), F.col("file"))).alias("start"),
        # Sums of differences to a value near all others stay exact enough.
        F.min_by("value", "file").alias("near"),
    )
    off = F.col("value") - F.col("near")
    sums = rows.join(start, "meter_id").groupBy("meter_id", F.greatest("file", "start").alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(off).alias("off"), F.sum(off * off).alias("squares"),
        F.min("value").alias("low"), F.max("value").alias("high"), F.first("near").alias("near"),
    )
    earlier = Window.partitionBy("meter_id").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    met = files.select("meter_id", "upload_id", order.alias("file")).join(sums, ["meter_id", "file"], "left")
    met = met.select(
        "meter_id", "upload_id", *(F.sum(c).over(earlier).alias(c) for c in ("n", "off", "squares")),
        F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"), F.max("near").over(earlier).alias("near"),
    )
    met = met.where(F.col("n") >= MIN_ROWS)
    spread = N_SIGMA * F.sqrt(F.greatest(F.lit(0.0), F.col("squares") - F.col("off") * F.col("off") / F.col("n")) / (F.col("n") - 1))
    mean = F.col("near") + F.col("off") / F.col("n")
    same = F.col("low") == F.col("high")
    return met.select(
        "meter_id", "upload_id", F.when(same, F.col("low")).otherwise(mean - spread).alias("lower"),
        F.when(same, F.col("low")).otherwise(mean + spread).alias("upper"),
    )


def alerts_on_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Readings outside the band known when their file arrived; ``stands`` if they still are anomalies today.

    The bands are written to the shared folder.
    """
    L = Landing(spark, base)
    parsed = L.parsed().where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    accepted = validate_uploads(L.uploads).where("accepted").select("upload_id", "meter_id", "received_at")
    bands = materialize(bands_before(L.series(), accepted), "bands")
    judged = parsed.select("upload_id", "line_no", "meter_id", F.to_date("ts").alias("date"), "value").join(bands.drop("meter_id"), "upload_id")
    kind = F.when(F.col("value") > F.col("upper"), "HIGH").when(F.col("value") < F.col("lower"), "LOW")
    today = L.chain().anomalies.select("upload_id", "line_no", F.lit(True).alias("stands"))
    found = judged.withColumn("type", kind).where("type is not null").join(today, ["upload_id", "line_no"], "left")
    return found.select(
        "upload_id", "line_no", "meter_id", "date", "value", "type", "lower", "upper", F.coalesce("stands", F.lit(False)).alias("stands")
    )

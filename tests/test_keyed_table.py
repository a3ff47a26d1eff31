"""Merging into tables: what is touched changes, the rest keeps its files, replays change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from gridcast.session import written_aside

SCHEMA = "k bigint, at int, v double"


def newest(rows):
    return rows.groupBy("k").agg(F.max("at").alias("at"), F.max_by("v", F.struct("at", "v")).alias("v"))


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_rows_written_aside_are_removed_after_use(spark):
    with written_aside(spark.range(5)) as rows:
        path = rows.select(F.input_file_name()).first()[0].rsplit("/", 1)[0]
        assert rows.count() == 5
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    assert not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)

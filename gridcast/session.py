"""Spark session settings that suit these jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution (runtime coalescing,
# skew-join splitting, size-checked broadcast of small model tables) and Arrow.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "gridcast", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (plus ``conf``)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A session in one process (``local[*]``: a laptop, a test) that names none
    gets a fresh temporary folder.  On a cluster the executors could not see
    such a folder, so there the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext._jsc.sc().getCheckpointDir()
        d = d.get() if d.isDefined() else None
    if not d:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="gridcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path, used by nothing else, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where several later steps read one intermediate result.  It cuts the
    lineage, so a lost executor is made good from the written table and not
    from the first input, and later steps read only the columns they need.
    """
    return write_table(df, shared_path(df.sparkSession, label))


@contextmanager
def written_aside(df: DataFrame, label: str = "stage") -> Iterator[DataFrame]:
    """Like ``materialize`` for the length of a ``with`` block, at whose end the written copy is removed."""
    spark = df.sparkSession
    path = shared_path(spark, label)
    try:
        yield write_table(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the written table; fails if the folder exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Tables that are replaced as a whole: every write is a new version, and readers see the newest complete one."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replaces the rows of a versioned table and returns them as read back.

    The rows are written first and the version is listed as complete after that,
    so a write that stops part way changes nothing for readers.  ``df`` may
    read the table itself.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(posixpath.join(path, "rows", f"version={version}"))
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(posixpath.join(path, "complete"))
    return read_current(spark, path)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete version of a table."""
    version = spark.read.parquet(posixpath.join(path, "complete")).agg(F.max("version")).first()[0]
    return spark.read.parquet(posixpath.join(path, "rows", f"version={version}"))

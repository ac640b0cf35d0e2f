"""Readers of the viewing log: the loaded log table and the daily JSON Lines files.

The loaded log is a table in the layout of ``LOG_SCHEMA`` (one row per record
with ``file_name`` and ``landed_at``).  The raw form is one JSON Lines file a
day named ``yyyyMMdd.json``.  Both readers return the same layout, so every
operator works on either.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.model import LOG_SCHEMA, RECORD_SCHEMA, Period


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Reads the loaded log table (Parquet) in the ``LOG_SCHEMA`` column order."""
    return spark.read.parquet(path).select(*[f.name for f in LOG_SCHEMA.fields])


def read_json_log(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Reads JSON Lines log files with the declared record schema, without inference.

    A field of the wrong JSON type becomes NULL; a broken line gives a row of
    NULLs, which no profile counts.  ``file_name`` is the name of the file a row
    came from and ``landed_at`` that file's modification time.
    """
    return (
        spark.read.schema(RECORD_SCHEMA)
        .option("mode", "PERMISSIVE")
        .json(paths)
        .select(
            *[F.col(f.name) for f in RECORD_SCHEMA.fields],
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        )
    )


def read_json_days(spark: SparkSession, directory: str, period: Period) -> DataFrame:
    """Reads the daily files ``yyyyMMdd.json`` of every day of a period in one scan.

    A missing day raises an error naming its path: a profile over a period with
    a hole in it would be wrong without saying so.
    """
    paths = [posixpath.join(directory.rstrip("/"), name) for name in period.file_names()]
    return read_json_log(spark, paths)


def select_period(log: DataFrame, period: Period, require_all_days: bool = True) -> DataFrame:
    """Keeps only the records of the period's daily files.

    The filter is on ``file_name``, so it reaches the Parquet scan (and prunes
    partitions when the table is partitioned by file).  With
    ``require_all_days`` a day without any record raises an error naming its
    file; finding that out reads only the ``file_name`` column of the period.
    """
    names = period.file_names()
    selected = log.filter(F.col("file_name").isin(names))
    if require_all_days:
        # At most one row per day of the period reaches the driver.
        present = {r[0] for r in selected.select("file_name").distinct().collect()}
        missing = [n for n in names if n not in present]
        if missing:
            raise FileNotFoundError(
                f"log file {missing[0]} for a day of the period {period.start}..{period.end} is missing"
                + (f" (and {len(missing) - 1} more)" if len(missing) > 1 else "")
            )
    return selected


class EmptyLogError(ValueError):
    """The log has no record with a daily file name, so it covers no days."""


def log_period(log: DataFrame) -> Period:
    """The period a log covers: its first to its last file day, reported the day after.

    Reads only the ``file_name`` column; one row comes back to the driver.
    """
    from viewlens.functions.dates import day_of_file

    row = log.select(day_of_file("file_name").alias("d")).agg(F.min("d"), F.max("d")).first()
    if row is None or row[0] is None:
        raise EmptyLogError("the log has no record with a daily file name")
    return Period(row[0], row[1])

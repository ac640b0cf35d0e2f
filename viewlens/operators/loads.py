"""Resumable, exactly-once loads of daily summaries.

The daily load keeps a ledger with one row per run and file: ``running`` when
a file's load starts, then ``done`` or ``failed`` when it ends.  A load writes
its output for a file under its own run folder; readers keep, per file, only
the output of a run the ledger marks ``done``, so the partial output of a
stopped run is never read and nothing has to be deleted.

A stored daily summary is kept by day; merging newly landed lines replaces the
days they touch and records the lines with them, so a rerun over the same lines
adds nothing.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.model import DAILY_SUMMARY_COLUMNS, DAILY_SUMMARY_SCHEMA
from viewlens.operators.landing import merge_daily_summaries, pending_files
from viewlens.operators.prepare import records, valid_records
from viewlens.operators.usage import category_sums, daily_summary
from viewlens.sources.parts import Part, publish, read_parts, read_staged, stage
from viewlens.sources.tables import read_if_written

# Files that a day of the stored summary is written to.
FILES_PER_DAY = 8

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _append_ledger(spark: SparkSession, ledger_path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)


def current_ledger(spark: SparkSession, ledger_path: str, base: DataFrame | None = None) -> DataFrame:
    """The ledger as one row per run and file: its latest entry (a finish supersedes a start)."""
    written = read_if_written(spark, ledger_path, LEDGER_SCHEMA)
    rows = written if base is None else base.select(*LEDGER_SCHEMA.names).unionByName(written)
    rank = F.row_number().over(
        Window.partitionBy("run_id", "file_name").orderBy(F.col("finished_at").desc_nulls_last())
    )
    return rows.withColumn("_r", rank).filter("_r = 1").drop("_r")


def resume_daily_load(
    spark: SparkSession, log: DataFrame, ledger_path: str, output_path: str, base_ledger: DataFrame | None = None
) -> DataFrame:
    """Loads every daily file not yet marked done, once, and records it in the ledger.

    One Spark job summarises all pending files together, written under
    ``output_path/run=<run_id>/file_name=<file>``; the ledger gets a
    ``running`` row per file before the job and a ``done`` row after it, or a
    ``failed`` one if it raised.
    Files already done are neither read nor written.  Returns the pending
    files that were loaded.
    """
    ledger = current_ledger(spark, ledger_path, base_ledger)
    todo = [r.file_name for r in pending_files(log.select("file_name"), ledger).select("file_name").collect()]
    if not todo:
        return spark.createDataFrame([], "file_name string")
    run_id = int(_now().strftime("%Y%m%d%H%M%S")) * 1000 + uuid.uuid4().int % 1000
    started = _now()
    _append_ledger(spark, ledger_path, [(run_id, f, started, None, "running") for f in todo])
    status = "failed"
    try:
        summary = summary_by_file(log.filter(F.col("file_name").isin(todo)))
        summary.write.partitionBy("file_name").parquet(posixpath.join(output_path, f"run={run_id}"))
        status = "done"
    finally:
        finished = _now()
        _append_ledger(spark, ledger_path, [(run_id, f, started, finished, status) for f in todo])
    return spark.createDataFrame([(f,) for f in todo], "file_name string")


def summary_by_file(log: DataFrame) -> DataFrame:
    """Daily summary rows with the file they came from (a day's rows come from its one file)."""
    valid = valid_records(records(log, "file_name"))
    return valid.groupBy("Contract", "Date", "file_name").agg(*category_sums()).select(
        *DAILY_SUMMARY_COLUMNS, "file_name"
    )


def loaded_summaries(spark: SparkSession, ledger_path: str, output_path: str) -> DataFrame:
    """Daily summary rows of the runs the ledger marks done, one run per file; none before the first load."""
    done = current_ledger(spark, ledger_path).filter(F.col("status") == "done")
    first = done.groupBy("file_name").agg(F.min("run_id").alias("run"))
    if first.isEmpty():
        return spark.createDataFrame([], DAILY_SUMMARY_SCHEMA).select(*DAILY_SUMMARY_COLUMNS)
    schema = T.StructType([*DAILY_SUMMARY_SCHEMA, T.StructField("run", T.LongType()), T.StructField("file_name", T.StringType())])
    rows = spark.read.schema(schema).parquet(output_path)
    return rows.join(first, ["run", "file_name"], "left_semi").select(*DAILY_SUMMARY_COLUMNS)


def _day() -> Column:
    """The part of the stored summary that a row belongs to."""
    return F.date_format("Date", "yyyy-MM-dd")


def _stage_days(summary: DataFrame, stored_path: str) -> list[Part]:
    """Writes the days of a summary, each in a few files."""
    file = F.pmod(F.xxhash64("Contract"), F.lit(FILES_PER_DAY))
    return stage(summary.select(*DAILY_SUMMARY_COLUMNS).repartition("Date", file), stored_path, _day())


def _is_lines(part: str) -> bool:
    return part.startswith("lines-")


def read_stored_summary(spark: SparkSession, stored_path: str, days: set[str] | None = None) -> DataFrame:
    """The rows of a stored daily summary, or of some of its days (``yyyy-MM-dd``); each day is read once."""
    wanted = days.__contains__ if days is not None else lambda part: not _is_lines(part)
    return read_parts(spark, stored_path, DAILY_SUMMARY_SCHEMA, wanted).select(*DAILY_SUMMARY_COLUMNS)


def store_summary(spark: SparkSession, summary: DataFrame, stored_path: str) -> None:
    """Stores a daily summary by day; days that are stored already are replaced."""
    publish(spark, stored_path, _stage_days(summary, stored_path))


def merge_landed_lines(spark: SparkSession, stored_path: str, landed: DataFrame) -> DataFrame:
    """Adds the daily summaries of landed lines not applied yet to the stored table.

    ``landed`` has the landed records in the log layout plus ``line_id``.  The records to
    apply are written first, beside the table, and then the days they touch; both become
    part of the table together.  So a run stopped part way leaves nothing a reader uses, a
    rerun over the same lines applies none of them twice, and the files of all other days
    stay as they are.  Returns the table's rows.
    """
    applied = read_parts(spark, stored_path, landed.schema, _is_lines).select("line_id")
    lines = stage(landed.join(applied, "line_id", "left_anti"), stored_path, f"lines-{uuid.uuid4().hex}")
    # Exactly the records written above, whatever lands meanwhile.
    delta = daily_summary(records(read_staged(spark, stored_path, lines, landed.schema)))
    days = {r[0] for r in delta.select(_day()).distinct().collect()}
    merged = merge_daily_summaries(read_stored_summary(spark, stored_path, days), delta)
    publish(spark, stored_path, [*lines, *_stage_days(merged, stored_path)])
    return read_stored_summary(spark, stored_path)

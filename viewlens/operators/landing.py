"""Bringing newly landed lines into the log's summaries, and tracking the daily load's runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.model import DAILY_SUMMARY_COLUMNS


def landing_file_report(classified: DataFrame) -> DataFrame:
    """Per landed file: lines, blank, bad and good lines, repeated lines, landing extremes.

    A repeated line has the same text as a line with a smaller ``line_no`` in
    the same file.
    """
    first_no = F.min("line_no").over(Window.partitionBy("file_name", "line"))
    marked = classified.withColumn("_repeat", F.col("line_no") > first_no)
    return marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_class") == "blank").alias("blank"),
        F.count_if(F.col("line_class") == "bad").alias("bad"),
        F.count_if(F.col("line_class") == "good").alias("good"),
        F.count_if("_repeat").alias("repeated_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def merge_daily_summaries(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Adds the daily summary of newly landed records to the stored daily summary.

    Sums are additive, so a contract-day's new value is its stored value plus
    the landed records' value; contract-days no landed record touches keep
    their stored row as it was.
    """
    cols = DAILY_SUMMARY_COLUMNS[1:-1]
    s = stored.select("Contract", "Date", *[F.col(c).alias(f"_s_{c}") for c in cols])
    d = delta.select("Contract", "Date", *[F.col(c).alias(f"_d_{c}") for c in cols])
    both = s.join(d, ["Contract", "Date"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "Contract",
        *[(F.coalesce(F.col(f"_s_{c}"), zero) + F.coalesce(F.col(f"_d_{c}"), zero)).alias(c) for c in cols],
        "Date",
    )


def pending_files(file_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files not yet loaded (no ``done`` ledger row), with their last ledger status and row count.

    ``file_rows`` has one row per record or line with its ``file_name``.
    """
    counts = file_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    status = ledger.groupBy("file_name").agg(
        F.max_by("status", "started_at").alias("last_status"),
        F.max((F.col("status") == F.lit("done")).cast("int")).alias("_done"),
    )
    joined = counts.join(status, "file_name", "left")
    return joined.filter(F.coalesce(F.col("_done"), F.lit(0)) == 0).select("file_name", "last_status", "rows")


def ledger_runs(ledger: DataFrame) -> DataFrame:
    """One row per run of the daily load: its files by status, its span, and whether it stopped part way."""
    status = F.col("status")
    return ledger.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(status == "done").alias("done"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "running").alias("running"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.coalesce(F.max((status == "running") & F.col("finished_at").isNull()), F.lit(False)).alias("stopped"),
    )

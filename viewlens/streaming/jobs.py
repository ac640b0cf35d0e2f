"""Structured Streaming jobs over the log and the landing area.

Each job reads its input as a file stream, keeps its state in the checkpoint
folder, and writes every micro-batch exactly once (see ``sinks``).  Stopping
and restarting a job with the same checkpoint continues from the last
committed batch.  Event time is ``landed_at``: the log arrives in landing
order, so the watermark (the latest landing time seen) tells when a group
can no longer change.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.functions import is_usable_contract, is_valid_record
from viewlens.model import DAILY_SUMMARY_COLUMNS, DAILY_SUMMARY_SCHEMA, DURATION_COLUMNS, LOG_SCHEMA, PROFILE_COLUMNS
from viewlens.operators.prepare import records
from viewlens.operators.profile import label_profile
from viewlens.operators.quality import best_copy_per_id
from viewlens.operators.usage import category_sums
from viewlens.sources.landing import PARSED_SCHEMA, bad_lines, classify_lines, parse_good_lines
from viewlens.sources.parts import read_parts
from viewlens.streaming.sinks import batch_writer, key_writer, read_stream


# Row layouts of the stream outputs.
TOTALS_SCHEMA = T.StructType(
    [T.StructField("Contract", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in DURATION_COLUMNS]
    + [T.StructField("latest_date", T.DateType()), T.StructField("days", T.ArrayType(T.DateType()))]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("Category", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("seconds", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return posixpath.join(self.root, name)


def _event_time(df: DataFrame) -> DataFrame:
    """Adds ``_et``, the landing time read as UTC whatever the session's time zone, to the second."""
    at = F.col("landed_at")
    seconds = F.unix_date(F.to_date(at)) * F.lit(86400).cast("bigint") + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    return df.withColumn("_et", F.timestamp_seconds(seconds))


def _utc_clock(instant: Column) -> Column:
    """The date and time of an instant in UTC, without a zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18, 6)"))


def _after_watermark(timed: DataFrame, condition) -> DataFrame:
    """Keeps rows matching ``condition`` after the watermark has seen every row.

    Every landed row, valid or not, must move event time on.  A filter that
    does not mention the event-time column would be pushed below the
    watermark, so the condition is tied to ``_et`` as one expression.
    """
    return timed.filter(F.when(F.col("_et").isNotNull(), condition).otherwise(F.lit(False)))


def start_stream(df: DataFrame, paths: StreamPaths, writer, mode: str = "append", name: str | None = None):
    query = df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint).foreachBatch(writer)
    if name:
        query = query.queryName(name)
    return query.trigger(availableNow=True).start()


# Landed-line ingest -------------------------------------------------------------------------


def _stream_name(paths: StreamPaths) -> str:
    """Tells the batches of a job's folder from those that other streams add to a shared table."""
    return "stream-" + hashlib.md5(paths.root.rstrip("/").encode()).hexdigest()[:12]


def ingest_landed_lines(lines: DataFrame, paths: StreamPaths, log_path: str | None = None):
    """Appends the records of landed lines to a log table, and bad lines to a quarantine. Returns the query.

    ``log_path`` is a table of parts that other jobs may add to as well, by default one of the
    stream's own; ``sources.parts.read_parts`` reads it.  Each batch is one part of it.
    """
    write_log = batch_writer(log_path or paths.table("log"), _stream_name(paths))
    write_bad = batch_writer(paths.table("quarantine"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        classified = classify_lines(batch).persist()
        write_bad(bad_lines(classified), epoch_id)
        write_log(parse_good_lines(classified), epoch_id)
        classified.unpersist()

    return start_stream(lines, paths, write)


def ingested_records(spark: SparkSession, paths: StreamPaths, log_path: str | None = None) -> DataFrame:
    """Records that the stream has appended to the log table so far, with their ``line_id``."""
    own = _stream_name(paths) + "-"
    return read_parts(spark, log_path or paths.table("log"), PARSED_SCHEMA, lambda part: part.startswith(own))


# Daily summary with a lateness limit ----------------------------------------------------------


def daily_summary_stream(log: DataFrame, paths: StreamPaths, allowed_days: int = 3):
    """Maintains daily category summaries of a log stream, ignoring rows that land too late.

    A row is too late when it lands at or after its day + ``allowed_days``
    00:00; that moment is also when its contract-day closes.  A native
    append-mode aggregation keyed on the close time emits each contract-day
    once, when landings have passed its close, and drops its state then.

    Two inputs set the event time: accepted rows, timed by their close, and
    a heartbeat of every landed row, timed by its landing.  Spark's watermark
    is the smaller of the two, so it follows the landings and never runs
    ahead of a contract-day's close.  Heartbeat rows are dropped after the
    union; partial aggregation keeps a hot contract cheap.
    """
    close = F.date_add(F.col("Date"), allowed_days).cast("timestamp_ntz")
    recs = records(log, "landed_at")
    keep = is_valid_record("Contract", "Category") & (F.col("landed_at") < close)
    accepted = (
        recs.filter(keep)
        .select("Contract", "Date", "Category", "TotalDuration", close.cast("timestamp").alias("_close"))
        .withWatermark("_close", "0 seconds")
    )
    heartbeat = recs.select(
        F.lit(None).cast("string").alias("Contract"),
        F.lit(None).cast("date").alias("Date"),
        F.lit(None).cast("string").alias("Category"),
        F.lit(None).cast("bigint").alias("TotalDuration"),
        F.col("landed_at").cast("timestamp").alias("_close"),
    ).withWatermark("_close", "0 seconds")
    # Tied to the event-time column, the filter stays above the heartbeat's watermark.
    rows = accepted.unionByName(heartbeat).filter(
        F.when(F.col("_close").isNotNull(), F.col("Contract").isNotNull()).otherwise(F.lit(False))
    )
    sums = rows.groupBy("Contract", "Date", "_close").agg(*category_sums())
    return start_stream(sums.select(*DAILY_SUMMARY_COLUMNS), paths, batch_writer(paths.table("summary")))


def streamed_daily_summary(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The emitted contract-days."""
    return read_parts(spark, paths.table("summary"), DAILY_SUMMARY_SCHEMA).select(*DAILY_SUMMARY_COLUMNS)


# Profile with no lateness limit ---------------------------------------------------------------


def profile_stream(log: DataFrame, paths: StreamPaths):
    """Keeps per-contract totals, last valid day and active days current as log rows stream in.

    A streaming aggregation in update mode: Spark aggregates each batch
    partially before merging into the state, so a hot contract costs one row
    per task.  The new totals take the place of the old ones in a table by contract.
    """
    recs = records(log).filter(is_usable_contract("Contract"))
    totals = recs.groupBy("Contract").agg(
        *category_sums(),
        F.max(F.when(F.col("Category").isNotNull(), F.col("Date"))).alias("latest_date"),
        F.collect_set("Date").alias("days"),
    )
    return start_stream(totals, paths, key_writer(paths.table("totals"), ["Contract"]), mode="update")


def streamed_profile(spark: SparkSession, paths: StreamPaths, report_date: dt.date) -> DataFrame:
    """The stored profile: each contract's latest totals, labelled for the report day."""
    totals = read_parts(spark, paths.table("totals"), TOTALS_SCHEMA)
    current = totals.filter(F.col("latest_date").isNotNull()).withColumn("frequency", F.size("days").cast("bigint"))
    return label_profile(current, report_date).select(*PROFILE_COLUMNS)


# Hourly landing counts -------------------------------------------------------------------------


def landing_hourly_stream(log: DataFrame, paths: StreamPaths, delay: str = "1 hour"):
    """Counts valid records and watch time per landing hour and category; windows close with the watermark."""
    timed = _event_time(records(log, "landed_at")).withWatermark("_et", delay)
    rows = _after_watermark(timed, is_valid_record("Contract", "Category"))
    counts = rows.groupBy(F.window("_et", "1 hour").alias("w"), "Category").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("TotalDuration"), F.lit(0)).cast("bigint").alias("seconds")
    )
    out = counts.select(
        _utc_clock(F.col("w.start")).alias("window_start"), "Category", "records", "seconds"
    )
    return start_stream(out, paths, key_writer(paths.table("hourly"), ["window_start", "Category"]), mode="update")


def streamed_landing_hourly(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each landing hour and category's latest counts."""
    return read_parts(spark, paths.table("hourly"), HOURLY_SCHEMA)


# First arrival of each record id ---------------------------------------------------------------


def dedup_stream(log: DataFrame, paths: StreamPaths):
    """Appends the first arrival of every record id to the output table, once, and drops later copies.

    Each batch keeps the earliest landing of its ids and leaves out those that earlier
    batches wrote, so the log must be fed in landing order.  The ids of the output table
    are read for that; no executor has to remember them between batches.
    """
    table = paths.table("first_arrivals")
    append = batch_writer(table)

    def write(batch: DataFrame, epoch_id: int) -> None:
        arrived = best_copy_per_id(batch, -F.unix_micros(F.col("landed_at").cast("timestamp")))
        # A replayed batch replaces its own part, so that part does not count as earlier.
        earlier = read_parts(batch.sparkSession, table, LOG_SCHEMA, lambda part: part != f"batch-{epoch_id}")
        append(arrived.join(earlier.select("_id"), "_id", "left_anti"), epoch_id)

    return start_stream(log, paths, write)


def streamed_first_arrivals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The kept first arrival of every id, in the log's layout."""
    return read_parts(spark, paths.table("first_arrivals"), LOG_SCHEMA).select(*LOG_SCHEMA.names)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log table (folder or single file) as a stream of newly landed files."""
    return read_stream(spark, path, LOG_SCHEMA, max_files_per_trigger)

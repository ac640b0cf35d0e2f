"""Streaming jobs run over the tables until all landed data is processed.

Each job streams its input table with an ``availableNow`` trigger, so it
processes everything that has landed and stops; started again with the same
``work`` folder it resumes from its checkpoint and processes only new files.
The result is read back from the job's output table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.model import LANDING_SCHEMA
from viewlens.plans.common import DAILY_SUMMARY_SQL, RECORDS_SQL, VALID_SQL
from viewlens.plans.landing import LANDING_JSON_LOAD_SQL
from viewlens.plans.profiles import CUSTOMER_PROFILE_SQL
from viewlens.session import work_dir
from viewlens.sources.log import table_path
from viewlens.sources.parts import read_parts
from viewlens.streaming import jobs, silences
from viewlens.streaming.sinks import read_stream, run_to_end


def _paths(spark: SparkSession, work: str | None, job: str) -> jobs.StreamPaths:
    return jobs.StreamPaths(work or work_dir(spark, job))


def stream_log_ingest(
    spark: SparkSession, tables_dir: str, work: str | None = None, log_path: str | None = None
) -> DataFrame:
    """Ingests landed JSON lines as a stream: records are appended to the log table, bad lines quarantined."""
    paths = _paths(spark, work, "stream-ingest")
    lines = read_stream(spark, table_path(tables_dir, "landing_lines"), LANDING_SCHEMA)
    run_to_end(jobs.ingest_landed_lines(lines, paths, log_path))
    return jobs.ingested_records(spark, paths, log_path)


def stream_daily_summary(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Daily category summaries of the streamed log, rows landing three or more days late ignored."""
    paths = _paths(spark, work, "stream-daily")
    run_to_end(jobs.daily_summary_stream(jobs.read_log_stream(spark, table_path(tables_dir, "watch_log")), paths))
    return jobs.streamed_daily_summary(spark, paths)


def stream_profile(
    spark: SparkSession, tables_dir: str, work: str | None = None, report_date: dt.date | None = None
) -> DataFrame:
    """The behaviour profile kept current as log rows stream in, with no lateness limit.

    The report day defaults to the day after the last day the stream has seen.
    """
    paths = _paths(spark, work, "stream-profile")
    run_to_end(jobs.profile_stream(jobs.read_log_stream(spark, table_path(tables_dir, "watch_log")), paths))
    if report_date is None:
        last = read_parts(spark, paths.table("totals"), jobs.TOTALS_SCHEMA).select(F.max(F.array_max("days"))).first()[0]
        report_date = (last or dt.date.today()) + dt.timedelta(days=1)
    return jobs.streamed_profile(spark, paths, report_date)


def stream_landing_hourly(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Valid records and watch time per landing hour and category from the streamed log."""
    paths = _paths(spark, work, "stream-hourly")
    run_to_end(jobs.landing_hourly_stream(jobs.read_log_stream(spark, table_path(tables_dir, "watch_log")), paths))
    return jobs.streamed_landing_hourly(spark, paths)


def stream_dedup_ids(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The streamed log with repeated record ids dropped, the first arrival of each kept."""
    paths = _paths(spark, work, "stream-dedup")
    run_to_end(jobs.dedup_stream(jobs.read_log_stream(spark, table_path(tables_dir, "watch_log")), paths))
    return jobs.streamed_first_arrivals(spark, paths)


def stream_silence_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Subscribers who have gone two weeks without viewing, from the older log read as a stream."""
    paths = _paths(spark, work, "stream-silences")
    run_to_end(silences.silence_stream(jobs.read_log_stream(spark, table_path(tables_dir, "archive_log")), paths))
    return silences.current_silences(spark, paths)


# Reference SQL (DuckDB) of each stream's final result over the whole input.

STREAM_DAILY_SUMMARY_SQL = DAILY_SUMMARY_SQL.replace(
    f"FROM ({VALID_SQL})", f"FROM ({VALID_SQL}) WHERE landed_at < CAST(Date + 3 AS TIMESTAMP)"
)

STREAM_PROFILE_SQL = CUSTOMER_PROFILE_SQL

STREAM_LOG_INGEST_SQL = LANDING_JSON_LOAD_SQL

STREAM_LANDING_HOURLY_SQL = f"""SELECT date_trunc('hour', landed_at) AS window_start, Category, count(*) AS records,
  CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS seconds FROM ({VALID_SQL}) GROUP BY 1, 2"""

STREAM_DEDUP_IDS_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY landed_at ASC,
    _source.TotalDuration DESC NULLS LAST, _source.AppName DESC NULLS LAST, _source.Contract DESC NULLS LAST,
    _source.Mac DESC NULLS LAST, _index DESC NULLS LAST, _score DESC NULLS LAST, _type DESC NULLS LAST,
    file_name DESC NULLS LAST) AS rn FROM watch_log) WHERE rn = 1"""

STREAM_SILENCE_ALERTS_SQL = f"""WITH seen AS (SELECT DISTINCT Contract, Date FROM ({VALID_SQL})),
  steps AS (SELECT Contract, Date, lead(Date) OVER (PARTITION BY Contract ORDER BY Date) AS next FROM seen)
SELECT Contract, CAST(Date + 1 AS DATE) AS silent_from, CAST(next - 1 AS DATE) AS silent_to,
  CAST(coalesce(next, (SELECT max(Date) + 1 FROM ({RECORDS_SQL}))) - Date - 1 AS INTEGER) AS days
FROM steps WHERE coalesce(next, (SELECT max(Date) + 1 FROM ({RECORDS_SQL}))) - Date > 14""".replace("watch_log", "archive_log")

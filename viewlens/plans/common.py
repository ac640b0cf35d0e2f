"""Shared pieces of the jobs: reading the log as flat records, and the reference SQL they start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators.prepare import records
from viewlens.sources.log import read_log, table_path


def log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded log table of a folder of tables."""
    return read_log(spark, table_path(tables_dir, "watch_log"))


def log_records(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """The log as flat, categorised and dated records."""
    return records(log_table(spark, tables_dir), *keep)


# Reference SQL (DuckDB) of the log as flat, categorised and dated records.
RECORDS_SQL = r"""
SELECT _source.AppName AS AppName, _source.Contract AS Contract, _source.Mac AS Mac,
       _source.TotalDuration AS TotalDuration,
       CASE WHEN _source.AppName IN ('CHANNEL', 'KPLUS', 'KPlus') THEN 'TV'
            WHEN _source.AppName IN ('VOD', 'FIMS') THEN 'Movie'
            WHEN _source.AppName = 'RELAX' THEN 'Relax'
            WHEN _source.AppName = 'CHILD' THEN 'Child'
            WHEN _source.AppName = 'SPORT' THEN 'Sport' END AS Category,
       CAST(try_strptime(regexp_extract(file_name, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS Date,
       _id, _index, _score, _type, file_name, landed_at
FROM watch_log
"""

# Reference SQL of the valid records: usable contract and known category.
VALID_SQL = f"SELECT * FROM ({RECORDS_SQL}) WHERE Contract IS NOT NULL AND Contract <> '0' AND Category IS NOT NULL"

# Reference SQL of the daily summary.
DAILY_SUMMARY_SQL = f"""
SELECT Contract,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Relax'), 0) AS BIGINT) AS RelaxDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Movie'), 0) AS BIGINT) AS MovieDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Child'), 0) AS BIGINT) AS ChildDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Sport'), 0) AS BIGINT) AS SportDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'TV'), 0) AS BIGINT) AS TVDuration,
  Date
FROM ({VALID_SQL}) GROUP BY Contract, Date
"""


def with_daily(sql: str) -> str:
    """Prefixes reference SQL with a ``daily`` CTE holding the daily summary."""
    return f"WITH daily AS ({DAILY_SUMMARY_SQL}) {sql}"

"""Profile jobs: the period behaviour profile over the loaded log, whole or for a range of days.

Each job takes a Spark session and the folder holding the tables, reads only
what it needs, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewlens.model import PROFILE_SCHEMA, Period
from viewlens.operators.prepare import records
from viewlens.operators.profile import customer_profile as build_profile
from viewlens.operators.profile import monthly_profiles as build_monthly
from viewlens.plans.common import RECORDS_SQL
from viewlens.sources.log import EmptyLogError, log_period, read_log, select_period, table_path

# Default range of the ad-hoc range report: ten days in the middle of June 2026.
RANGE_START = "2026-06-10"
RANGE_END = "2026-06-20"


def log_profile(
    spark: SparkSession,
    log_path: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    report_date: str | dt.date | None = None,
) -> DataFrame:
    """Behaviour profile of a log table over an inclusive range of days.

    Without ``start`` and ``end`` the range is every day the log has.  The
    report day defaults to the day after the range.  A given range reads only
    its daily files and fails, naming the file, when a day has none.
    """
    log = read_log(spark, log_path)
    if start is None and end is None:
        try:
            whole = log_period(log)
        except EmptyLogError:
            return spark.createDataFrame([], PROFILE_SCHEMA)
        period = Period.of(whole.start, whole.end, report_date)
    else:
        if start is None or end is None:
            raise ValueError("give both the first and the last day of the range, or neither")
        period = Period.of(start, end, report_date)
        log = select_period(log, period)
    return build_profile(records(log), period)


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every subscriber over the whole log, reported the day after its last day."""
    return log_profile(spark, table_path(tables_dir, "watch_log"))


def range_profile(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Profile over an inclusive range of daily files, reported on the day after the range."""
    return log_profile(spark, table_path(tables_dir, "watch_log"), start, end)


def monthly_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour profile of every contract for each calendar month, reported the next month's first day."""
    return build_monthly(records(read_log(spark, table_path(tables_dir, "watch_log"))))


def profile_sql(where: str = "TRUE", report_date: str = "(SELECT max(Date) + 1 FROM recs)") -> str:
    """Reference SQL (DuckDB) of the behaviour profile over the records matching ``where``."""
    return f"""
WITH recs AS ({RECORDS_SQL}), r AS (
  SELECT * FROM recs WHERE Contract IS NOT NULL AND Contract <> '0' AND ({where})
), t AS (
  SELECT Contract,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'TV'), 0) AS BIGINT) AS tv,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Movie'), 0) AS BIGINT) AS mv,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Relax'), 0) AS BIGINT) AS rx,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Child'), 0) AS BIGINT) AS ch,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Sport'), 0) AS BIGINT) AS sp,
    max(Date) FILTER (WHERE Category IS NOT NULL) AS latest_date,
    count(DISTINCT Date) AS frequency
  FROM r GROUP BY Contract HAVING count(Category) > 0
), rp AS (SELECT CAST({report_date} AS DATE) AS report_date)
SELECT Contract, tv AS TVDuration, mv AS MovieDuration, rx AS RelaxDuration,
  ch AS ChildDuration, sp AS SportDuration, tv + mv + rx + ch + sp AS TotalDuration,
  latest_date, report_date, CAST(report_date - latest_date AS INTEGER) AS recency, frequency,
  CASE greatest(tv, mv, rx, ch, sp) WHEN tv THEN 'TV' WHEN mv THEN 'Movie'
       WHEN rx THEN 'Relax' WHEN ch THEN 'Child' WHEN sp THEN 'Sport' END AS most_watch,
  if(tv <> 0, ' TV', '') || if(mv <> 0, ' Movie', '') || if(rx <> 0, ' Relax', '')
    || if(ch <> 0, ' Child', '') || if(sp <> 0, ' Sport', '') AS taste
FROM t, rp
"""


CUSTOMER_PROFILE_SQL = profile_sql()

RANGE_PROFILE_SQL = profile_sql(
    where=f"Date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'",
    report_date=f"DATE '{RANGE_END}' + 1",
)

MONTHLY_PROFILES_SQL = f"""
WITH recs AS ({RECORDS_SQL}), r AS (
  SELECT *, CAST(date_trunc('month', Date) AS DATE) AS month FROM recs
  WHERE Contract IS NOT NULL AND Contract <> '0' AND Date IS NOT NULL
), t AS (
  SELECT Contract, month,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'TV'), 0) AS BIGINT) AS tv,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Movie'), 0) AS BIGINT) AS mv,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Relax'), 0) AS BIGINT) AS rx,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Child'), 0) AS BIGINT) AS ch,
    CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Sport'), 0) AS BIGINT) AS sp,
    max(Date) FILTER (WHERE Category IS NOT NULL) AS latest_date,
    count(DISTINCT Date) AS frequency
  FROM r GROUP BY Contract, month HAVING count(Category) > 0
)
SELECT month, Contract, tv AS TVDuration, mv AS MovieDuration, rx AS RelaxDuration,
  ch AS ChildDuration, sp AS SportDuration, tv + mv + rx + ch + sp AS TotalDuration,
  latest_date, CAST(month + INTERVAL 1 MONTH AS DATE) AS report_date,
  CAST(CAST(month + INTERVAL 1 MONTH AS DATE) - latest_date AS INTEGER) AS recency, frequency,
  CASE greatest(tv, mv, rx, ch, sp) WHEN tv THEN 'TV' WHEN mv THEN 'Movie'
       WHEN rx THEN 'Relax' WHEN ch THEN 'Child' WHEN sp THEN 'Sport' END AS most_watch,
  if(tv <> 0, ' TV', '') || if(mv <> 0, ' Movie', '') || if(rx <> 0, ' Relax', '')
    || if(ch <> 0, ' Child', '') || if(sp <> 0, ' Sport', '') AS taste
FROM t
"""

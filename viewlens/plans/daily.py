"""Daily jobs: the daily summary and what is built on it, activity, cohorts and churn lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.model import Period
from viewlens.operators import timeline, usage
from viewlens.operators.prepare import records, valid_records
from viewlens.plans.common import DAILY_SUMMARY_SQL, RECORDS_SQL, VALID_SQL, log_records, log_table, with_daily
from viewlens.sources.log import EmptyLogError, log_period


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch time per contract and day in the five content categories."""
    return usage.daily_summary(log_records(spark, tables_dir))


def daily_category_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds and records per contract, day and category, in long form."""
    return usage.daily_category_usage(log_records(spark, tables_dir))


def contract_day_total_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary rows, each with its contract's whole-period watch time."""
    return usage.with_period_total(daily_summary(spark, tables_dir))


def daily_favourite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourite category of each contract on each day, with its watch time."""
    return timeline.daily_favourite(daily_summary(spark, tables_dir))


def daily_taste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's daily category mix as an ordered list of watched categories."""
    return timeline.daily_taste(daily_summary(spark, tables_dir))


def category_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch time, records and distinct subscribers per day and category."""
    return (
        valid_records(log_records(spark, tables_dir))
        .groupBy("Date", "Category")
        .agg(
            F.sum("TotalDuration").alias("seconds"),
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("Contract").alias("contracts"),
        )
    )


def app_code_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, watch time and missing durations per day and raw application code."""
    return (
        log_records(spark, tables_dir)
        .groupBy("Date", "AppName")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("TotalDuration").alias("seconds"),
            F.count_if(F.col("TotalDuration").isNull()).alias("null_durations"),
        )
    )


def daily_active_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers active each day: with any record, and with a valid record."""
    return timeline.daily_active(log_records(spark, tables_dir))


def new_contracts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts whose first valid viewing falls on each day."""
    return timeline.new_contracts_per_day(log_records(spark, tables_dir))


def weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch time per contract and Monday-started week in the five categories."""
    return timeline.weekly_summary(log_records(spark, tables_dir))


def cumulative_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's running total of watch time through each viewing day."""
    return timeline.cumulative_watch(daily_summary(spark, tables_dir))


def rolling_7day_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's watch time over the seven calendar days ending on each viewing day."""
    return timeline.rolling_watch(daily_summary(spark, tables_dir), days=7)


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's daily watch time against its previous viewing day."""
    return timeline.day_over_day_change(daily_summary(spark, tables_dir))


def favourite_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each subscriber's daily favourite changes between viewing days."""
    return timeline.favourite_switches(daily_favourite(spark, tables_dir))


def impossible_watch_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract-days whose valid watch time exceeds the length of a day."""
    return timeline.impossible_days(log_records(spark, tables_dir))


def _period_or_empty(log: DataFrame, schema: str):
    """The log's days, or an empty result of ``schema`` when the log has none."""
    try:
        return log_period(log), None
    except EmptyLogError:
        return None, log.sparkSession.createDataFrame([], schema)


def activity_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's activity over the log's days as a string of day flags."""
    log = log_table(spark, tables_dir)
    whole, empty = _period_or_empty(log, "Contract string, calendar string, active_days int")
    return empty if whole is None else timeline.activity_calendar(records(log), whole)


def retention_by_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts by first valid day and how many return on each later day."""
    return timeline.retention_by_first_day(log_records(spark, tables_dir))


def churn_candidates(spark: SparkSession, tables_dir: str, silent_days: int = 7) -> DataFrame:
    """Subscribers who watched before the log's last ``silent_days`` days but not during them."""
    log = log_table(spark, tables_dir)
    whole, empty = _period_or_empty(log, "Contract string, latest_date date, seconds bigint, days bigint")
    if whole is None:
        return empty
    silent_start = whole.end - dt.timedelta(days=silent_days - 1)
    observed = Period(whole.start, silent_start - dt.timedelta(days=1))
    silent = Period(silent_start, whole.end)
    return timeline.churn_candidates(records(log), observed, silent)


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which each contract sent any record at all."""
    return usage.active_days(log_records(spark, tables_dir))


def latest_valid_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract's last valid viewing day and its recency against the day after the log."""
    log = log_table(spark, tables_dir)
    whole, empty = _period_or_empty(log, "Contract string, latest_date date, recency int")
    return empty if whole is None else usage.latest_valid_day(records(log), whole.report_day)


DAILY_CATEGORY_USAGE_SQL = f"""
SELECT Contract, Date, Category, CAST(sum(TotalDuration) AS BIGINT) AS seconds, count(*) AS records
FROM ({VALID_SQL}) GROUP BY Contract, Date, Category
"""

CONTRACT_DAY_TOTAL_WINDOW_SQL = with_daily(
    """SELECT *, CAST(sum(TVDuration + MovieDuration + RelaxDuration + ChildDuration + SportDuration)
       OVER (PARTITION BY Contract) AS BIGINT) AS PeriodTotal FROM daily"""
)

_MOST_WATCH_SQL = """CASE greatest(TVDuration, MovieDuration, RelaxDuration, ChildDuration, SportDuration)
  WHEN TVDuration THEN 'TV' WHEN MovieDuration THEN 'Movie' WHEN RelaxDuration THEN 'Relax'
  WHEN ChildDuration THEN 'Child' WHEN SportDuration THEN 'Sport' END"""

DAILY_FAVOURITE_SQL = with_daily(
    f"""SELECT Contract, Date, greatest(TVDuration, MovieDuration, RelaxDuration, ChildDuration, SportDuration) AS peak,
    {_MOST_WATCH_SQL} AS most_watch FROM daily"""
)

DAILY_TASTE_SQL = with_daily(
    """SELECT Contract, Date, if(TVDuration <> 0, ' TV', '') || if(MovieDuration <> 0, ' Movie', '')
    || if(RelaxDuration <> 0, ' Relax', '') || if(ChildDuration <> 0, ' Child', '')
    || if(SportDuration <> 0, ' Sport', '') AS taste FROM daily"""
)

CATEGORY_DAILY_TOTALS_SQL = f"""
SELECT Date, Category, CAST(sum(TotalDuration) AS BIGINT) AS seconds, count(*) AS records,
  count(DISTINCT Contract) AS contracts
FROM ({VALID_SQL}) GROUP BY Date, Category
"""

APP_CODE_DAILY_STATS_SQL = f"""
SELECT Date, AppName, count(*) AS records, CAST(sum(TotalDuration) AS BIGINT) AS seconds,
  count(*) FILTER (WHERE TotalDuration IS NULL) AS null_durations
FROM ({RECORDS_SQL}) GROUP BY Date, AppName
"""

DAILY_ACTIVE_CONTRACTS_SQL = f"""
SELECT Date,
  count(DISTINCT Contract) FILTER (WHERE Contract IS NOT NULL AND Contract <> '0') AS active,
  count(DISTINCT Contract) FILTER (WHERE Contract IS NOT NULL AND Contract <> '0' AND Category IS NOT NULL)
    AS valid_active
FROM ({RECORDS_SQL}) GROUP BY Date
"""

NEW_CONTRACTS_PER_DAY_SQL = f"""
SELECT first_day AS Date, count(*) AS new_contracts
FROM (SELECT Contract, min(Date) AS first_day FROM ({VALID_SQL}) GROUP BY Contract) GROUP BY first_day
"""

WEEKLY_SUMMARY_SQL = f"""
SELECT Contract, CAST(date_trunc('week', Date) AS DATE) AS week_start,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'TV'), 0) AS BIGINT) AS TVDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Movie'), 0) AS BIGINT) AS MovieDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Relax'), 0) AS BIGINT) AS RelaxDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Child'), 0) AS BIGINT) AS ChildDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Sport'), 0) AS BIGINT) AS SportDuration,
  count(DISTINCT Date) AS days
FROM ({VALID_SQL}) GROUP BY Contract, week_start
"""

_DAY_TOTAL_SQL = "TVDuration + MovieDuration + RelaxDuration + ChildDuration + SportDuration"

CUMULATIVE_WATCH_SQL = with_daily(
    f"""SELECT Contract, Date, {_DAY_TOTAL_SQL} AS day_total,
    CAST(sum({_DAY_TOTAL_SQL}) OVER (PARTITION BY Contract ORDER BY Date) AS BIGINT) AS cumulative FROM daily"""
)

ROLLING_7DAY_WATCH_SQL = with_daily(
    f"""SELECT Contract, Date, {_DAY_TOTAL_SQL} AS day_total,
    CAST(sum({_DAY_TOTAL_SQL}) OVER w AS BIGINT) AS rolling_7d, count(*) OVER w AS active_days_7d
    FROM daily WINDOW w AS (PARTITION BY Contract ORDER BY Date
      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
)

DAY_OVER_DAY_CHANGE_SQL = with_daily(
    f"""SELECT Contract, Date, day_total, prev_date, prev_total, day_total - prev_total AS change,
      CAST(Date - prev_date AS INTEGER) AS gap_days
    FROM (SELECT Contract, Date, {_DAY_TOTAL_SQL} AS day_total,
      lag(Date) OVER (PARTITION BY Contract ORDER BY Date) AS prev_date,
      lag({_DAY_TOTAL_SQL}) OVER (PARTITION BY Contract ORDER BY Date) AS prev_total FROM daily)"""
)

FAVOURITE_SWITCHES_SQL = with_daily(
    f"""SELECT Contract, count(*) AS viewing_days,
      CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> most_watch THEN 1 ELSE 0 END) AS BIGINT) AS switches,
      arg_max(most_watch, Date) AS last_favourite
    FROM (SELECT Contract, Date, most_watch, lag(most_watch) OVER (PARTITION BY Contract ORDER BY Date) AS prev
          FROM (SELECT Contract, Date, {_MOST_WATCH_SQL} AS most_watch FROM daily))
    GROUP BY Contract"""
)

IMPOSSIBLE_WATCH_DAYS_SQL = f"""
SELECT Contract, Date, CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS day_total,
  count(DISTINCT Mac) AS devices
FROM ({VALID_SQL}) GROUP BY Contract, Date HAVING coalesce(sum(TotalDuration), 0) > 86400
"""

ACTIVITY_CALENDAR_SQL = f"""
WITH recs AS ({RECORDS_SQL}),
p AS (SELECT min(Date) AS first_day, CAST(max(Date) - min(Date) AS INTEGER) + 1 AS n FROM recs),
c AS (SELECT Contract, list(DISTINCT Date) AS ds FROM recs WHERE Contract IS NOT NULL GROUP BY Contract)
SELECT Contract,
  array_to_string(list_transform(range(0, p.n), lambda i: CASE WHEN list_contains(ds, CAST(p.first_day + CAST(i AS INTEGER) AS DATE))
    THEN '1' ELSE '0' END), '') AS calendar,
  CAST(len(list_filter(ds, lambda d: d IS NOT NULL)) AS INTEGER) AS active_days
FROM c, p
"""

RETENTION_BY_FIRST_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT Contract, Date FROM ({VALID_SQL})),
c AS (SELECT Contract, min(Date) AS cohort FROM d GROUP BY Contract),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, CAST(d.Date - c.cohort AS INTEGER) AS k, s.cohort_size, count(*) AS returning
FROM d JOIN c USING (Contract) JOIN s USING (cohort) GROUP BY c.cohort, k, s.cohort_size
"""

CHURN_CANDIDATES_SQL = f"""
WITH recs AS ({RECORDS_SQL}), p AS (SELECT max(Date) - 6 AS silent_start FROM recs),
v AS (SELECT * FROM recs WHERE Contract IS NOT NULL AND Contract <> '0' AND Category IS NOT NULL)
SELECT Contract, max(Date) AS latest_date, CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS seconds,
  count(DISTINCT Date) AS days
FROM v, p GROUP BY Contract, p.silent_start
HAVING count(*) FILTER (WHERE Date < p.silent_start) > 0 AND count(*) FILTER (WHERE Date >= p.silent_start) = 0
"""

ACTIVE_DAYS_SQL = f"""
SELECT Contract, count(DISTINCT Date) AS frequency FROM ({RECORDS_SQL}) WHERE Contract IS NOT NULL GROUP BY Contract
"""

LATEST_VALID_DAY_SQL = f"""
WITH recs AS ({RECORDS_SQL}), p AS (SELECT max(Date) + 1 AS report_date FROM recs)
SELECT Contract, max(Date) AS latest_date, CAST(p.report_date - max(Date) AS INTEGER) AS recency
FROM recs, p WHERE Contract IS NOT NULL AND Contract <> '0' AND Category IS NOT NULL
GROUP BY Contract, p.report_date
"""

"""Jobs over the archive of older daily logs: a quarter's profile from stored tables, and monthly movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.model import Period
from viewlens.operators.prepare import records
from viewlens.operators.profile import profile_from_daily
from viewlens.operators.timeline import monthly_movement as movement
from viewlens.operators.usage import active_days, daily_summary
from viewlens.plans.common import VALID_SQL
from viewlens.plans.profiles import profile_sql
from viewlens.sources.log import read_log, table_path
from viewlens.sources.tables import materialize

QUARTER_START = "2026-01-01"
QUARTER_END = "2026-03-31"


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(read_log(spark, table_path(tables_dir, "archive_log")))


def quarter_profile(
    spark: SparkSession, tables_dir: str, start: str = QUARTER_START, end: str = QUARTER_END
) -> DataFrame:
    """Behaviour profile of a range of days, built from stored daily summaries and stored daily activity.

    The log is read once to store the two tables; any range can then be
    profiled from them.
    """
    period = Period.of(start, end)
    recs = _archive(spark, tables_dir)
    summaries = materialize(spark, daily_summary(recs), "daily-summaries")
    seen = recs.filter(F.col("Contract").isNotNull()).select("Contract", "Date").distinct()
    activity = materialize(spark, seen, "daily-activity")
    inside = F.col("Date").between(F.lit(period.start), F.lit(period.end))
    return profile_from_daily(summaries.filter(inside), active_days(activity.filter(inside)), period.report_day)


def monthly_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, kept, returned and lost subscribers of every calendar month of the archive."""
    return movement(_archive(spark, tables_dir))


QUARTER_PROFILE_SQL = profile_sql(
    where=f"Date BETWEEN DATE '{QUARTER_START}' AND DATE '{QUARTER_END}'", report_date=f"DATE '{QUARTER_END}' + 1"
).replace("watch_log", "archive_log")

MONTHLY_MOVEMENT_SQL = f"""
WITH a AS (
  SELECT DISTINCT Contract, CAST(date_trunc('month', Date) AS DATE) AS month
  FROM ({VALID_SQL.replace("watch_log", "archive_log")}) WHERE Date IS NOT NULL
), m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a),
p AS (SELECT Contract, month, lag(month) OVER (PARTITION BY Contract ORDER BY month) AS before FROM a)
SELECT m.month, count(p.Contract) AS active,
  count(p.Contract) FILTER (WHERE before IS NULL) AS new_contracts,
  count(p.Contract) FILTER (WHERE before = m.month - INTERVAL 1 MONTH) AS kept,
  count(p.Contract) FILTER (WHERE before < m.month - INTERVAL 1 MONTH) AS returned,
  (SELECT count(*) FROM a WHERE a.month = m.month - INTERVAL 1 MONTH
    AND a.Contract NOT IN (SELECT Contract FROM a b WHERE b.month = m.month)) AS lost
FROM m LEFT JOIN p ON p.month = m.month GROUP BY m.month"""

"""Jobs on merged contract keys, favourites over time, device hand-overs, and the log prepared for sharing."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from viewlens.model import Period
from viewlens.operators import histories
from viewlens.operators.forecast import expected_active_days
from viewlens.operators.prepare import records
from viewlens.operators.pseudonyms import pseudonymous_log as with_pseudonyms
from viewlens.plans.common import VALID_SQL, log_records, log_table
from viewlens.sources.log import log_period, read_log, table_path


def merged_key_profile(spark: SparkSession, tables_dir: str, period: Period | None = None) -> DataFrame:
    """The behaviour profile over the whole log, or a period of it, with spellings of one contract key merged."""
    log = log_table(spark, tables_dir)
    return histories.merged_key_profile(records(log), period or log_period(log))


def favourite_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated history of every subscriber's favourite category in the archive."""
    return histories.favourite_history(records(read_log(spark, table_path(tables_dir, "archive_log"))))


def device_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that moved from one contract to another, with the days of the switch."""
    return histories.device_switches(log_records(spark, tables_dir))


def pseudonymous_log(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """The log for sharing, under a secret key; without one a new key is drawn and forgotten."""
    return with_pseudonyms(log_table(spark, tables_dir), key or secrets.token_bytes(32))


# Months that the forecast of April 2026 learns from.
FORECAST_MONTHS = ["2025-12", "2026-01", "2026-02", "2026-03"]


def frequency_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected active days of every subscriber in April 2026, from the archive's months before."""
    return expected_active_days(records(read_log(spark, table_path(tables_dir, "archive_log"))), FORECAST_MONTHS)


DEVICE_CHURN_SQL = f"""
WITH s AS (SELECT upper(replace(Mac, ':', '')) AS Mac, Contract, min(Date) AS f, max(Date) AS l FROM ({VALID_SQL})
  WHERE regexp_matches(replace(Mac, ':', ''), '[^0]') GROUP BY 1, 2)
SELECT a.Mac, a.Contract AS from_contract, b.Contract AS to_contract, a.l AS last_day, b.f AS first_day,
  CAST(b.f - a.l AS INTEGER) AS gap_days
FROM s a JOIN s b ON a.Mac = b.Mac AND a.l < b.f
WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.Mac = a.Mac AND c.f > a.l AND c.l < b.f)"""

FAVOURITE_HISTORY_SQL = f"""
WITH m AS (SELECT Contract, CAST(date_trunc('month', Date) AS DATE) AS month,
    coalesce(sum(TotalDuration) FILTER (WHERE Category = 'TV'), 0) AS tv,
    coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Movie'), 0) AS mv,
    coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Relax'), 0) AS rx,
    coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Child'), 0) AS ch,
    coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Sport'), 0) AS sp
  FROM ({VALID_SQL.replace("watch_log", "archive_log")}) WHERE Date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT Contract, month, tv + mv + rx + ch + sp AS seconds, CASE greatest(tv, mv, rx, ch, sp) WHEN tv THEN 'TV'
    WHEN mv THEN 'Movie' WHEN rx THEN 'Relax' WHEN ch THEN 'Child' ELSE 'Sport' END AS most_watch FROM m),
n AS (SELECT *, CASE WHEN lag(most_watch) OVER w = most_watch AND lag(month) OVER w = month - INTERVAL 1 MONTH
    THEN 0 ELSE 1 END AS starts FROM f WINDOW w AS (PARTITION BY Contract ORDER BY month)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY Contract ORDER BY month) AS run FROM n)
SELECT Contract, min(month) AS valid_from, CASE WHEN max(month) < (SELECT max(month) FROM f)
    THEN last_day(max(month)) END AS valid_to, min(most_watch) AS most_watch, CAST(sum(seconds) AS BIGINT) AS seconds
FROM r GROUP BY Contract, run"""

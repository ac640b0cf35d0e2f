"""Estimate jobs: sketch-based distinct counts and quantiles, heavy contracts and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import sketches
from viewlens.plans.common import VALID_SQL, log_records


def approx_distinct_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per content category, plus all categories together."""
    return sketches.distinct_devices(log_records(spark, tables_dir))


def approx_daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid subscribers per day and over the whole period."""
    return sketches.daily_active_estimate(log_records(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and tail single-record watch times per category."""
    return sketches.duration_quantiles(log_records(spark, tables_dir))


def approx_heavy_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts with at least one percent of all valid records."""
    return sketches.heavy_contracts(log_records(spark, tables_dir), share=0.01)


def contract_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent random sample of subscribers with all their valid records."""
    return sketches.sample_contracts(log_records(spark, tables_dir), fraction=0.01)


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of single-record watch times per content category."""
    return sketches.duration_histogram(log_records(spark, tables_dir))


DURATION_HISTOGRAM_SQL = f"""SELECT Category, CASE WHEN TotalDuration < 0 THEN '<0' WHEN TotalDuration = 0 THEN '0'
    WHEN TotalDuration < 60 THEN '1-59' WHEN TotalDuration < 600 THEN '60-599' WHEN TotalDuration < 3600 THEN '600-3599'
    WHEN TotalDuration < 86400 THEN '3600-86399' ELSE '86400+' END AS bucket,
  count(*) AS records, CAST(sum(TotalDuration) AS BIGINT) AS seconds
  FROM ({VALID_SQL}) WHERE TotalDuration IS NOT NULL GROUP BY 1, 2"""

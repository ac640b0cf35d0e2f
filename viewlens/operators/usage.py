"""Watch-time summaries: per category, per day, and the activity of each contract.

Every summary is one ``groupBy`` with conditional sums instead of a pivot: a
fixed set of five columns, one shuffle, and partial aggregation before the
shuffle, which also flattens a hot contract to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions import recency, total_duration
from viewlens.model import DAILY_SUMMARY_COLUMNS, TAXONOMY
from viewlens.operators.prepare import valid_records


def category_sums(category: str = "Category", seconds: str = "TotalDuration") -> list:
    """Five conditional sums, one per category column; a category without records gives 0."""
    return [
        F.coalesce(F.sum(F.when(F.col(category) == F.lit(c.label), F.col(seconds))), F.lit(0).cast("bigint")).alias(
            c.column
        )
        for c in TAXONOMY
    ]


def daily_summary(recs: DataFrame) -> DataFrame:
    """Watch time per contract and day in the five categories, over valid records.

    One row per contract and day with a valid record; NULL seconds add nothing.
    """
    return (
        valid_records(recs)
        .groupBy("Contract", "Date")
        .agg(*category_sums())
        .select(*DAILY_SUMMARY_COLUMNS)
    )


def category_usage(typed: DataFrame) -> DataFrame:
    """Watch time per contract and long category label, over the whole input, in long form.

    NULL seconds are skipped; a group of only NULL seconds sums to NULL.
    """
    return typed.groupBy("Contract", "Type").agg(F.sum("TotalDuration").alias("TotalDuration"))


def daily_category_usage(recs: DataFrame) -> DataFrame:
    """Seconds and record count per contract, day and category, in long form."""
    return (
        valid_records(recs)
        .groupBy("Contract", "Date", "Category")
        .agg(F.sum("TotalDuration").alias("seconds"), F.count(F.lit(1)).alias("records"))
    )


def active_days(recs: DataFrame) -> DataFrame:
    """Days on which each contract sent any record, unknown apps and ``'0'`` included.

    Spark plans the distinct count as a partial aggregation on (contract, day)
    first, so a contract with a third of all rows still spreads over its days.
    """
    return (
        recs.filter(F.col("Contract").isNotNull())
        .groupBy("Contract")
        .agg(F.countDistinct("Date").alias("frequency"))
    )


def latest_valid_day(recs: DataFrame, report_date) -> DataFrame:
    """Last day with a valid record per contract, and the days from it to the report day."""
    return (
        valid_records(recs)
        .groupBy("Contract")
        .agg(F.max("Date").alias("latest_date"))
        .select("Contract", "latest_date", recency(F.lit(report_date), "latest_date").alias("recency"))
    )


def append_daily_summaries(tables: list[DataFrame]) -> DataFrame:
    """Appends daily category tables by column name, whatever columns each one has.

    A category column missing from a table gives 0 for its rows; the result has
    the daily summary's seven columns in their order.
    """
    if not tables:
        raise ValueError("no daily tables to append")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    for c in DAILY_SUMMARY_COLUMNS[1:-1]:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("bigint"))
    return out.select(
        "Contract",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in DAILY_SUMMARY_COLUMNS[1:-1]],
        "Date",
    )


def day_total(daily: DataFrame) -> DataFrame:
    """Adds ``day_total``, the sum of a daily summary row's five category columns."""
    return daily.withColumn("day_total", total_duration())


def with_period_total(daily: DataFrame, name: str = "PeriodTotal") -> DataFrame:
    """Puts each contract's whole-period watch time beside every one of its daily rows.

    A window over the contract: daily rows are already one per contract and day,
    so the hottest contract has at most one row per day here.
    """
    return daily.withColumn(name, F.sum(total_duration()).over(Window.partitionBy("Contract")))


def pivot_categories(usage: DataFrame, key: str = "Contract") -> DataFrame:
    """Turns long (key, Type, TotalDuration) rows into one row per key with five category columns.

    The category list is fixed, so no job has to discover it first, and the
    pivot is one aggregation of conditional sums; a missing category gives 0.
    """
    cols = []
    for c in TAXONOMY:
        hit = F.when(F.col("Type") == F.lit(c.type_name), F.col("TotalDuration"))
        cols.append(F.coalesce(F.sum(hit), F.lit(0).cast("bigint")).alias(c.column))
    return usage.groupBy(key).agg(*cols)


def join_activity(totals: DataFrame, activity: DataFrame) -> DataFrame:
    """Adds each contract's active days to its totals (left join on the contract)."""
    return totals.join(activity, "Contract", "left")

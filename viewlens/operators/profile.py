"""The period behaviour profile: one row per subscriber contract.

Columns: watch time per category, total, last valid viewing day, report day,
recency, active days (any record counts), favourite category and taste.

The whole profile is a single aggregation over one scan.  Active days are
64-bit day masks, one per 64 days of the period, combined with ``bit_or``: a
fixed-width, code-generated hash aggregate with one shuffle and partial
aggregation, so a contract holding a third of all rows costs one row per map
task, however long the period is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions import day_masks, days_in_mask, days_in_masks, most_watch, recency, taste, total_duration
from viewlens.model import DURATION_COLUMNS, PROFILE_COLUMNS, Period
from viewlens.operators.prepare import contract_records
from viewlens.operators.usage import category_sums, join_activity

def profile_totals(recs: DataFrame, period: Period, keep_masks: bool = False) -> DataFrame:
    """Per contract with a usable key: five category sums, latest valid day and active days.

    ``recs`` are flat records (``records``) of the period only.  Contracts
    without a valid record keep a NULL ``latest_date`` here.  With
    ``keep_masks`` the day masks are kept under their ``day_masks`` names.
    """
    masks = day_masks("Date", period)
    return (
        contract_records(recs)
        .groupBy("Contract")
        .agg(
            *category_sums(),
            F.max(F.when(F.col("Category").isNotNull(), F.col("Date"))).alias("latest_date"),
            *[mask.alias(name) for name, mask in masks.items()],
        )
        .select(
            "Contract",
            *DURATION_COLUMNS,
            "latest_date",
            days_in_masks(masks).alias("frequency"),
            *(masks if keep_masks else ()),
        )
    )


def label_profile(totals: DataFrame, report_date: dt.date | Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds total, report day, recency, favourite and taste, and orders the 13 columns.

    ``report_date`` is one day for all rows, or a column giving each row's;
    ``keep`` names columns to carry in front.
    """
    report = report_date if isinstance(report_date, Column) else F.lit(report_date)
    return totals.select(
        *keep,
        "Contract",
        *DURATION_COLUMNS,
        total_duration().alias("TotalDuration"),
        "latest_date",
        report.alias("report_date"),
        recency(report, "latest_date").alias("recency"),
        "frequency",
        most_watch().alias("most_watch"),
        taste().alias("taste"),
    )


def customer_profile(recs: DataFrame, period: Period) -> DataFrame:
    """The 13-column behaviour profile of every contract with a valid record in the period.

    ``recs`` are the flat records of the period's days (see ``records``).
    Unknown apps are not filtered out before counting active days: a day with
    only unknown apps still counts towards ``frequency``.
    """
    totals = profile_totals(recs, period).filter(F.col("latest_date").isNotNull())
    return label_profile(totals, period.report_day).select(*PROFILE_COLUMNS)


def profile_from_daily(daily: DataFrame, activity: DataFrame, report_date: dt.date) -> DataFrame:
    """The same profile composed step by step: period sums and last day of the daily summaries,
    joined with active days, then labelled.

    It costs a second aggregation and a join over the single-aggregate
    ``customer_profile``; it serves when daily summaries are already stored.
    """
    totals = daily.groupBy("Contract").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in DURATION_COLUMNS], F.max("Date").alias("latest_date")
    )
    joined = join_activity(totals, activity)
    return label_profile(joined, report_date).select(*PROFILE_COLUMNS)


def monthly_profiles(recs: DataFrame) -> DataFrame:
    """The behaviour profile of every contract for each calendar month it has a valid record in.

    One aggregation keyed by contract and month; a month's active days are a
    31-bit day-of-month mask, so no pass is needed to find the log's days.
    Each month is reported on the first day of the next month.
    """
    base = contract_records(recs).filter(F.col("Date").isNotNull()).withColumn("month", F.trunc("Date", "month"))
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("Date") - 1)
    totals = base.groupBy("Contract", "month").agg(
        *category_sums(),
        F.max(F.when(F.col("Category").isNotNull(), F.col("Date"))).alias("latest_date"),
        F.bit_or(day_bit).alias("_days"),
    ).filter(F.col("latest_date").isNotNull())
    totals = totals.withColumn("frequency", days_in_mask("_days"))
    return label_profile(totals, F.add_months("month", 1), keep=("month",)).select("month", *PROFILE_COLUMNS)


def lifetime_profile(recs: DataFrame, exported: DataFrame, period: Period) -> DataFrame:
    """The behaviour profile over logs and an earlier profile that stands in for days without logs.

    ``exported`` has at most one profile row per contract, from days that ``recs`` lacks.
    Watch times and active days are added up, and the later last day counts.  A
    contract needs a valid record or an exported row.  Both sides hold one row
    per contract when they meet, so the join costs no more than the smaller tables.
    """
    counted = (*DURATION_COLUMNS, "frequency")
    before = exported.select("Contract", F.struct(*counted, "latest_date").alias("before"))
    both = profile_totals(recs, period).join(before, "Contract", "full_outer")
    totals = both.filter(F.col("latest_date").isNotNull() | F.col("before").isNotNull()).select(
        "Contract",
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(F.col("before")[c], F.lit(0))).cast("bigint").alias(c) for c in counted],
        F.greatest("latest_date", F.col("before")["latest_date"]).alias("latest_date"),
    )
    return label_profile(totals, period.report_day).select(*PROFILE_COLUMNS)

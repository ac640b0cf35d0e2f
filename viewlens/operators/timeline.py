"""Per-contract timelines over daily summaries: favourites, running totals, windows and cohorts.

All windows here partition by contract over rows that are already one per
contract and day (or week), so even the hottest contract brings at most one
row per day to its window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions import (
    calendar_of_mask,
    day_bit,
    day_masks,
    days_in_mask,
    days_in_masks,
    mask_blocks,
    most_watch,
    peak_duration,
    taste,
    total_duration,
)
from viewlens.model import DURATION_COLUMNS, SECONDS_PER_DAY, Period
from viewlens.operators.prepare import valid_records
from viewlens.operators.usage import category_sums


def _by_contract():
    return Window.partitionBy("Contract")


def daily_favourite(daily: DataFrame) -> DataFrame:
    """Favourite category of each contract-day and its watch time (ties to the earlier category)."""
    return daily.select("Contract", "Date", peak_duration().alias("peak"), most_watch().alias("most_watch"))


def daily_taste(daily: DataFrame) -> DataFrame:
    """Ordered list of the categories a contract watched on a day, each after a space."""
    return daily.select("Contract", "Date", taste().alias("taste"))


def cumulative_watch(daily: DataFrame) -> DataFrame:
    """Running total of a contract's daily watch time through each of its viewing days."""
    w = _by_contract().orderBy("Date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("Contract", "Date", total_duration().alias("day_total")).withColumn(
        "cumulative", F.sum("day_total").over(w)
    )


def rolling_watch(daily: DataFrame, days: int = 7) -> DataFrame:
    """Watch time and active days over the ``days`` calendar days ending on each viewing day."""
    w = _by_contract().orderBy(F.unix_date("Date")).rangeBetween(-(days - 1), 0)
    return daily.select("Contract", "Date", total_duration().alias("day_total")).select(
        "Contract",
        "Date",
        "day_total",
        F.sum("day_total").over(w).alias(f"rolling_{days}d"),
        F.count(F.lit(1)).over(w).alias(f"active_days_{days}d"),
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Each viewing day's watch time against the contract's previous viewing day."""
    w = _by_contract().orderBy("Date")
    return (
        daily.select("Contract", "Date", total_duration().alias("day_total"))
        .withColumn("prev_date", F.lag("Date").over(w))
        .withColumn("prev_total", F.lag("day_total").over(w))
        .select(
            "Contract",
            "Date",
            "day_total",
            "prev_date",
            "prev_total",
            (F.col("day_total") - F.col("prev_total")).alias("change"),
            F.datediff("Date", "prev_date").alias("gap_days"),
        )
    )


def favourite_switches(favourites: DataFrame) -> DataFrame:
    """How often a contract's daily favourite changes between consecutive viewing days."""
    w = _by_contract().orderBy("Date")
    changed = favourites.withColumn("_prev", F.lag("most_watch").over(w)).withColumn(
        "_switch", (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("most_watch"))).cast("int")
    )
    return changed.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("viewing_days"),
        F.sum("_switch").cast("bigint").alias("switches"),
        F.max_by("most_watch", "Date").alias("last_favourite"),
    )


def weekly_summary(recs: DataFrame) -> DataFrame:
    """Watch time per contract and Monday-started week in the five categories, with viewing days.

    Days of the week are a seven-bit mask, so the week's distinct days need no
    second shuffle.
    """
    week_start = F.to_date(F.date_trunc("week", F.col("Date")))
    return (
        valid_records(recs)
        .withColumn("week_start", week_start)
        .groupBy("Contract", "week_start")
        .agg(*category_sums(), F.bit_or(day_bit("Date", F.col("week_start"))).alias("_days"))
        .select("Contract", "week_start", *DURATION_COLUMNS, days_in_mask("_days").alias("days"))
    )


def impossible_days(recs: DataFrame, limit: int = SECONDS_PER_DAY) -> DataFrame:
    """Contract-days whose valid watch time exceeds a day, with the devices behind them."""
    return (
        valid_records(recs)
        .groupBy("Contract", "Date")
        .agg(
            F.coalesce(F.sum("TotalDuration"), F.lit(0).cast("bigint")).alias("day_total"),
            F.countDistinct("Mac").alias("devices"),
        )
        .filter(F.col("day_total") > F.lit(limit))
    )


def activity_calendar(recs: DataFrame, period: Period) -> DataFrame:
    """Each contract's activity over a period as a string of day flags, first day first.

    Every record with a non-NULL contract counts, ``'0'`` and unknown apps too.
    """
    masks = day_masks("Date", period)
    marked = recs.filter(F.col("Contract").isNotNull()).groupBy("Contract")
    marked = marked.agg(*[mask.alias(name) for name, mask in masks.items()])
    flags = [calendar_of_mask(name, length) for name, (_, length) in zip(masks, mask_blocks(period))]
    return marked.select(
        "Contract", F.concat(*flags).alias("calendar"), days_in_masks(masks).cast("int").alias("active_days")
    )


def valid_days(recs: DataFrame) -> DataFrame:
    """Distinct (contract, day) pairs with a valid record."""
    return valid_records(recs).select("Contract", "Date").distinct()


def first_valid_day(recs: DataFrame) -> DataFrame:
    """Each contract's earliest day with a valid record."""
    return valid_records(recs).groupBy("Contract").agg(F.min("Date").alias("first_day"))


def new_contracts_per_day(recs: DataFrame) -> DataFrame:
    """How many contracts have their first valid viewing on each day."""
    return first_valid_day(recs).groupBy(F.col("first_day").alias("Date")).agg(
        F.count(F.lit(1)).alias("new_contracts")
    )


def retention_by_first_day(recs: DataFrame) -> DataFrame:
    """Cohorts by first valid day, and how many of each return k days later."""
    pairs = valid_days(recs).withColumn("cohort", F.min("Date").over(_by_contract()))
    counts = pairs.groupBy("cohort", F.datediff("Date", "cohort").alias("k")).agg(
        F.count(F.lit(1)).alias("returning")
    )
    size = F.max(F.when(F.col("k") == 0, F.col("returning"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "k", size.alias("cohort_size"), "returning")


def churn_candidates(recs: DataFrame, observed: Period, silent: Period) -> DataFrame:
    """Contracts with valid viewing in the observed days and none in the silent days."""
    in_obs = F.col("Date").between(F.lit(observed.start), F.lit(observed.end))
    in_silent = F.col("Date").between(F.lit(silent.start), F.lit(silent.end))
    return (
        valid_records(recs)
        .groupBy("Contract")
        .agg(
            F.max(in_obs.cast("int")).alias("_obs"),
            F.max(in_silent.cast("int")).alias("_silent"),
            F.max("Date").alias("latest_date"),
            F.coalesce(F.sum("TotalDuration"), F.lit(0).cast("bigint")).alias("seconds"),
            F.countDistinct("Date").alias("days"),
        )
        .filter((F.col("_obs") == 1) & (F.coalesce(F.col("_silent"), F.lit(0)) == 0))
        .select("Contract", "latest_date", "seconds", "days")
    )


def daily_active(recs: DataFrame) -> DataFrame:
    """Per day with any record: contracts with any record, and with a valid record.

    First one row per (day, contract) after partial aggregation, then a count
    per day, instead of two distinct counts that would duplicate every row.
    """
    per_contract = recs.groupBy("Date", "Contract").agg(
        F.max((F.col("Category").isNotNull()).cast("int")).alias("_valid")
    )
    usable = F.col("Contract").isNotNull() & (F.col("Contract") != F.lit("0"))
    return per_contract.groupBy("Date").agg(
        F.count_if(usable).alias("active"),
        F.count_if(usable & (F.col("_valid") == 1)).alias("valid_active"),
    )


def monthly_movement(recs: DataFrame) -> DataFrame:
    """Per calendar month, how many contracts are active, new, kept from the month before, back, or lost.

    Months between the first and the last with an active contract appear even
    if none is active.  Windows see one row per contract and month.
    """
    active = valid_records(recs).filter(F.col("Date").isNotNull())
    active = active.select("Contract", F.trunc("Date", "month").alias("month")).distinct()
    order = _by_contract().orderBy("month")
    placed = active.select("month", F.lag("month").over(order).alias("_before"), F.lead("month").over(order).alias("_next"))
    next_month = F.add_months("month", 1)
    gone = F.col("_next").isNull() | (F.col("_next") > next_month)
    last = F.add_months("month", -1)
    present = placed.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_before").isNull()).alias("new_contracts"),
        F.count_if(F.col("_before") == last).alias("kept"),
        F.count_if(F.col("_before") < last).alias("returned"),
    )
    lost = placed.filter(gone).groupBy(next_month.alias("month")).agg(F.count(F.lit(1)).alias("lost"))
    months = active.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter(F.col("a").isNotNull())
    months = months.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    counts = ("active", "new_contracts", "kept", "returned", "lost")
    return months.join(present, "month", "left").join(lost, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )

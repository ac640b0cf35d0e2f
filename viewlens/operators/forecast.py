"""Forecast of how many days a subscriber will be active next month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _level(days: Column) -> Column:
    """Activity in steps of four days, no activity being a step of its own."""
    return F.ceil(days / 4)


def expected_active_days(recs: DataFrame, months: list[str], month_days: int = 30) -> DataFrame:
    """Expected active days of every contract in the month after ``months`` (``yyyy-MM``, consecutive, four or more).

    A contract is expected to do what contracts with the same activity in the last month
    and about the same before it did next in the past.  Only records of ``months`` are used.
    """
    month = F.date_format("Date", "yyyy-MM")
    days = recs.filter(F.col("Contract").isNotNull() & (F.col("Contract") != "0") & month.isin(months))
    days = days.select("Contract", "Date").distinct().groupBy("Contract")
    counts = days.agg(F.array(*[F.count_if(month == m) for m in months]).alias("days"))

    def state(last: Column) -> list[Column]:
        before = F.slice("days", 1, last - 1)
        mean = F.aggregate(before, F.lit(0).cast("bigint"), lambda a, x: a + x) / (last - 1)
        return [_level(F.get("days", last - 1)).alias("now"), _level(mean).alias("earlier")]

    past = counts.select("days", F.explode(F.sequence(F.lit(2), F.lit(len(months) - 1))).alias("last"))
    past = past.select(*state(F.col("last")), F.get("days", F.col("last")).alias("next")).filter("now + earlier > 0")
    by_state = past.groupBy("now", "earlier").agg(F.avg("next").alias("exact"), F.count(F.lit(1)).alias("n"))
    by_level = past.groupBy("now").agg(F.avg("next").alias("rough"))
    known = counts.select("Contract", *state(F.lit(len(months)))).join(by_state, ["now", "earlier"], "left").join(by_level, "now", "left")
    # States seldom seen lean on the last month alone.
    n, rough = F.coalesce("n", F.lit(0)), F.coalesce("rough", F.col("now") * 4.0)
    mean = (n * F.coalesce("exact", F.lit(0.0)) + 5 * rough) / (n + 5)
    return known.select("Contract", F.least(mean, F.lit(float(month_days))).alias("expected_days"))

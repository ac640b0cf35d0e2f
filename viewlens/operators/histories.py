"""What changes over time behind a contract key: its spelling, its favourite category and its devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions import day_masks, days_in_masks, most_watch, total_duration
from viewlens.functions.text import contract_key_form
from viewlens.model import DURATION_COLUMNS, PLACEHOLDER_CONTRACT, PROFILE_COLUMNS, Period
from viewlens.operators.prepare import valid_records
from viewlens.operators.profile import label_profile, profile_totals
from viewlens.operators.usage import category_sums


def merged_key_profile(recs: DataFrame, period: Period) -> DataFrame:
    """The behaviour profile with contract keys merged that differ by case, outer spaces or character width.

    The log is first reduced to one row per spelling, and only those rows are
    normalised and merged.  ``merged_keys`` lists the spellings in code-point order.
    """
    masks = list(day_masks("Date", period))
    spelled = profile_totals(recs, period, keep_masks=True).withColumn("key", contract_key_form("Contract"))
    merged = spelled.filter(F.col("key") != F.lit(PLACEHOLDER_CONTRACT)).groupBy(F.col("key")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in DURATION_COLUMNS],
        F.max("latest_date").alias("latest_date"),
        *[F.bit_or(m).alias(m) for m in masks],
        F.sort_array(F.collect_set("Contract")).alias("merged_keys"),
    )
    totals = merged.filter(F.col("latest_date").isNotNull()).select(
        F.col("key").alias("Contract"), *DURATION_COLUMNS, "latest_date", days_in_masks(masks).alias("frequency"), "merged_keys"
    )
    return label_profile(totals, period.report_day, keep=("merged_keys",)).select(*PROFILE_COLUMNS, "merged_keys")


def favourite_history(recs: DataFrame) -> DataFrame:
    """Each contract's favourite category over time, one row for as many months as it stays the same.

    A month without a valid record ends a row.  ``valid_to`` is NULL for rows that
    reach the latest month of all contracts.
    """
    dated = valid_records(recs).filter(F.col("Date").isNotNull()).withColumn("month", F.trunc("Date", "month"))
    monthly = dated.groupBy("Contract", "month").agg(*category_sums())
    monthly = monthly.select("Contract", "month", most_watch().alias("most_watch"), total_duration().alias("seconds"))
    # Months of one run have the same distance to their place among the months with that favourite.
    place = F.row_number().over(Window.partitionBy("Contract", "most_watch").orderBy("month"))
    runs = monthly.withColumn("run", F.add_months("month", -place)).groupBy("Contract", "most_watch", "run").agg(
        F.min("month").alias("valid_from"), F.max("month").alias("last_month"), F.sum("seconds").cast("bigint").alias("seconds")
    )
    latest = dated.agg(F.max("month")).scalar()
    valid_to = F.when(F.col("last_month") < latest, F.last_day("last_month"))
    return runs.select("Contract", "valid_from", valid_to.alias("valid_to"), "most_watch", "seconds")


def device_switches(recs: DataFrame) -> DataFrame:
    """Devices that stop reporting under one contract and next start under another.

    ``recs`` carry ``Mac``, compared without colons and case; unset and all-zero
    addresses are no devices.  A contract hands over to every contract that
    starts after its last day, but not after another one has come and gone in
    between.  Those start days are listed, at most as many as the period has, and
    joined as keys, so contracts of a device are never compared in pairs.
    """
    mac = F.upper(F.replace(F.col("Mac"), F.lit(":"), F.lit("")))
    spans = valid_records(recs).withColumn("Mac", mac).filter(F.col("Mac").rlike("[^0]") & F.col("Date").isNotNull())
    spans = spans.groupBy("Mac", "Contract").agg(
        F.unix_date(F.min("Date")).alias("first"), F.unix_date(F.max("Date")).alias("last")
    )
    starts = spans.groupBy("Mac", F.col("first").alias("day")).agg(F.min("last").alias("ended"), F.lit(True).alias("starts"))
    ends = spans.select("Mac", F.col("last").alias("day")).distinct()
    later = Window.partitionBy("Mac").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    # The last day on which a contract can start and still follow one that ends on this day.
    days = ends.join(starts, ["Mac", "day"], "full").withColumn("until", F.min("ended").over(later))
    following = ends.join(days.select("Mac", "day", "until"), ["Mac", "day"]).filter("until IS NOT NULL").select(
        "Mac", F.col("day").alias("last"), F.explode(F.sequence(F.col("day") + 1, F.col("until"))).alias("first")
    )
    successors = following.join(spans.select("Mac", "first", F.col("Contract").alias("to_contract")), ["Mac", "first"])
    return spans.select("Mac", "last", F.col("Contract").alias("from_contract")).join(successors, ["Mac", "last"]).select(
        "Mac",
        "from_contract",
        "to_contract",
        F.date_from_unix_date("last").alias("last_day"),
        F.date_from_unix_date("first").alias("first_day"),
        (F.col("first") - F.col("last")).alias("gap_days"),
    )

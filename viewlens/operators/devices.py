"""Devices behind contracts: counts, shared boxes, and households linked by shared boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions import day_masks, days_in_masks
from viewlens.model import DURATION_COLUMNS, PROFILE_COLUMNS, Period
from viewlens.operators.components import connected_components
from viewlens.operators.prepare import contract_records, valid_records
from viewlens.operators.profile import label_profile, profile_totals


def contract_devices(recs: DataFrame) -> DataFrame:
    """Distinct devices, valid records and viewing days behind each contract.

    Records are first reduced to one row per (contract, device, day), so the
    two distinct counts never expand raw log rows.
    """
    cells = valid_records(recs).groupBy("Contract", "Mac", "Date").agg(F.count(F.lit(1)).alias("_n"))
    return cells.groupBy("Contract").agg(
        F.countDistinct("Mac").alias("devices"),
        F.sum("_n").cast("bigint").alias("records"),
        F.countDistinct("Date").alias("days"),
    )


def shared_devices(recs: DataFrame) -> DataFrame:
    """Device addresses seen with two or more contracts in valid records, with those contracts."""
    pairs = (
        valid_records(recs)
        .filter(F.col("Mac").isNotNull())
        .groupBy("Mac", "Contract")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("Mac")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sort_array(F.collect_list("Contract")).alias("contract_list"),
            F.sum("_n").cast("bigint").alias("records"),
        )
        .filter(F.col("contracts") >= 2)
    )


def device_links(recs: DataFrame) -> DataFrame:
    """Distinct (contract, device) edges of valid records; placeholder all-zero addresses link nothing."""
    return (
        valid_records(recs)
        .filter(F.col("Mac").isNotNull() & ~F.col("Mac").rlike(r"^[0:]*\z"))
        .select("Contract", "Mac")
        .distinct()
    )


def contract_links(recs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) from every contract that shares a device to the smallest contract on it.

    Devices with one contract link nothing and drop out before the search for groups.
    """
    links = device_links(recs)
    shared = links.groupBy("Mac").agg(F.min("Contract").alias("b"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return links.join(shared, "Mac").select(F.col("Contract").alias("a"), "b")


def device_components(recs: DataFrame) -> DataFrame:
    """Every contract with a valid record, its group's smallest contract and the group's size."""
    nodes = valid_records(recs).select("Contract").distinct()
    groups = connected_components(contract_links(recs)).withColumnRenamed("node", "Contract")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(groups.join(sizes, "component"), "Contract", "left").select(
        "Contract",
        F.coalesce("component", "Contract").alias("component"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("size"),
    )


def household_profiles(recs: DataFrame, period: Period) -> DataFrame:
    """The behaviour profile of every device group, its contracts taken together.

    Watch time adds up over the group's contracts, the last valid day is the
    latest of theirs, and active days are the days on which any of them sent
    a record.  ``component`` names the group by its smallest contract and
    ``contracts`` counts them; contracts without a device link are groups of
    one.  Records are first aggregated per contract, active days as day masks, so
    only one row per contract meets the group table.
    """
    groups = device_components(recs).select("Contract", "component", F.col("size").alias("contracts"))
    masks = list(day_masks("Date", period))
    joined = profile_totals(recs, period, keep_masks=True).join(groups, "Contract")
    totals = joined.groupBy("component", "contracts").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in DURATION_COLUMNS],
        F.max("latest_date").alias("latest_date"),
        *[F.bit_or(mask).alias(mask) for mask in masks],
    )
    totals = totals.withColumn("frequency", days_in_masks(masks))
    labelled = label_profile(totals.withColumnRenamed("component", "Contract"), period.report_day, keep=("contracts",))
    return labelled.select(F.col("Contract").alias("component"), "contracts", *PROFILE_COLUMNS[1:])

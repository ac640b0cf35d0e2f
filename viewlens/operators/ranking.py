"""Rankings and distributions over profiles, without funnelling rows through one task.

A global ``Window.orderBy`` with no partition sends every row to a single
task.  Instead: top-n uses ``orderBy().limit()`` (a per-partition top-n),
top-n per group uses a window group limit (a partial top-n in every map task),
and global ranks come from a range-partitioned count of larger values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions import taste_size
from viewlens.model import TAXONOMY
from viewlens.session import ensure_checkpoint_dir


def top_n(df: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1 in a ``rank`` column."""
    page = df.orderBy(*order).limit(n)
    return page.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_n_per_group(df: DataFrame, group: str, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` within each value of ``group``, with ``rank``.

    A row-number window filtered to ``n`` plans as a window group limit: each
    map task keeps only its first ``n`` rows per group before the shuffle, so
    the final ranking sees at most ``n`` rows per task and group however large
    the group is.
    """
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= n)


def dense_descending_rank(df: DataFrame, value: str, partitions: int = 64) -> DataFrame:
    """Adds ``rank`` (1 + rows with a larger ``value``) and ``n`` (all rows) to every row.

    Distinct values with their counts are range-partitioned in descending
    order; each partition's running count plus the counts of the partitions
    before it (one small row per partition) gives the rank.  No step holds all
    values in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = counts.repartitionByRange(partitions, F.col(value).desc()).withColumn("_p", F.spark_partition_id())
    # Saved, as a second computation may cut the ranges elsewhere.
    ordered = ordered.checkpoint()
    within = ordered.withColumn(
        "_larger_here",
        F.coalesce(
            F.sum("_c").over(
                Window.partitionBy("_p").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    per_part = ordered.groupBy("_p").agg(F.sum("_c").alias("_pc"))
    offsets = per_part.select(
        "_p",
        F.coalesce(
            F.sum("_pc").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_pc").over(Window.partitionBy(F.lit(1))).alias("n"),
    )
    # ``offsets`` has one row per range partition, so it is broadcast by size.
    ranks = within.join(F.broadcast(offsets), "_p").select(
        value, (F.col("_before") + F.col("_larger_here") + 1).cast("bigint").alias("rank"), "n"
    )
    return df.join(ranks, value)


def percentile_of_rank(rank: str = "rank", n: str = "n") -> Column:
    """Share of the other rows not larger: ``(n - rank) / (n - 1)``, 1.0 when there is one row."""
    return F.when(F.col(n) <= 1, F.lit(1.0)).otherwise(
        (F.col(n) - F.col(rank)).cast("double") / (F.col(n) - 1).cast("double")
    )


def category_shares(profile: DataFrame) -> DataFrame:
    """Each category's share of a profile's total; all NULL when the total is not positive."""
    total = F.col("TotalDuration")
    return profile.select(
        "Contract",
        *[
            F.when(total > 0, F.col(c.column).cast("double") / total.cast("double")).alias(f"{c.label.lower()}_share")
            for c in TAXONOMY
        ],
    )


def unpivot_categories(profile: DataFrame, value: str = "seconds") -> DataFrame:
    """Long form of a profile's category columns: Contract, Category, value."""
    pairs = ", ".join(f"'{c.label}', {c.column}" for c in TAXONOMY)
    return profile.selectExpr("Contract", f"stack({len(TAXONOMY)}, {pairs}) AS (Category, {value})")


def period_kpis(profile: DataFrame) -> DataFrame:
    """Headline figures of a set of profiles, in one row."""
    return profile.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum("TotalDuration").cast("bigint").alias("seconds"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg((F.col("recency") <= 7).cast("double")).alias("recent_share"),
        F.count_if(taste_size("taste") >= 2).alias("multi_category"),
    )


def recency_band(recency: Column) -> Column:
    return (
        F.when(recency <= 1, F.lit("1"))
        .when(recency <= 7, F.lit("2-7"))
        .when(recency <= 14, F.lit("8-14"))
        .otherwise(F.lit("15+"))
    )


def frequency_band(frequency: Column) -> Column:
    return (
        F.when(frequency <= 1, F.lit("1"))
        .when(frequency <= 7, F.lit("2-7"))
        .when(frequency <= 20, F.lit("8-20"))
        .otherwise(F.lit("21+"))
    )

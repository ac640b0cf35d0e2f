"""Small-memory estimates: distinct counts, quantiles, heavy hitters and samples.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``): one
sketch per group, and the overall figure is the union of the group sketches,
so the log is scanned once.  Quantiles use Spark's ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.prepare import valid_records

# HyperLogLog precision: 2^16 registers, about 0.4% relative standard error.
HLL_LG_K = 16

# Rank accuracy of quantile estimates: 1 / 10000 of the records.
QUANTILE_ACCURACY = 10000


def distinct_per_group(df: DataFrame, group: str, value: str, total_label: str | None = None) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` (0 when all are NULL); with ``total_label``
    also one overall row."""
    sketches = df.groupBy(group).agg(
        F.hll_sketch_agg(value, HLL_LG_K).alias("_sk")
    )
    per_group = sketches.select(group, F.hll_sketch_estimate("_sk").alias("est"))
    if total_label is None:
        return per_group
    overall = sketches.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(total_label).alias(group), F.hll_sketch_estimate("_sk").alias("est")
    )
    return per_group.unionByName(overall)


def distinct_devices(recs: DataFrame) -> DataFrame:
    """Estimated distinct device addresses per category of valid records, plus an ``ALL`` row."""
    est = distinct_per_group(valid_records(recs), "Category", "Mac", total_label="ALL")
    return est.select("Category", F.col("est").alias("est_devices"))


def daily_active_estimate(recs: DataFrame) -> DataFrame:
    """Estimated distinct valid contracts per day, and over the whole period on every row."""
    sketches = valid_records(recs).groupBy("Date").agg(F.hll_sketch_agg("Contract", HLL_LG_K).alias("_sk"))
    overall = sketches.select(F.hll_sketch_estimate(F.hll_union_agg("_sk"))).scalar()
    return sketches.select(
        "Date", F.hll_sketch_estimate("_sk").alias("est_contracts"), overall.alias("est_all")
    )


def duration_quantiles(recs: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Estimated quantiles of single-record watch time per category, with the record count."""
    base = valid_records(recs).filter(F.col("TotalDuration").isNotNull())
    q = F.percentile_approx("TotalDuration", list(quantiles), QUANTILE_ACCURACY)
    out = base.groupBy("Category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return out.select("Category", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_contracts(recs: DataFrame, share: float = 0.01) -> DataFrame:
    """Contracts with at least ``share`` of all valid records, with their record counts.

    Counts come from one partially-aggregated ``groupBy`` (one row per contract
    per map task crosses the shuffle); the total is a scalar subquery.
    """
    valid = valid_records(recs)
    total = valid.select(F.count(F.lit(1))).scalar()
    counts = valid.groupBy("Contract").agg(F.count(F.lit(1)).alias("est_records"))
    return counts.filter(F.col("est_records") >= F.lit(share) * total)


def sample_contracts(recs: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every valid record of a random sample of contracts, each kept with probability ``fraction``.

    A contract's draw is a seeded hash of its key, so all its records are kept
    or dropped together, on any partition, with no shuffle.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("Contract")), F.lit(scale))
    return valid_records(recs).filter(draw < F.lit(int(fraction * scale))).select(
        "Contract", "Category", "TotalDuration", "Date"
    )


# Buckets of single-record watch time, in seconds.
DURATION_BUCKETS = ("<0", "0", "1-59", "60-599", "600-3599", "3600-86399", "86400+")


def duration_bucket(seconds):
    """Bucket label of a record's watch time."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return (
        F.when(s < 0, F.lit("<0"))
        .when(s == 0, F.lit("0"))
        .when(s < 60, F.lit("1-59"))
        .when(s < 600, F.lit("60-599"))
        .when(s < 3600, F.lit("600-3599"))
        .when(s < 86400, F.lit("3600-86399"))
        .otherwise(F.lit("86400+"))
    )


def duration_histogram(recs: DataFrame) -> DataFrame:
    """Records and seconds per category and watch-time bucket, over valid records with a duration."""
    base = valid_records(recs).filter(F.col("TotalDuration").isNotNull())
    return base.groupBy("Category", duration_bucket("TotalDuration").alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("TotalDuration").cast("bigint").alias("seconds")
    )

"""Reports over the period profile: KPIs, rankings, distributions and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import ranking
from viewlens.plans.profiles import CUSTOMER_PROFILE_SQL, customer_profile


def period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the period's profiles in one row."""
    return ranking.period_kpis(customer_profile(spark, tables_dir))


def top_contracts_by_watch(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` subscribers with the most total watch time."""
    order = [F.col("TotalDuration").desc(), F.col("Contract").asc()]
    return ranking.top_n(customer_profile(spark, tables_dir), n, order, ["Contract", "TotalDuration", "most_watch"])


def top_contracts_per_category(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each category, the ``n`` subscribers who watched it most."""
    long = ranking.unpivot_categories(customer_profile(spark, tables_dir)).filter(F.col("seconds") > 0)
    order = [F.col("seconds").desc(), F.col("Contract").asc()]
    return ranking.top_n_per_group(long, "Category", n, order).select(
        "Category", "rank", "Contract", "seconds"
    )


def taste_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers and watch time per favourite category and taste."""
    return (
        customer_profile(spark, tables_dir)
        .groupBy("most_watch", "taste")
        .agg(F.count(F.lit(1)).alias("profiles"), F.sum("TotalDuration").cast("bigint").alias("seconds"))
    )


def recency_frequency_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers and watch time in a grid of recency and frequency bands."""
    p = customer_profile(spark, tables_dir)
    return (
        p.groupBy(
            ranking.recency_band(F.col("recency")).alias("recency_band"),
            ranking.frequency_band(F.col("frequency")).alias("frequency_band"),
        )
        .agg(F.count(F.lit(1)).alias("profiles"), F.sum("TotalDuration").cast("bigint").alias("seconds"))
    )


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's watch time as shares of the five categories."""
    return ranking.category_shares(customer_profile(spark, tables_dir))


def watch_time_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's place on the percentile scale of total watch time."""
    p = customer_profile(spark, tables_dir).select("Contract", "TotalDuration")
    ranked = ranking.dense_descending_rank(p, "TotalDuration")
    return ranked.select("Contract", "TotalDuration", "rank", ranking.percentile_of_rank().alias("pct"))


def _over_profile(sql: str) -> str:
    return f"WITH p AS ({CUSTOMER_PROFILE_SQL}) {sql}"


PERIOD_KPIS_SQL = _over_profile(
    """SELECT count(*) AS profiles, CAST(sum(TotalDuration) AS BIGINT) AS seconds,
    avg(CAST(frequency AS DOUBLE)) AS avg_frequency, avg(CASE WHEN recency <= 7 THEN 1.0 ELSE 0.0 END) AS recent_share,
    count(*) FILTER (WHERE len(string_split(trim(taste), ' ')) >= 2) AS multi_category FROM p"""
)

TOP_CONTRACTS_BY_WATCH_SQL = _over_profile(
    """SELECT CAST(row_number() OVER (ORDER BY TotalDuration DESC, Contract) AS INTEGER) AS rank,
    Contract, TotalDuration, most_watch FROM p ORDER BY TotalDuration DESC, Contract LIMIT 100"""
)

TOP_CONTRACTS_PER_CATEGORY_SQL = _over_profile(
    """SELECT Category, rank, Contract, seconds FROM (
      SELECT Category, Contract, seconds,
        CAST(row_number() OVER (PARTITION BY Category ORDER BY seconds DESC, Contract) AS INTEGER) AS rank
      FROM (UNPIVOT (SELECT Contract, TVDuration AS TV, MovieDuration AS Movie, RelaxDuration AS Relax,
              ChildDuration AS Child, SportDuration AS Sport FROM p)
            ON TV, Movie, Relax, Child, Sport INTO NAME Category VALUE seconds)
      WHERE seconds > 0) WHERE rank <= 10"""
)

TASTE_DISTRIBUTION_SQL = _over_profile(
    """SELECT most_watch, taste, count(*) AS profiles, CAST(sum(TotalDuration) AS BIGINT) AS seconds
    FROM p GROUP BY most_watch, taste"""
)

RECENCY_FREQUENCY_SEGMENTS_SQL = _over_profile(
    """SELECT CASE WHEN recency <= 1 THEN '1' WHEN recency <= 7 THEN '2-7' WHEN recency <= 14 THEN '8-14' ELSE '15+' END
      AS recency_band,
      CASE WHEN frequency <= 1 THEN '1' WHEN frequency <= 7 THEN '2-7' WHEN frequency <= 20 THEN '8-20' ELSE '21+' END
      AS frequency_band, count(*) AS profiles, CAST(sum(TotalDuration) AS BIGINT) AS seconds
    FROM p GROUP BY 1, 2"""
)

CATEGORY_SHARE_SQL = _over_profile(
    """SELECT Contract,
      CASE WHEN TotalDuration > 0 THEN TVDuration / TotalDuration END AS tv_share,
      CASE WHEN TotalDuration > 0 THEN MovieDuration / TotalDuration END AS movie_share,
      CASE WHEN TotalDuration > 0 THEN RelaxDuration / TotalDuration END AS relax_share,
      CASE WHEN TotalDuration > 0 THEN ChildDuration / TotalDuration END AS child_share,
      CASE WHEN TotalDuration > 0 THEN SportDuration / TotalDuration END AS sport_share
    FROM p"""
)

WATCH_TIME_PERCENTILE_SQL = _over_profile(
    """SELECT Contract, TotalDuration, rank() OVER (ORDER BY TotalDuration DESC) AS rank,
      CASE WHEN count(*) OVER () = 1 THEN 1.0
        ELSE (count(*) OVER () - rank() OVER (ORDER BY TotalDuration DESC)) / (count(*) OVER () - 1) END AS pct
    FROM p"""
)

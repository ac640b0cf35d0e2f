"""Model-based jobs: viewing-taste segments and churn propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import churn, segments, similarity
from viewlens.plans.common import log_table
from viewlens.model import DURATION_COLUMNS
from viewlens.plans.profiles import customer_profile
from viewlens.sources.log import EmptyLogError, log_period
from viewlens.operators.prepare import records


def kmeans_taste_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Subscribers in ``k`` viewing-taste segments by their category shares, with segment centres."""
    return segments.kmeans_segments(segments.taste_points(customer_profile(spark, tables_dir)), k=k)


def similar_contracts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every subscriber, the ``k`` subscribers with the most similar category mix (cosine)."""
    points = segments.has_positive_mix(customer_profile(spark, tables_dir)).select("Contract", *DURATION_COLUMNS)
    return similarity.nearest_subscribers(points, k=k)


def churn_propensity(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Each subscriber's chance of going silent in the log's last ``horizon_days`` days, from earlier viewing."""
    log = log_table(spark, tables_dir)
    try:
        period = log_period(log)
    except EmptyLogError:
        return spark.createDataFrame([], "Contract string, score double")
    cutoff = period.end - dt.timedelta(days=horizon_days)
    return churn.churn_scores(records(log), period.start, cutoff, horizon_days)

"""Churn propensity: the chance that a subscriber goes silent in the coming week.

Features describe a contract's valid viewing up to a cutoff day.  A logistic
regression (Spark ML) learns from the same features one week earlier, whose
outcome week is already in the log before the cutoff, so scoring never reads
a record dated after the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions import day_masks, days_in_masks
from viewlens.model import Period
from viewlens.operators.prepare import valid_records
from viewlens.session import ensure_checkpoint_dir

FEATURES = (
    "days_since_last",
    "days_since_first",
    "active_days",
    "active_last_7",
    "active_last_14",
    "log_seconds",
    "log_seconds_last_7",
)


def viewing_features(period: Period) -> Column:
    """The features of a contract's viewing in a period, as one aggregate over its valid records."""
    inside = F.col("Date").between(F.lit(period.start), F.lit(period.end))
    age = F.datediff(F.lit(period.end), F.col("Date"))

    def active_days(last: int) -> Column:
        first = max(period.start, period.end - dt.timedelta(days=last - 1))
        return days_in_masks(day_masks("Date", Period(first, period.end)).values())

    def log_seconds(last: int) -> Column:
        seconds = F.sum(F.when(inside & (age < last), F.col("TotalDuration")))
        return F.log1p(F.greatest(F.coalesce(seconds, F.lit(0)), F.lit(0)))

    values = (
        F.min(F.when(inside, age)),
        F.max(F.when(inside, age)),
        active_days(period.length),
        active_days(7),
        active_days(14),
        log_seconds(period.length),
        log_seconds(7),
    )
    return F.struct(*[value.cast("double").alias(name) for name, value in zip(FEATURES, values, strict=True)])


def churn_examples(recs: DataFrame, start: dt.date, cutoff: dt.date, horizon_days: int = 7) -> DataFrame:
    """Per contract with a valid record from ``start`` to ``cutoff``: features ``now`` and ``before``, and ``label``.

    ``before`` describes the viewing up to ``horizon_days`` before the cutoff, and ``label`` is 1
    if none followed; a contract that came later has neither.  All come from one aggregation of
    fixed width, so the log is read once and shuffled as one row per contract and task.
    """
    train_cutoff = cutoff - dt.timedelta(days=horizon_days)
    came_before = F.min("Date") <= F.lit(train_cutoff)
    return (
        valid_records(recs)
        .filter(F.col("Date").between(F.lit(start), F.lit(cutoff)))
        .groupBy("Contract")
        .agg(
            viewing_features(Period(start, cutoff)).alias("now"),
            F.when(came_before, viewing_features(Period(start, train_cutoff))).alias("before"),
            F.when(came_before, (F.max("Date") <= F.lit(train_cutoff)).cast("double")).alias("label"),
        )
    )


def churn_scores(recs: DataFrame, start: dt.date, cutoff: dt.date, horizon_days: int = 7) -> DataFrame:
    """Scores every contract with valid viewing from ``start`` to ``cutoff`` by its chance of no valid record
    in the ``horizon_days`` after the cutoff, using only records dated up to the cutoff."""
    ensure_checkpoint_dir(recs.sparkSession)
    # Learning reads its examples several times.
    examples = churn_examples(recs, start, cutoff, horizon_days).checkpoint()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = examples.filter(F.col("label").isNotNull()).select("before.*", "label")
    model = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0).fit(assembler.transform(train))
    scored = model.transform(assembler.transform(examples.select("Contract", "now.*")))
    return scored.select("Contract", vector_to_array("probability")[1].alias("score"))

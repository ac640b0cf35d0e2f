"""Subscribers who have stopped viewing, watched for in a stream of the log.

The job remembers every contract's viewing days and the last day the log has reached.  After
each batch it works out the silences of the contracts that may have changed: those with new
rows, and all of them once the log reaches a new day, as a silence then may have become long
enough.  What differs from before is reported: silences that opened, that changed because a
late record came in or viewing went on, and that were withdrawn.  Days are kept as sets, so
neither the order of rows nor the split into batches changes the outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.functions import is_valid_record
from viewlens.operators.prepare import records
from viewlens.sources.parts import bucket, current_parts, publish, read_parts, stage
from viewlens.streaming.jobs import StreamPaths, start_stream
from viewlens.streaming.sinks import KEY_PARTS

LEAST_DAYS = 14

_DAYS = "Contract string, days array<date>, seen_to date"
SILENCE = "Contract string, silent_from date, silent_to date, days int"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def silences(days: str, end_day: Column, least_days: int = LEAST_DAYS) -> Column:
    """The silences between sorted viewing days and after the last of them, as an array.

    Each has its first day, its last one (NULL if no viewing day follows) and its length, which
    for an open one counts through ``end_day``.
    """
    following = F.slice(days, 2, F.size(days))
    pairs = F.arrays_zip(F.col(days).alias("day"), following.alias("next"))
    gaps = F.transform(
        pairs,
        lambda p: F.struct(
            F.date_add(p["day"], 1).alias("silent_from"),
            F.date_sub(p["next"], 1).alias("silent_to"),
            (F.datediff(F.coalesce(p["next"], F.date_add(end_day, 1)), p["day"]) - 1).alias("days"),
        ),
    )
    return F.filter(gaps, lambda g: g["days"] >= least_days)


def _listed(known: DataFrame, end_day: dt.date | None, least_days: int) -> DataFrame:
    found = known.select("Contract", F.inline(silences("days", F.lit(end_day).cast("date"), least_days)))
    return found.select("Contract", "silent_from", "silent_to", F.col("days").cast("int").alias("days"))


def _end_day(spark: SparkSession, path: str) -> dt.date | None:
    return read_parts(spark, path, _schema("seen_to date"), lambda part: part == "end").agg(F.max("seen_to")).first()[0]


def _is_keyed(part: str) -> bool:
    return part.startswith("key-")


def silence_stream(log: DataFrame, paths: StreamPaths, least_days: int = LEAST_DAYS):
    """Watches a log stream for contracts without a viewing day for ``least_days`` days. Returns the query.

    The contracts' days and the reports of a batch become visible together, so a batch that
    is repeated after a stop finds its rows known already and reports nothing again.
    """
    path = paths.table("silences")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        recs = records(batch)
        seen = recs.groupBy("Contract").agg(
            F.collect_set(F.when(is_valid_record("Contract", "Category"), F.col("Date"))).alias("days"),
            F.max("Date").alias("seen_to"),
        ).persist()
        before = _end_day(spark, path)
        end = max(filter(None, [before, seen.agg(F.max("seen_to")).first()[0]]), default=None)
        new = seen.filter(F.size("days") > 0).select("Contract", "days")
        part = bucket(["Contract"], KEY_PARTS)
        touched = {r[0] for r in new.select(part).distinct().collect()}
        if end != before:
            touched |= set(filter(_is_keyed, current_parts(spark, path)))
        known = read_parts(spark, path, _schema("Contract string, days array<date>"), touched.__contains__)
        every = known.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False)))
        merged = every.groupBy("Contract").agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"),
            F.flatten(F.collect_list(F.when(F.col("old"), F.col("days")))).alias("days_before"),
        ).persist()
        after = _listed(merged, end, least_days)
        prior = _listed(merged.select("Contract", F.col("days_before").alias("days")), before, least_days)
        reports = _changes(prior, after).withColumn("batch", F.lit(epoch_id).cast("bigint"))
        changed = merged.filter(F.size("days") > F.size("days_before")).select(part).distinct()
        rewritten = {r[0] for r in changed.collect()}
        kept = merged.filter(part.isin(sorted(rewritten))).select("Contract", "days").repartition(part)
        parts = stage(kept, path, part) + stage(reports, path, f"reports-{epoch_id}")
        if end != before:
            parts += stage(spark.createDataFrame([(end,)], "seen_to date"), path, "end")
        publish(spark, path, parts)
        merged.unpersist()
        seen.unpersist()

    return start_stream(log, paths, write)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to report: ``opened``, ``changed`` or ``withdrawn`` silences, told by contract and first day.

    A silence that goes on day by day is reported once, when it opens.
    """
    key = ["Contract", "silent_from"]
    old = before.select(*key, F.struct("silent_to", "days").alias("old"))
    new = after.select(*key, F.struct("silent_to", "days").alias("new"))
    both = old.join(new, key, "full_outer")
    change = (
        F.when(F.col("old").isNull(), "opened")
        .when(F.col("new").isNull(), "withdrawn")
        .when(~F.col("old.silent_to").eqNullSafe(F.col("new.silent_to")), "changed")
    )
    told = F.coalesce("new", "old")
    return both.select(*key, told["silent_to"].alias("silent_to"), told["days"].alias("days"), change.alias("change")).filter("change IS NOT NULL")


def current_silences(spark: SparkSession, paths: StreamPaths, least_days: int = LEAST_DAYS) -> DataFrame:
    """All silences by what the stream has seen so far, one row each."""
    path = paths.table("silences")
    known = read_parts(spark, path, _schema("Contract string, days array<date>"), _is_keyed)
    return _listed(known, _end_day(spark, path), least_days)


def silence_reports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every report so far, with the number of the ``batch`` that gave rise to it."""
    schema = _schema(SILENCE + ", change string, batch bigint")
    return read_parts(spark, paths.table("silences"), schema, lambda part: part.startswith("reports-"))

"""Merged contract keys, favourites over time, device hand-overs and pseudonyms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of_spark
from viewlens.model import LOG_SCHEMA, Period
from viewlens.operators import quality
from viewlens.operators.forecast import expected_active_days
from viewlens.operators.histories import merged_key_profile
from viewlens.operators.prepare import records
from viewlens.operators.profile import customer_profile
from viewlens.operators.pseudonyms import pseudonymous_log
from viewlens.operators.quality import duplicate_ids, latest_copy_per_id, quality_report
from viewlens.plans import histories
from viewlens.plans.common import log_table
from viewlens.sources.log import read_log, table_path

JUNE = Period.of("2026-06-01", "2026-06-30")


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_histories_match_reference_sql(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    assert_same_rows(histories.favourite_history(spark, tables_dir), tables_dir, histories.FAVOURITE_HISTORY_SQL)
    switches = histories.device_churn(spark, tables_dir)
    assert_same_rows(switches, tables_dir, histories.DEVICE_CHURN_SQL)


def test_spelling_of_a_contract_changes_only_the_merged_keys(spark, small):
    log = log_table(spark, small)
    contract = F.col("_source.Contract")
    respelled = F.when(F.col("_id") < "M", F.concat(F.lit(" "), F.lower(contract), F.lit("　"))).otherwise(contract)
    changed = log.withColumn("_source", F.col("_source").withField("Contract", respelled))
    plain = merged_key_profile(records(log), JUNE)
    merged = merged_key_profile(records(changed), JUNE)
    assert rows_of_spark(merged.drop("merged_keys")) == rows_of_spark(plain.drop("merged_keys"))
    assert merged.filter("size(merged_keys) > 1").count() > 0


def test_pseudonyms_are_stable_distinct_and_keep_profiles(spark, small):
    log = log_table(spark, small)
    shared = pseudonymous_log(log, b"made-up key")
    assert rows_of_spark(shared) == rows_of_spark(pseudonymous_log(log, b"made-up key"))
    assert shared.join(pseudonymous_log(log, b"other key").filter("Contract != '0'"), "Contract", "left_semi").isEmpty()
    for column in ("Contract", "Mac"):
        assert shared.select(column).distinct().count() == log.select(f"_source.{column}").distinct().count()
    as_log = shared.select(F.struct("AppName", "Contract", "Mac", "TotalDuration").alias("_source"), "file_name")
    got = customer_profile(records(as_log), JUNE).drop("Contract")
    assert rows_of_spark(got) == rows_of_spark(customer_profile(records(log), JUNE).drop("Contract"))
    assert "made-up key" not in shared._jdf.queryExecution().toString()


def test_forecast_beats_the_mean_and_reads_no_later_record(spark, medium):
    recs = records(read_log(spark, table_path(medium, "archive_log")))
    april = F.col("Date").between("2026-04-01", "2026-04-30")
    forecast = expected_active_days(recs, histories.FORECAST_MONTHS)
    assert rows_of_spark(forecast) == rows_of_spark(expected_active_days(recs.filter(~april), histories.FORECAST_MONTHS))
    true = recs.filter(april).groupBy("Contract").agg(F.countDistinct("Date").alias("days"))
    both = forecast.join(true, "Contract", "left").fillna(0, ["days"])
    error = F.sqrt(F.avg((F.col("days") - F.col("expected_days")) ** 2)) / F.stddev_pop("days")
    assert both.select(error).first()[0] < 0.85


@pytest.mark.parametrize("report,exchanges", [(quality_report, 2), (duplicate_ids, 1), (latest_copy_per_id, 1)])
def test_whole_log_rows_are_shuffled_once(spark, small, report, exchanges):
    plan = report(log_table(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == exchanges
    assert plan.count("Exchange hashpartitioning(_id") == 1


def test_rows_of_an_id_meet_in_more_tasks_the_more_rows_and_are_sorted_only_there(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    # Made-up records: each id lands twice.
    rows = [(f"id-{i % 1000}", None, i, None, None, "20260101.json", dt.datetime(2026, 1, 2, i // 1000)) for i in range(2000)]
    latest = latest_copy_per_id(spark.createDataFrame(rows, LOG_SCHEMA))
    before_shuffle = latest._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")[1]
    assert "Sort" not in before_shuffle
    assert latest.rdd.getNumPartitions() == 20
    assert sorted(r["_score"] for r in latest.collect()) == list(range(1000, 2000))

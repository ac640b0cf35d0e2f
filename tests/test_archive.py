"""Periods of several months, from the archive and from small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from viewlens.model import Period
from viewlens.operators.devices import household_profiles
from viewlens.operators.profile import customer_profile
from viewlens.operators.ranking import dense_descending_rank
from viewlens.operators.timeline import activity_calendar
from viewlens.plans import archive, profiles
from viewlens.sources.landing import line_class
from viewlens.sources.log import table_path

HUNDRED_DAYS = Period.of("2026-01-01", "2026-04-10")


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_archive_jobs_match_reference_sql(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    assert_same_rows(archive.quarter_profile(spark, tables_dir), tables_dir, archive.QUARTER_PROFILE_SQL)
    assert_same_rows(archive.monthly_movement(spark, tables_dir), tables_dir, archive.MONTHLY_MOVEMENT_SQL)


def test_profile_of_151_days_matches_reference_sql(spark, small):
    whole = profiles.log_profile(spark, table_path(small, "archive_log"))
    assert_same_rows(whole, small, profiles.CUSTOMER_PROFILE_SQL.replace("watch_log", "archive_log"))


@pytest.fixture(scope="module")
def hundred_days(spark):
    # Made-up records: two contracts share a device, one on all days and one on every third.
    day = F.date_add(F.lit(HUNDRED_DAYS.start), F.col("id").cast("int"))
    base = spark.range(100).select(day.alias("Date"), "id", F.lit("TV").alias("Category"), F.lit("A1").alias("Mac"))
    base = base.withColumn("TotalDuration", F.lit(60).cast("bigint"))
    one, two = base.withColumn("Contract", F.lit("C1")), base.filter("id % 3 = 0").withColumn("Contract", F.lit("C2"))
    return one.unionByName(two)


def test_long_periods_count_every_day_once(hundred_days):
    found = {r.Contract: r.frequency for r in customer_profile(hundred_days, HUNDRED_DAYS).collect()}
    assert found == {"C1": 100, "C2": 34}
    house = household_profiles(hundred_days, HUNDRED_DAYS).collect()
    assert [(r.component, r.contracts, r.frequency, r.TotalDuration) for r in house] == [("C1", 2, 100, 134 * 60)]
    calendar = {r.Contract: r.calendar for r in activity_calendar(hundred_days, HUNDRED_DAYS).collect()}
    assert calendar == {"C1": "1" * 100, "C2": ("100" * 34)[:100]}
    assert HUNDRED_DAYS.end == dt.date(2026, 4, 10)


def test_text_after_an_object_makes_a_line_bad(spark):
    # Deliberately corrupted lines, made up for the test.
    lines = ['{"_id":"x"}', '{"_id":"x"}]', '{"_id":"x"}] junk', '{"_id":"x"}}', '{"_id":"x"},{"a":1}', '{"_id":"x"}, "b":{}']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(line_class("line"))
    assert [r[0] for r in rows.collect()] == ["good"] + ["bad"] * 5


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(3000).select((F.col("id") % 1000).alias("v"))
        wrong = dense_descending_rank(rows, "v").filter(F.col("rank") != (999 - F.col("v")) * 3 + 1)
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")

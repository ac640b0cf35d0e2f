import datetime as dt

import pytest

from tests.oracle import assert_same_rows, rows_of_spark
from viewlens.model import PROFILE_COLUMNS, PROFILE_SCHEMA, Period
from viewlens.operators.prepare import records
from viewlens.operators.profile import customer_profile, monthly_profiles, profile_from_daily
from viewlens.operators.usage import active_days, daily_summary
from viewlens.plans import profiles
from viewlens.plans.common import log_table


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_customer_profile_matches_reference_sql(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    df = profiles.customer_profile(spark, tables_dir)
    assert tuple(df.columns) == PROFILE_COLUMNS
    assert df.schema == PROFILE_SCHEMA or [f.dataType for f in df.schema] == [f.dataType for f in PROFILE_SCHEMA]
    assert_same_rows(df, tables_dir, profiles.CUSTOMER_PROFILE_SQL)


def test_range_profile_matches_reference_sql(spark, medium):
    df = profiles.range_profile(spark, medium)
    assert df.select("report_date").distinct().collect()[0][0] == dt.date(2026, 6, 21)
    assert_same_rows(df, medium, profiles.RANGE_PROFILE_SQL)


def test_range_profile_rejects_reversed_range(spark, small):
    with pytest.raises(ValueError):
        profiles.range_profile(spark, small, start="2026-06-20", end="2026-06-10")


def test_range_profile_names_missing_day(spark, small):
    with pytest.raises(FileNotFoundError, match="20260701.json"):
        profiles.range_profile(spark, small, start="2026-06-29", end="2026-07-02")


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_single_aggregate_equals_step_by_step_composition(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    recs = records(log_table(spark, tables_dir))
    composed = profile_from_daily(daily_summary(recs), active_days(recs), dt.date(2026, 7, 1))
    assert rows_of_spark(composed) == rows_of_spark(profiles.customer_profile(spark, tables_dir))


def test_edge_case_log(spark):
    # Made-up log rows covering every taxonomy code, ties, zeros, NULLs, negatives and odd keys.
    rows = [
        ("20240128.json", "A", "CHANNEL", 10), ("20240128.json", "A", "KPLUS", 20), ("20240129.json", "A", "KPlus", 30),
        ("20240129.json", "A", "VOD", 40), ("20240130.json", "A", "FIMS", 50), ("20240128.json", "B", "SPORT", 7),
        ("20240128.json", "B", "RELAX", 7), ("20240128.json", "C", "CHILD", 5), ("20240130.json", "C", "kplus", 99),
        ("20240129.json", "D", "VOD", 0), ("20240129.json", "D", "SPORT", None), ("20240129.json", "E", None, 8),
        ("20240130.json", "F", "CHANNEL", -4), ("20240129.json", "0", "CHANNEL", 9), ("20240129.json", None, "CHANNEL", 9),
        ("20240130.json", "192.0.2.1", "CHANNEL", 50000), ("20240130.json", "192.0.2.1", "CHANNEL", 50000),
    ]
    df = spark.createDataFrame(
        [(f"r{i}", "i", 0, (app, c, None, d), "t", f, None) for i, (f, c, app, d) in enumerate(rows)],
        "_id string, _index string, _score bigint, _source struct<AppName:string,Contract:string,Mac:string,"
        "TotalDuration:bigint>, _type string, file_name string, landed_at timestamp_ntz",
    )
    got = rows_of_spark(customer_profile(records(df), Period(dt.date(2024, 1, 28), dt.date(2024, 1, 30))))
    d = dt.date
    want = [
        ("192.0.2.1", 100000, 0, 0, 0, 0, 100000, d(2024, 1, 30), d(2024, 1, 31), 1, 1, "TV", " TV"),
        ("A", 60, 90, 0, 0, 0, 150, d(2024, 1, 30), d(2024, 1, 31), 1, 3, "Movie", " TV Movie"),
        ("B", 0, 0, 7, 0, 7, 14, d(2024, 1, 28), d(2024, 1, 31), 3, 1, "Relax", " Relax Sport"),
        ("C", 0, 0, 0, 5, 0, 5, d(2024, 1, 28), d(2024, 1, 31), 3, 2, "Child", " Child"),
        ("D", 0, 0, 0, 0, 0, 0, d(2024, 1, 29), d(2024, 1, 31), 2, 1, "TV", ""),
        ("F", -4, 0, 0, 0, 0, -4, d(2024, 1, 30), d(2024, 1, 31), 1, 1, "Movie", " TV"),
    ]
    assert got == sorted(want)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_monthly_profiles_match_reference_sql(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    assert_same_rows(profiles.monthly_profiles(spark, tables_dir), tables_dir, profiles.MONTHLY_PROFILES_SQL)


def test_monthly_profiles_split_at_month_end(spark):
    # Made-up records on both sides of a month end.
    rows = [("20240131.json", "A", "VOD", 10), ("20240201.json", "A", "RELAX", 5), ("20240202.json", "A", "kplus", 1)]
    df = spark.createDataFrame(
        [(f"r{i}", "i", 0, (app, c, None, d), "t", f, None) for i, (f, c, app, d) in enumerate(rows)],
        "_id string, _index string, _score bigint, _source struct<AppName:string,Contract:string,Mac:string,"
        "TotalDuration:bigint>, _type string, file_name string, landed_at timestamp_ntz",
    )
    got = {r.month: r for r in monthly_profiles(records(df)).collect()}
    jan, feb = got[dt.date(2024, 1, 1)], got[dt.date(2024, 2, 1)]
    assert (jan.MovieDuration, jan.frequency, jan.report_date, jan.recency) == (10, 1, dt.date(2024, 2, 1), 1)
    assert (feb.RelaxDuration, feb.frequency, feb.latest_date, feb.report_date) == (5, 2, dt.date(2024, 2, 1), dt.date(2024, 3, 1))

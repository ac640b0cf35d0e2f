"""Property tests: the profile of random small logs equals a plain-Python computation of it."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewlens.functions import day_of_file
from viewlens.operators.quality import MAC_CLASSES, REJECT_REASONS, mac_class
from viewlens.operators.snapshot import date_value, number_value
from viewlens.operators.sketches import DURATION_BUCKETS
from viewlens.plans import daily, devices, estimates, landing, models, profiles, quality
from viewlens.sources.landing import LINE_CLASSES, classify_lines
from viewlens.sources.log import read_table
from viewlens.model import LANDING_SCHEMA, LOG_SCHEMA, Period, TAXONOMY
from viewlens.operators.prepare import records
from viewlens.operators.profile import customer_profile

START = dt.date(2024, 2, 26)
DAYS = 6
# Made-up codes: the known ones plus near misses, unknown codes and NULL.
APPS = ["CHANNEL", "KPLUS", "KPlus", "VOD", "FIMS", "RELAX", "CHILD", "SPORT", "kplus", " VOD", "OTHER", None]
# Made-up contract keys, including the placeholder, an empty key and NULL.
CONTRACTS = ["A", "B", "C", "0", "", "192.0.2.7", None]

row = st.tuples(
    st.integers(0, DAYS - 1),
    st.sampled_from(CONTRACTS),
    st.sampled_from(APPS),
    st.one_of(st.none(), st.integers(-100, 100_000)),
)


def _expected(rows):
    code = {a: c.label for c in TAXONOMY for a in c.app_codes}
    per = {}
    for day, contract, app, secs in rows:
        if contract is None or contract == "0":
            continue
        p = per.setdefault(contract, {"sums": {c.label: 0 for c in TAXONOMY}, "days": set(), "latest": None})
        p["days"].add(day)
        label = code.get(app)
        if label is None:
            continue
        p["latest"] = max(p["latest"], day) if p["latest"] is not None else day
        if secs is not None:
            p["sums"][label] += secs
    report = START + dt.timedelta(days=DAYS)
    out = []
    for contract, p in per.items():
        if p["latest"] is None:
            continue
        values = [p["sums"][c.label] for c in TAXONOMY]
        peak = max(values)
        favourite = next(c.label for c, v in zip(TAXONOMY, values) if v == peak)
        taste = "".join(" " + c.label for c, v in zip(TAXONOMY, values) if v != 0)
        latest = START + dt.timedelta(days=p["latest"])
        out.append((contract, *values, sum(values), latest, report, (report - latest).days, len(p["days"]), favourite, taste))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=40))
def test_profile_equals_plain_python(spark, rows):
    data = [
        (f"r{i}", "i", 0, None if app is None and contract is None and secs is None else (app, contract, "0A", secs), "t",
         f"{START + dt.timedelta(days=day):%Y%m%d}.json", None)
        for i, (day, contract, app, secs) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, LOG_SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in customer_profile(records(df), Period(START, START + dt.timedelta(days=DAYS - 1))).collect())
    assert got == _expected(rows)


@pytest.mark.parametrize(
    "name,day",
    [
        ("20260601.json", dt.date(2026, 6, 1)),
        ("20240229.json", dt.date(2024, 2, 29)),
        ("20230229.json", None),
        ("20260631.json", None),
        ("2026061.json", None),
        ("202606011.json", None),
        ("20260601.JSON", None),
        ("x20260601.json", None),
        ("20260601.json.gz", None),
        ("", None),
        (None, None),
    ],
)
def test_day_of_file_never_raises(spark, name, day):
    df = spark.createDataFrame([(name,)], "file_name string")
    assert df.select(day_of_file("file_name")).first()[0] == day


def test_outputs_stay_within_their_vocabularies(spark, odd):
    assert {r[0] for r in quality.mac_format_audit(spark, odd).select("mac_class").collect()} <= set(MAC_CLASSES)
    reasons = quality.invalid_record_quarantine(spark, odd).select("reason").distinct().collect()
    assert {r[0] for r in reasons} == set(REJECT_REASONS)
    buckets = estimates.duration_histogram(spark, odd).select("bucket").distinct().collect()
    assert {r[0] for r in buckets} <= set(DURATION_BUCKETS)
    classes = classify_lines(read_table(spark, odd, "landing_lines")).select("line_class").distinct().collect()
    assert {r[0] for r in classes} == set(LINE_CLASSES)
    assert landing.landing_quarantine(spark, odd).count() > 0


def test_text_checks_reject_a_trailing_newline(spark):
    # Made-up cells, each with a trailing line break.
    df = spark.createDataFrame(
        [("12\n", "2026-06-01\n", "AABBCCDDEEFF\n", "20260601.json\n")],
        "TotalDuration string, latest_date string, Mac string, file_name string",
    )
    row = df.select(
        number_value("TotalDuration").alias("n"), date_value("latest_date").alias("d"),
        mac_class(F.col("Mac")).alias("m"), day_of_file("file_name").alias("f"),
    ).first()
    assert (row.n, row.d, row.m, row.f) == (None, None, "other", None)



def test_period_jobs_on_an_empty_log_return_empty_tables(spark, tmp_path):
    folder = tmp_path / "empty"
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.parquet(str(folder / "watch_log.parquet"))
    spark.createDataFrame([], LANDING_SCHEMA).coalesce(1).write.parquet(str(folder / "landing_lines.parquet"))
    jobs = [
        profiles.customer_profile,
        daily.activity_calendar,
        daily.churn_candidates,
        daily.latest_valid_day,
        devices.household_profile,
        models.churn_propensity,
        landing.rolling_profile_refresh,
    ]
    for job in jobs:
        assert job(spark, str(folder)).count() == 0, job.__name__

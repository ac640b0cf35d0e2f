"""Landing-area and ledger jobs against reference SQL, and merges against recomputation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of_spark
from viewlens.operators import loads
from viewlens.operators.prepare import records
from viewlens.operators.profile import customer_profile as build_profile
from viewlens.operators.usage import daily_summary
from viewlens.model import LOG_SCHEMA, Period
from viewlens.plans import landing
from viewlens.plans.common import log_table
from viewlens.sources.landing import classify_lines, parse_good_lines
from viewlens.sources.parts import current_parts

CASES = {
    "landing_quarantine": (landing.landing_quarantine, landing.LANDING_QUARANTINE_SQL),
    "landing_file_report": (landing.landing_file_report, landing.LANDING_FILE_REPORT_SQL),
    "landing_json_load": (landing.landing_json_load, landing.LANDING_JSON_LOAD_SQL),
    "resume_file_load": (landing.resume_file_load, landing.RESUME_FILE_LOAD_SQL),
    "ledger_run_summary": (landing.ledger_run_summary, landing.LEDGER_RUN_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_landing_job_matches_reference_sql(spark, name, scale, request):
    tables_dir = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_line_classes(spark):
    # Made-up landed lines covering each class and field-level problems.
    lines = [
        "﻿{\"_id\": \"a\", \"_score\": 0, \"_source\": {\"AppName\": \"VOD\", \"TotalDuration\": 5}}  ",
        "   ",
        "",
        "{broken",
        "[{\"_id\": \"b\"}]",
        "{\"_id\": \"c\"} trailing",
        "{\"_id\": \"d\"}{\"_id\": \"e\"}",
        "42",
        "{\"_id\": 7, \"_score\": \"1\", \"_source\": {\"contract\": \"x\", \"TotalDuration\": 1.5}}",
        "{\"_id\": \"f\", \"_source\": null, \"extra\": 1}",
    ]
    df = spark.createDataFrame(
        [(i, "20260701.json", i + 1, line) for i, line in enumerate(lines)],
        "line_id long, file_name string, line_no long, line string",
    ).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    classes = [r.line_class for r in classify_lines(df).orderBy("line_id").collect()]
    assert classes == ["good", "blank", "blank", "bad", "bad", "bad", "bad", "bad", "good", "good"]
    parsed = {r.line_id: r for r in parse_good_lines(classify_lines(df)).collect()}
    assert parsed[0]._id == "a" and parsed[0]._source.AppName == "VOD" and parsed[0]._source.TotalDuration == 5
    assert parsed[8]._id is None and parsed[8]._score is None
    assert parsed[8]._source.Contract is None and parsed[8]._source.TotalDuration is None
    assert parsed[9]._source is None


def test_merge_equals_recomputation(spark, small):
    merged = landing.daily_summary_merge(spark, small)
    both = log_table(spark, small).unionByName(landing.landed_log_rows(spark, small))
    assert rows_of_spark(merged) == rows_of_spark(daily_summary(records(both)))


def test_rolling_refresh_equals_window_recomputation(spark, small):
    got = landing.rolling_profile_refresh(spark, small)
    both = log_table(spark, small).unionByName(landing.landed_log_rows(spark, small))
    period = Period(dt.date(2026, 6, 3), dt.date(2026, 7, 2))
    recs = records(both).filter(F.col("Date").between(period.start, period.end))
    assert rows_of_spark(got) == rows_of_spark(build_profile(recs, period))
    assert {r.report_date for r in got.select("report_date").distinct().collect()} == {dt.date(2026, 7, 3)}


def test_stored_merge_applies_each_landed_line_once(spark, small, tmp_path):
    stored = str(tmp_path / "stored")
    loads.store_summary(spark, daily_summary(records(log_table(spark, small))), stored)
    landed = parse_good_lines(classify_lines(spark.read.parquet(os.path.join(small, "landing_lines.parquet"))))
    first = rows_of_spark(loads.merge_landed_lines(spark, stored, landed))
    assert rows_of_spark(loads.read_stored_summary(spark, stored)) == first
    assert rows_of_spark(loads.merge_landed_lines(spark, stored, landed)) == first
    both = log_table(spark, small).unionByName(landing.landed_log_rows(spark, small))
    assert first == rows_of_spark(daily_summary(records(both)))


def _files_by_day(path):
    return {(p.parent.name, p.name): p.stat().st_mtime_ns for p in path.glob("rows/*/part=2*/*.parquet")}


def test_merge_leaves_the_files_of_other_days(spark, small, tmp_path):
    stored = tmp_path / "stored"
    loads.store_summary(spark, daily_summary(records(log_table(spark, small))), str(stored))
    before, old = _files_by_day(stored), current_parts(spark, str(stored))
    landed = parse_good_lines(classify_lines(spark.read.parquet(os.path.join(small, "landing_lines.parquet"))))
    loads.merge_landed_lines(spark, str(stored), landed)
    new = current_parts(spark, str(stored))
    touched = {"2026-06-29", "2026-06-30", "2026-07-01", "2026-07-02"}
    assert {d for d in new if not d.startswith("lines-") and new[d] != old.get(d)} == touched
    assert before.items() <= _files_by_day(stored).items()
    assert {day for day, _ in _files_by_day(stored).keys() - before.keys()} == {f"part={d}" for d in touched}


def test_second_run_of_the_file_load_has_nothing_left(spark, small, tmp_path):
    paths = {"ledger_path": str(tmp_path / "ledger"), "output_path": str(tmp_path / "out")}
    assert landing.resume_file_load(spark, small, **paths).count() > 0
    assert landing.resume_file_load(spark, small, **paths).count() == 0


def test_load_without_a_valid_record(spark, tmp_path):
    # Made-up log whose only record has no contract.
    log = spark.createDataFrame([("a", None, None, None, None, "20260101.json", dt.datetime(2026, 1, 2))], LOG_SCHEMA)
    ledger, out = str(tmp_path / "ledger"), str(tmp_path / "out")
    assert [r[0] for r in loads.resume_daily_load(spark, log, ledger, out).collect()] == ["20260101.json"]
    assert loads.loaded_summaries(spark, ledger, out).count() == 0


def test_resumed_load_processes_each_pending_file_once(spark, small, tmp_path):
    ledger, out = str(tmp_path / "ledger"), str(tmp_path / "out")
    pending = {r.file_name for r in landing.resume_file_load(spark, small).collect()}
    loaded = landing.resume_daily_load(spark, small, ledger_path=ledger, output_path=out)
    both = log_table(spark, small).unionByName(landing.landed_log_rows(spark, small))
    want = daily_summary(records(both.filter(F.col("file_name").isin(sorted(pending)))))
    assert rows_of_spark(loaded) == rows_of_spark(want)
    base = spark.read.parquet(os.path.join(small, "load_ledger.parquet"))
    again = loads.resume_daily_load(spark, both, ledger, out, base_ledger=base)
    assert again.count() == 0
    assert rows_of_spark(loads.loaded_summaries(spark, ledger, out)) == rows_of_spark(want)

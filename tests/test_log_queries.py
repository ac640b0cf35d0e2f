"""Each log query against reference SQL run by DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same_rows
from viewlens.plans import daily, quality

CASES = {
    "daily_summary": (daily.daily_summary, daily.DAILY_SUMMARY_SQL),
    "daily_category_usage": (daily.daily_category_usage, daily.DAILY_CATEGORY_USAGE_SQL),
    "contract_day_total_window": (daily.contract_day_total_window, daily.CONTRACT_DAY_TOTAL_WINDOW_SQL),
    "daily_favourite": (daily.daily_favourite, daily.DAILY_FAVOURITE_SQL),
    "daily_taste": (daily.daily_taste, daily.DAILY_TASTE_SQL),
    "category_daily_totals": (daily.category_daily_totals, daily.CATEGORY_DAILY_TOTALS_SQL),
    "app_code_daily_stats": (daily.app_code_daily_stats, daily.APP_CODE_DAILY_STATS_SQL),
    "daily_active_contracts": (daily.daily_active_contracts, daily.DAILY_ACTIVE_CONTRACTS_SQL),
    "new_contracts_per_day": (daily.new_contracts_per_day, daily.NEW_CONTRACTS_PER_DAY_SQL),
    "weekly_summary": (daily.weekly_summary, daily.WEEKLY_SUMMARY_SQL),
    "cumulative_watch": (daily.cumulative_watch, daily.CUMULATIVE_WATCH_SQL),
    "rolling_7day_watch": (daily.rolling_7day_watch, daily.ROLLING_7DAY_WATCH_SQL),
    "day_over_day_change": (daily.day_over_day_change, daily.DAY_OVER_DAY_CHANGE_SQL),
    "favourite_switches": (daily.favourite_switches, daily.FAVOURITE_SWITCHES_SQL),
    "impossible_watch_days": (daily.impossible_watch_days, daily.IMPOSSIBLE_WATCH_DAYS_SQL),
    "activity_calendar": (daily.activity_calendar, daily.ACTIVITY_CALENDAR_SQL),
    "retention_by_first_day": (daily.retention_by_first_day, daily.RETENTION_BY_FIRST_DAY_SQL),
    "churn_candidates": (daily.churn_candidates, daily.CHURN_CANDIDATES_SQL),
    "active_days": (daily.active_days, daily.ACTIVE_DAYS_SQL),
    "latest_valid_day": (daily.latest_valid_day, daily.LATEST_VALID_DAY_SQL),
    "flatten_payload": (quality.flatten_payload, quality.FLATTEN_PAYLOAD_SQL),
    "categorize_app": (quality.categorize_app, quality.CATEGORIZE_APP_SQL),
    "valid_records": (quality.valid_records, quality.VALID_RECORDS_SQL),
    "category_usage": (quality.category_usage, quality.CATEGORY_USAGE_SQL),
    "distinct_app_codes": (quality.distinct_app_codes, quality.DISTINCT_APP_CODES_SQL),
    "preview_rows": (quality.preview_rows, quality.PREVIEW_ROWS_SQL),
    "file_day_parse": (quality.file_day_parse, quality.FILE_DAY_PARSE_SQL),
    "file_row_counts": (quality.file_row_counts, quality.FILE_ROW_COUNTS_SQL),
    "log_quality_report": (quality.log_quality_report, quality.LOG_QUALITY_REPORT_SQL),
    "invalid_record_quarantine": (quality.invalid_record_quarantine, quality.INVALID_RECORD_QUARANTINE_SQL),
    "duplicate_id_report": (quality.duplicate_id_report, quality.DUPLICATE_ID_REPORT_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "mac_format_audit": (quality.mac_format_audit, quality.MAC_FORMAT_AUDIT_SQL),
    "dedup_log": (quality.dedup_log, quality.DEDUP_LOG_SQL),
    "too_late_rows": (quality.too_late_rows, quality.TOO_LATE_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_query_matches_reference_sql(spark, name, scale, request):
    tables_dir = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)

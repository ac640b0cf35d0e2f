"""Physical plans: one scan and one shuffle for the profile, filters at the scan, no Python in the hot path."""

import contextlib
import io
import re

from viewlens.plans import daily, profiles, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _nodes(plan: str, name: str) -> int:
    """Number of plan nodes called ``name`` (from the numbered details of a formatted plan)."""
    return len(re.findall(rf"^\(\d+\) {re.escape(name)}", plan, flags=re.M))


def test_profile_is_one_scan_one_shuffle_no_python(spark, small):
    plan = _plan(profiles.customer_profile(spark, small))
    assert _nodes(plan, "Scan parquet") == 1
    assert _nodes(plan, "Exchange") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(_source.Contract), Not(EqualTo(_source.Contract,0))]" in plan
    # Only the payload fields the profile uses are read.
    assert "ReadSchema: struct<_source:struct<AppName:string,Contract:string,TotalDuration:bigint>,file_name:string>" in plan


def test_range_reads_only_its_files(spark, small):
    plan = _plan(profiles.range_profile(spark, small))
    assert "20260610.json" in plan and "20260620.json" in plan
    assert "20260609.json" not in plan and "20260621.json" not in plan


def test_daily_summary_aggregates_before_its_shuffle(spark, small):
    plan = _plan(daily.daily_summary(spark, small))
    assert _nodes(plan, "Exchange") == 1
    assert "partial_sum" in plan


def test_top_per_category_limits_before_the_shuffle(spark, small):
    plan = _plan(reports.top_contracts_per_category(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan

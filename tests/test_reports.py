"""Profile reports, device jobs and estimates against reference SQL or exact counts."""

import datetime as dt
import math

import pytest

from tests.oracle import assert_same_rows, duck, rows_of_sql
from viewlens.plans import devices, estimates, reports
from viewlens.plans.common import RECORDS_SQL, VALID_SQL

CASES = {
    "period_kpis": (reports.period_kpis, reports.PERIOD_KPIS_SQL),
    "top_contracts_by_watch": (reports.top_contracts_by_watch, reports.TOP_CONTRACTS_BY_WATCH_SQL),
    "top_contracts_per_category": (reports.top_contracts_per_category, reports.TOP_CONTRACTS_PER_CATEGORY_SQL),
    "taste_distribution": (reports.taste_distribution, reports.TASTE_DISTRIBUTION_SQL),
    "recency_frequency_segments": (reports.recency_frequency_segments, reports.RECENCY_FREQUENCY_SEGMENTS_SQL),
    "category_share": (reports.category_share, reports.CATEGORY_SHARE_SQL),
    "watch_time_percentile": (reports.watch_time_percentile, reports.WATCH_TIME_PERCENTILE_SQL),
    "contract_devices": (devices.contract_devices, devices.CONTRACT_DEVICES_SQL),
    "shared_devices": (devices.shared_devices, devices.SHARED_DEVICES_SQL),
    "duration_histogram": (estimates.duration_histogram, estimates.DURATION_HISTOGRAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_report_matches_reference_sql(spark, name, scale, request):
    tables_dir = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _components_by_union_find(tables_dir):
    con = duck(tables_dir)
    nodes = [r[0] for r in con.execute(f"SELECT DISTINCT Contract FROM ({VALID_SQL})").fetchall()]
    links = con.execute(
        f"SELECT DISTINCT Contract, Mac FROM ({VALID_SQL}) WHERE Mac IS NOT NULL AND NOT regexp_full_match(Mac, '[0:]*')"
    ).fetchall()
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_mac = {}
    for contract, mac in links:
        if mac in first_of_mac:
            a, b = find(first_of_mac[mac]), find(contract)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_of_mac[mac] = contract
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_device_components_equal_union_find(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    got = {r.Contract: (r.component, r.size) for r in devices.device_components(spark, tables_dir).collect()}
    assert got == _components_by_union_find(tables_dir)


def test_distinct_estimates_within_five_percent(spark, medium):
    exact = dict(
        rows_of_sql(
            medium,
            f"SELECT Category, count(DISTINCT Mac) FROM ({VALID_SQL}) GROUP BY Category "
            f"UNION ALL SELECT 'ALL', count(DISTINCT Mac) FROM ({VALID_SQL})",
        )
    )
    got = {r.Category: r.est_devices for r in estimates.approx_distinct_devices(spark, medium).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v

    per_day = dict(rows_of_sql(medium, f"SELECT Date, count(DISTINCT Contract) FROM ({VALID_SQL}) GROUP BY Date"))
    overall = rows_of_sql(medium, f"SELECT count(DISTINCT Contract) FROM ({VALID_SQL})")[0][0]
    rows = estimates.approx_daily_active(spark, medium).collect()
    assert {r.Date for r in rows} == set(per_day)
    for r in rows:
        assert abs(r.est_contracts - per_day[r.Date]) <= 0.05 * per_day[r.Date]
        assert abs(r.est_all - overall) <= 0.05 * overall


def test_quantiles_have_small_rank_error(spark, medium):
    values = {}
    for cat, v in rows_of_sql(medium, f"SELECT Category, TotalDuration FROM ({VALID_SQL}) WHERE TotalDuration IS NOT NULL"):
        values.setdefault(cat, []).append(v)
    for r in estimates.approx_duration_quantiles(spark, medium).collect():
        vs = values[r.Category]
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_contracts_cover_one_percent(spark, medium):
    counts = dict(rows_of_sql(medium, f"SELECT Contract, count(*) FROM ({VALID_SQL}) GROUP BY Contract"))
    total = sum(counts.values())
    got = {r.Contract: r.est_records for r in estimates.approx_heavy_contracts(spark, medium).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    for c, est in got.items():
        assert counts[c] >= 0.009 * total and abs(est - counts[c]) <= 0.001 * total


def test_sample_keeps_whole_contracts(spark, medium):
    valid = rows_of_sql(medium, f"SELECT Contract, Category, TotalDuration, Date FROM ({VALID_SQL})")
    n = len({r[0] for r in valid})
    got = estimates.contract_sample(spark, medium).collect()
    chosen = {r.Contract for r in got}
    assert abs(len(chosen) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    expected = sorted((r for r in valid if r[0] in chosen), key=str)
    assert sorted((tuple(r) for r in got), key=str) == expected


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_household_profile_equals_grouped_members(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    groups = _components_by_union_find(tables_dir)
    con = duck(tables_dir)
    rows = con.execute(
        f"SELECT Contract, Category, TotalDuration, Date FROM ({RECORDS_SQL}) WHERE Contract IS NOT NULL AND Contract <> '0'"
    ).fetchall()
    report = con.execute(f"SELECT max(Date) FROM ({RECORDS_SQL})").fetchone()[0] + dt.timedelta(days=1)
    labels = ["TV", "Movie", "Relax", "Child", "Sport"]
    want = {}
    for contract, cat, secs, day in rows:
        if contract not in groups:
            continue
        comp, size = groups[contract]
        w = want.setdefault(comp, {"size": size, "sums": dict.fromkeys(labels, 0), "days": set(), "latest": None})
        w["days"].add(day)
        if cat is not None:
            w["latest"] = day if w["latest"] is None else max(w["latest"], day)
            w["sums"][cat] += secs or 0
    got = {r.component: r for r in devices.household_profile(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for comp, w in want.items():
        r = got[comp]
        vals = [w["sums"][c] for c in labels]
        assert r.contracts == w["size"] and [r.TVDuration, r.MovieDuration, r.RelaxDuration, r.ChildDuration, r.SportDuration] == vals
        assert r.latest_date == w["latest"] and r.frequency == len(w["days"]) and r.report_date == report
        assert r.most_watch == next(c for c, v in zip(labels, vals) if v == max(vals))

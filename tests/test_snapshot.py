"""Jobs over the previous export against reference SQL."""

import pytest

from tests.oracle import assert_same_rows
from viewlens.plans import snapshot
from viewlens.sources.versions import read_current

CASES = {
    "snapshot_typed_load": (snapshot.snapshot_typed_load, snapshot.SNAPSHOT_TYPED_LOAD_SQL),
    "snapshot_validation": (snapshot.snapshot_validation, snapshot.SNAPSHOT_VALIDATION_SQL),
    "profile_upsert": (snapshot.profile_upsert, snapshot.PROFILE_UPSERT_SQL),
    "snapshot_vs_current": (snapshot.snapshot_vs_current, snapshot.SNAPSHOT_VS_CURRENT_SQL),
    "lifetime_profile": (snapshot.lifetime_profile, snapshot.LIFETIME_PROFILE_SQL),
    "profile_drift": (snapshot.profile_drift, snapshot.PROFILE_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_snapshot_job_matches_reference_sql(spark, name, scale, request):
    tables_dir = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_upsert_rerun_gives_same_table(spark, small, tmp_path):
    target = str(tmp_path / "behavior")
    first = sorted(map(tuple, snapshot.profile_upsert(spark, small, table_path=target).collect()))
    second = sorted(map(tuple, snapshot.profile_upsert(spark, small, table_path=target).collect()))
    stored = sorted(map(tuple, read_current(spark, target).collect()))
    assert first == second == stored

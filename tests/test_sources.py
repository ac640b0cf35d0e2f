"""Daily JSON Lines readers: ranges across a month end, missing days, broken lines and wrong types."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from viewlens.model import Period
from viewlens.operators.prepare import records
from viewlens.operators.profile import customer_profile
from viewlens.sources.log import read_json_days


def _record(i, contract, app, seconds):
    # Made-up log record in the exported envelope.
    return {"_id": f"r{i}", "_index": "history", "_score": 0, "_type": "x",
            "_source": {"AppName": app, "Contract": contract, "Mac": "00000000000A", "TotalDuration": seconds}}


@pytest.fixture()
def days(tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    for i, day in enumerate(["20240227", "20240228", "20240229", "20240301", "20240302"]):
        lines = [json.dumps(_record(i, "C1", "VOD", 60 * (i + 1)))]
        if day == "20240229":
            lines.append("{broken")
            bad = _record(99, "C2", "RELAX", 0)
            bad["_source"]["TotalDuration"] = "bad"
            lines.append(json.dumps(bad))
        (folder / f"{day}.json").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_range_across_month_end_reads_each_day_once(spark, days):
    df = read_json_days(spark, days, Period.of("2024-02-28", "2024-03-01"))
    names = sorted(r[0] for r in df.select("file_name").distinct().collect())
    assert names == ["20240228.json", "20240229.json", "20240301.json"]


def test_reversed_range_is_rejected():
    with pytest.raises(ValueError):
        Period.of("2024-03-01", "2024-02-28")


def test_missing_day_names_its_path(spark, days, tmp_path):
    (tmp_path / "logs" / "20240229.json").unlink()
    with pytest.raises(Exception, match="20240229.json"):
        read_json_days(spark, days, Period.of("2024-02-28", "2024-03-01")).count()


def test_broken_line_adds_nothing_and_wrong_type_is_null(spark, days):
    recs = records(read_json_days(spark, days, Period.of("2024-02-28", "2024-03-01")))
    c2 = recs.filter(F.col("Contract") == "C2").collect()
    assert len(c2) == 1 and c2[0].TotalDuration is None
    profile = {r.Contract: r for r in customer_profile(recs, Period.of("2024-02-28", "2024-03-01")).collect()}
    assert set(profile) == {"C1", "C2"}
    assert profile["C1"].MovieDuration == 120 + 180 + 240 and profile["C1"].frequency == 3
    assert profile["C2"].RelaxDuration == 0 and profile["C2"].latest_date == dt.date(2024, 2, 29)
    assert profile["C1"].report_date == dt.date(2024, 3, 2)

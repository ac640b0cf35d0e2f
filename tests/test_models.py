"""Segments and churn scores checked by their laws and by held-out accuracy."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from viewlens.operators.churn import churn_examples, churn_scores
from viewlens.operators.prepare import records
from viewlens.plans import models
from viewlens.plans.common import VALID_SQL, log_table


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_segments_obey_kmeans_laws(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    rows = models.kmeans_taste_segments(spark, tables_dir).collect()
    shares = ["tv_share", "movie_share", "relax_share", "child_share", "sport_share"]
    cents = ["c_tv", "c_movie", "c_relax", "c_child", "c_sport"]
    centres = {}
    members = {}
    for r in rows:
        centres.setdefault(r.segment, tuple(r[c] for c in cents))
        assert tuple(r[c] for c in cents) == centres[r.segment]
        members.setdefault(r.segment, []).append([r[s] for s in shares])
    distinct = {tuple(round(x, 12) for x in m) for ms in members.values() for m in ms}
    if len(distinct) >= 5:
        assert sorted(centres) == [0, 1, 2, 3, 4]
    for seg, ms in members.items():
        mean = [sum(col) / len(ms) for col in zip(*ms)]
        assert all(abs(a - b) <= 1e-9 for a, b in zip(mean, centres[seg]))
    for seg, ms in members.items():
        for m in ms:
            own = sum((a - b) ** 2 for a, b in zip(m, centres[seg]))
            assert all(own <= sum((a - b) ** 2 for a, b in zip(m, c)) + 1e-12 for c in centres.values())


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


def test_churn_scores_rank_held_out_week(spark, medium):
    got = {r.Contract: r.score for r in models.churn_propensity(spark, medium).collect()}
    con = duck(medium)
    population = {r[0] for r in con.execute(
        f"SELECT DISTINCT Contract FROM ({VALID_SQL}) WHERE Date BETWEEN DATE '2026-06-01' AND DATE '2026-06-23'"
    ).fetchall()}
    seen_late = {r[0] for r in con.execute(
        f"SELECT DISTINCT Contract FROM ({VALID_SQL}) WHERE Date BETWEEN DATE '2026-06-24' AND DATE '2026-06-30'"
    ).fetchall()}
    assert set(got) == population
    assert all(0.0 <= s <= 1.0 and not math.isnan(s) for s in got.values())
    contracts = sorted(population)
    auc = _auc([got[c] for c in contracts], [0 if c in seen_late else 1 for c in contracts])
    assert auc >= 0.75, auc


def test_churn_scores_ignore_records_after_cutoff(spark, small):
    log = log_table(spark, small)
    start, cutoff = dt.date(2026, 6, 1), dt.date(2026, 6, 23)
    full = churn_scores(records(log), start, cutoff)
    early = churn_scores(records(log).filter(F.col("Date") <= F.lit(cutoff)), start, cutoff)
    a = {r.Contract: r.score for r in full.collect()}
    b = {r.Contract: r.score for r in early.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[c] - b[c]) < 1e-9 for c in a)


def test_churn_scores_read_the_log_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(seconds):
        read.add(1)
        return seconds

    # Made-up viewing: subscriber i watches on the first i days.
    days = [(f"c{i}", "TV", dt.date(2026, 6, 1 + d), 60) for i in range(1, 24) for d in range(i)]
    recs = spark.createDataFrame(days, "Contract string, Category string, Date date, TotalDuration bigint")
    scores = churn_scores(recs.withColumn("TotalDuration", counted("TotalDuration")), dt.date(2026, 6, 1), dt.date(2026, 6, 23))
    assert len(scores.collect()) == 23
    assert read.value == len(days)


def test_churn_features_describe_each_stretch_of_days(spark):
    # Made-up viewing on the first, tenth and last day of a period; twice on the last.
    seen = [(1, 100), (10, None), (23, 20), (23, 30)]
    rows = [("a", "TV", dt.date(2026, 6, day), seconds) for day, seconds in seen] + [("late", "TV", dt.date(2026, 6, 20), 5)]
    recs = spark.createDataFrame(rows, "Contract string, Category string, Date date, TotalDuration bigint")
    got = {r["Contract"]: r for r in churn_examples(recs, dt.date(2026, 6, 1), dt.date(2026, 6, 23)).collect()}
    assert tuple(got["a"]["now"]) == pytest.approx((0, 22, 3, 1, 2, math.log1p(150), math.log1p(50)))
    assert tuple(got["a"]["before"]) == pytest.approx((6, 15, 2, 1, 1, math.log1p(100), 0)) and got["a"]["label"] == 0
    assert got["late"]["before"] is None and got["late"]["label"] is None

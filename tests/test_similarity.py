"""Nearest subscribers by cosine similarity against an exact brute force over all pairs."""

from fractions import Fraction

import numpy as np
import pytest

from viewlens.model import DURATION_COLUMNS
from viewlens.operators import similarity
from viewlens.operators.similarity import nearest_subscribers
from viewlens.plans import models
from viewlens.plans.profiles import customer_profile


def _brute_force(points, k=5):
    out = {}
    for a, va in points.items():
        na = sum(x * x for x in va)
        scored = []
        for b, vb in points.items():
            if b == a:
                continue
            dot = sum(x * y for x, y in zip(va, vb))
            # Exact squared cosine (all values are non-negative), so ties are exact.
            scored.append((-Fraction(dot * dot, na * sum(y * y for y in vb)), b))
        scored.sort()
        out[a] = [(b, float(-s) ** 0.5) for s, b in scored[:k]]
    return out


def _check(got_rows, points, k=5):
    want = _brute_force(points, k)
    got = {}
    for r in got_rows:
        got.setdefault(r.Contract, []).append((r.rank, r.neighbour, r.similarity))
    assert set(got) == set(want)
    for c, rows in got.items():
        rows.sort()
        assert [n for _, n, _ in rows] == [n for n, _ in want[c]], c
        assert all(abs(s - w) <= 1e-9 for (_, _, s), (_, w) in zip(rows, want[c]))


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_similar_contracts_equal_brute_force(spark, scale, request):
    tables_dir = request.getfixturevalue(scale)
    profile = customer_profile(spark, tables_dir).collect()
    points = {
        r.Contract: tuple(r[c] for c in DURATION_COLUMNS)
        for r in profile
        if r.TotalDuration > 0 and all(r[c] >= 0 for c in DURATION_COLUMNS)
    }
    _check(models.similar_contracts(spark, tables_dir).collect(), points)


def test_duplicate_directions_and_ties(spark):
    # Made-up vectors: a large class of one direction, proportional copies, and equal-similarity pairs.
    rows = [(f"T{i:03d}", 10 * (i + 1), 0, 0, 0, 0) for i in range(40)]
    rows += [("M1", 3, 6, 0, 0, 0), ("M2", 1, 2, 0, 0, 0), ("M3", 2, 1, 0, 0, 0), ("M4", 1, 1, 0, 0, 0)]
    rows += [("X1", 0, 0, 5, 0, 0), ("X2", 0, 0, 0, 5, 0), ("X3", 0, 0, 0, 0, 7), ("X4", 0, 0, 1, 1, 1)]
    df = spark.createDataFrame(rows, "Contract string, " + ", ".join(f"{c} bigint" for c in DURATION_COLUMNS))
    points = {r[0]: r[1:] for r in rows}
    _check(nearest_subscribers(df, k=5).collect(), points)


def _made_up_mixes(n, seed=7):
    """Watch times made up for the test: dense and sparse mixes, some of two categories only, some repeated."""
    rng = np.random.default_rng(seed)
    mixes = (rng.pareto(1.0, (n, 5)) * 20).astype(np.int64)
    mixes[: n // 3, 2:] = 0
    mixes[n // 3 : n // 2] += [50_000, 40_000, 300, 0, 0]
    mixes[:, 0] += mixes.sum(axis=1) == 0
    return mixes


def test_neighbours_in_other_regions_are_found(spark):
    mixes = _made_up_mixes(400)
    rows = [(f"C{(i * 7919) % 400:03d}", *map(int, m)) for i, m in enumerate(mixes)]
    df = spark.createDataFrame(rows, "Contract string, " + ", ".join(f"{c} bigint" for c in DURATION_COLUMNS))
    _check(nearest_subscribers(df, k=5, region_classes=25).collect(), {r[0]: r[1:] for r in rows})


def test_comparisons_grow_in_step_with_the_classes(monkeypatch):
    compared = []
    compare = similarity.Matches.compare

    def counted(self, rows, points, numbers):
        compared.append(len(rows) * len(numbers))
        compare(self, rows, points, numbers)

    monkeypatch.setattr(similarity.Matches, "compare", counted)
    pairs = []
    for n in (4_000, 40_000):
        mixes = np.unique(_made_up_mixes(n), axis=0).astype(float)
        units = mixes / np.sqrt((mixes**2).sum(axis=1))[:, None]
        compared.clear()
        similarity.search(units, units, np.arange(len(units)), np.full(len(units), -1.0), 5)
        pairs.append(sum(compared) / len(units))
    assert pairs[1] < 1.5 * pairs[0]

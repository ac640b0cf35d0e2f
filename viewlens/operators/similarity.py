"""Exact nearest subscribers by cosine similarity of their category watch times.

1. Subscribers with the same direction (the same vector after dividing by
   the gcd of its five integers) form a class; within a class the cosine is
   exactly 1, the highest possible, so members rank each other first by
   contract.  Only each class's first few contracts are ever needed.
2. Medians of a bounded sample split the space of directions into regions with
   about equally many classes, however densely these lie.  Each class that needs
   neighbours from other classes first searches its own region.  It then visits
   only those regions that can hold a class at least as similar as its ``k``-th
   match so far.  Inside a region, blocks of classes are searched in the same way.
3. Each subscriber ranks at most ``k`` candidates per chosen class by
   similarity, then contract.

Every class is thus compared with a few blocks of fixed size, so work grows in
step with the number of classes.  A class holding a third of all subscribers
contributes only ``k + 1`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.model import DURATION_COLUMNS
from viewlens.operators.ranking import top_n_per_group
from viewlens.session import ensure_checkpoint_dir

# Classes that one task searches together, and those that are compared at a time.
REGION_CLASSES = 16_384
BLOCK_CLASSES = 256
# Classes whose directions the driver reads to place the regions, and how many of them a region needs.
SAMPLED_CLASSES = 65_536
SAMPLED_PER_REGION = 16
# More than the rounding error of a cosine.
ROUNDING = 1e-14


def _gcd5(*cols: pd.Series) -> pd.Series:
    values = np.stack([c.to_numpy(dtype=np.int64) for c in cols])
    return pd.Series(np.gcd.reduce(values, axis=0))


def _gcd_column(cols: list[Column]) -> Column:
    return F.pandas_udf(_gcd5, T.LongType())(*cols)


def direction_classes(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Subscribers with their class key, and classes with size, unit vector and first ``k + 1`` contracts."""
    cols = [F.col(c) for c in DURATION_COLUMNS]
    g = _gcd_column(cols)
    keyed = points.withColumn("_g", g).withColumn(
        "key", F.array(*[(c / F.col("_g")).cast("bigint") for c in cols])
    ).drop("_g")
    first = top_n_per_group(keyed.select("key", "Contract"), "key", k + 1, [F.col("Contract").asc()])
    heads = first.groupBy("key").agg(F.sort_array(F.collect_list("Contract")).alias("heads"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    norm = F.sqrt(F.aggregate("key", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    classes = sizes.join(heads, "key").withColumn(
        "unit", F.transform("key", lambda x: x.cast("double") / norm)
    )
    return keyed.select("Contract", "key"), classes


@dataclass(frozen=True)
class Cells:
    """Boxes that together cover all directions, made by halving at medians ``depth`` times.

    The halves of cell ``i`` of one level are ``2 * i`` and ``2 * i + 1`` of the next.
    ``axes`` and ``cuts`` say for each level where its cells are halved; ``low`` and
    ``high`` are the corners of the final cells.
    """

    axes: list[np.ndarray]
    cuts: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, units: np.ndarray, depth: int) -> Cells:
        """Cells with about equally many of the given unit vectors, each halved where it is widest."""
        low, high = np.zeros((1, units.shape[1])), np.ones((1, units.shape[1]))
        held, axes, cuts = [units], [], []
        for _ in range(depth):
            axis = np.array([np.argmax(np.ptp(u, axis=0)) if len(u) else 0 for u in held])
            cut = np.array([np.median(u[:, a]) if len(u) else 0.0 for u, a in zip(held, axis)])
            held = [part for u, a, c in zip(held, axis, cut) for part in (u[u[:, a] <= c], u[u[:, a] > c])]
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            cells = np.arange(len(axis))
            high[2 * cells, axis] = cut
            low[2 * cells + 1, axis] = cut
            axes.append(axis)
            cuts.append(cut)
        return cls(axes, cuts, low, high)

    def of(self, units: np.ndarray) -> np.ndarray:
        """The cell that each unit vector lies in."""
        cell = np.zeros(len(units), dtype=np.int64)
        rows = np.arange(len(units))
        for axis, cut in zip(self.axes, self.cuts):
            cell = 2 * cell + (units[rows, axis[cell]] > cut[cell])
        return cell

    def best(self, units: np.ndarray, cell: int) -> np.ndarray:
        """The highest cosine that a vector in the cell can have with each unit vector."""
        gap = np.maximum(0, np.maximum(self.low[cell] - units, units - self.high[cell]))
        return 1 - (gap * gap).sum(axis=1) / 2 + ROUNDING


class Matches:
    """The ``k`` best matches so far of each query: higher cosines first, then lower numbers."""

    def __init__(self, units: np.ndarray, own: np.ndarray, bound: np.ndarray, k: int):
        self.units, self.own, self.bound, self.k = units, own, bound, k
        self.sims = np.full((len(units), k), -1.0)
        self.numbers = np.full((len(units), k), -1)

    def compare(self, rows: np.ndarray, points: np.ndarray, numbers: np.ndarray) -> None:
        """Compares some queries with numbered points; ``own`` is the number of the query itself."""
        mine = self.units[rows]
        sims = np.minimum(1.0, reduce(np.add, [np.outer(mine[:, i], points[:, i]) for i in range(points.shape[1])]))
        sims[self.own[rows][:, None] == numbers] = -1.0
        sims = np.hstack([self.sims[rows], sims])
        numbers = np.hstack([self.numbers[rows], np.broadcast_to(numbers, (len(rows), len(numbers)))])
        least = -np.partition(-sims, self.k - 1, axis=1)[:, self.k - 1]
        row, column = np.nonzero(sims >= least[:, None])
        sims, numbers = sims[row, column], numbers[row, column]
        order = np.lexsort((numbers, -sims, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)
        order, row, place = order[place < self.k], row[place < self.k], place[place < self.k]
        self.sims[rows[row], place] = sims[order]
        self.numbers[rows[row], place] = numbers[order]
        self.bound[rows] = np.maximum(self.bound[rows], self.sims[rows, -1])


def search(points: np.ndarray, units: np.ndarray, own: np.ndarray, bound: np.ndarray, k: int) -> Matches:
    """The ``k`` points most similar to each query, of those at least as similar as its ``bound``."""
    cells = Cells.around(points, max(0, int(np.ceil(np.log2(max(1, len(points)) / BLOCK_CLASSES)))))
    matches = Matches(units, own, bound, k)
    home, cell = cells.of(units), cells.of(points)
    by_cell = np.argsort(cell, kind="stable")
    blocks = np.split(by_cell, np.searchsorted(cell[by_cell], np.arange(1, len(cells.low))))
    for at_home in (True, False):
        for i, numbers in enumerate(blocks):
            rows = np.flatnonzero((home == i) if at_home else (home != i) & (cells.best(units, i) >= bound))
            if len(rows) and len(numbers):
                for part in np.array_split(rows, 1 + len(rows) // 4096):
                    matches.compare(part, points[numbers], numbers)
    return matches


def _matrix(units: pd.Series) -> np.ndarray:
    return np.stack(units.to_list()) if len(units) else np.empty((0, len(DURATION_COLUMNS)))


def _found(keys: pd.Series, points: pd.DataFrame, matches: Matches) -> pd.DataFrame:
    row, place = np.nonzero(matches.sims >= np.maximum(0, matches.bound)[:, None])
    return pd.DataFrame({
        "key": keys.to_numpy()[row],
        "sim": matches.sims[row, place],
        "heads_other": points["heads"].to_numpy()[matches.numbers[row, place]],
    })


def _by_first_contract(points: pd.DataFrame) -> pd.DataFrame:
    """Points numbered so that of equally similar ones those with the first contracts are chosen."""
    return points.iloc[np.argsort(points["heads"].str[0].to_numpy(), kind="stable")].reset_index(drop=True)


def class_neighbours(classes: DataFrame, k: int, region_classes: int = REGION_CLASSES) -> DataFrame:
    """For every class with at most ``k`` members, the ``k`` nearest other classes and perhaps some more.

    Of equally near classes, those with the first contracts count as nearer; no others
    can hold one of the ``k`` nearest subscribers.  Returns (key, sim, heads_other).
    The driver reads about ``SAMPLED_CLASSES`` directions, whatever the number of classes.
    """
    ensure_checkpoint_dir(classes.sparkSession)
    total = classes.count()
    every = F.pmod(F.xxhash64("key"), F.lit(-(-total // SAMPLED_CLASSES) or 1)) == 0
    sample = _matrix(classes.filter(every).select("unit").toPandas()["unit"])
    regions = min(total / region_classes, len(sample) / SAMPLED_PER_REGION)
    cells = Cells.around(sample, int(np.ceil(np.log2(max(1, regions)))))

    @F.pandas_udf("int")
    def region_of(units: pd.Series) -> pd.Series:
        return pd.Series(cells.of(_matrix(units)))

    @F.pandas_udf("array<int>")
    def regions_to_visit(units: pd.Series, home: pd.Series, bound: pd.Series) -> pd.Series:
        matrix, limit = _matrix(units), bound.to_numpy()
        near = np.stack([cells.best(matrix, i) >= limit for i in range(len(cells.low))], axis=1)
        near[np.arange(len(matrix)), home] = False
        return pd.Series([np.flatnonzero(row) for row in near], dtype=object)

    def search_home(points: pd.DataFrame) -> pd.DataFrame:
        points = _by_first_contract(points)
        own = np.flatnonzero(points["n"] <= k)
        asking, units = points.iloc[own], _matrix(points["unit"])
        matches = search(units, units[own], own, np.full(len(own), -1.0), k)
        # A row without contracts says what the class still has to look for elsewhere.
        open_search = asking[["key", "unit", "region"]].assign(bound=matches.bound, sim=None, heads_other=None)
        found = _found(asking["key"], points, matches).assign(unit=None, region=None, bound=None)
        return pd.concat([open_search.astype(object), found[open_search.columns].astype(object)])

    def search_visitors(visitors: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        points = _by_first_contract(points)
        none = np.full(len(visitors), -2)
        bound = visitors["bound"].to_numpy(copy=True)
        return _found(visitors["key"], points, search(_matrix(points["unit"]), _matrix(visitors["unit"]), none, bound, k))

    placed = classes.select("key", "n", "unit", "heads", region_of("unit").alias("region"))
    matched = "sim double, heads_other array<string>"
    home = placed.groupBy("region").applyInPandas(
        search_home, f"key array<bigint>, unit array<double>, region int, bound double, {matched}"
    ).checkpoint()
    visitors = home.filter("heads_other IS NULL").select(
        "key", "unit", "bound", F.explode(regions_to_visit("unit", "region", "bound")).alias("region")
    )
    away = visitors.groupBy("region").cogroup(placed.groupBy("region")).applyInPandas(
        search_visitors, f"key array<bigint>, {matched}"
    )
    return home.filter("heads_other IS NOT NULL").select("key", "sim", "heads_other").unionByName(away)


def nearest_subscribers(points: DataFrame, k: int = 5, region_classes: int = REGION_CLASSES) -> DataFrame:
    """For each subscriber, the ``k`` others with the most similar category mix.

    ``points`` has Contract and the five duration columns (non-negative, not all
    zero).  Returns Contract, rank (1..k), neighbour and similarity.
    """
    ensure_checkpoint_dir(points.sparkSession)
    members, classes = direction_classes(points, k)
    classes = classes.checkpoint()
    near = class_neighbours(classes, k, region_classes)
    own = members.join(classes.select("key", "heads"), "key").select(
        "Contract", F.explode("heads").alias("neighbour"), F.lit(1.0).alias("similarity")
    )
    others = (
        members.join(near, "key")
        .select("Contract", F.explode(F.slice("heads_other", 1, k)).alias("neighbour"), F.col("sim").alias("similarity"))
    )
    candidates = own.unionByName(others).filter(F.col("neighbour") != F.col("Contract"))
    w = Window.partitionBy("Contract").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("Contract", "rank", "neighbour", "similarity")
    )

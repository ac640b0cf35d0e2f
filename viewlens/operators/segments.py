"""Viewing-taste segments: k-means over each subscriber's category shares.

Spark ML's ``KMeans`` (k-means|| start, distributed Lloyd steps) finds the
centres; a few more Lloyd steps over the DataFrame then run until every
centre is exactly the mean of its members, so the returned centre of each
point is its nearest one.  Each step is one aggregation with ``k`` groups
after partial aggregation, and only ``k`` centres reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.model import TAXONOMY
from viewlens.session import ensure_checkpoint_dir

SHARE_COLUMNS = tuple(f"{c.label.lower()}_share" for c in TAXONOMY)
CENTRE_COLUMNS = ("c_tv", "c_movie", "c_relax", "c_child", "c_sport")


def has_positive_mix(profile: DataFrame) -> DataFrame:
    """Profiles with a positive total and no negative category."""
    ok = (F.col("TotalDuration") > 0) & reduce(lambda a, b: a & b, [F.col(c.column) >= 0 for c in TAXONOMY])
    return profile.filter(ok)


def taste_points(profile: DataFrame) -> DataFrame:
    """Profiles with positive total and no negative category, as vectors of five shares."""
    total = F.col("TotalDuration")
    return has_positive_mix(profile).select(
        "Contract",
        *[(F.col(c.column).cast("double") / total.cast("double")).alias(s) for c, s in zip(TAXONOMY, SHARE_COLUMNS)],
    )


def _sq_distance(centre: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(s) - F.lit(v)) ** 2 for s, v in zip(SHARE_COLUMNS, centre)])


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (the lowest index on a tie)."""
    dists = [_sq_distance(c) for c in centres]
    best = F.least(*dists)
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(s).alias(s) for s in SHARE_COLUMNS]).collect()
    return {r["segment"]: [r[s] for s in SHARE_COLUMNS] for r in rows}


def kmeans_segments(points: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Assigns every point to one of ``k`` segments and adds its segment's centre.

    Returned centres are the means of their members, and each point's centre
    is at least as near as any other.  An emptied segment is restarted at the
    point farthest from its centre, so with ``k`` distinct points all segments
    are used.  Every step lowers the summed distance to the centres, so the
    search ends by itself.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.checkpoint()
    features = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=50, tol=0.0).fit(features)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        assigned = points.withColumn("segment", _nearest(centres))
        means = _means(assigned)
        if len(means) < k:
            # Restart emptied segments at the points farthest from their centres.
            far = (
                assigned.withColumn("_d", F.least(*[_sq_distance(c) for c in centres]))
                .groupBy(*SHARE_COLUMNS)
                .agg(F.max("_d").alias("_d"))
                .orderBy(F.col("_d").desc(), *SHARE_COLUMNS)
                .limit(k)
                .collect()
            )
            used = {tuple(v) for v in means.values()}
            spare = [[r[s] for s in SHARE_COLUMNS] for r in far if tuple(r[s] for s in SHARE_COLUMNS) not in used]
            new = [means[i] for i in sorted(means)]
            while len(new) < k and spare:
                new.append(spare.pop(0))
            centres = new
            if len(centres) < k:
                break
            continue
        new = [means[i] for i in range(len(centres))]
        moved = max(abs(a - b) for c_new, c_old in zip(new, centres) for a, b in zip(c_new, c_old))
        centres = new
        if moved <= 1e-12:
            break
    assigned = points.withColumn("segment", _nearest(centres).cast("int"))
    centre_of = F.element_at(
        F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres]), F.col("segment") + 1
    )
    out = assigned.select(
        "Contract", *SHARE_COLUMNS, "segment", *[centre_of[i].alias(n) for i, n in enumerate(CENTRE_COLUMNS)]
    )
    return out

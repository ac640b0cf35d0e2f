"""Hard negatives for training embeddings: vectors of other labels that lie close to an anchor.

Vectors are dealt into blocks, and every group of anchors meets every block in a task.
There the anchors are clustered, and a cluster sorts the block once by an upper bound on any
member's score: the angle to the cluster's centre less the cluster's radius.  Each member
walks that list until the bound shows that nothing further can enter its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.sources.log import table_path

# Components are rounded down to whole multiples of 1 / SCALE.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score is between these percentages of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 30, 90

# Vectors and anchors that meet in one task at most, give or take the spread of hashes,
# and vectors that are worth a task of their own.
BLOCK_ROWS = 1 << 17
GROUP_ANCHORS = 1 << 13
LEAST_BLOCK_ROWS = 1 << 11
# Anchors of a cluster, on average, and vectors that a cluster's members score at a time.
CLUSTER_ANCHORS = 32
STEP = 2048
# Keeps rounding in the bounds from hiding a vector.
_SLACK = 1e-6

_KEY = ["anchor_id", "anchor_hash"]
_FOUND = "anchor_id bigint, anchor_hash bigint, want int, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


class Shortlist:
    """The ``size`` highest scores between two percentages of a score; ties go to smaller ids."""

    def __init__(self, size: int, low: float, high: float):
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def can_gain(self, bound: float) -> bool:
        """Whether a vector with at most this score might still enter."""
        if 100 * bound < self.low or self.low > self.high:
            return False
        return len(self.scores) < self.size or bound >= self.scores[-1]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (100 * scores >= self.low) & (100 * scores <= self.high)
        if len(self.scores) == self.size:
            fits &= scores >= self.scores[-1]
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            first = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[first], ids[first]


class Vectors(NamedTuple):
    """Rows of whole numbers with their lengths; shorter vectors are filled up with zeros."""

    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pd.Series, width: int) -> Vectors:
        rows = np.zeros((len(embeddings), width))
        for row, e in zip(rows, embeddings):
            row[: len(e)] = e
        rows = np.floor(rows * SCALE)
        return cls(rows, np.sqrt((rows * rows).sum(axis=1)))

    def directions(self) -> np.ndarray:
        return self.rows / np.maximum(self.norms, 1)[:, None]


def clusters(directions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members and centre of each cluster of directions, after a few rounds of k-means."""
    count = -(-len(directions) // CLUSTER_ANCHORS)
    centres = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    for _ in range(4):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    for k in range(count):
        if len(members := np.flatnonzero(nearest == k)):
            yield members, centres[k]


def search(anchors: Vectors, block: Vectors, allowed, shortlists: list[list[Shortlist]], ids: np.ndarray) -> None:
    """Fills every anchor's shortlists from a block of vectors with these ``ids``.

    ``allowed(anchor, places)`` tells which of the vectors at some places an anchor may have.
    """
    to_block = block.directions()
    angles_of = anchors.directions()
    for members, centre in clusters(angles_of):
        radius = np.arccos(np.clip(angles_of[members] @ centre, -1, 1)).max()
        angles = np.arccos(np.clip(to_block @ centre, -1, 1))
        bounds = block.norms * (np.cos(np.maximum(angles - radius, 0)) + _SLACK)
        order = np.argsort(-bounds)
        for start in range(0, len(order), STEP):
            bound = bounds[order[start]]
            members = [m for m in members if any(s.can_gain(anchors.norms[m] * bound) for s in shortlists[m])]
            if not members:
                break
            places = order[start : start + STEP]
            for m, scores in zip(members, anchors.rows[members] @ block.rows[places].T):
                own = allowed(m, places)
                for shortlist in shortlists[m]:
                    shortlist.add(scores[own], ids[places][own])


def _best(vectors: DataFrame, anchors: DataFrame, size: int, same_label: bool, groups: int, blocks: int) -> DataFrame:
    """The first ``size`` vectors for every entry of each anchor's ``wants``, numbered by ``place``."""

    def meet(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        names = [part.split()[0] for part in _FOUND.split(", ")]
        if vectors.empty or anchors.empty:
            return pd.DataFrame(columns=names)
        width = max(vectors["embedding"].map(len).max(), anchors["anchor_embedding"].map(len).max())
        ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
        shortlists = [[Shortlist(size, w["low"], w["high"]) for w in wants] for wants in anchors["wants"]]

        def allowed(anchor: int, places: np.ndarray) -> np.ndarray:
            return ((labels[places] == anchor_labels[anchor]) == same_label) & (ids[places] != anchor_ids[anchor])

        search(Vectors.of(anchors["anchor_embedding"], width), Vectors.of(vectors["embedding"], width), allowed, shortlists, ids)
        rows = [
            (anchor_id, anchor_hash, k, want["positive_id"], want["positive_score"], int(i), int(s))
            for anchor_id, anchor_hash, wants, lists in zip(anchor_ids, anchors["anchor_hash"], anchors["wants"], shortlists)
            for k, (want, found) in enumerate(zip(wants, lists))
            for i, s in zip(found.ids, found.scores)
        ]
        return pd.DataFrame(rows, columns=names)

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int")
    dealt = vectors.withColumn("block", block).withColumn("group", each(groups))
    group = F.pmod(F.col("anchor_hash"), F.lit(groups)).cast("int")
    asked = anchors.withColumn("group", group).withColumn("block", each(blocks))
    found = dealt.groupBy("group", "block").cogroup(asked.groupBy("group", "block")).applyInPandas(meet, _FOUND)
    order = Window.partitionBy(*_KEY, "want").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = (LOW_PERCENT, HIGH_PERCENT),
) -> DataFrame:
    """Negatives for every anchor and each of its nearest vectors of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Rows with a NULL in one of
    them, or with a NULL or non-finite component, take no part.  Scores are inner products
    of components in whole multiples of 1 / SCALE; they are exact below 2**53.  An anchor's
    positives are the ``positives`` rows of its label and another id with the highest scores;
    for each, the result lists the ``negatives`` highest scores of other labels that lie within
    ``percent`` of the positive's score, with ``rank`` from 1.  Ties go to smaller ids.
    Repeated anchors count once; other repeated rows are vectors of their own.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>"))
    usable = usable.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    anchors = usable.filter(is_anchor).select(
        F.col("vec_id").alias("anchor_id"),
        F.xxhash64("vec_id", "label", "embedding").alias("anchor_hash"),
        F.col("label").alias("anchor_label"),
        F.col("embedding").alias("anchor_embedding"),
    ).dropDuplicates(_KEY)
    # As many tasks as the session shuffles into, unless they would have next to nothing to do or too much.
    n, n_anchors = vectors.count(), anchors.count()
    groups = max(1, -(-n_anchors // GROUP_ANCHORS))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions")) // groups
    blocks = max(1, min(wanted, n // LEAST_BLOCK_ROWS), -(-n // BLOCK_ROWS))

    def want(low: Column, high: Column, positive_id: Column, score: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"), positive_id.alias("positive_id"), score.alias("positive_score"))

    nothing = F.lit(0).cast("bigint")
    anything = want(F.lit(float("-inf")), F.lit(float("inf")), nothing, nothing)
    nearest = _best(usable, anchors.withColumn("wants", F.array(anything)), positives, True, groups, blocks)
    low, high = (F.col("score").cast("double") * p for p in percent)
    wants = nearest.groupBy(*_KEY).agg(
        F.sort_array(F.collect_list(F.struct("place", want(low, high, F.col("vec_id"), F.col("score")).alias("want")))).alias("w")
    )
    asked = anchors.join(wants.select(*_KEY, F.col("w.want").alias("wants")), _KEY)
    return _best(usable, asked, negatives, False, groups, blocks).select(
        "anchor_id",
        "positive_id",
        F.col("place").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the embeddings table.

    Every seventh vector counts under the next label, as if it had been labelled wrongly.
    """
    vec_id, label = F.col("vec_id"), F.col("label")
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = vectors.withColumn("label", F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label))
    return mine_hard_negatives(vectors, vec_id % 100 == 0)

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of an undirected link table.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; rows with a
    NULL end or with equal ends link nothing.  Each round first points every
    node's larger neighbours at the smallest node around it, then does the same
    among its smaller neighbours; both steps keep the components and shorten the
    paths, so a logarithmic number of rounds is usual and no limit is set.  The
    loop ends when a round leaves the table as it was.  Minima are pre-aggregated
    and saved before they meet the links again, so a node with very many
    neighbours is a plain skewed join that adaptive execution can split.

    Returns ``node`` and ``component``, one row per node that has a link.  An
    empty link table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    state = _digest(edges)
    while state[0]:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")).checkpoint()
        large = both.join(low, "a").filter(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        low = large.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        small = large.join(low, "a").filter(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        edges = small.unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    """Count and order-free hash of a table of distinct links."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
    return row["n"], row["h"]

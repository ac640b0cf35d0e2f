"""Mixing of document sources to target weights by fair (Pfair) scheduling.

Each source deals out its documents in blocks.  With weight w, its block j may not
come before slot j/w and must be placed by slot (j+1)/w.  Placing the released block
with the earliest deadline in every slot meets all deadlines, so at any point of the
mixture each source is less than one block away from its target.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.sources.log import table_path

# Weights are the sources' shares of the corpus to this power, which lifts small sources.
SHARE_EXPONENT = 0.8
BLOCK_ROWS = 16

# Weights are counted in units of which all sources together have so many.  The rounding
# moves no source by a thousandth of a block within a billion blocks.
WEIGHT_UNITS = 1 << 40
# Slots that one task schedules at a time.
CHUNK_SLOTS = 4096
# Documents of one source that are numbered together.
ROWS_PER_PART = 4096


def whole_slots(weights: list[float], slots: int) -> list[int]:
    """Splits slots in proportion to the weights, each at least one, by largest remainders."""
    spare = slots - len(weights)
    total = sum(map(Fraction, weights))
    exact = [Fraction(w) * spare / total for w in weights]
    order = sorted(range(len(weights)), key=lambda i: int(exact[i]) - exact[i])
    extra = spare - sum(map(int, exact))
    more = set(order[:extra])
    return [1 + int(x) + (i in more) for i, x in enumerate(exact)]


def fair_schedule(shares: list[int], taken: list[int] | None = None, slots: int | None = None) -> list[list[int]]:
    """Slots that each source gets, given whole weights; earliest deadline first.

    ``taken`` counts the blocks that each source has placed already, none by default.
    The next ``slots`` are filled, by default as many as the weights' sum, after which
    the schedule repeats.
    """
    total = sum(shares)
    taken = taken or [0] * len(shares)
    first = sum(taken)

    def window(i: int, j: int) -> tuple[int, int, int, int]:
        return j * total // shares[i], -(-(j + 1) * total // shares[i]), i, j

    waiting = [window(i, j) for i, j in enumerate(taken) if shares[i]]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    placed: list[list[int]] = [[] for _ in shares]
    for slot in range(first, first + (total if slots is None else slots)):
        while waiting and waiting[0][0] <= slot:
            _, deadline, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, i, j))
        _, i, j = heapq.heappop(ready)
        placed[i].append(slot)
        heapq.heappush(waiting, window(i, j + 1))
    return placed


def _chunks(shares: list[int], blocks: list[int], slots: int) -> tuple[list[list[int]], int]:
    """Blocks taken at the start of every chunk of slots, and the slot at which each source has been read once."""
    starts, taken, end = [], [0] * len(shares), 0
    while any(t < b for t, b in zip(taken, blocks)):
        starts.append(taken)
        placed = fair_schedule(shares, taken, slots)
        end = max([end, *(p[b - t - 1] + 1 for p, t, b in zip(placed, taken, blocks) if t < b <= t + len(p))])
        taken = [t + len(p) for t, p in zip(taken, placed)]
    return starts, end


def _block_uses(spark: SparkSession, shares: list[int], blocks: list[int]) -> DataFrame:
    """Where each block of each source is used: ``place``, ``block`` and ``uses``, an array of passes and slots."""
    slots = max(CHUNK_SLOTS, 10 * len(shares))
    starts, end = _chunks(shares, blocks, slots)

    def schedule(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for taken in batch["taken"]:
                taken = [int(t) for t in taken]
                rows = [
                    (i, j % blocks[i], j // blocks[i], slot)
                    for i, own in enumerate(fair_schedule(shares, taken, slots))
                    for j, slot in enumerate(own, taken[i])
                    if slot < end
                ]
                yield pd.DataFrame(rows, columns=["place", "block", "mix_pass", "mix_slot"])

    chunks = spark.createDataFrame([(t,) for t in starts], "taken array<bigint>")
    used = chunks.mapInPandas(schedule, "place int, block bigint, mix_pass bigint, mix_slot bigint")
    return used.groupBy("place", "block").agg(F.collect_list(F.struct("mix_pass", "mix_slot")).alias("uses"))


def mix_sources(
    documents: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Orders documents into a mixture in which every source keeps its target weight.

    ``weights`` gives each value of ``source`` (NULL is one) a positive weight; by
    default the weights follow SHARE_EXPONENT.  The mixture lasts until every source
    has been read once, so no document is left out; sources that end sooner start
    again.  Returns the columns of ``documents`` and ``mix_slot`` (the block's place),
    ``mix_row`` (the document's place in its block) and ``mix_pass`` (0 for a
    document's first use); columns of those names are replaced.  Documents of a
    source come in hashed order, repeated rows as documents of their own.

    Only one row per source reaches the driver, which runs through the schedule once
    to learn where each chunk of it starts.
    """
    spark = documents.sparkSession
    documents = documents.drop("mix_slot", "mix_row", "mix_pass")
    sizes = {r["source"]: r["n"] for r in documents.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = {s: n**SHARE_EXPONENT for s, n in sizes.items()} if weights is None else weights
    if missing := [s for s in sizes if shares.get(s, 0) <= 0]:
        raise ValueError(f"sources without a positive weight: {missing}")
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = [-(-sizes[s] // block_rows) for s in names]
    uses = _block_uses(spark, whole_slots([shares[s] for s in names], WEIGHT_UNITS) if names else [], blocks)
    plan = spark.createDataFrame(
        [(k, s, 1 + sizes[s] // ROWS_PER_PART) for k, s in enumerate(names)], "place int, plan_source string, parts bigint"
    )
    document = documents.select(F.struct("*").alias("document"), F.col("source").alias("source"), F.xxhash64("*").alias("hash"))
    # One row per source, so its size is bounded by the number of sources.
    document = document.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")))
    part = F.pmod("hash", "parts").alias("part")
    counted = document.select("place", part).groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("place", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def block_of(index: Column) -> Column:
        return F.floor(index / block_rows)

    # The blocks of each part with their uses, so that documents need no further shuffle to find theirs.
    offset = F.col("offset")
    spread = offsets.withColumn("block", F.explode(F.sequence(block_of(offset), block_of(offset + F.col("n") - 1))))
    parts = spread.join(uses, ["place", "block"]).groupBy("place", "part", "offset")
    parts = parts.agg(F.sort_array(F.collect_list(F.struct("block", "uses"))).alias("blocks"))
    numbered = document.withColumn("part", part).withColumn(
        "row", F.row_number().over(Window.partitionBy("place", "part").orderBy("hash"))
    )
    index = offset + F.col("row") - 1
    own = F.get("blocks", (block_of(index) - block_of(offset)).cast("int"))
    return (
        numbered.join(parts, ["place", "part"])
        .select("document", (index % block_rows).cast("int").alias("mix_row"), F.explode(own["uses"]).alias("use"))
        .select("document.*", "use.mix_slot", "mix_row", "use.mix_pass")
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The mixture laid out so that its tasks, and the files they write, follow its order."""
    return mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "mix_row")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mixture of the sources at their softened shares.

    Returns doc_id, source, ``mix_slot``, ``mix_row`` and ``mix_pass``; a document of
    a source that is repeated has a row for each use.
    """
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source"))

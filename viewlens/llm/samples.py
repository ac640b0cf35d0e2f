"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longer texts are not sampled, so a sample's size in bytes is bounded too.
MAX_SAMPLED_CHARS = 20_000
# Parts in which the documents of a label are ranked first, so that no task ranks all of them.
PARTS = 64


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a fifth of them by checksum, and all without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def learning_sample(
    documents: DataFrame, label: str, per_label: int, *others: str, labels: DataFrame | None = None
) -> DataFrame:
    """At most ``per_label`` learning documents of each label, the first by hashed id.

    ``documents`` has doc_id, ``text`` and any ``others`` to return, and the label unless
    ``labels`` has it by doc_id.  Documents are chosen by keys without texts; an id that
    repeats brings all its rows, up to the same bound.
    """
    usable = documents.filter(~held_out() & F.col("text").isNotNull() & (F.length("text") <= MAX_SAMPLED_CHARS))
    hashed = {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    keys = usable.select("doc_id", *[c.alias(n) for n, c in hashed.items()], *([] if labels is not None else [label]))
    if labels is not None:
        keys = keys.join(labels.select("doc_id", label), "doc_id")
    keys = keys.filter(F.col(label).isNotNull())

    def first(rows: DataFrame, *within: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*within).orderBy("id_hash", "doc_id", "text_hash"))
        return rows.withColumn("place", place).filter(F.col("place") <= per_label).drop("place")

    part = F.pmod(F.col("id_hash").bitwiseXOR(F.col("text_hash")), F.lit(PARTS)).alias("part")
    chosen = first(first(keys.select("*", part), label, "part"), label).drop("part").distinct()
    # Bounded by ``per_label`` keys of each label.
    texts = usable.select("doc_id", "text", *others, *[c.alias(n) for n, c in hashed.items()])
    found = texts.join(F.broadcast(chosen), ["doc_id", *hashed])
    return first(found, label).select("doc_id", label, "text", *others)

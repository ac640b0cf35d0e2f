"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

The sketch of a document grows with it, and sketches can be merged into that of all their
shingles.  How much of a short text a long one contains is estimated from the hashes that
the two have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# One hash in so many is kept.
SCALE = 8


def with_sketch(documents: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """Adds the sorted distinct shingle hashes of a text column that fall below 1/SCALE of their range.

    Shingles are five consecutive words, which end at ASCII white space; a shorter
    text is one shingle.  The smallest hash is kept in any case, so only a text
    without words, or NULL, has an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    # Only the document itself and the steps' results are columns here, so names of its columns do not matter.
    steps = documents.select(F.struct("*").alias("document"), F.transform(words, lambda word: F.xxhash64(word)).alias("words"))
    size = F.size("words")

    def following(left: str, right: str, words: int) -> Column:
        return F.zip_with(left, F.slice(right, words + 1, size), lambda x, y: F.xxhash64(x, y))

    whole = F.when(size > 0, F.array(F.xxhash64("words"))).otherwise(F.array().cast("array<bigint>"))
    steps = steps.withColumn("pairs", following("words", "words", 1))
    steps = steps.withColumn("fours", following("pairs", "pairs", 2))
    fives = F.slice(following("fours", "words", 4), 1, F.greatest(size - 4, F.lit(0)))
    steps = steps.withColumn("shingles", F.when(size >= SHINGLE_WORDS, fives).otherwise(whole))
    columns = [F.col("document")[c].alias(c) for c in documents.columns if c != name]
    return steps.select(*columns, _sketch("shingles").alias(name))


def _sketch(hashes: str | Column) -> Column:
    below = -(1 << 63) + (1 << 64) // SCALE
    smallest = F.array_compact(F.array(F.array_min(hashes)))
    return F.sort_array(F.array_union(F.filter(hashes, lambda h: h < below), smallest))


def merged(a: str | Column, b: str | Column) -> Column:
    """Sketch of the shingles of two texts together."""
    return _sketch(F.array_union(a, b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of the smaller document's shingles that the other one has too, from 0 to 1.

    Two empty sketches are alike; an empty and another one are not.
    """
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / smaller
    return F.when(smaller > 0, shared).when(F.size(a) == F.size(b), 1.0).otherwise(0.0)


def fingerprint(sketch: str | Column) -> Column:
    """A sketch as text: 16 hex digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and their edited texts, and how alike they are.

    ``versions`` has doc_id, ``text``, its ``sketch``, ``edited`` and ``next_sketch``, the
    sketch of another document.
    """
    return with_sketch(versions, "edited", "edited_sketch").select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("sketch").alias("fingerprint"),
        fingerprint("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"),
    )

"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has a bit set where more than half of a document's shingle hashes
have it.  Documents whose fingerprints differ in few bits are linked, and linked
documents form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewlens.llm.keys import document_key, keep_keyed
from viewlens.operators.components import connected_components
from viewlens.sources.log import table_path
from viewlens.sources.tables import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2

# Shingles whose bits are counted at once, which bounds the memory a very long document needs.
_COUNTED_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's lower-cased (A-Z) word shingles, repeats included.

    Words end at ASCII white space.  A text of fewer words than a shingle is one
    shingle; a NULL text or one without words has fingerprint 0.
    """
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else iter([b" ".join(w)])
    n = max(1, len(w) - words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, _COUNTED_AT_ONCE):
        size = min(_COUNTED_AT_ONCE, n - start)
        hashes = np.fromiter((xxh64_intdigest(s, 42) for _, s in zip(range(size), shingles)), np.dtype("<u8"), size)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a 64-bit integer."""

    @F.pandas_udf("bigint")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree under one of them.

    Every bit gets a non-zero vector of ``max_bits + 1`` binary digits; mask v
    keeps the bits whose vector has an odd product with v.  For any ``max_bits``
    differing bits some v is orthogonal to all their vectors, so that mask hides
    the whole difference.
    """
    tables = 2 ** (max_bits + 1) - 1
    return [sum(1 << i for i in range(BITS) if (v & (1 + i % tables)).bit_count() % 2) for v in range(1, tables + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Fingerprints that share a masked key with another are candidates.  Inside a
    key two of them are close exactly if flipping up to half of ``max_bits`` of
    the bits that the mask hides (and the other half, rounded up, on the other
    side) makes them meet.  At most 65 fingerprints lie within one bit of a
    meeting point, so for ``max_bits`` up to 2 no group is large however many
    near copies there are, and no pairs are listed.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    fp = F.col("fingerprint")
    tables = [
        F.struct(F.lit(k).alias("table"), fp.bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for k, mask in enumerate(covering_masks(max_bits))
    ]
    keyed = prints.select("fingerprint", F.inline(F.array(*tables)))
    shared = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("table", "key")
    flips = F.array(*[
        F.array(*[F.lit(_signed(f)).cast("bigint") for f in [0, *(1 << i for i in range(BITS) if not mask >> i & 1)]])
        for mask in covering_masks(max_bits)
    ])
    meeting = (
        keyed.join(shared, ["table", "key"])
        .select("fingerprint", F.explode(flips[F.col("table")]).alias("flip"))
        .select("fingerprint", fp.bitwiseXOR(F.col("flip")).alias("meeting"))
        .groupBy("meeting")
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    if max_bits == 1:  # members differ in one bit from the meeting point, but in two from each other
        met = meeting.filter(F.array_contains("members", F.col("meeting")))
        return met.select(F.explode("members").alias("a"), F.col("meeting").alias("b")).filter("a > b").distinct()
    return meeting.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).filter("a != b").distinct()


def near_duplicate_groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of every distinct fingerprint: ``fingerprint``, ``component_id`` and ``keeper``.

    ``marked`` has ``doc_id``, ``key`` and ``fingerprint``, saved, as it is read more
    than once.  ``component_id`` is the smallest non-NULL doc_id of the group and
    ``keeper`` the ``key`` that has it, the smallest among repeated ids.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    spark = marked.sparkSession
    prints = materialize(spark, marked.groupBy("fingerprint").agg(first), "fingerprints")
    parts = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits))
    linked = prints.join(parts, prints["fingerprint"] == parts["node"]).select("fingerprint", "first", "component")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    heads = linked.join(heads, "component").select("fingerprint", "head")
    chosen = F.coalesce("head", "first")
    groups = prints.join(heads, "fingerprint", "left").select(
        "fingerprint", chosen["doc_id"].alias("component_id"), chosen["key"].alias("keeper")
    )
    return materialize(spark, groups, "near-duplicate-groups")


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keeps one document, that with the smallest doc_id, of every near-duplicate group.

    Returns the columns of ``documents``.  Repeated rows are copies like any
    other; a document without an id stays only if nothing in its group has one.
    """
    spark = documents.sparkSession
    marked = documents.select(
        "doc_id",
        document_key(F.col("doc_id"), F.col("text")).alias("key"),
        fingerprint(F.col("text"), words).alias("fingerprint"),
    )
    groups = near_duplicate_groups(materialize(spark, marked, "fingerprinted"), max_bits)
    return keep_keyed(documents, groups.select(F.col("keeper").alias("key")), "doc_id", "text", once=True)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns doc_id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id that links of at most two differing bits reach.  Documents
    without words share fingerprint 0.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    marked = documents.select("doc_id", F.col("doc_id").alias("key"), fingerprint(F.col("text")).alias("fingerprint"))
    marked = materialize(spark, marked, "fingerprinted")
    groups = near_duplicate_groups(marked).select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(groups, "fingerprint").select("doc_id", digits, "component_id")

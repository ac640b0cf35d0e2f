"""Documents that resemble a target collection, drawn by importance resampling.

Runs of one to three words are hashed into buckets.  A bucket's gain tells how much more
often the target uses it than the corpus does, and a document's weight is the sum of the
gains of its features.  The sum is taken on bits: plane k of a document has a bit for every
bucket whose count has bit k, and the bits it shares with plane j of the gains count
2**(j + k) each.  Random numbers from document ids turn the weights into a sample without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.sources.log import table_path
from viewlens.sources.tables import materialize

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

# Words are ASCII letters and digits and whatever is not ASCII; letters A-Z are lower-cased.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Bytes of a text split into words at a time, which bounds the memory a very long one needs.
_PIECE_BYTES = 1 << 20
# Bits of a gain, its sign included.  No corpus is large enough to need more.
_GAIN_BITS = 20


def bucket_counts(text: bytes | None) -> tuple[np.ndarray, int]:
    """How many features of a UTF-8 text fall into each bucket, and its number of words.

    A feature's bucket is the CRC-32 of its words, joined by spaces, modulo BUCKETS.
    """
    plain = (text or b"").translate(_WORDS)
    counts, n_words, start = np.zeros(BUCKETS, np.int64), 0, 0
    # Checksums of the runs of one and of two words that end at the last word so far.
    last_one: list[int] = []
    last_two: list[int] = []
    while start < len(plain):
        end = plain.find(b" ", start + _PIECE_BYTES)
        end = len(plain) if end < 0 else end
        words = plain[start:end].split()
        start = end
        if not words:
            continue
        spaced = [b" " + w for w in words]
        one = list(map(crc32, words))
        # A run is continued by the word after its end.
        two = list(map(crc32, spaced[1 - len(last_one) :], last_one + one))
        three = list(map(crc32, spaced[2 - len(last_one) - len(last_two) :], last_two + two))
        counts += np.bincount(np.array(one + two + three, np.int64) % BUCKETS, minlength=BUCKETS)
        last_one, last_two = one[-1:], two[-1:]
        n_words += len(words)
    return counts, n_words


def bit_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """One row of packed bits for each of the lowest ``bits`` bits of the numbers."""
    planes = np.packbits((numbers >> np.arange(bits)[:, None]) & 1, axis=1)
    return np.pad(planes, ((0, 0), (0, -planes.shape[1] % 8))).view(np.uint64)


def sliced_sum(counts: np.ndarray, gain_planes: np.ndarray) -> int:
    """The sum of counts times gains, from the gains' planes; their last plane holds the signs."""
    total = 0
    for k, plane in enumerate(bit_planes(counts, int(counts.max()).bit_length())):
        *rest, negative = np.bitwise_count(plane & gain_planes).sum(axis=1, dtype=np.int64).tolist()
        total += sum(n << j + k for j, n in enumerate(rest)) - (negative << len(rest) + k)
    return total


def corpus_counts(texts: DataFrame) -> np.ndarray:
    """Features of all rows' ``text`` in each bucket.  Every task sends one row for each bucket it has met."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += bucket_counts(text)[0]
        met = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": met, "n": total[met]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n bigint")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log of how much more frequent each bucket is in the target."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([
        int(np.floor(1000 * log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS)))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def importance_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Adds ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features.

    NULL and empty texts have no words and weight 0.  Columns of these names are replaced.
    """
    planes = bit_planes(gains, _GAIN_BITS)

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            # One text's counts at a time, as they take more room than most texts.
            counted = map(bucket_counts, texts)
            rows = [(words, int(counts.sum()), sliced_sum(counts, planes)) for counts, words in counted]
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    names = ("n_words", "n_features", "weight")
    weighed = documents.drop(*names).select(
        F.struct("*").alias("document"), weigh(F.col("text").cast("binary")).alias("weighed")
    )
    return weighed.select("document.*", *[f"weighed.{n}" for n in names])


def draw(weighed: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Adds ``score`` and ``rank`` to documents with ``doc_id``, ``n_words`` and ``weight``.

    The score is the weight plus Gumbel noise from a digest of the seed and the document's
    id, so the highest scores are a sample without replacement in proportion to the weights'
    exponentials.  Of the documents with an id and enough words, the first ``percent`` in a
    hundred have a rank from 1 on; ties go to the smaller id, and all others have none.
    Repeated rows are documents of their own.  Texts should not be among the columns, as the
    rows are saved and sorted.
    """
    spark = weighed.sparkSession
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.drop("score", "rank").withColumn("score", score.cast("bigint"))
    usable = F.coalesce((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull(), F.lit(False))
    scored = materialize(spark, scored.select(F.struct("*").alias("document"), usable.alias("usable")), "scored-documents")
    # Ranges of the order are numbered one by one; the rows before a range are those of the ranges before.
    order = [F.col("usable").desc(), F.col("document.score").desc(), F.col("document.doc_id")]
    ranges = scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = materialize(spark, ranges, "ranges-of-documents")
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.count_if("usable").alias("n_usable"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "range",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.floor(F.sum("n_usable").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    # One row for each range, so its size is bounded by the number of shuffle partitions.
    place = F.col("offset") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(offsets), "range").withColumn("place", place)
    return ranked.select("document.*", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark's texts, and the documents drawn by it.

    Returns doc_id, ``n_features``, ``weight``, ``score`` and ``rank`` (NULL if not drawn).
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    target = corpus_counts(spark.read.parquet(table_path(tables_dir, "benchmark")))
    gains = bucket_gains(corpus_counts(documents), target)
    weighed = importance_weights(documents, gains).drop("text")
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")

"""Short keys that stand for whole documents in joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def document_key(*columns: Column) -> Column:
    """A 128-bit digest of some columns' values; NULL differs from every text."""
    parts = [F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("-")) for c in columns]
    return F.md5(F.concat_ws("\x1f", *parts))


def keep_keyed(documents: DataFrame, keys: DataFrame, *columns: str, once: bool = False) -> DataFrame:
    """The documents whose ``document_key`` over ``columns`` is among ``keys`` (column ``key``).

    Texts are shuffled once and nothing is stored.  With ``once`` only one of
    several documents with the same key stays.
    """
    carried = documents.select(F.struct("*").alias("document"), document_key(*[F.col(c) for c in columns]).alias("key"))
    kept = carried.join(keys.select("key").distinct(), "key", "left_semi")
    if once:
        kept = kept.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))).filter("copy = 1")
    return kept.select("document.*")

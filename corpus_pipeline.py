"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is
saved as Parquet before the next stage reads it.  Every stage but the last returns
the columns of its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import near_duplicates, packing, quality_rules, repeated_passages, source_mixing
from viewlens.sources.log import table_path
from viewlens.sources.tables import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labels table."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the passages that earlier ones have; ``n_chars`` is counted anew."""
    cut = repeated_passages.remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in mixed order, those of small sources more than once, so that sources keep their weights."""
    return source_mixing.in_mixed_order(source_mixing.mix_sources(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of the mixture; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

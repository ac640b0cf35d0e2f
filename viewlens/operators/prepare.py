"""Shaping log records: flattening the payload, categorising, and keeping valid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions import category_of, day_of_file, is_usable_contract, is_valid_record, type_of
from viewlens.model import ERROR_TYPE, PAYLOAD_SCHEMA

PAYLOAD_FIELDS = tuple(f.name for f in PAYLOAD_SCHEMA.fields)


def flatten_payload(log: DataFrame) -> DataFrame:
    """Lifts the four payload fields to top-level columns and drops the envelope.

    A NULL payload gives four NULLs; values are not trimmed, re-cased or re-typed.
    """
    return log.select(*[F.col(f"_source.{name}").alias(name) for name in PAYLOAD_FIELDS])


def categorize(flat: DataFrame) -> DataFrame:
    """Adds ``Type``, the long category label of ``AppName`` (``Error`` when unknown)."""
    return flat.withColumn("Type", type_of("AppName"))


def records(log: DataFrame, *keep: str) -> DataFrame:
    """One flat row per log record: payload fields, short ``Category`` and file ``Date``.

    ``keep`` names envelope columns (``_id``, ``file_name``, ``landed_at``...)
    to carry along.  Catalyst prunes whatever a caller does not use.
    """
    return log.select(
        *[F.col(f"_source.{name}").alias(name) for name in PAYLOAD_FIELDS],
        category_of(F.col("_source.AppName")).alias("Category"),
        day_of_file("file_name").alias("Date"),
        *keep,
    )


def valid_records(recs: DataFrame) -> DataFrame:
    """Records the profile counts: a usable contract and a known category."""
    return recs.filter(is_valid_record("Contract", "Category"))


def contract_records(recs: DataFrame) -> DataFrame:
    """Records with a usable contract, whatever their category (they count as active days)."""
    return recs.filter(is_usable_contract("Contract"))


def typed_valid_records(log: DataFrame) -> DataFrame:
    """Valid records in long form with the long category label: Contract, Type, TotalDuration, Date."""
    flat = log.select(
        F.col("_source.Contract").alias("Contract"),
        type_of(F.col("_source.AppName")).alias("Type"),
        F.col("_source.TotalDuration").alias("TotalDuration"),
        day_of_file("file_name").alias("Date"),
    )
    return flat.filter(is_usable_contract("Contract") & (F.col("Type") != F.lit(ERROR_TYPE)))

"""Data-quality operators: rejected records, repeats, late arrivals and format audits.

Repeat measures start from one table of distinct rows with their copy count.
Rows are dealt out by record id once, which serves both the grouping of equal
rows and every count per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions import category_of, day_of_file, is_known_app
from viewlens.functions.text import app_code_form, code_form, contract_key_form
from viewlens.model import KNOWN_APP_CODES, LOG_SCHEMA, PAYLOAD_SCHEMA, PLACEHOLDER_CONTRACT, SECONDS_PER_DAY

LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

# Order in which a rejected record's first failing check is reported.
REJECT_REASONS = ("null_contract", "zero_contract", "no_category")


def reject_reason(contract: Column, app_name: Column) -> Column:
    """First reason the profile jobs reject a record, NULL when it is valid."""
    return (
        F.when(contract.isNull(), F.lit("null_contract"))
        .when(contract == F.lit(PLACEHOLDER_CONTRACT), F.lit("zero_contract"))
        .when(category_of(app_name).isNull(), F.lit("no_category"))
    )


def rejected_records(log: DataFrame) -> DataFrame:
    """Every record the profile jobs reject, repeats kept, with the first reason it fails."""
    reason = reject_reason(F.col("_source.Contract"), F.col("_source.AppName"))
    return log.select("_id", "file_name", "landed_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


def row_copies(log: DataFrame) -> DataFrame:
    """Distinct log rows (all columns compared) with ``copies``, their number of occurrences.

    The result is partitioned by ``_id``.
    """
    return log.repartition("_id").groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def quality_report(log: DataFrame) -> DataFrame:
    """Per daily file: rows, and how many have each kind of data-quality problem."""
    distinct_rows = row_copies(log)
    id_rows = F.sum("copies").over(Window.partitionBy("_id"))
    weighted = distinct_rows.withColumn("_id_rows", id_rows)
    contract = F.col("_source.Contract")
    seconds = F.col("_source.TotalDuration")

    def weigh(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint")

    return weighted.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        weigh(F.col("_source").isNull()).alias("null_source"),
        weigh(contract.isNull()).alias("null_contract"),
        weigh(contract == F.lit(PLACEHOLDER_CONTRACT)).alias("zero_contract"),
        weigh(category_of(F.col("_source.AppName")).isNull()).alias("no_category"),
        weigh(seconds.isNull()).alias("null_duration"),
        weigh(seconds < 0).alias("negative_duration"),
        weigh(seconds == 0).alias("zero_duration"),
        weigh(seconds > SECONDS_PER_DAY).alias("over_day_duration"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        weigh(F.col("_id_rows") > 1).alias("repeated_ids"),
    )


def duplicate_ids(log: DataFrame) -> DataFrame:
    """Record ids with two or more rows, and how their copies differ."""
    per_id = row_copies(log).groupBy("_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(F.struct(F.col("_source").alias("payload"))).alias("distinct_payloads"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_id.filter(F.col("rows") >= 2)


def _day_start(days_after: int, file_name: str = "file_name") -> Column:
    return F.date_add(day_of_file(file_name), days_after).cast("timestamp_ntz")


def late_arrivals(log: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per daily file: rows, rows landing from ``day + late_after_days`` on, and the latest delay in days."""
    late = F.col("landed_at") >= _day_start(late_after_days)
    return log.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max("landed_at").alias("last_landed_at"),
        F.min("landed_at").alias("first_landed_at"),
    ).select(
        "file_name",
        "rows",
        "late_rows",
        F.greatest(F.timestamp_diff("DAY", _day_start(1), F.col("last_landed_at")), F.lit(0)).cast("int").alias(
            "max_days_late"
        ),
        "first_landed_at",
        "last_landed_at",
    )


def too_late_rows(log: DataFrame, allowed_days: int = 3) -> DataFrame:
    """Rows landing at or after ``day + allowed_days`` 00:00, with hours since the file was due."""
    cutoff = _day_start(allowed_days)
    return log.filter(F.col("landed_at") >= cutoff).select(
        "_id",
        "file_name",
        "landed_at",
        F.timestamp_diff("HOUR", _day_start(1), F.col("landed_at")).alias("hours_late"),
    )


# Device address formats, checked in this order.
MAC_CLASSES = ("null", "all_zero", "upper_hex", "lower_hex", "colon_hex", "other")


def mac_class(mac: Column) -> Column:
    """Format class of a device address."""
    return (
        F.when(mac.isNull(), F.lit("null"))
        .when(mac.rlike(r"^[0:]+\z"), F.lit("all_zero"))
        .when(mac.rlike(r"^[0-9A-F]{12}\z"), F.lit("upper_hex"))
        .when(mac.rlike(r"^[0-9A-Fa-f]{12}\z") & mac.rlike(r"[a-f]"), F.lit("lower_hex"))
        .when(mac.rlike(r"^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z"), F.lit("colon_hex"))
        .otherwise(F.lit("other"))
    )


def mac_format_audit(log: DataFrame) -> DataFrame:
    """Records and distinct contracts per device-address format class."""
    return (
        log.select(mac_class(F.col("_source.Mac")).alias("mac_class"), F.col("_source.Contract").alias("Contract"))
        .groupBy("mac_class")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("Contract").alias("contracts"))
    )


def distinct_app_codes(log: DataFrame) -> DataFrame:
    """Every application code as exact text (NULL its own group), its records, and whether it is known."""
    return (
        log.groupBy(F.col("_source.AppName").alias("AppName"))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("known", is_known_app("AppName"))
    )


def app_code_variants(log: DataFrame) -> DataFrame:
    """Unknown codes whose normal form (NFKC, trimmed of spaces and format characters, upper case)
    equals a known code's normal form."""
    known_forms = sorted({code_form(c) for c in KNOWN_APP_CODES})
    codes = (
        log.groupBy(F.col("_source.AppName").alias("AppName"))
        .agg(F.count(F.lit(1)).alias("records"))
        .filter(F.col("AppName").isNotNull() & ~F.col("AppName").isin(*KNOWN_APP_CODES))
    )
    return (
        codes.withColumn("canonical", app_code_form("AppName"))
        .filter(F.col("canonical").isin(*known_forms))
        .select("AppName", "canonical", "records")
    )


def contract_key_variants(log: DataFrame) -> DataFrame:
    """Contract keys that differ from another key only by case, outer spaces or character width."""
    keys = (
        log.groupBy(F.col("_source.Contract").alias("Contract"))
        .agg(F.count(F.lit(1)).alias("records"))
        .filter(F.col("Contract").isNotNull())
        .withColumn("key_form", contract_key_form("Contract"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("key_form"))
    return (
        keys.withColumn("variants", variants)
        .filter(F.col("variants") >= 2)
        .select("Contract", "key_form", "records", "variants")
    )


# Fields that decide between rows of one id that landed together, the greatest first, NULL lowest.
_TIE_BREAK = ("TotalDuration", "AppName", "Contract", "Mac", "_index", "_score", "_type", "file_name")


# Log rows that one task may have to sort by record id.
ROWS_PER_TASK = 2_000_000


def best_row(first: Column) -> Column:
    """The log row of a group with the greatest ``first``, ties broken by its fields.

    A ``max`` over one ordered struct, which holds each column once; ``as_log_rows``
    restores the row.
    """
    payload = F.col("_source")
    fields = [payload[c].alias(c) if c in PAYLOAD_SCHEMA.names else F.col(c) for c in _TIE_BREAK]
    return F.max(F.struct(first.alias("first"), *fields, payload.isNotNull().alias("has_payload"), "landed_at"))


def as_log_rows(best: DataFrame, column: str = "best") -> DataFrame:
    """Log rows from ``_id`` and the outcome of ``best_row``."""
    row = F.col(column)
    payload = F.when(row["has_payload"], F.struct(*[row[c].alias(c) for c in PAYLOAD_SCHEMA.names]))
    outer = [payload.alias(c) if c == "_source" else row[c].alias(c) for c in LOG_COLUMNS if c != "_id"]
    return best.select("_id", *outer)


def dealt_by_id(log: DataFrame) -> DataFrame:
    """The log with the rows of an id together, in more partitions the more rows there are.

    Grouping whole rows sorts them.  Few ids repeat, so that is left until the rows are
    dealt out: sorted before as well, each scanning task would hold its share to send on
    nearly all of it.
    """
    wanted = log.count() // ROWS_PER_TASK
    if wanted > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return log.repartition(wanted, "_id")
    return log.repartition("_id")


def best_copy_per_id(log: DataFrame, first: Column) -> DataFrame:
    """One log row per ``_id``: the one with the greatest ``first``, then the greatest fields."""
    return as_log_rows(dealt_by_id(log).groupBy("_id").agg(best_row(first).alias("best")))


def latest_copy_per_id(log: DataFrame) -> DataFrame:
    """One row per ``_id``: its latest landing, the greatest of those that landed together."""
    return best_copy_per_id(log, F.col("landed_at"))

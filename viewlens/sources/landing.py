"""Newly landed JSON Lines: classifying lines and parsing records with the declared schema.

A landed line is *blank* (nothing but a byte-order mark and white space),
*bad* (not exactly one JSON object: broken, truncated, an array, a bare value,
or an object followed by more text), or *good*.  A good line gives one record,
parsed without inference: keys match by exact name, a value of the wrong JSON
type becomes NULL, and extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.model import LOG_SCHEMA, RECORD_SCHEMA

LINE_CLASSES = ("blank", "bad", "good")

# A parsed landed record: its line id, the record fields, its file and landing time.
PARSED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + RECORD_SCHEMA.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())]
)


def stripped_line(line: Column | str = "line") -> Column:
    """The line without one leading byte-order mark and without surrounding white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), r"(?U)^\s+|\s+$", "")


def is_single_object(text: Column) -> Column:
    """True when the text is exactly one JSON object and nothing else.

    The text must parse both as the only element of an array and as the only
    value inside an object.  Text after the object may complete one of the two,
    like ``]``, but never both.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elements = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>"))
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce(text.startswith("{") & (elements == 1) & inside.isNotNull(), F.lit(False))


def line_class(line: Column | str = "line") -> Column:
    """``blank``, ``bad`` or ``good`` for a landed line."""
    s = stripped_line(line)
    return F.when(s == F.lit(""), F.lit("blank")).when(is_single_object(s), F.lit("good")).otherwise(F.lit("bad"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``line_class`` to landed lines."""
    return lines.withColumn("line_class", line_class("line"))


# Parse schema of a landed record: text fields as VARIANT so that a value of
# another JSON type can be told apart from a string; integers as BIGINT, which
# already gives NULL for text, fractions and out-of-range numbers.
_PARSE_SCHEMA = (
    "struct<_id: variant, _index: variant, _score: bigint, "
    "_source: struct<AppName: variant, Contract: variant, Mac: variant, TotalDuration: bigint>, _type: variant>"
)


def _json_text(value: Column) -> Column:
    """The text of a JSON string value; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def parse_good_lines(classified: DataFrame) -> DataFrame:
    """One record per good line, repeats kept: line_id, the record fields, file_name and landed_at."""
    good = classified.filter(F.col("line_class") == F.lit("good"))
    parsed = good.select(
        "line_id", F.from_json(stripped_line("line"), _PARSE_SCHEMA).alias("_r"), "file_name", "landed_at"
    )
    src = F.col("_r._source")
    payload = F.when(
        src.isNotNull(),
        F.struct(
            _json_text(src["AppName"]).alias("AppName"),
            _json_text(src["Contract"]).alias("Contract"),
            _json_text(src["Mac"]).alias("Mac"),
            src["TotalDuration"].alias("TotalDuration"),
        ),
    )
    return parsed.select(
        "line_id",
        _json_text(F.col("_r._id")).alias("_id"),
        _json_text(F.col("_r._index")).alias("_index"),
        F.col("_r._score").alias("_score"),
        payload.alias("_source"),
        _json_text(F.col("_r._type")).alias("_type"),
        "file_name",
        "landed_at",
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with their position and original text."""
    return classified.filter(F.col("line_class") == F.lit("bad")).select("line_id", "file_name", "line_no", "line")


def as_log_rows(parsed: DataFrame) -> DataFrame:
    """Parsed landed records in the loaded log's layout."""
    return parsed.select(*[f.name for f in LOG_SCHEMA.fields])

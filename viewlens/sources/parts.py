"""Tables made of parts that can be replaced one by one.

A part has a name: a day, a group of keys, a batch of a stream.  New rows of some parts are
written to a folder of their own first, and then one small file lists them.  Readers use the
newest listed version of every part, so parts listed together change together, a write that
stops half-way changes nothing, and the files of all other parts stay as they are.  Nothing
is deleted.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.sources.tables import read_if_written

# Names a version of a part: the part's name and the folder that holds it.
Part = tuple[str, str]

_LISTED = "part string, version string"


def stage(rows: DataFrame, path: str, part: Column | str) -> list[Part]:
    """Writes rows for the parts that ``part`` names, where no reader sees them yet.

    Names consist of letters, digits, ``-`` and ``_``.  Rows without a name are refused.  The
    rows of a part are written by as many tasks as hold some of them.
    """
    spark = rows.sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = posixpath.join(path, "rows", f"version={version}")
    name = part if isinstance(part, Column) else F.lit(part)
    refused = F.raise_error(F.concat(F.lit("not a name of a part: "), F.coalesce(name, F.lit("NULL"))))
    rows.withColumn("part", F.when(name.rlike("^[A-Za-z0-9_-]+$"), name).otherwise(refused)).write.partitionBy("part").parquet(folder)
    # Answered from the names of the folders.
    written = spark.read.schema("part string").option("basePath", folder).parquet(folder).distinct().collect()
    return [(r["part"], version) for r in written]


def publish(spark: SparkSession, path: str, parts: Iterable[Part]) -> None:
    """Makes staged parts the current ones, all at once."""
    if parts := list(parts):
        listed = spark.createDataFrame(parts, _LISTED).coalesce(1)
        listed.write.mode("append").parquet(posixpath.join(path, "listed"))


def replace_parts(rows: DataFrame, path: str, part: Column | str) -> None:
    """Replaces the parts of a table that ``part`` names by these rows; other parts stay."""
    publish(rows.sparkSession, path, stage(rows, path, part))


def current_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The current version of every part; one row for each comes to the driver."""
    listed = read_if_written(spark, posixpath.join(path, "listed"), _LISTED)
    return {r["part"]: r["version"] for r in listed.groupBy("part").agg(F.max("version").alias("version")).collect()}


def read_staged(spark: SparkSession, path: str, parts: Iterable[Part], schema: T.StructType) -> DataFrame:
    """The rows of some versions of parts, each read once."""
    folders = [posixpath.join(path, "rows", f"version={version}", f"part={part}") for part, version in parts]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_parts(
    spark: SparkSession, path: str, schema: T.StructType, wanted: Callable[[str], bool] = lambda part: True
) -> DataFrame:
    """The current rows of a table, or of the parts whose names are ``wanted``; a column that a part lacks is NULL."""
    return read_staged(spark, path, [p for p in sorted(current_parts(spark, path).items()) if wanted(p[0])], schema)


def bucket(keys: list[str], buckets: int) -> Column:
    """The part of a row in a table kept by key: ``key-0`` and so on."""
    return F.concat(F.lit("key-"), F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string"))


def upsert(rows: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Puts the new row of each key in the place of its old one.

    The table holds one row a key in ``buckets`` parts, always the same number; those with a
    new row are rewritten.  The same rows may come twice without harm.  ``rows`` has each key
    once and is read more than once.
    """
    spark = rows.sparkSession
    part = bucket(keys, buckets)
    touched = {r[0] for r in rows.select(part).distinct().collect()}
    old = read_parts(spark, path, rows.schema, touched.__contains__).join(rows.select(*keys), keys, "left_anti")
    replace_parts(old.unionByName(rows).repartition(part), path, part)

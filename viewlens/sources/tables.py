"""Writing job outputs as tables in the shared work folder and reading them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewlens.session import work_dir


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Writes a DataFrame as a Parquet table, one file per task."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, job: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Writes a result table (to ``path`` or a new work folder) and returns it as read back.

    Reading back cuts the lineage: later actions on the result read the table
    instead of recomputing the job.
    """
    target = path or work_dir(spark, job)
    write_parquet(df, target, mode=mode)
    return spark.read.parquet(target)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads a Parquet table with a declared schema; one that nothing was written to yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

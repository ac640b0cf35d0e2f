"""Sources and exactly-once sinks for the streaming jobs.

Every micro-batch writes a part of its own to a table (see ``sources.parts``), or replaces
the rows of its keys.  A batch replayed after a restart writes the same again in place of
what it wrote before, so each output counts exactly once and nothing is ever deleted; the
checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewlens.sources.parts import replace_parts, upsert

# Parts of a table that is kept current by key.
KEY_PARTS = 16


def stream_path(path: str) -> str:
    """A streamable path for a folder or a single file: a glob that matches exactly that path.

    A file stream needs a folder or a glob; the glob form also accepts a table
    stored as one file.
    """
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reads a folder (or one file) of Parquet files as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def batch_writer(path: str, stream: str = "batch"):
    """A ``foreachBatch`` function that adds each micro-batch to a table as the part ``stream`` and batch number."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        replace_parts(batch, path, f"{stream}-{epoch_id}")

    return write


def key_writer(path: str, keys: list[str], parts: int = KEY_PARTS):
    """A ``foreachBatch`` function that puts the newest row of each key into a table.

    The table always has one row a key, so reading it takes no ranking of past updates.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        upsert(batch, path, keys, parts)
        batch.unpersist()

    return write


def run_to_end(query) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

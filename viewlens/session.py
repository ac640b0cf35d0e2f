"""Where jobs keep their working files: the cluster's shared checkpoint folder.

Jobs that write files, tables or streaming state need a folder every executor
can reach.  It is the folder the session names in ``spark.checkpoint.dir``
(or the one set with ``SparkContext.setCheckpointDir``), falling back to the
session's warehouse folder.  Each call gets a fresh sub-folder, so runs never
collide and a returned lazy DataFrame can still read what its job wrote.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # a Spark Connect session has no local SparkContext
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root and sc.getCheckpointDir():
            root = posixpath.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the shared root."""
    return posixpath.join(shared_root(spark).rstrip("/"), "viewlens-work", f"{job}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points DataFrame checkpoints at the shared root when the session has no checkpoint folder yet."""
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(posixpath.join(shared_root(spark).rstrip("/"), "viewlens-checkpoints"))

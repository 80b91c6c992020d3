"""Fresh folders on the cluster's shared storage for written tables and state.

Jobs that write (exports, validated tables, streaming state, lineage cuts)
need a folder every executor can reach. The cluster names one in
``spark.checkpoint.dir``; these helpers take new, unique sub-folders of it
and never reuse or delete an existing path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be on shared storage."""
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach."
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/tablescope/{name}-{uuid.uuid4().hex}"

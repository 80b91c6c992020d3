"""An append-only changelog table written by streaming aggregations.

A streaming aggregate in update mode emits, per micro-batch, the complete
new value of every key that changed. ``append_batch`` appends those rows to
a Parquet folder partitioned by batch id; ``current`` reads the folder back
as one row per key, taken from the highest batch id. That makes the folder
an upsert table with merge-on-read:

* a batch replayed after a failure re-emits exactly the same rows for the
  same batch id (Spark restores the state of that batch from its
  checkpoint), so re-appending them changes nothing that ``current`` returns;
* a write that failed half-way leaves only uncommitted temporary files,
  which readers ignore;
* nothing is ever deleted or rewritten, and a write touches only the keys
  that changed, so its cost follows the batch, not the table.

``compact`` writes the current table, with each row's batch id, to a new
snapshot folder. Reading with that snapshot takes the snapshot plus only the
batch folders after it, so a long-running stream is read at the cost of its
key count and its recent batches, not of its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def append_batch(path: str):
    """A ``foreachBatch`` function appending each micro-batch's rows to ``path``, one folder per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)

    return write


def latest(changes: DataFrame, keys, keep_batch: bool = False) -> DataFrame:
    """One row per key: the row of its highest batch id.

    Rows repeated by a replayed batch are identical, so any one of them is
    the answer. Keys compare with NULL equal to NULL. The choice is an
    aggregate, combined map-side, so a key updated in many batches is not
    gathered in one task.
    """
    keys = list(keys)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    carried = [*values, BATCH_COLUMN] if keep_batch else values
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*carried), F.col(BATCH_COLUMN)).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in carried])
    )


def current(spark: SparkSession, path: str, keys, snapshot: str | None = None) -> DataFrame:
    """The current table held in the changelog at ``path``.

    With ``snapshot`` (a folder written by ``compact``), only batch folders
    after the last batch the snapshot covers are read.
    """
    changes = spark.read.parquet(path)
    if snapshot is None:
        return latest(changes, keys)
    base = spark.read.parquet(snapshot)
    covered = base.agg(F.max(BATCH_COLUMN)).first()[0]
    if covered is not None:
        changes = changes.where(F.col(BATCH_COLUMN) > F.lit(covered))
    return latest(base.unionByName(changes), keys)


def compact(spark: SparkSession, path: str, keys, snapshot_path: str, snapshot: str | None = None) -> str:
    """Write the current table, with each row's batch id, to the new folder ``snapshot_path``.

    ``snapshot`` is an earlier snapshot to start from, so compaction also
    reads only the batches after it. The highest batch is left to later reads:
    it may be half written, while every batch below it is complete. Returns
    ``snapshot_path``.
    """
    changes = spark.read.parquet(path)
    highest = changes.agg(F.max(BATCH_COLUMN)).first()[0]
    changes = changes.where(F.col(BATCH_COLUMN) < F.lit(highest))
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        covered = base.agg(F.max(BATCH_COLUMN)).first()[0]
        if covered is not None:
            changes = changes.where(F.col(BATCH_COLUMN) > F.lit(covered))
        changes = base.unionByName(changes)
    latest(changes, keys, keep_batch=True).write.mode("errorifexists").parquet(snapshot_path)
    return snapshot_path

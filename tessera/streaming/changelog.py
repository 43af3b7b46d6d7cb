"""Keyed tables maintained by micro-batches, kept as append-only logs of changes.

Each micro-batch writes its changes into its own ``batch_id=<n>`` folder, replacing that
folder if the batch is replayed after a failure, so a batch lands exactly once. Readers merge
on read:

* :class:`LatestByKey` keeps the newest change of every key (an upserted table).
* :class:`SummedByKey` adds up the deltas of every key (an incrementally maintained aggregate).

Both merges are plain aggregates with partial aggregation, and a batch only writes what it
changed, so the cost of a micro-batch grows with the batch, not with the table.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
# Micro-batch output is not coalesced by adaptive execution; aim for files of about this many rows.
ROWS_PER_FILE = 1_000_000


class ChangeLog:
    """Rows that micro-batches add, each batch once."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        # An empty batch -1 makes the log readable before the first micro-batch lands.
        empty = spark.createDataFrame([], schema)
        self.columns = empty.columns
        empty.write.mode("ignore").parquet(posixpath.join(path, f"{BATCH_COLUMN}=-1"))

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes of one micro-batch (idempotent for a replayed batch id).

        Fails if the log already holds a later batch: then the stream has lost its checkpoint and
        would count its whole input a second time.

        The changes are held and counted first, then merged without a shuffle into files of
        about ``ROWS_PER_FILE`` rows, instead of one small file per shuffle partition.
        """
        if not self.changes().filter(F.col(BATCH_COLUMN) > batch_id).isEmpty():
            raise RuntimeError(
                f"{self.path} has batches after {batch_id}: its stream checkpoint is lost or belongs to another "
                "output; restore the checkpoint, or start over with an empty output folder"
            )
        folder = posixpath.join(self.path, f"{BATCH_COLUMN}={batch_id}")
        held = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            files = max(1, -(-held.count() // ROWS_PER_FILE))
            held.coalesce(files).write.mode("overwrite").parquet(folder)
        finally:
            held.unpersist()

    def changes(self, before: int | None = None) -> DataFrame:
        """All logged changes, optionally only those of batches before ``before``."""
        logged = self.spark.read.schema(f"{self.schema}, {BATCH_COLUMN} bigint").parquet(self.path)
        if before is not None:
            logged = logged.filter(F.col(BATCH_COLUMN) < before)
        return logged


class LatestByKey(ChangeLog):
    """An upserted table: the newest logged row of each key (null keys form one key)."""

    def values(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self.values()), F.col(BATCH_COLUMN)).alias("_row")
        return changes.groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*")

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of just before batch ``before`` (the current table when None)."""
        return self._latest(self.changes(before))

    def read_keys(self, keys: DataFrame, before: int, logged: Column | None = None) -> DataFrame:
        """Current rows, as of just before batch ``before``, of the keys listed in ``keys``.

        The change log is narrowed to those keys (null-safe) before the latest row per key is
        taken, so the merge handles the batch's keys rather than the whole table. ``logged`` may
        narrow the log further; files whose statistics rule it out are not read.
        """
        changes = self.changes(before)
        if logged is not None:
            changes = changes.filter(logged)
        renamed = keys.select(*[F.col(k).alias(f"_key_{k}") for k in self.keys])
        cond = None
        for k in self.keys:
            c = changes[k].eqNullSafe(renamed[f"_key_{k}"])
            cond = c if cond is None else cond & c
        return self._latest(changes.join(renamed, cond, "left_semi"))


class SummedByKey(ChangeLog):
    """An additive aggregate: the sum of every logged delta per key."""

    def read(self, measures: Sequence[str]) -> DataFrame:
        return self.changes().groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in measures])

"""Physical layout: hash partitioning, partition profiles, clustered writes and reuse.

Reuse across several consumers goes through a written (or checkpointed) table in a shared
folder rather than an executor-local cache, so a lost executor costs a re-read, not a
recomputation of the whole lineage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partition_profile(df: DataFrame, partitions: int, keys: str | Sequence[str]) -> DataFrame:
    """Rows per (partition, key) after hash-partitioning by ``keys`` into ``partitions``.

    The rows are really partitioned, and each partition's id is read where its rows sit. Equal keys
    (null included) land together, so a key that holds most rows fills one task: that is what the
    profile shows. Only the key columns are moved.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    placed = df.select(*keys).repartition(partitions, *keys).withColumn("partition", F.spark_partition_id())
    return placed.groupBy("partition", *keys).agg(F.count(F.lit(1)).alias("row_count"))


def write_clustered(
    df: DataFrame, path: str, files: int, key: str, sort_within: Sequence[str] = (), group_by: Sequence[str] = ()
) -> None:
    """Write Parquet to ``path`` in at most ``files`` files with every value of ``key`` in one file.

    Hash partitioning on ``key`` puts equal keys (null included) into one task, and each task
    writes a single file (no per-file row cap). The folder is replaced on every run.

    With ``group_by`` every task lays rows equal in ``key`` and these columns side by side before they are moved. They
    then compress better, so the task that gets the most frequent key reads fewer bytes. Sorting by a hash does this
    without comparing strings.
    """
    if group_by:
        df = df.sortWithinPartitions(F.xxhash64(key, *group_by))
    clustered = df.repartition(files, key)
    if sort_within:
        clustered = clustered.sortWithinPartitions(*sort_within)
    clustered.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)


def write_ordered(df: DataFrame, path: str, *keys: str) -> None:
    """Write Parquet to ``path`` (replacing it) in files that each hold one range of ``keys``.

    Rows with equal first keys lie in neighbouring files, and a value that most rows have fills several of them, so no
    task writes or later reads all its rows.
    """
    df.repartitionByRange(*keys).write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return the table read back.

    Reading back cuts the lineage: later consumers scan the written files instead of
    recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def materialized(df: DataFrame, rows_per_partition: int | None = None) -> Iterator[DataFrame]:
    """Compute ``df`` once for several consumers inside the block, release it afterwards.

    Blocks spill to disk under memory pressure and are recomputed from lineage if an executor
    is lost. The release runs in ``finally`` so a failing consumer (a quality gate) frees it too.

    With ``rows_per_partition`` the held rows are merged (without a shuffle) into about
    ``rows / rows_per_partition`` partitions, so iterative consumers such as model fitting do
    not pay for hundreds of near-empty shuffle partitions on every pass.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        view = cached
        if rows_per_partition:
            target = max(1, -(-rows // rows_per_partition))
            if target < cached.rdd.getNumPartitions():
                view = cached.coalesce(target)
        yield view
    finally:
        cached.unpersist()


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the session's shared checkpoint folder."""
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    return df.checkpoint(eager=True)

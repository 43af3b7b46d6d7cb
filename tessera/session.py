"""Session-level locations: where jobs write tables, models and checkpoints.

Jobs never hard-code a folder. They take the output root from the session setting
``spark.tessera.outputDir`` and fall back to ``spark.sql.warehouse.dir``; both must be
shared locations on a cluster. Lineage-cutting checkpoints live under ``spark.checkpoint.dir`` when
the cluster names one; a stream keeps its checkpoint inside its output.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import posixpath

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tessera.outputDir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _join(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)


def output_root(spark: SparkSession) -> str:
    """Root folder for every table a job writes."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "tessera")
    return root


def output_path(spark: SparkSession, job: str, table: str, data_dir: str) -> str:
    """Folder of one table written by one job over the input tables in ``data_dir``.

    The folder is named after the input, so runs over different data never overwrite each other,
    while a rerun over the same data replaces its earlier output.
    """
    source = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return _join(output_root(spark), job, source, table)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder: ``spark.checkpoint.dir`` if set, else one under the output root.

    When the session has no checkpoint folder yet, the derived one is also registered with
    the SparkContext so that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = _join(output_root(spark), "_checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_timestamp() -> _dt.datetime:
    """One wall-clock instant per run, stamped on every audit column of that run.

    Using a literal rather than ``current_timestamp()`` keeps the value identical across
    every read of a lazily evaluated result.
    """
    return _dt.datetime.now().replace(microsecond=0)

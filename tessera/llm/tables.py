"""Reading the corpus tables and keeping intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table; also lets Python workers find this package where it lies at the same path as here."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that several
    consumers read files instead of recomputing it and a lost executor costs a re-read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

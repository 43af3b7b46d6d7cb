"""Distributed tables derived from row ids, for sizing and skew experiments.

``spark.range`` splits the ids across tasks, so a generated table of any size is built in
parallel on the executors; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def range_table(spark: SparkSession, n: int, **columns: Callable[[Column], Column]) -> DataFrame:
    """Table of ``n`` rows whose columns are expressions of the row id ``0..n-1``."""
    ids = F.col("id")
    return spark.range(n).select(*[make(ids).alias(name) for name, make in columns.items()])


def modulo_key(modulus: int, prefix: str | None = None) -> Callable[[Column], Column]:
    """Uniform key: id modulo ``modulus`` (as text with ``prefix`` when given)."""

    def make(ids: Column) -> Column:
        key = ids % modulus
        return F.concat(F.lit(prefix), key.cast("string")) if prefix is not None else key

    return make


def hot_key(hot: str, hot_rows: int, cold_prefix: str, cold_keys: int) -> Callable[[Column], Column]:
    """Skewed key: ids below ``hot_rows`` take ``hot``; the rest spread over ``cold_keys`` keys."""

    def make(ids: Column) -> Column:
        cold = F.concat(F.lit(cold_prefix), (ids % cold_keys).cast("string"))
        return F.when(ids < hot_rows, F.lit(hot)).otherwise(cold)

    return make

"""Lookup enrichment with a size-checked broadcast.

A lookup is broadcast only after a bounded count proves it has at most ``max_broadcast_rows``
rows (the count stops reading once it passes the bound). A larger lookup joins by shuffle, and
adaptive execution may still switch to a broadcast at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregate import salt_column

# Lookups up to this many rows are broadcast: a few narrow columns stay in the tens of MB, cheap
# to ship to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 250_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join ``facts`` with a small ``lookup`` table on ``on`` (exact equality).

    The key appears once, first. With ``how="inner"`` unmatched and null keys are dropped; with
    ``how="left"`` they are kept with null lookup columns. A key listed n times in the lookup
    matches n times.
    """
    side = F.broadcast(lookup) if has_at_most(lookup, max_broadcast_rows) else lookup
    return facts.join(side, on=on, how=how)


def frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Non-null keys that hold at least ``share`` of all rows: never more than ``1 / share`` keys."""
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(F.broadcast(rows), F.col("_n") >= F.col("_rows") * share).select(key)


def salted_join(
    large: DataFrame, other: DataFrame, key: str, buckets: int = 15, share: float = 0.001, how: str = "inner", condition: Column | None = None
) -> DataFrame:
    """Equi-join of two large tables in which a few values of ``key`` hold most rows of ``large``.

    The rows of a frequent key are spread over ``buckets`` salts, and only that key's rows in
    ``other`` are repeated, once per salt. The result equals the plain join whatever the number of
    buckets; null keys match nothing. The key appears once, first. ``how`` may be any join that keeps no
    unmatched rows of ``other``; ``condition`` is a further condition on a pair.
    """
    hot = F.broadcast(frequent_keys(large, key, share).withColumn("_hot", F.lit(True)))
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(F.col("_hot") | F.col(key).isNull(), salt_column(large, buckets)).otherwise(0)
    left = large.join(hot, key, "left").withColumn("_salt", salt).drop("_hot")
    right = other.join(hot, key, "left").withColumn("_part", F.explode(salts)).drop("_hot").withColumnRenamed(key, "_key")
    same = (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_part"))
    return left.join(right, same if condition is None else same & condition, how).drop("_salt", "_part", "_key")

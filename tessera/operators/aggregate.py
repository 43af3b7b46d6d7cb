"""Grouped aggregates, skew profiles, salted sums and duplicate accounting.

All operators are single ``groupBy`` plans, so Spark aggregates partially inside each map
task before the shuffle; a hot key costs one partial row per task, not one row per input row.
Whole-table totals that a grouped result is divided by are scalar subqueries
(``DataFrame.scalar()``): computed once and inlined as a constant, with no join and no
single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import money_parts, money_total



def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def filtered_totals(
    df: DataFrame,
    where: Column,
    keys: str | Sequence[str],
    value: str,
    total_name: str,
) -> DataFrame:
    """Sum ``value`` per key over rows matching ``where``, largest total first (null totals last).

    Keys with no matching row are absent; a null key is a group of its own. Integral values
    are summed exactly as they are.
    """
    return (
        df.filter(where)
        .groupBy(*_keys(keys))
        .agg(F.sum(value).alias(total_name))
        .orderBy(F.col(total_name).desc_nulls_last())
    )


def key_frequencies(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Skew profile: ``row_count`` per key and its ``share`` of all rows, most frequent first."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(*_keys(keys))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("share", F.col("row_count") / total)
        .orderBy(F.col("row_count").desc())
    )


def salt_column(df: DataFrame, buckets: int) -> Column:
    """Deterministic salt in ``0..buckets-1`` from a hash of the whole row.

    Unlike an unseeded ``rand()``, a re-executed task (after a lost executor) gives every row
    the same salt again, so retried stages stay consistent.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)).cast("int")


def salted_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    total_name: str = "total",
    buckets: int = 15,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Two-stage sum for skewed keys: by (key, salt), then by key.

    The salt lives in its own column, so keys containing ``_`` or ``-`` stay whole and a null
    key stays its own group. Money is summed exactly, so the result equals the plain grouped
    sum whatever the bucket count. ``extra`` adds more additive measures (counts) that are
    combined the same way.
    """
    keys = _keys(keys)
    extra = extra or {}
    exact, large = money_parts(value)
    first = df.withColumn("_salt", salt_column(df, buckets)).groupBy(*keys, "_salt").agg(
        F.sum(exact).alias("_exact"),
        F.sum(large).alias("_large"),
        *[expr.alias(name) for name, expr in extra.items()],
    )
    return first.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in extra],
        money_total(F.sum("_exact"), F.sum("_large")).alias(total_name),
    )


def duplicate_count(df: DataFrame, keys: str | Sequence[str], where: Column | None = None) -> DataFrame:
    """One row, ``duplicate_rows``: rows minus distinct keys among them (all-null keys count as
    one key). ``where`` restricts the rows counted; it is applied inside the per-key count, so
    an expensive condition is evaluated once per row rather than pushed into the scan twice."""
    counted = F.count_if(where) if where is not None else F.count(F.lit(1))
    per_key = df.groupBy(*_keys(keys)).agg(counted.alias("_n"))
    extra = F.when(F.col("_n") > 1, F.col("_n") - 1)
    return per_key.agg(F.coalesce(F.sum(extra), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``row_count`` and ``<column>_nulls`` for each column, in a single scan."""
    columns = list(columns) if columns is not None else df.columns
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns],
    )


def key_conflicts(
    df: DataFrame,
    keys: str | Sequence[str],
    distinct_values: Sequence[str] = (),
    spread: str | None = None,
) -> DataFrame:
    """Keys that occur in two or more rows, with how far their rows disagree.

    Columns: the keys; ``listings`` (rows of the key); ``distinct_listings`` (distinct whole rows,
    two nulls equal); for each column in ``distinct_values`` the number of distinct non-null
    values (named by the column); and, when ``spread`` is given, ``min_amount`` and
    ``max_amount`` of that column. Two passes of partial aggregation: whole rows first, then keys.
    """
    keys = _keys(keys)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [
        F.sum("_copies").alias("listings"),
        F.count(F.lit(1)).alias("distinct_listings"),
    ]
    aggs += [F.count_distinct(F.col(c)).alias(c) for c in distinct_values]
    if spread is not None:
        aggs += [F.min(spread).alias("min_amount"), F.max(spread).alias("max_amount")]
    return whole.groupBy(*keys).agg(*aggs).filter(F.col("listings") >= 2)


def deduplicate(
    df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """One row per key (all-null keys form one key).

    Without ``order_by`` any row of a key may survive, which is right when rows sharing a key
    are identical copies. With ``order_by`` the first row in that order survives, so reruns
    agree; ``row_number() = 1`` lets Spark keep one row per key in each task before the shuffle.
    """
    from pyspark.sql import Window

    keys = _keys(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

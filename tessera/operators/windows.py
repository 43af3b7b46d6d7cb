"""Window-based operators: group totals, leaderboards, period-over-period change, top-k.

Where a result is per entity, rows are aggregated to one row per entity *before* any window,
so the window sorts entities, not raw rows, and no partition holds a whole hot group of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import exact_sum


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def entity_totals(
    df: DataFrame, keys: str | Sequence[str], value: str, total_name: str
) -> DataFrame:
    """One row per key with the exact sum of non-null ``value`` (null when all are null)."""
    return df.groupBy(*_keys(keys)).agg(exact_sum(value).alias(total_name))


def with_group_total(
    df: DataFrame, keys: str | Sequence[str], value: str, total_name: str
) -> DataFrame:
    """Attach each row's group total. Computed as an aggregate joined back on the keys, which
    shuffles only the small aggregate when it is broadcastable and never sorts the raw rows.
    Null keys match their own group (null-safe join)."""
    keys = _keys(keys)
    totals = entity_totals(df, keys, value, total_name)
    cond = [df[k].eqNullSafe(totals[k]) for k in keys]
    return df.join(totals, cond, "left").select(df["*"], totals[total_name])


def rank_by_total(
    df: DataFrame,
    group: str | Sequence[str],
    entity: str | Sequence[str],
    value: str,
    total_name: str = "total",
    rank_name: str = "rank",
    grain: str = "entity",
) -> DataFrame:
    """Leaderboard: one row per (group, entity), ranked within the group by its total.

    ``grain="entity"``: rank = 1 + number of entities of the group with a strictly greater total.
    ``grain="row"``: rank = 1 + number of *rows* of the group whose entity total is strictly
    greater, so an entity with many rows pushes the next one further down. Null totals rank
    after every non-null total. Ties share a rank and leave gaps.
    """
    group, entity = _keys(group), _keys(entity)
    totals = df.groupBy(*group, *entity).agg(
        exact_sum(value).alias(total_name), F.count(F.lit(1)).alias("_rows")
    )
    order = F.col(total_name).desc_nulls_last()
    if grain == "entity":
        ranked = totals.withColumn(rank_name, F.rank().over(Window.partitionBy(*group).orderBy(order)))
    elif grain == "row":
        upto = Window.partitionBy(*group).orderBy(order).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        peers = Window.partitionBy(*group, total_name)
        ranked = totals.withColumn(
            rank_name,
            (1 + F.sum("_rows").over(upto) - F.sum("_rows").over(peers)).cast("int"),
        )
    else:
        raise ValueError(f"grain must be 'entity' or 'row', not {grain!r}")
    return ranked.select(*group, *entity, total_name, rank_name)


def period_change(
    df: DataFrame,
    entity: str | Sequence[str],
    period: str,
    value: str,
    prev_name: str,
    change_name: str,
) -> DataFrame:
    """Previous period's value and the change to it, per entity.

    Expects one row per (entity, period). The previous period is the latest earlier one
    present (gaps are skipped); null on the first period. The change is null when either side
    is null.
    """
    w = Window.partitionBy(*_keys(entity)).orderBy(period)
    prev = F.lag(value, 1).over(w)
    return df.withColumn(prev_name, prev).withColumn(change_name, F.col(value) - F.col(prev_name))


def running_total(
    df: DataFrame, entity: str | Sequence[str], period: str, value: str, total_name: str
) -> DataFrame:
    """Cumulative sum of non-null ``value`` per entity up to and including each period.

    Null while every value so far is null. Expects one row per (entity, period).
    """
    w = (
        Window.partitionBy(*_keys(entity))
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(total_name, exact_sum(value, over=w))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    position_name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k without gaps.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the shuffle, so each
    task ships at most ``k`` rows per group.
    """
    w = Window.partitionBy(*_keys(group)).orderBy(*order)
    return df.withColumn(position_name, F.row_number().over(w)).filter(F.col(position_name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_name: str = "position") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task keeps its own top k);
    only those ``k`` rows are numbered.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position_name, F.row_number().over(Window.orderBy(*order)))


def spells(df: DataFrame, key: str, within: str, start: str, end: str, gap_seconds: int, measures: dict[str, Column]) -> DataFrame:
    """Runs of rows per ``key`` that lie at most ``gap_seconds`` apart: first start, last end, summed measures.

    Rows are ordered within each (``key``, ``within``) only; call it again over its result without
    ``within`` to join runs across those borders. A row starts a new run when it starts more than the
    gap after all rows before it have ended.
    """
    order = Window.partitionBy(key, within).orderBy(start, end)
    ended = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = ended.isNull() | (F.timestamp_diff("SECOND", ended, F.col(start)) > gap_seconds)
    numbered = df.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, within, "_run").agg(
        F.min(start).alias(start), F.max(end).alias(end), *[m.alias(name) for name, m in measures.items()]
    ).drop("_run")

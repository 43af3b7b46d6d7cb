"""Running totals over an order that no single task could hold.

The order is cut into slices. Each slice is summed by itself, and the totals of the slices before it are
added: only those totals, one row per key and slice, are ever brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_slices(df: DataFrame, value: str, slices: int) -> Column:
    """Number of the slice that ``value`` lies in; about equally many rows lie in each, and equal values in one."""
    steps = F.array(*[F.lit(i / slices) for i in range(1, slices)])
    edges = df.agg(F.percentile_approx(value, steps, 10 * slices).alias("edges")).first().edges or []
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda edge: edge <= F.col(value))) if edges else F.lit(0)


def running_totals(df: DataFrame, keys: Sequence[str], piece: str, order: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``df`` with each measure replaced by its total up to and including the row, per ``keys`` in ``order``.

    ``piece`` is the row's slice and must ascend with the order. Rows that are equal in ``order`` are added one
    after the other, so merge them first where that matters. Null keys form a group.
    """
    within = Window.partitionBy(*keys, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, piece).agg(*[F.sum(m).alias(m) for m in measures])
    offsets = totals.select(
        *[F.col(k).alias(f"_{k}") for k in [*keys, piece]], *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_{m}") for m in measures]
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, piece]]
    summed = df.select(*[F.sum(c).over(within).alias(c) if c in measures else F.col(c) for c in df.columns])
    return summed.join(offsets, same).select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in measures else F.col(c) for c in df.columns])


def trailing_totals(df: DataFrame, keys: Sequence[str], at: str, span: int, measures: Sequence[str], slice_width: int) -> DataFrame:
    """Per distinct ``keys`` and ``at`` (a whole number): the measures of all rows from ``at - span`` to ``at``, both included.

    That is the total up to ``at`` less the total before ``at - span``. Both are read from one running total in
    slices of ``slice_width``, so the largest key is spread over as many tasks as it has slices.
    """
    points = df.groupBy(*keys, at).agg(*[F.sum(m).alias(m) for m in measures])
    nothing = [(F.col(m) * 0).alias(m) for m in measures]
    # a look back comes before the rows of its own time, which belong to the span
    looks = points.select(*keys, at, (F.col(at) - span).alias("_when"), F.lit(0).alias("_side"), *nothing)
    marks = points.select(*keys, at, F.col(at).alias("_when"), F.lit(1).alias("_side"), *measures).unionByName(looks)
    marks = marks.withColumn("_piece", F.floor(F.col("_when") / slice_width))
    totals = running_totals(marks, keys, "_piece", ["_when", "_side"], measures)
    signed = [F.sum(F.when(F.col("_side") == 1, F.col(m)).otherwise(-F.col(m))).alias(m) for m in measures]
    return totals.groupBy(*keys, at).agg(*signed)

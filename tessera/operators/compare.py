"""Comparing two tables row by row, copies included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(left: DataFrame, right: DataFrame, left_name: str = "left_copies", right_name: str = "right_copies") -> DataFrame:
    """Each distinct row that does not stand equally often in both tables, with its number of copies in each.

    All columns of ``left`` are compared, null being equal to null. Copies are counted where they are read, before
    anything is moved, so a row repeated without end costs one row per task.
    """
    columns = left.columns
    sides = left.select(*columns, F.lit(1).alias(left_name), F.lit(0).alias(right_name)).unionAll(
        right.select(*columns, F.lit(0).alias(left_name), F.lit(1).alias(right_name))
    )
    counted = sides.groupBy(*columns).agg(F.sum(left_name).alias(left_name), F.sum(right_name).alias(right_name))
    return counted.where(F.col(left_name) != F.col(right_name))

"""Unpacking delimited text columns into typed columns in one projection (no UDFs)."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpack_delimited(
    df: DataFrame,
    column: str,
    sep: str,
    fields: Sequence[tuple[str, Callable[[Column], Column] | None]],
) -> DataFrame:
    """Cut ``column`` at its first ``len(fields) - 1`` separators into named fields.

    The last field keeps any later separators (so a negative amount after ``-`` survives).
    Missing pieces are null, empty pieces are empty strings, null text gives all nulls. Each
    field may have a converter applied to its text (for example a tolerant number parser).
    The separator is matched literally, never as a regular expression.
    """
    parts = F.split(F.col(column), re.escape(sep), len(fields))
    out = []
    for i, (name, convert) in enumerate(fields):
        piece = F.get(parts, i)
        out.append((convert(piece) if convert else piece).alias(name))
    return df.select("*", *out)

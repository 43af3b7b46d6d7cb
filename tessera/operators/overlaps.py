"""Counting overlapping time spans without listing the pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Spans compared at a time with all others of a slice.
_BLOCK = 1024


def _count_in_slice(width: int):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        low = int(rows["piece"].iloc[0]) * width
        begin, end = rows["begin"].to_numpy(), rows["end"].to_numpy()
        before = rows["before"].fillna(np.iinfo(np.int64).min).to_numpy().astype(np.int64)
        owner = pd.factorize(rows["owner"], use_na_sentinel=False)[0]
        others, owners = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for at in range(0, len(rows), _BLOCK):
            b, e, o = (x[at : at + _BLOCK, None] for x in (begin, end, owner))
            met = np.maximum(b, begin)  # where two spans first overlap, which lies in one slice only
            overlap = (met <= np.minimum(e, end)) & (met >= low) & (met < low + width) & (o != owner)
            others[at : at + _BLOCK] = overlap.sum(axis=1)
            owners[at : at + _BLOCK] = (overlap & (before < b)).sum(axis=1)
        return pd.DataFrame({"span": rows["span"], "others": others, "owners": owners})

    return count


def concurrent_spans(spans: DataFrame, owner: str, begin: str, end: str, width: int) -> DataFrame:
    """``spans`` with ``others``, the overlapping spans of other owners, and ``owners``, how many owners these have.

    ``begin`` and ``end`` are whole numbers, both included; spans of one owner must not overlap, and null is an
    owner. Spans are dealt to slices of ``width``; each overlap is counted in the slice where it begins, and each
    owner with the first of its spans that overlaps. The spans of a slice are compared in one task, in blocks of
    bounded size; choose slices that hold thousands of spans, not millions.
    """
    numbered = spans.withColumn("_before", F.lag(end).over(Window.partitionBy(owner).orderBy(begin)))
    key = F.struct(owner, begin).alias("span")
    pieces = F.explode(F.sequence(F.floor(F.col(begin) / width), F.floor(F.col(end) / width))).alias("piece")
    dealt = numbered.select(
        key, F.col(owner).cast("string").alias("owner"), F.col(begin).alias("begin"), F.col(end).alias("end"), F.col("_before").alias("before"), pieces
    ).select(F.xxhash64("span").alias("span"), "owner", "begin", "end", "before", "piece")
    counted = dealt.groupBy("piece").applyInPandas(_count_in_slice(width), "span long, others long, owners long")
    totals = counted.groupBy(F.col("span").alias("_span")).agg(F.sum("others").alias("others"), F.sum("owners").alias("owners"))
    return spans.join(totals, F.xxhash64(F.struct(owner, begin)) == F.col("_span")).drop("_span")

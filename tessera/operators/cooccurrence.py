"""How many groups two items share, such as the buyers that two products have in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that a task holds before it adds up equal ones.
HELD_PAIRS = 4_000_000


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the pairs of items over the groups (ascending lists of items) of each batch."""
    for batch in batches:
        groups = batch.column(0)
        words = groups.flatten().dictionary_encode()
        codes, names = words.indices.to_numpy(), words.dictionary
        lengths = np.diff(groups.offsets.to_numpy())
        ends = np.repeat(np.cumsum(lengths), lengths)

        def totals(held: list[np.ndarray], names: pa.Array = names) -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            first, second = np.divmod(pairs, len(names))
            return pa.RecordBatch.from_arrays([names.take(pa.array(first)), names.take(pa.array(second)), pa.array(counts)], ["item", "other", "shared"])

        held, size, apart = [], 0, 1
        places = np.arange(len(codes))
        while len(places := places[places + apart < ends[places]]):
            held.append(codes[places].astype(np.int64) * len(names) + codes[places + apart])
            size, apart = size + len(places), apart + 1
            if size >= HELD_PAIRS:
                yield totals(held)
                held, size = [], 0
        if held:
            yield totals(held)


def shared_groups(df: DataFrame, group: str, item: str) -> DataFrame:
    """``item``, ``other`` and ``shared``, the number of groups that hold both, for all items with a group in common.

    Both orders of a pair are returned. Repeated rows change nothing, and nulls are left out. Tasks add up the
    pairs of many groups before any is moved, so a group that holds nearly every item costs no more than one
    row per pair of items and task.
    """
    held = df.where(F.col(group).isNotNull() & F.col(item).isNotNull()).groupBy(group).agg(F.array_sort(F.collect_set(item)).alias("items"))
    counts = (
        held.where(F.size("items") > 1).select("items").mapInArrow(_count_pairs, "item string, other string, shared long")
        .groupBy("item", "other").agg(F.sum("shared").alias("shared"))
    )
    both = F.array(F.struct("item", "other", "shared"), F.struct(F.col("other").alias("item"), F.col("item").alias("other"), "shared"))
    return counts.select(F.inline(both))

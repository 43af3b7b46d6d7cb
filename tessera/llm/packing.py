"""Packing documents into training sequences of several permitted lengths by best fit.

Pieces are placed longest first, each into the open sequence that it fills best. When none has
room, a new one is opened at the length that costs least per word it can expect to hold. At the
end each sequence shrinks to the shortest permitted length that holds its contents.

The rows are dealt evenly into shards of bounded size, and each shard is packed by one task. A
shard has enough pieces of every size to fill its sequences, so packing shards apart wastes next
to nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.source_mixing import word_sizes
from tessera.llm.tables import kept, read_table

#: Permitted sequence lengths in words.
CAPACITIES = (512, 1024, 2048, 4096, 8192)
SHARD_ROWS = 50_000
_LAYOUT = "doc_id long, start long, length long, sequence_id long, position long, capacity long"


def training_cost(capacity: int) -> float:
    """Cost of a sequence: linear layers grow with its length, attention with the square."""
    return capacity * (1 + capacity / 32768)


def best_fit(
    lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = training_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and position of each piece, and the capacity of each sequence.

    Every length must be between 1 and the largest capacity. Equal pieces keep their order.
    """
    capacities = sorted(capacities)
    prices = {c: cost(c) for c in capacities}
    sequence, position = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    size: list[int] = []
    filled: list[int] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence has exactly r words of room
    left = int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        left -= length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= length), key=lambda c: prices[c] / min(c, length + left))
            chosen = len(size)
            size.append(room)
            filled.append(0)
        sequence[i], position[i] = chosen, filled[chosen]
        filled[chosen] += length
        room -= length
        if room:
            if not open_by_room.setdefault(room, []):
                rooms |= 1 << room
            open_by_room[room].append(chosen)
    return sequence, position, np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.zeros(0, np.int64)


def _pack_shard(capacities: Sequence[int], cost: Callable[[int], float]):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "row"], ignore_index=True)
        longest = max(capacities)
        # a document longer than any sequence fills whole ones first
        pieces = -(-rows["length"] // longest)
        owner = np.repeat(np.arange(len(rows)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces).to_numpy()) * longest
        length = np.minimum(rows["length"].to_numpy()[owner] - start, longest)
        sequence, position, size = best_fit(length, capacities, cost)
        return pd.DataFrame({
            "doc_id": rows["doc_id"].array[owner], "start": start, "length": length,
            "sequence_id": sequence + (int(rows["shard"].iloc[0]) << 32), "position": position, "capacity": size[sequence],
        })

    return pack


def pack_sequences(
    lengths: DataFrame, capacities: Sequence[int] = CAPACITIES, cost: Callable[[int], float] = training_cost, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Where every document goes: one row per piece, from rows of doc_id and length.

    ``start`` is the piece's offset in its document and ``position`` its offset in the sequence.
    Repeated rows are packed as often as they occur. A document of null or zero length takes no
    room: its one row has length 0 and no sequence.
    """
    rows = kept(lengths.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    shards = -(-rows.count() // shard_rows) or 1
    nothing = F.lit(None).cast("long")
    packed = (
        rows.where("length > 0").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
        .groupBy("shard").applyInPandas(_pack_shard(capacities, cost), _LAYOUT)
    )
    return packed.union(rows.where("length <= 0").select("doc_id", F.lit(0).cast("long"), F.lit(0).cast("long"), nothing, nothing, nothing))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8192 words."""
    return pack_sequences(word_sizes(read_table(spark, data_dir, "documents")).select("doc_id", F.col("size").alias("length")))

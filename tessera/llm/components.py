"""Connected components of a distributed edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import kept


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ends of the edges, ascending, and the smallest one that each is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if (label == before).all():
            return nodes, nodes[label]


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a partition to the lowest one that it reaches within the partition."""
    edges = [b for b in batches if b.num_rows]
    if not edges:
        return
    u, v = (np.concatenate([np.asarray(b.column(i)) for b in edges]) for i in range(2))
    nodes, low = lowest_reachable(u, v)
    nodes, low = nodes[nodes != low], low[nodes != low]
    order = np.lexsort((v, u))
    changed = len(u) != len(nodes) or bool((u[order] != nodes).any() or (v[order] != low).any())
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(low), pa.array(np.full(len(nodes), changed))], ["u", "v", "changed"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``edges`` (two long columns).

    First the edges of a node are brought together and connected within each partition, until
    every node has one lower neighbour at most. Then each node is linked to its neighbour's
    neighbour until all are linked to the smallest. Both take few rounds even for long chains. Each
    round is written to the checkpoint folder, and only whether it changed anything reaches the driver.
    Ids linked with nothing but themselves are left out.
    """
    a, b = (F.col(c).cast("long") for c in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    changed = True
    while changed:
        links = kept(links.select("u", "v").repartition("u").mapInArrow(_connect, "u long, v long, changed boolean"))
        changed = not links.where("changed").isEmpty()
    changed = True
    while changed:
        above = links.select(F.col("u").alias("below"), F.col("v").alias("top"))
        links = kept(
            links.join(above, F.col("v") == F.col("below"), "left")
            .select("u", F.coalesce("top", "v").alias("v"), F.col("top").isNotNull().alias("changed"))
        )
        changed = not links.where("changed").isEmpty()
    own = links.groupBy("v").agg(F.lit(1)).select(F.col("v").alias("id"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(own)

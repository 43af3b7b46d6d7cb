"""Near-duplicate embeddings by p-stable hashing and exact cosines.

Unit vectors are projected on random directions, and the projections are quantised: vectors close
together fall into the same cells with a known chance. Several projections form the key of one
table, and enough tables are used to find all but a chosen share of the pairs at the threshold. Vectors
that share a key are compared exactly.

A pair that meets in several tables counts in the first of them only, so pairs are neither listed nor
made distinct: each block of a bucket returns how many links its vectors have, and who hangs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, lowest_reachable
from tessera.llm.groups import sorted_groups
from tessera.llm.tables import kept, read_table
from tessera.llm.textbytes import mix

CELL_WIDTH = 2.5
PROJECTIONS = 10
#: Share of pairs right at the threshold that the tables may miss.
MISSED = 1e-3
#: Vectors of a bucket that one task compares with as many others at a time.
BLOCK = 1024


def collision_chance(distance: float, width: float = CELL_WIDTH) -> float:
    """How likely one quantised projection is the same for two points at a distance."""
    ratio = width / distance
    return erf(ratio / sqrt(2)) - 2 / (sqrt(2 * pi) * ratio) * (1 - exp(-(ratio**2) / 2))


def table_count(threshold: float) -> int:
    """Tables needed to find all but ``MISSED`` of the pairs at a cosine."""
    together = collision_chance(sqrt(2 - 2 * threshold)) ** PROJECTIONS
    return ceil(log(MISSED) / log(1 - together))


def bucket_keys(vectors: np.ndarray, tables: int, seed: int = 61) -> np.ndarray:
    """One 64-bit key per unit vector and table."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], tables * PROJECTIONS))
    cells = np.floor((vectors @ directions + rng.uniform(0, CELL_WIDTH, tables * PROJECTIONS)) / CELL_WIDTH).astype(np.int64)
    cells = cells.reshape(len(vectors), tables, PROJECTIONS).view(np.uint64)
    with np.errstate(over="ignore"):
        keys = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(vectors.shape[1] << 32), cells.shape[:2])
        for i in range(PROJECTIONS):
            keys = mix(keys * np.uint64(31) + cells[:, :, i])
    return keys.view(np.int64)


def _unit(flat: np.ndarray, size: int) -> np.ndarray:
    vectors = flat.reshape(-1, size).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _keyed(tables: int):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            lengths, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
            ends, keys = np.cumsum(lengths), np.zeros((len(lengths), tables), dtype=np.int64)
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                keys[rows] = bucket_keys(_unit(flat[(ends[rows] - size)[:, None] + np.arange(size)], size), tables)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * tables, pa.array(keys.ravel()))
            yield batch.append_column("keys", lists)

    return key


def links_between(
    left: np.ndarray, right: np.ndarray, left_keys: np.ndarray, right_keys: np.ndarray, table: int, threshold: float, same: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs at the threshold or above that no earlier table brings together."""
    found = []
    for start in range(0, len(left), 128):
        close = left[start : start + 128] @ right.T >= threshold
        a, b = np.nonzero(np.triu(close, start + 1) if same else close)
        met = left_keys[a + start, :table] == right_keys[b, :table]
        new = ~met.any(axis=1)
        found.append((a[new] + start, b[new]))
    a, b = zip(*found, strict=True)
    return np.concatenate(a), np.concatenate(b)


def _block_links(threshold: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket", "first", "second"]):
            if group.num_rows < 2:
                continue
            group = group.combine_chunks()
            ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
            embeddings, keys = group.column("embedding").chunk(0), group.column("keys").chunk(0)
            vectors = _unit(embeddings.flatten().to_numpy(), len(embeddings[0]))
            keys = keys.flatten().to_numpy().reshape(len(ids), -1)
            table, first, second = (group.column(c)[0].as_py() for c in ("table", "first", "second"))
            part = group.column("part").to_numpy()
            left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
            a, b = links_between(vectors[left], vectors[right], keys[left], keys[right], table, threshold, first == second)
            if len(a):
                a, b = left[a], right[b]
                links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                linked, lowest = lowest_reachable(ids[a], ids[b])
                counts = np.zeros(len(linked))
                np.add.at(counts, np.searchsorted(linked, ids[links > 0]), links[links > 0])
                yield pa.RecordBatch.from_arrays([pa.array(linked), pa.array(lowest), pa.array(counts.astype(np.int64))], ["id", "lowest", "links"])

    return find


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id and embedding.

    Vectors link at a cosine of ``threshold`` or more in double precision. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest vec_id reachable. A vector that is
    null, empty or zero, or has a null or non-finite component, links with nothing; so do vectors
    of different lengths. Equal vectors are compared once and counted as often as they occur. Large buckets
    are dealt in blocks over many tasks, each pair of blocks to one of them.
    """
    tables = table_count(threshold)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    classes = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    keyed = kept(classes.mapInArrow(_keyed(tables), "embedding array<double>, id long, copies long, keys array<long>"))

    places = keyed.select("id", F.posexplode("keys").alias("table", "bucket"))
    sizes = places.groupBy(F.col("bucket").alias("of")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    met = places.join(sizes.where("size > 1"), F.col("bucket") == F.col("of")).select(
        F.col("id").alias("met_id"), "table", "bucket", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    )
    blocks = met.join(keyed, F.col("met_id") == F.col("id")).select(
        "bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "table", "part", "id", "copies",
        F.col("embedding").cast("array<float>") if dict(vectors.dtypes)["embedding"] == "array<float>" else F.col("embedding"), "keys",
    )
    order = ["bucket", "first", "second"]
    links = kept(blocks.repartition(*order).sortWithinPartitions(*order).mapInArrow(_block_links(threshold), "id long, lowest long, links long"))

    groups = connected_components(links.select("id", "lowest")).select(F.col("id").alias("linked"), "component")
    counts = links.groupBy(F.col("id").alias("counted")).agg(F.sum("links").alias("links"))
    members = (
        classes.join(counts, F.col("id") == F.col("counted"), "left").join(groups, F.col("id") == F.col("linked"), "left")
        .select(F.col("embedding").alias("value"), F.coalesce("component", "id").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.withColumn("value_of", F.when(usable, F.col("embedding"))).join(members, F.col("value_of") == F.col("value"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))

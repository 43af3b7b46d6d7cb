"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

Documents with equal shingle sets form one class and are handled once. Each class gets MinHash
samples; bands of samples name its candidates. The samples are also folded into an odd sketch, a
bitmap that holds the parity of the samples hashed to each bit: the bits in which two sketches
differ estimate how many samples differ, sharply so at high similarity. Pairs that pass the
sketch are confirmed on their full shingle sets.

Sketches are compared within each band's buckets, so documents that merely share a template part here, before any
text is moved. What hangs together by its sketches is then compared by its texts.

Pairs are never listed. A task looks only for links between documents not connected yet, so a group of near copies
costs about one comparison per member. A large group is dealt over many tasks, and what it leaves unconnected is
compared with all of its parts in a second round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import textbytes as tb
from tessera.llm.components import connected_components
from tessera.llm.groups import sorted_groups
from tessera.llm.tables import kept, read_table

SAMPLES = 196
SKETCH_BITS = 512
#: Share of pairs right at the threshold that the bands may miss.
MISSED = 1e-4
#: Shingles that one task compares at a time; every document counts for a thousand more.
TASK_SHINGLES = 2_000_000
#: Sketches that one task compares at a time.
TASK_SKETCHES = 10_000
_WEIGHTS = tb.byte_weights(31, lower=True)
_rng = np.random.default_rng(32)
_FACTORS = _rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None]


def band_rows(threshold: float) -> int:
    """The most samples per band that still find all but ``MISSED`` of the pairs at the threshold."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold**r) ** (SAMPLES // r) <= MISSED)


def sketch_limit(threshold: float) -> int:
    """Differing bits beyond which a pair at the threshold is five standard deviations away."""
    differing = SAMPLES * (1 - threshold)
    high = 2 * (differing + 5 * np.sqrt(differing * threshold))
    bits = SKETCH_BITS * (1 - np.exp(-2 * high / SKETCH_BITS)) / 2
    return int(bits + 2 * np.sqrt(bits))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(best, (values[None, i : i + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=best)
    return best


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of rows of MinHash samples, as rows of 64-bit words."""
    with np.errstate(over="ignore"):
        keys = tb.mix(samples.astype(np.uint64) + (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)))
    bit = (keys % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount(bit.ravel(), minlength=len(samples) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(parity.reshape(len(samples), SKETCH_BITS), axis=1).view(np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, words compared without the case of A-Z."""
    for _, _, data, offsets in tb.slices(texts):
        starts, ends, first = tb.words(data, offsets)
        yield from tb.distinct_shingles(tb.span_hashes(data, starts, ends, _WEIGHTS), first, words)


def signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set, band keys and the odd sketch.

    A text without words has no fingerprint, bands or sketch.
    """
    rows = band_rows(threshold)
    bands = SAMPLES // rows

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, prints = np.zeros(n, dtype=np.int64), np.zeros((2, n), dtype=np.uint64)
            samples = np.zeros((n, SAMPLES), dtype=np.uint32)
            for i, shingles in enumerate(shingle_sets(batch.column(1), words)):
                sizes[i] = len(shingles)
                if len(shingles):
                    prints[:, i] = shingles.sum(), np.bitwise_xor.reduce(tb.mix(shingles))
                    samples[i] = min_hashes(shingles)
            with np.errstate(over="ignore"):
                keys = np.zeros((n, bands), dtype=np.uint64)
                for r in range(rows):
                    keys = tb.mix(keys * np.uint64(31) + samples[:, r : bands * rows : rows] + np.arange(bands, dtype=np.uint64) * np.uint64(1 << 40))
            empty = pa.array(sizes == 0)
            null = lambda kind: pa.scalar(None, kind)
            high, low = (pc.if_else(empty, null(pa.int64()), pa.array(x.view(np.int64))) for x in prints)
            sketch = pa.array([row.tobytes() for row in odd_sketches(samples)], pa.binary())
            flat = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * bands, pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), high, low, flat, sketch], ["doc_id", "n_shingles", "high", "low", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, high long, low long, bands array<long>, sketch binary"
    )


def new_links(
    sizes: np.ndarray, sketches: np.ndarray, labels: np.ndarray, visitors: np.ndarray, threshold: float, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """Links that join visitors with rows of another label, as few as connect them.

    Each visitor is compared with every row whose label still differs from its own; a link found
    merges the two labels, so rows connected already are not compared. With shingle ``sets`` a link is exact,
    without them it is one that sizes and sketches allow.
    """
    limit, percent = sketch_limit(threshold), round(100 * threshold)
    if sets is not None:
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        members = np.split(codes, np.cumsum(sizes)[:-1])
        inside = np.zeros(int(codes.max()) + 1, dtype=bool)
    links, labels = [], labels.copy()
    for i in np.flatnonzero(visitors):
        others = np.flatnonzero(labels != labels[i])
        if not len(others):
            continue
        differing = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
        others = others[(differing <= limit) & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
        if sets is not None:
            inside[members[i]] = True
        for j in others:
            if labels[j] == labels[i]:
                continue
            if sets is not None:
                common = np.count_nonzero(inside[members[j]])
                if 100 * common < percent * (sizes[i] + sizes[j] - common):
                    continue
            links.append((i, j))
            labels[labels == labels[j]] = labels[i]
        if sets is not None:
            inside[members[i]] = False
    return links


def _links(rows: DataFrame, threshold: float, words: int | None) -> DataFrame:
    """Links within each (bucket, part, visit) of ``rows``, compared as ``new_links`` does: by text if it has one."""
    keys = ["bucket", "part", "visit"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            if group.num_rows < 2:
                continue
            ids, sizes, labels, visitors = (group.column(c).to_numpy() for c in ("id", "size", "label", "visitor"))
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            sets = None if words is None else list(shingle_sets(group.column("text"), words))
            if sets is not None:
                sizes = np.array([len(s) for s in sets])
            found = new_links(sizes, sketches, labels, visitors, threshold, sets)
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(find, "a long, b long")


def links_within(buckets: DataFrame, capacity: int, threshold: float, words: int | None = None) -> DataFrame:
    """Links that connect what is similar within each bucket, in two rounds.

    ``buckets`` has bucket, lead (its smallest id), parts (its weight over ``capacity``, rounded up), id, size, sketch,
    weight and, to compare texts by their ``words``-word shingles, text. First the rows of a part are compared, then
    all that isn't connected to the largest set of its bucket visits the other parts.
    """
    columns = ["bucket", "part", "visit", "id", "size", "sketch", *(["text"] if words else []), "label", "visitor"]
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = buckets.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    # every part of a large bucket also gets the bucket's first document, which ties the parts together
    everywhere = F.when(F.col("id") == F.col("lead"), upto("parts")).otherwise(F.array("part"))
    first = kept(_links(
        dealt.withColumn("part", F.explode(everywhere)).withColumns({"visit": F.lit(0), "label": F.col("id"), "visitor": F.lit(True)}).select(columns),
        threshold, words,
    ))
    split = dealt.where("parts > 1")
    if split.isEmpty():
        return first

    joined = connected_components(first).select(F.col("id").alias("joined_id"), F.col("component").alias("joined"))
    labelled = kept(split.join(joined, F.col("id") == F.col("joined_id"), "left").withColumn("label", F.coalesce("joined", "id")))
    sets = labelled.groupBy("bucket", "label").agg(F.count("*").alias("docs"), F.sum("weight").alias("weight"))
    ranked = sets.withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("docs"), "label")))
    rest = ranked.groupBy(F.col("bucket").alias("of")).agg(
        F.max(F.when(F.col("place") == 1, F.col("label"))).alias("main"),
        F.ceil(F.sum(F.when(F.col("place") > 1, F.col("weight"))) / capacity).cast("int").alias("visits"),
    ).where("visits > 0")
    visited = labelled.join(rest, F.col("bucket") == F.col("of"))
    residents = visited.withColumn("visit", F.explode(upto("visits"))).withColumn("visitor", F.lit(False)).select(columns)
    visitors = (
        visited.where("label != main").withColumn("visit", F.pmod(F.xxhash64("id", F.lit(1)), "visits").cast("int"))
        .withColumn("part", F.explode(upto("parts"))).withColumn("visitor", F.lit(True)).select(columns)
    )
    return first.union(_links(residents.union(visitors), threshold, words))


def band_buckets(classes: DataFrame) -> DataFrame:
    """The documents that share a band, per bucket; of buckets that hold the same documents only one is returned."""
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.min("id").alias("lead"), F.count("*").alias("docs"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")
    ).where("docs > 1")
    distinct = shared.groupBy("lead", "docs", "x", "y").agg(F.min("band").alias("bucket"))
    parts = F.ceil(F.col("docs") / TASK_SKETCHES).cast("int").alias("parts")
    members = banded.join(distinct, F.col("band") == F.col("bucket")).select("bucket", "lead", parts, F.col("id").alias("member"))
    return members.join(classes.select("id", "size", "sketch"), F.col("member") == F.col("id")).select(
        "bucket", "lead", "parts", "id", "size", "sketch", F.lit(1).alias("weight")
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept, per document.

    Documents link if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``threshold`` (whole percents). With fewer words the whole text is one shingle. A null or empty
    text links with nothing. Rows with a null doc_id form no links and are kept; repeated rows
    with one doc_id share a component.
    """
    signed = kept(signatures(docs, words, threshold))
    classes = kept(
        signed.where("high is not null and doc_id is not null").groupBy("high", "low")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    candidates = connected_components(links_within(kept(band_buckets(classes)), TASK_SKETCHES, threshold))

    loose = candidates.join(classes.select("id", "size", "sketch", (F.col("size") + 1000).alias("weight")), "id")
    totals = loose.groupBy(F.col("component").alias("of")).agg(F.ceil(F.sum("weight") / TASK_SHINGLES).cast("int").alias("parts"))
    texts = docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")
    grouped = kept(
        loose.join(totals, F.col("component") == F.col("of")).join(texts, F.col("id") == F.col("text_id"))
        .select(F.col("component").alias("bucket"), F.col("component").alias("lead"), "parts", "id", "size", "sketch", "text", "weight")
    )
    groups = connected_components(links_within(grouped, TASK_SHINGLES, threshold, words)).select(F.col("id").alias("linked"), F.col("component").alias("group"))
    members = classes.select(F.col("high").alias("set_high"), F.col("low").alias("set_low"), "id").join(groups, F.col("id") == F.col("linked"), "left")
    component = F.coalesce("group", "id", "doc_id")
    return signed.join(members, (F.col("high") == F.col("set_high")) & (F.col("low") == F.col("set_low")), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose group has a smaller doc_id; columns unchanged."""
    dropped = near_duplicate_groups(docs, words, threshold).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, directly or through others."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, threshold=0.85)

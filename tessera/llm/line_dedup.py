"""Dropping lines that repeat across documents, decided by range-partitioned hashes and keep bitmaps.

Only line hashes travel. They are range-partitioned and sorted by hash and document, so one pass
over each partition meets the first document that holds a line right before all others. The
decision comes back as one compressed bitmap per document with a bit per line, and the text is cut
where it lies. A line is the same as another if both agree after stripping white space at the
ends and lower-casing A-Z.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tessera.llm import textbytes as tb
from tessera.llm.tables import read_table

#: Shorter lines are never dropped.
MIN_LINE_CHARS = 10
_HASHES = tb.byte_weights(21, lower=True), tb.byte_weights(22, lower=True)
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80
_KEYS = "high long, low long, doc_id long, line int, later boolean, text_hash long"


def line_keys(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two 64-bit hashes, text index and line number of every line with at least ``min_chars`` code points."""
    found = []
    for a, _, data, offsets in tb.slices(texts):
        words, word_ends, _ = tb.words(data, offsets)
        starts, ends, first = tb.lines(data, offsets)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        number = np.arange(len(starts)) - first[:-1][owner]
        from_word, to_word = np.searchsorted(words, starts), np.searchsorted(words, ends)
        filled = to_word > from_word
        starts, ends = words[from_word[filled]], word_ends[to_word[filled] - 1]
        points = np.concatenate(([0], np.cumsum(_CODE_POINT[data])))
        long_enough = points[ends] - points[starts] >= min_chars
        starts, ends = starts[long_enough], ends[long_enough]
        high, low = (tb.span_hashes(data, starts, ends, weights).view(np.int64) for weights in _HASHES)
        found.append((high, low, owner[filled][long_enough] + a, number[filled][long_enough].astype(np.int32)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(4))


def _leaders(high: np.ndarray, low: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For rows sorted by hash and document: the first document of each row's hash."""
    new = np.ones(len(high), dtype=bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return doc[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]


def _emit_keys(min_chars: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, text, line = line_keys(batch.column(1), min_chars)
            doc, version = np.asarray(batch.column(0))[text], np.asarray(batch.column(2))[text]
            order = np.lexsort((line, doc, low, high))
            high, low, doc, line, version = high[order], low[order], doc[order], line[order], version[order]
            later = _leaders(high, low, doc) != doc if len(doc) else np.zeros(0, dtype=bool)
            # a line decided here needs no comparison, so it is spread by document instead of by hash
            high = np.where(later, tb.mix(doc.view(np.uint64)).view(np.int64), high)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (high, low, doc, line, later, version)], [c.split()[0] for c in _KEYS.split(", ")])

    return emit


def _emit_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by hash and document; pass on the lines that an earlier document holds."""
    last = None
    for batch in batches:
        high, low, doc, line = (np.asarray(batch.column(i)) for i in range(4))
        later, version = batch.column(4).to_numpy(zero_copy_only=False), np.asarray(batch.column(5))
        if not len(high):
            continue
        compared = np.flatnonzero(~later)
        drop = later.copy()
        if len(compared):
            h, l, d = high[compared], low[compared], doc[compared]
            first = _leaders(h, l, d)
            if last is not None:
                first = np.where((h == last[0]) & (l == last[1]), last[2], first)
            drop[compared] = first != d
            last = h[-1], l[-1], first[-1]
        yield pa.RecordBatch.from_arrays([pa.array(doc[drop]), pa.array(version[drop]), pa.array(line[drop])], ["doc_id", "text_hash", "line"])


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    def pack(dropped: np.ndarray) -> bytes:
        keep = np.ones((int(dropped.max()) // 8 + 1) * 8, dtype=bool)
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return lines.map(pack)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """doc_id, ``text_hash``, n_dropped and ``keep`` for every text that loses lines.

    ``keep`` is a zlib-compressed bitmap, most significant bit first: bit ``i`` is set if line
    ``i`` stays; lines beyond its end stay. A line found in several documents stays only in the
    one with the smallest id, where all its repeats stay. Within a batch of input rows repeats are
    settled before the shuffle, so a line found in most documents sends one document's rows per
    batch. Rows with a null doc_id take no part. Rows with one doc_id count as one document: none loses a line
    to another, and each has the bitmap of its own text, which ``text_hash`` (``xxhash64``) tells apart.
    """
    keys = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).mapInArrow(_emit_keys(min_chars), _KEYS)
    repeats = (
        keys.repartitionByRange("high", "low").sortWithinPartitions("high", "low", "doc_id")
        .mapInArrow(_emit_repeats, "doc_id long, text_hash long, line int")
    )
    return (
        repeats.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))
        .select("doc_id", "text_hash", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"))
    )


@F.pandas_udf(StringType())
def _cut(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(one: str, packed: bytes | None) -> str:
        if packed is None or one is None:
            return one
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8))
        return "\n".join(line for i, line in enumerate(one.split("\n")) if i >= len(bits) or bits[i])

    return pd.Series([cut(*pair) for pair in zip(text, keep, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """``docs`` with every line cut that an earlier document holds; rows and columns stay as they are.

    An empty or null text has one empty line, which stays. A document may end up with an empty text.
    """
    bitmaps = keep_bitmaps(docs, min_chars).select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), F.col("keep").alias("cut_lines"))
    cut = docs.join(bitmaps, (docs["doc_id"] == bitmaps["cut_id"]) & (F.xxhash64(docs["text"]) == bitmaps["cut_hash"]), "left")
    return cut.select(*[_cut(docs["text"], bitmaps["cut_lines"]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because an earlier document holds them, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = keep_bitmaps(docs).withColumnRenamed("doc_id", "cut_id")
    text = F.coalesce("text", F.lit(""))
    count = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    return docs.join(bitmaps, (F.col("doc_id") == F.col("cut_id")) & (F.xxhash64(docs["text"]) == F.col("text_hash")), "left").select(
        "doc_id", count.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(_cut(text, "keep"), 256).alias("kept_sha256"),
    )

"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted over the suffixes of the corpus, cut after three words. Suffixes are dealt to groups
by the words that they begin with, and as many groups are made as each needs to fit in the memory of
one task. Words that begin too many suffixes for one group have theirs spread over all groups instead.
A group's suffixes in sorted order are its part of the suffix tree in depth-first order: equal suffixes are
a leaf, and the total of the leaves below a two-word node is the count of these two words.

Between the tasks, words are 64-bit hashes of their language and text. Only phrases that are frequent
enough get their words back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import textbytes as tb
from tessera.llm.tables import kept, read_table

MIN_COUNT = 10
#: A phrase is dropped if a longer one explains at least this percentage of it.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
#: Suffixes that one task holds at a time, at about 100 bytes each.
GROUP_SUFFIXES = 1_000_000
#: Words are marked as heavy in a bitmap of this size, however many there are.
_HEAVY_BITS = 1 << 20
_WEIGHTS = tb.byte_weights(61, lower=True)
_LANG_WEIGHTS = tb.byte_weights(62)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SOLID = ~_BREAK
_SOLID[[0x20, 0x09]] = False
_PHRASE = "first long, second long, third long, count long"


def lang_words(langs: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, start, end and text index of every word, and whether it begins a piece (a run without punctuation)."""
    solid = _SOLID[data]
    inner = np.zeros(len(data) + 1, dtype=bool)
    np.logical_and(solid[1:], solid[:-1], out=inner[1:-1])
    inner[offsets] = False
    starts, ends = np.flatnonzero(solid & ~inner[:-1]), np.flatnonzero(solid & ~inner[1:]) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.flatnonzero(_BREAK[data])
    before = np.searchsorted(breaks, starts)
    begins = np.ones(len(starts), dtype=bool)
    begins[1:] = (before[1:] != before[:-1]) | (text[1:] != text[:-1])
    coded = langs.dictionary_encode()
    names = [name.encode() for name in coded.dictionary.to_pylist()]
    bounds = np.concatenate(([0], np.cumsum([len(n) for n in names]))).astype(np.int64)
    seeds = tb.piece_hashes(np.frombuffer(b"".join(names), np.uint8), bounds, _LANG_WEIGHTS)
    with np.errstate(over="ignore"):
        hashes = tb.mix(tb.span_hashes(data, starts, ends, _WEIGHTS) + seeds[np.asarray(coded.indices)[text]])
    return hashes.view(np.int64), starts, ends, text, begins


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, tuple[np.ndarray, ...]]]:
    for batch in batches:
        for a, b, data, offsets in tb.slices(batch.column(1)):
            if len(data):
                langs = batch.column(0)[a:b]
                yield langs, data, lang_words(langs, data, offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for langs, data, (hashes, starts, ends, text, _) in _slices(batches):
        distinct, where, counts = np.unique(hashes, return_index=True, return_counts=True)
        lowered = tb.LOWER[data].tobytes()
        words = [lowered[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]
        columns = [langs.take(pa.array(text[where])), pa.array(words, pa.string()), pa.array(distinct), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "id", "count"])


def _merged(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal rows made one, in sorted order, with their counts added up."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes, counts = suffixes[order], counts[order]
    new = np.ones(len(suffixes), dtype=bool)
    new[1:] = (suffixes[1:] != suffixes[:-1]).any(axis=1)
    return suffixes[new], np.add.reduceat(counts, np.flatnonzero(new)) if len(counts) else counts


def _pair_totals(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two-word nodes above sorted suffixes, as rows without a third word, and their totals."""
    if not len(suffixes):
        return suffixes, counts
    inner = np.flatnonzero(np.concatenate(([True], (suffixes[1:, :2] != suffixes[:-1, :2]).any(axis=1))))
    return suffixes[inner] * np.array([1, 1, 0]), np.add.reduceat(counts, inner)


def _deal_suffixes(groups: int, heavy: np.ndarray):
    """Count the suffixes of two and three words and pack those of each group into one row.

    Where the suffixes of a word are spread over all groups, its pairs are counted first: a row without a
    third word then has all of a pair.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, (word, _, _, _, begins) in _slices(batches):
            follows = np.append(~begins[1:], False)  # whether the next word belongs to the same piece
            at = np.flatnonzero(follows)
            third = np.where(follows[np.minimum(at + 1, len(word) - 1)], word[np.minimum(at + 2, len(word) - 1)], 0)
            suffixes, counts = _merged(np.stack([word[at], word[at + 1], third], axis=1), np.ones(len(at), np.int64))
            spread = heavy[suffixes[:, 0].view(np.uint64) % np.uint64(_HEAVY_BITS)]
            pairs, totals = _pair_totals(suffixes[spread], counts[spread])
            leaves = ~spread | (suffixes[:, 2] != 0)
            suffixes, counts = np.concatenate([suffixes[leaves], pairs]), np.concatenate([counts[leaves], totals])
            spread = np.concatenate([spread[leaves], np.ones(len(pairs), dtype=bool)])
            first, second, third = suffixes.view(np.uint64).T
            with np.errstate(over="ignore"):
                dealt = np.where(spread, tb.mix((first * np.uint64(3) + second) * np.uint64(3) + third), first >> np.uint64(20))
            group = (dealt % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            found, begin = np.unique(group[order], return_index=True)
            parts = np.split(order, begin[1:])
            packed = [np.column_stack([suffixes[p], counts[p]]).tobytes() for p in parts] if len(found) else []
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(packed, pa.binary())], ["group", "suffixes"])

    return deal


def _read_subtree(min_count: int, heavy: np.ndarray):
    """Counts of the frequent phrases of a group."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, totals = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
        for held in _blocks(batches):
            tree, totals = _merged(np.concatenate([tree, held[:, :3]]), np.concatenate([totals, held[:, 3]]))
        if not len(tree):
            return
        spread = heavy[tree[:, 0].view(np.uint64) % np.uint64(_HEAVY_BITS)]
        pairs, below = _pair_totals(tree, np.where(spread & (tree[:, 2] != 0), 0, totals))
        triple = tree[:, 2] != 0
        rows = np.column_stack([np.concatenate([pairs, tree[triple]]), np.concatenate([below, totals[triple]])])
        rows = rows[rows[:, 3] >= min_count]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], ["first", "second", "third", "count"])

    return read


def _blocks(batches: Iterator[pa.RecordBatch], rows: int = GROUP_SUFFIXES) -> Iterator[np.ndarray]:
    """Packed suffixes in blocks of about ``rows`` at most, so that merging needs bounded scratch memory."""
    held: list[np.ndarray] = []
    for batch in batches:
        for packed in batch.column(1):
            held.append(np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, 4))
            if sum(map(len, held)) >= rows:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def phrase_counts(texts: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """first, second, third (0 if none) and count of all phrases found at least ``min_count`` times.

    ``texts`` has lang and text, ``words`` the id and count of every word in them.
    """
    total = words.agg(F.sum("count")).first()[0] or 0
    groups = max(1, -(-total // group_suffixes))
    # a fixed number of bits: words that share a bit with a heavy one are treated as heavy, which only costs time
    marked = words.where(F.col("count") > group_suffixes // 4).select(F.pmod("id", F.lit(_HEAVY_BITS)).alias("bit")).distinct().collect()
    heavy = np.zeros(_HEAVY_BITS, dtype=bool)
    heavy[[r.bit for r in marked]] = True
    dealt = texts.mapInArrow(_deal_suffixes(groups, heavy), "group int, suffixes binary")
    return dealt.repartitionById(groups, "group").mapInArrow(_read_subtree(min_count, heavy), _PHRASE)


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP_PHRASES, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how much they exceed chance.

    Texts are split at ``.,;:!?`` and line ends into pieces and at spaces and tabs into words; A-Z count as
    a-z, and a null lang as ``und``. A phrase found ``a`` times is cut into two parts found ``l`` and
    ``r`` times; its score is a million times a*a/(l*r), rounded down, at its lowest-scoring cut. Phrases found less than
    ``min_count`` times are left out, as are those that a longer one covers to ``covered_percent``. Null and
    empty texts have no words; repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(_count_words, "lang string, word string, id long, count long")
    words = kept(words.groupBy("lang", "word", "id").agg(F.sum("count").alias("count")))
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = kept(phrase_counts(texts, words, min_count, group_suffixes))
    frequent = words.where(F.col("count") >= min_count)
    pairs = phrases.where("third = 0").select("first", "second", F.col("count").alias("a"))
    triples = phrases.where("third != 0").withColumnRenamed("count", "a")

    def word(name: str) -> DataFrame:
        return frequent.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("count").alias(f"{name}_count"), *(["lang"] if name == "first" else []))

    def score(left: str, right: str):
        exact = "cast({} as decimal(19,0))"
        return F.expr(f"(1000000 * {exact.format('a')} * {exact.format('a')}) div ({exact.format(left)} * {exact.format(right)})")

    longer = triples.select("first", "second", "a").union(triples.select("second", "third", "a")).toDF("first", "second", "longer")
    longer = longer.groupBy("first", "second").agg(F.max("longer").alias("longer"))
    two = (
        pairs.join(longer, ["first", "second"], "left").where(F.expr(f"longer is null or 100 * longer < {covered_percent} * a"))
        .join(word("first"), "first").join(word("second"), "second")
        .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_count").alias("l"), F.col("second_count").alias("r"))
        .withColumn("score", score("l", "r"))
    )
    heads = pairs.select("first", "second", F.col("a").alias("head"))
    tails = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail"))
    three = (
        triples.join(heads, ["first", "second"]).join(tails, ["second", "third"])
        .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
        .withColumn("early", score("first_count", "tail")).withColumn("late", score("head", "third_count"))
    )
    cut_early = F.col("early") <= F.col("late")
    three = three.select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
        F.when(cut_early, F.col("first_count")).otherwise(F.col("head")).alias("l"),
        F.when(cut_early, F.col("tail")).otherwise(F.col("third_count")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))

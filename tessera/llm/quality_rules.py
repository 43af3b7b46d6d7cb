"""Quality rules: count rule statistics per document and reject anomalous ones by an isolation forest.

The statistics (repeated lines and phrases, symbols, letter case, word lengths) are counted over
whole texts. An isolation forest is grown on documents labelled good: random splits isolate an
odd document after few steps, so a short mean path means an anomaly. The score beyond which a
document is rejected is calibrated on all labelled documents. Two plain rules reject a document
whatever its score: too few words, and too many words in repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import textbytes as tb
from tessera.llm.tables import kept, read_table

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
PHRASE_WORDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the forest looks at. Repeated lines and phrases count beyond the share that headers, footers
#: and quotations make up in ordinary short documents.
RATIOS = ("word_length", "symbols", "bare_symbols", "marks", "upper", "repeats", "dup_lines")
ORDINARY_REPEATS = 0.4

_EXACT, _CODE_POINT = tb.byte_weights(11), (np.arange(256) & 0xC0) != 0x80


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[[ord(c) for c in characters]] = True
    return out


_IS_SYMBOL, _IS_UPPER = _table(SYMBOLS), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IS_MARK = _table("!?")


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Set flags in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks: keys found at least twice in their row, and keys equal to an earlier one of their row."""
    with np.errstate(over="ignore"):
        own = tb.mix(keys + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    again, twice = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, again


def statistics_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (one column per name in COUNTS) and ratios (RATIOS) of each text; null reads as empty."""
    counts = np.zeros((len(texts), len(COUNTS)), dtype=np.int64)
    ratios = np.zeros((len(texts), len(RATIOS)))
    for a, b, data, offsets in tb.slices(texts):
        starts, ends, first = tb.words(data, offsets)
        n_words, rows = np.diff(first), np.repeat(np.arange(b - a), np.diff(first))
        points = _per_row(_CODE_POINT[data] & ~tb.IS_SPACE[data], offsets)
        symbols = _per_row(_IS_SYMBOL[data], offsets)

        hashes = tb.span_hashes(data, starts, ends, _EXACT)
        inside = np.flatnonzero(rows[PHRASE_WORDS - 1 :] == rows[: len(rows) - PHRASE_WORDS + 1]) if len(rows) >= PHRASE_WORDS else np.zeros(0, np.int64)
        twice = inside[_repeated(tb.shingle_hashes(hashes, PHRASE_WORDS)[inside], rows[inside])[0]]
        covered = np.zeros(len(rows), dtype=bool)
        for i in range(PHRASE_WORDS):
            covered[twice + i] = True
        repeats = np.bincount(rows[covered], minlength=b - a)

        line_starts, line_ends, first_line = tb.lines(data, offsets)
        line_rows = np.repeat(np.arange(b - a), np.diff(first_line))
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_hashes = tb.span_hashes(data, line_starts, line_ends, _EXACT)
        dup_lines = np.bincount(line_rows[filled][_repeated(line_hashes[filled], line_rows[filled])[1]], minlength=b - a)
        n_lines = np.bincount(line_rows[filled], minlength=b - a)
        bare = np.bincount(rows[(ends - starts == 1) & _IS_SYMBOL[data[starts]]], minlength=b - a)

        counts[a:b] = np.stack([n_words, points, symbols, dup_lines, repeats], axis=1)
        per_word, per_point = np.maximum(n_words, 1), np.maximum(points, 1)
        ratios[a:b] = np.stack([
            np.minimum(points / per_word, 20), symbols / per_word, bare / per_word,
            _per_row(_IS_MARK[data], offsets) / per_word, _per_row(_IS_UPPER[data], offsets) / per_point,
            np.maximum(repeats / per_word - ORDINARY_REPEATS, 0),
            np.maximum(dup_lines / np.maximum(n_lines, 1) - ORDINARY_REPEATS, 0),
        ], axis=1)
    return counts, ratios


@dataclass
class IsolationForest:
    """Trees as arrays of shape (trees, nodes); a leaf has itself as both children."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    depth: int
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the sooner random splits isolate the row."""
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for feature, cut, left, right, length in zip(self.feature, self.cut, self.left, self.right, self.length, strict=True):
            node = np.zeros(len(rows), dtype=np.int32)
            for _ in range(self.depth):
                node = np.where(rows[at_row, feature[node]] < cut[node], left[node], right[node])
            total += length[node]
        return 2.0 ** (-total / max(len(self.feature), 1) / self.usual)


def _usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(rows: np.ndarray, trees: int = 150, subsample: int = 256, seed: int = 17) -> IsolationForest:
    """Grow an isolation forest; each tree splits its own subsample at random until rows stand alone.

    The splits range a little beyond the subsample's values, so that a row outside them is cut
    off early even where all the training rows agree. Without rows every score is the same.
    """
    rng = np.random.default_rng(seed)
    depth = max(1, int(np.ceil(np.log2(max(subsample, 2)))))
    nodes = 2 ** (depth + 1)
    shape = (trees if len(rows) else 0, nodes)
    feature, left, right = (np.zeros(shape, dtype=np.int32) for _ in range(3))
    cut, length = np.zeros(shape), np.zeros(shape)
    spread = rows.std(axis=0) + 1e-3 if len(rows) else None
    for tree in range(shape[0]):
        picked = rows[rng.choice(len(rows), min(subsample, len(rows)), replace=False)]
        open_nodes, made = [(0, picked, 0)], 1
        while open_nodes:
            node, part, level = open_nodes.pop()
            if level == depth or len(part) < 2:
                left[tree, node] = right[tree, node] = node
                length[tree, node] = level + _usual_path(len(part))
                continue
            column = int(rng.integers(rows.shape[1]))
            low, high = part[:, column].min() - spread[column], part[:, column].max() + spread[column]
            feature[tree, node], cut[tree, node] = column, rng.uniform(low, high)
            below = part[:, column] < cut[tree, node]
            left[tree, node], right[tree, node] = made, made + 1
            open_nodes += [(made, part[below], level + 1), (made + 1, part[~below], level + 1)]
            made += 2
    return IsolationForest(feature, cut, left, right, length, depth, max(_usual_path(min(subsample, max(len(rows), 2))), 1.0))


@dataclass
class QualityModel:
    forest: IsolationForest
    threshold: float


def rule_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the counts, and ``ratios`` (an array in the order of RATIOS)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ratios = statistics_of(batch.column(1))
            flat = pa.ListArray.from_arrays(np.arange(len(ratios) + 1, dtype=np.int32) * len(RATIOS), ratios.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T.copy()), flat], ["doc_id", *COUNTS, "ratios"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "ratios array<double>"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def _scored(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = np.asarray(batch.column("ratios").flatten()).reshape(-1, len(RATIOS))
            yield batch.drop_columns(["ratios"]).append_column("anomaly", pa.array(forest.scores(ratios)))

    schema = ", ".join([*(f"{c} {kind}" for c, kind in statistics.dtypes if c != "ratios"), "anomaly double"])
    return statistics.mapInArrow(score, schema)


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, sample_rows: int = 20_000, good_lost: float = 0.0005, bins: int = 2000
) -> QualityModel:
    """Grow the forest on at most ``sample_rows`` documents labelled good and calibrate its threshold.

    The threshold is the lowest score that loses at most the share ``good_lost`` of all documents
    labelled good, raised to the middle of the gap when the labels leave one. Labels (doc_id,
    quality) that are null are not used. Without good documents nothing is rejected by score.
    """
    labelled = statistics.join(
        labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")),
        "doc_id",
    ).where(F.col("n_words") >= MIN_WORDS)
    sample = (
        labelled.where("quality = 1").select("ratios", F.xxhash64("doc_id").alias("pick"), "doc_id")
        .orderBy("pick", "doc_id").limit(sample_rows).select("ratios").toPandas()
    )
    if not len(sample):
        return QualityModel(grow_forest(np.zeros((0, len(RATIOS)))), 2.0)
    forest = grow_forest(np.stack(sample["ratios"].to_numpy()))
    found = _scored(labelled, forest).groupBy(F.floor(F.col("anomaly") * bins).cast("int").alias("bin"), "quality").agg(F.count("*").alias("docs")).toPandas()
    good, bad = np.zeros(bins + 1), np.zeros(bins + 1)
    for row in found.itertuples():
        (good if row.quality == 1 else bad)[row.bin] += row.docs
    beyond = good[::-1].cumsum()[::-1]  # good documents at this score or higher
    threshold = int(np.argmax(np.append(beyond, 0) <= good_lost * good.sum()))
    bad_above = np.flatnonzero(bad[threshold:])
    return QualityModel(forest, (threshold + (bad_above[0] / 2 if len(bad_above) else 0)) / bins)


def base_failed(counts: np.ndarray) -> np.ndarray:
    n_words, repeats = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the plain rules and the forest, with their columns unchanged."""
    model = fit_quality_model(kept(rule_statistics(docs)), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ratios = statistics_of(batch.column("text"))
            yield batch.filter(pa.array(~base_failed(counts) & (model.forest.scores(ratios) < model.threshold)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document, whether a plain rule rejects it, and the final verdict.

    ``anomaly`` is the forest's score. A null or empty text has no words and is rejected.
    """
    statistics = kept(rule_statistics(read_table(spark, data_dir, "documents")))
    model = fit_quality_model(statistics, read_table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return _scored(statistics, model.forest).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("anomaly") < model.threshold)).alias("kept"), "anomaly"
    )

"""Grouping words that differ in one letter, by composing automata.

Which pairs of words are one edit apart? Those accepted by the vocabulary's automaton, followed by a
transducer that makes one edit, followed by the automaton again. The composition is cut into parts by
its initial states: a word is divided into stretches of a few letters, and the edit lies in one of
them. All that surrounds this stretch is the same in both words; it leads to one initial state, from which
only the stretch is left to read. The stretches after equal surroundings form a small acceptor. Acceptors are
minimised, so surroundings with equal continuations, such as endings, share states and results.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import textbytes as tb
from tessera.llm.tables import kept, read_table

MIN_LETTERS = 5
MIN_COUNT = 3
#: One in so many written words loses a letter, so that there are misspellings to find.
MISSPELT = 97
#: Letters of a stretch that may hold the edit; this bounds the words with equal surroundings.
STRETCH = 4
_STATES = 300_000
_LONG_RUN = 64
_WEIGHTS = tb.byte_weights(71, lower=True)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True  # C3 leads U+00C0 to U+00FF
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def continued_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``zlib.crc32(data[start:end], before)`` for many spans, a byte position at a time."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, _LONG_RUN + 1).astype(np.int8), kind="stable")
    state, at = ~before[order].astype(np.uint32), starts[order]
    sorted_lengths = lengths[order]
    long = int((sorted_lengths > _LONG_RUN).sum())
    for i in range(long):
        a = int(at[i])
        state[i] = ~np.uint32(zlib.crc32(data[a : a + int(sorted_lengths[i])], int(~state[i])))
    for k in range(int(sorted_lengths[long]) if long < len(order) else 0):
        active = slice(long, int(np.searchsorted(-sorted_lengths[long:], -k)) + long)
        state[active] = _CRC[(state[active] ^ data[at[active] + k]) & 0xFF] ^ (state[active] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    return out


def _count_runs(misspelt: int, min_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [zlib.crc32(f"{i}:".encode()) for i in batch.column(0).to_pylist()]
            for a, b, data, offsets in tb.slices(batch.column(1)):
                data = tb.LOWER[data]
                letter = _LETTER[data]
                letter[1:] |= data[:-1] == 0xC3
                inner = np.zeros(len(data) + 1, dtype=bool)
                np.logical_and(letter[1:], letter[:-1], out=inner[1:-1])
                inner[offsets] = False
                starts, ends = np.flatnonzero(letter & ~inner[:-1]), np.flatnonzero(letter & ~inner[1:]) + 1
                text = np.searchsorted(offsets, starts, side="right") - 1
                sums = continued_crc32(data, starts, ends, np.array(prefixes[a:b], dtype=np.uint32)[text])
                points = np.concatenate(([0], np.cumsum(_FIRST_BYTE[data])))
                letters = points[ends] - points[starts]
                wrong = sums % misspelt == 0
                as_is = ~wrong & (letters >= min_letters)
                hashes = tb.span_hashes(data, starts[as_is], ends[as_is], _WEIGHTS)
                _, where, counts = np.unique(hashes, return_index=True, return_counts=True)
                raw = data.tobytes()
                read = lambda at: [raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                changed = np.flatnonzero(wrong & (letters > min_letters))
                drops = (sums[changed] % letters[changed]).tolist()
                typos = Counter(w[:i] + w[i + 1 :] for w, i in zip(read(changed), drops, strict=True))
                words = pa.array([*read(np.flatnonzero(as_is)[where]), *typos], pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array([*counts.tolist(), *typos.values()], pa.int64())], ["word", "n"])

    return count


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, misspelt: int = MISSPELT) -> DataFrame:
    """word and n, its occurrences in all whole texts, for every word with enough letters and occurrences.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z. Where ``misspelt`` divides the
    checksum ``crc32("<doc_id>:<word>")``, the letter number checksum modulo length is left out. Null and
    empty texts have no words, repeated rows count each time, and a null doc_id reads ``None``.
    """
    runs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count_runs(misspelt, min_letters), "word string, n long")
    return runs.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def stretches(word: str, shorter: int, stretch: int = STRETCH) -> Iterator[tuple[str, str]]:
    """The surroundings and the letters of each stretch that an edit may lie in.

    ``shorter`` is the length of the shorter word of a pair: that of ``word`` or one less.
    """
    parts = -(-shorter // stretch)
    for i in range(parts):
        start, rest = i * shorter // parts, shorter - (i + 1) * shorter // parts
        end = len(word) - rest
        yield f"{shorter} {i} {word[:start]} {word[end:]}", word[start:end]


def _surroundings(min_letters: int, stretch: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                part = batch.slice(at, 20_000)
                rows = [
                    (around, within, word, n)
                    for word, n in zip(*(c.to_pylist() for c in part.columns), strict=True)
                    for shorter in (len(word), len(word) - 1) if shorter >= min_letters
                    for around, within in stretches(word, shorter, stretch)
                ]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = [pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["around", "within", "word", "n"])

    return split


class Acceptors:
    """Minimal acyclic acceptors that share their states, and their compositions with one edit.

    A state is known by whether it accepts and where each letter leads, so no two states accept the same
    strings, and what was found for a state or a pair of states holds wherever they are reached.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.moves: list[dict[str, int]] = []
        self.accepts: list[bool] = []
        self._common: dict[tuple[int, int], list[str]] = {}
        self._replaced: dict[int, list[tuple[str, str]]] = {}
        self._inserted: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def state(self, strings: Sequence[str]) -> int:
        """The state that accepts exactly the given distinct strings."""
        heads: dict[str, list[str]] = {}
        for s in strings:
            if s:
                heads.setdefault(s[0], []).append(s[1:])
        moves = {c: self.state(heads[c]) for c in sorted(heads)}
        key = ("" in strings, *moves.items())
        number = self.numbers.setdefault(key, len(self.moves))
        if number == len(self.moves):
            self.moves.append(moves)
            self.accepts.append(key[0])
        return number

    def common(self, p: int, q: int) -> list[str]:
        """Strings that both states accept."""
        key = (p, q) if p < q else (q, p)
        if key not in self._common:
            found = [""] if self.accepts[p] and self.accepts[q] else []
            for c in self.moves[p].keys() & self.moves[q].keys():
                found += [c + rest for rest in self.common(self.moves[p][c], self.moves[q][c])]
            self._common[key] = found
        return self._common[key]

    def replaced(self, p: int) -> list[tuple[str, str]]:
        """Pairs of accepted strings that differ in one letter, each pair once."""
        if p not in self._replaced:
            moves = list(self.moves[p].items())
            found = [(c + u, c + v) for c, q in moves for u, v in self.replaced(q)]
            for i, (c, q) in enumerate(moves):
                found += [(c + rest, d + rest) for d, r in moves[i + 1 :] for rest in self.common(q, r)]
            self._replaced[p] = found
        return self._replaced[p]

    def inserted(self, longer: int, shorter: int) -> list[tuple[str, str]]:
        """Pairs (u, v) accepted by the two states where u is v with one more letter, each pair once.

        Of equal letters in a row the last counts as the one inserted.
        """
        key = longer, shorter
        if key not in self._inserted:
            found = []
            for c, q in self.moves[longer].items():
                found += [(c + rest, rest) for rest in self.common(q, shorter) if rest[:1] != c]
                if c in self.moves[shorter]:
                    found += [(c + u, c + v) for u, v in self.inserted(q, self.moves[shorter][c])]
            self._inserted[key] = found
        return self._inserted[key]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the words with equal surroundings: how many are near each, and the best of these."""
    acceptors = Acceptors()
    for batch in batches:
        rows = []
        for around, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if len(acceptors.moves) > _STATES:
                acceptors = Acceptors()
            shorter, i, _, _ = around.split(" ")
            named = {w["within"]: (-w["n"], w["word"]) for w in words}
            short_words = [w["within"] for w in words if len(w["word"]) == int(shorter)]
            if not short_words:
                continue
            short = acceptors.state(short_words)
            pairs = acceptors.replaced(short)
            if len(short_words) < len(words):
                last = int(i) == -(-int(shorter) // STRETCH) - 1
                added = acceptors.inserted(acceptors.state([w for w in named if w not in set(short_words)]), short)
                # a letter added at the end of a stretch is found at the start of the next one
                pairs = pairs + [(u, v) for u, v in added if last or u[:-1] != v]
            near: dict[str, list[tuple[int, str]]] = {}
            for u, v in pairs:
                near.setdefault(u, []).append(named[v])
                near.setdefault(v, []).append(named[u])
            rows += [(named[u][1], len(found), *min(found)) for u, found in near.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n_near", "minus_n", "near"])


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """word, n_near and best (minus_n and near) for every word that others are one edit away from."""
    split = words.select("word", "n").mapInArrow(_surroundings(min_letters, STRETCH), "around string, within string, word string, n long")
    # words with equal surroundings differ in a few letters only, which bounds their number
    together = split.groupBy("around").agg(F.collect_list(F.struct("within", "word", "n")).alias("words")).where(F.size("words") > 1)
    found = together.mapInArrow(_near_words, "word string, n_near long, minus_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))


def last_forms(links: DataFrame) -> DataFrame:
    """word and root: where the links from word to form lead in the end. They must not form a ring."""
    links = kept(links.select("word", F.col("form").alias("root"), F.lit(True).alias("changed")))
    changed = True
    while changed:
        above = links.select(F.col("word").alias("below"), F.col("root").alias("top"))
        links = kept(
            links.join(above, F.col("root") == F.col("below"), "left")
            .select("word", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("changed"))
        )
        changed = not links.where("changed").isEmpty()
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, misspelt: int = MISSPELT) -> DataFrame:
    """Every word of the vocabulary with the more frequent word that it may be a variant of.

    ``form`` is the most frequent word one edit away, the first in code-point order if several are,
    provided it is at least twice as frequent; ``root`` is where the forms lead in the end.
    """
    words = kept(vocabulary(docs, min_letters, min_count, misspelt))
    near = near_words(words, min_letters).select(F.col("word").alias("known"), "n_near", "best")
    better = -F.col("best.minus_n") >= 2 * F.col("n")
    formed = kept(words.join(near, F.col("word") == F.col("known"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(better, F.col("best.near")).alias("form"), F.when(better, -F.col("best.minus_n")).alias("form_n"),
    ))
    roots = last_forms(formed.where("form is not null")).withColumnRenamed("word", "known")
    return formed.join(roots, F.col("word") == F.col("known"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their more frequent spellings."""
    return spelling_variants(read_table(spark, data_dir, "documents"))

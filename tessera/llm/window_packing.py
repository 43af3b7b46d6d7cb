"""Packing tokenised documents into training windows of one length by best-fit decreasing.

Documents longer than a window first fill whole ones. What remains is placed longest first, each
piece into the window that it fills best; a segment tree over the free room finds that window.
Windows that stay noticeably empty are taken apart in the end: their pieces are laid end to end, cut
into full windows, and the last tokens into windows whose lengths are powers of two.

Every task packs the documents it reads, a few million tokens at a time, so nothing is shuffled and
the token ids are at hand when a piece is cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import textbytes as tb
from tessera.llm.tables import read_table
from tessera.llm.token_files import PieceEncoder

WINDOW = 2048
END_OF_DOCUMENT = 1
#: A window is left as it is if at most this part of it stays empty.
PADDING = 0.01
#: Tokens packed together. Twice as many halve the few pieces that are cut without need.
SHARD_TOKENS = 2_000_000
#: Bytes of text encoded at a time, and distinct pieces whose ids a worker remembers.
ENCODE_BYTES = 1 << 20
REMEMBERED = 500_000
_WEIGHTS = tb.byte_weights(51)
_BYTES = np.arange(256)
_LETTER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_SIGN = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & ~((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
#: Second bytes of the Latin-1 letters, which all start with C3.
_LATIN_CAPITAL = (_BYTES >= 0x80) & (_BYTES <= 0x9E) & (_BYTES != 0x97)
_LATIN_SMALL = (_BYTES >= 0x9F) & (_BYTES <= 0xBF) & (_BYTES != 0xB7)
_LAYOUT = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class RoomTree:
    """Open windows by their free room; finds the tightest one that a piece fits into."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the fullest window with ``length`` tokens of room."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window number and offset of each piece, and how full each window is. Equal pieces keep their order."""
    chosen, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    tree = RoomTree(window)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, number = tree.take(length) or (window, len(filled))
        if number == len(filled):
            filled.append(0)
        chosen[i], offset[i] = number, filled[number]
        filled[number] += length
        if room > length:
            tree.add(room - length, number)
    return chosen, offset, np.array(filled, dtype=np.int64)


def _end_to_end(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay pieces end to end and cut them into full windows, and the rest into powers of two.

    Returns the piece, the start in it and the length of each part, its window and its offset there.
    """
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    rest = total % window
    sizes = [window] * (total // window) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    edges = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    cuts = np.union1d(edges, ends)
    begin, length = cuts[:-1], np.diff(cuts)
    piece, into = np.searchsorted(ends, begin, side="right"), np.searchsorted(edges, begin, side="right") - 1
    return piece, begin - (ends - lengths)[piece], length, into, begin - edges[into]


def pack_lengths(lengths: np.ndarray, window: int = WINDOW, padding: float = PADDING) -> np.ndarray:
    """One row per piece in reading order: document, start, length, window and offset.

    ``lengths`` are the documents' tokens, each at least 1. No window has more than the part
    ``padding`` of it empty unless its length is a power of two.
    """
    whole = lengths // window
    owner = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([owner, nth * window, np.full(len(owner), window), np.arange(len(owner)), np.zeros(len(owner), np.int64)])

    docs = np.flatnonzero(lengths % window)
    left = lengths[docs] % window
    chosen, offset, filled = best_fit_decreasing(left, window)
    loose = (filled < window * (1 - padding))[chosen]
    number = np.cumsum(filled >= window * (1 - padding)) - 1 + len(owner)
    fitted = np.stack([docs, whole[docs] * window, left, number[chosen], offset])[:, ~loose] if len(docs) else np.zeros((5, 0), np.int64)
    first = len(owner) + int((filled >= window * (1 - padding)).sum())

    docs, left = docs[loose], left[loose]
    piece, start, length, into, offset = _end_to_end(left, window)
    parts = np.stack([docs[piece], whole[docs[piece]] * window + start, length, into + first, offset])
    rows = np.concatenate([full, fitted, parts], axis=1)
    return rows[:, np.lexsort((rows[4], rows[3]))].T


class WordEncoder(PieceEncoder):
    """Token ids of many texts for a word-level tokenizer that ignores case and white space.

    Such a tokenizer never joins a word with what lies across white space, nor an ASCII letter with
    the sign after it, so each distinct piece between these cuts is encoded once.
    """

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a buffer, and how many each text has."""
        text, data = data, tb.LOWER[data]
        data[1:] += np.where((data[:-1] == 0xC3) & _LATIN_CAPITAL[data[1:]], 0x20, 0).astype(np.uint8)
        raw = data.tobytes()
        if any(token in raw for token in self.special):  # special tokens are found before any cut
            ids = self._encode([text[a:b].tobytes().decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(x) for x in ids], dtype=np.int64)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        solid = ~tb.IS_SPACE[data]
        cut = np.ones(len(data) + 1, dtype=bool)
        cut[1:-1] = solid[1:] != solid[:-1]
        letter = _LETTER[data]
        cut[1:-1] |= letter[:-1] & _SIGN[data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        latin = (data[:-1] == 0xC3) & _LATIN_SMALL[data[1:]]
        letter[:-1] |= latin
        letter[1:] |= latin
        filled = solid[cuts[:-1]]
        one_run = np.diff(np.concatenate(([0], np.cumsum(letter, dtype=np.int64)))[cuts]) == np.diff(cuts)

        distinct, where, piece = np.unique(tb.piece_hashes(data, cuts, _WEIGHTS)[filled], return_index=True, return_inverse=True)
        if len(self.known) > self.remembered:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            learned = np.flatnonzero(filled)[where[new]]
            self._learn(raw, cuts[learned], cuts[learned + 1], one_run[learned], distinct[new])
        at = np.searchsorted(self.known, distinct)[piece]
        first, count = self.first[at], self.count[at]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.pool[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(cuts[:-1][filled], offsets)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer, shared by all tasks that a worker process runs."""
    return WordEncoder(Tokenizer.from_str(definition), REMEMBERED)


def pack_windows(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT,
    padding: float = PADDING, shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """All whole texts of ``docs`` as pieces of training windows, in the order of the windows.

    One row per piece: ``start`` in its document of ``doc_tokens`` tokens, ``offset`` in its window
    ``sequence_id``, and ``token_ids`` as little-endian unsigned 32-bit integers. A document ends with
    ``end_id``; a null or empty text has only that. Repeated rows and rows without a doc_id are packed
    like all others. The tokenizer must treat words between white space apart, as word-level BPE does.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(definition.value)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        sequence = TaskContext.get().partitionId() << 32

        def close() -> pa.RecordBatch:
            nonlocal sequence
            doc_ids, lengths, ids = pa.concat_arrays([h[0] for h in held]), *(np.concatenate([h[i] for h in held]) for i in (1, 2))
            held.clear()
            doc, start, length, number, offset = pack_lengths(lengths, window, padding).T
            begin = (np.cumsum(lengths) - lengths)[doc] + start
            raw = memoryview(ids.astype("<u4").tobytes())
            pieces = [raw[4 * a : 4 * b] for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            columns = [doc_ids.take(pa.array(doc)), start, length, lengths[doc], number + sequence, offset, pa.array(pieces, pa.binary())]
            sequence += int(number[-1]) + 1
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _LAYOUT.split(", ")])

        for batch in batches:
            for a, b, data, offsets in tb.slices(batch.column(1), ENCODE_BYTES):
                ids, counts = encoder.encode(data, offsets)
                held.append((batch.column(0)[a:b], counts + 1, np.insert(ids, np.cumsum(counts), end_id)))
                if sum(len(h[2]) for h in held) >= shard_tokens:
                    yield close()
        if held:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _LAYOUT)


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in windows of 2048 tokens, with a checksum of its ids.

    The vocabulary is the word-level BPE file in the folder that TOKENIZER_DIR names.
    """
    pieces = pack_windows(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

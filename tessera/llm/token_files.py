"""Token-id files with random access to every token.

Ids are stored as directly addressable codes: each id is cut into chunks of eight bits, the lowest
chunks of all ids form the first level, and a bitmap marks the ids that go on in the next level. A
directory of the marks counted so far leads from a position in one level to its place in the next,
so any token is read with a few look-ups and nothing around it is decoded.

A file is a row of segments. Each holds whole documents in ascending doc_id order with their ids and
ends, and closes with a newline. Spark's own writer commits the files, so a lost task leaves no partial
file and any store that Spark writes to will do.
"""

from __future__ import annotations

import codecs
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import textbytes as tb
from tessera.llm.tables import kept, read_table
from tessera.session import checkpoint_root

END_OF_TEXT = 2
SEGMENT_TOKENS = 2_000_000
SEGMENTS_PER_FILE = 8
#: Bytes of text encoded at a time; encoding takes about twenty times as much memory.
ENCODE_BYTES = 4 << 20
_MAGIC = b"DACSEG01"
_BLOCK = 64  # bytes of a bitmap per directory entry
_NO_ID = np.iinfo(np.int64).min
_EXACT = tb.byte_weights(41)


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_LETTER = _byte_table((0x41, 0x5A), (0x61, 0x7A))
_VISIBLE = _byte_table((0x21, 0x7E))
_PUNCTUATION = _VISIBLE & ~_LETTER & ~_byte_table((0x30, 0x39))
#: First bytes of characters that are surely not white space.
_SOLID = _VISIBLE | _byte_table((0xC3, 0xE0), (0xE4, 0xF4))
#: Second bytes of the Latin-1 letters, which all start with C3; the other two are signs.
_LATIN = _byte_table((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
#: The character that byte-level vocabularies write for each byte.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_NAMES = "".join(chr(b if b in _PRINTED else 0x100 + b - sum(p < b for p in _PRINTED)) for b in range(256))


@dataclass
class AddressableCodes:
    """Per level: the chunks, the bitmap of ids that go on, and the marks before each block of it."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def encode(cls, ids: np.ndarray) -> AddressableCodes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest) or not levels:
            chunk, rest = (rest & 0xFF).astype(np.uint8), rest >> 8
            goes_on = rest > 0
            bitmap = np.packbits(goes_on, bitorder="little")
            bitmap = np.concatenate([bitmap, np.zeros(-len(bitmap) % _BLOCK, np.uint8)])
            marks = np.bitwise_count(bitmap).reshape(-1, _BLOCK).sum(axis=1)
            levels.append((chunk, bitmap, (np.cumsum(marks) - marks).astype(np.uint32)))
            rest = rest[goes_on]
        return cls(levels)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """The ids at the positions, in any order."""
        out = np.zeros(len(positions), dtype=np.uint32)
        into, at = np.arange(len(positions)), np.asarray(positions, dtype=np.int64)
        for level, (chunks, bitmap, directory) in enumerate(self.levels):
            out[into] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            byte = at >> 3
            on = (bitmap[byte] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            into, at, byte = into[on], at[on], byte[on]
            if not len(at):
                break
            words = bitmap.view(np.uint64)
            word, block = at >> 6, byte // _BLOCK
            rank = directory[block].astype(np.int64)
            for k in range(_BLOCK // 8 - 1):  # whole words of the block before the position's word
                before = block * (_BLOCK // 8) + k
                rank += np.where(before < word, np.bitwise_count(words[before]), 0)
            rank += np.bitwise_count(words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = rank
        return out

    def decode(self) -> np.ndarray:
        """All ids in order, level by level and without look-ups."""
        out = self.levels[0][0].astype(np.uint32)
        into = np.arange(len(out))
        for level, (_, bitmap, _) in enumerate(self.levels[:-1], 1):
            into = into[np.unpackbits(bitmap, count=len(into), bitorder="little").astype(bool)]
            out[into] |= self.levels[level][0].astype(np.uint32) << np.uint32(8 * level)
        return out


def pack_segment(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: magic, array sizes, then doc ids, document ends and the levels."""
    arrays = [doc_ids.astype("<i8"), np.cumsum(counts).astype("<i8")]
    for level in AddressableCodes.encode(ids).levels:
        arrays.extend(level)
    sizes = np.array([len(arrays), *(a.nbytes for a in arrays)], dtype="<i8")
    return b"".join([_MAGIC, sizes.tobytes(), *(a.tobytes() for a in arrays)])


def unpack_segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, AddressableCodes]]:
    """Doc ids, document ends and codes of each segment of a file."""
    at = 0
    while at < len(content):
        if content[at : at + 8] != _MAGIC:
            raise ValueError(f"no token segment at byte {at}")
        count = int(np.frombuffer(content, "<i8", 1, at + 8)[0])
        sizes = np.frombuffer(content, "<i8", count, at + 16)
        ends = at + 16 + 8 * count + np.cumsum(sizes)
        parts = [content[end - size : end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
        kinds = [np.uint8, np.uint8, np.dtype("<u4")]
        levels = [np.frombuffer(p, kinds[i % 3]) for i, p in enumerate(parts[2:])]
        yield np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8"), AddressableCodes(list(zip(*[iter(levels)] * 3, strict=True)))
        at = int(ends[-1]) + 1


class PieceEncoder:
    """Token ids of many texts, with each distinct piece of text encoded once.

    Byte-level tokenizers of this kind first part a text into runs of letters, digits or signs, each
    with the space before it. So it may be cut before a space that a visible character follows, between
    a letter and a sign, and after a lone line break. A piece that is one run of letters goes
    straight to the tokenizer's model. Up to ``remembered`` pieces are kept by their hash.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = 1_500_000):
        self.tokenizer, self.remembered = tokenizer, remembered
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = self.count = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, one_run: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new pieces, whose hashes ascend, and remember their ids."""
        ids: list[list[int]] = [[]] * len(starts)
        tokenize = self.tokenizer.model.tokenize
        bounds = list(zip(starts.tolist(), ends.tolist(), strict=True))
        for i in np.flatnonzero(one_run).tolist():
            ids[i] = [t.id for t in tokenize(codecs.charmap_decode(raw[slice(*bounds[i])], "strict", _BYTE_NAMES)[0])]
        others = np.flatnonzero(~one_run).tolist()
        for i, found in zip(others, self._encode([raw[slice(*bounds[i])].decode() for i in others]), strict=True):
            ids[i] = found
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        place = np.searchsorted(self.known, hashes)
        self.first = np.insert(self.first, place, len(self.pool) + np.cumsum(count) - count)
        self.count, self.known = np.insert(self.count, place, count), np.insert(self.known, place, hashes)
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a buffer, and how many each text has."""
        raw = data.tobytes()
        if any(token in raw for token in self.special):  # special tokens are found before any cut
            ids = self._encode([raw[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
            return np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(x) for x in ids], dtype=np.int64)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        letter, solid = _LETTER[data], _SOLID[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[: len(data) - 1] = (data[:-1] == 0x20) & solid[1:]
        cut[1:-1] |= letter[:-1] & _PUNCTUATION[data[1:]]
        cut[2:-1] |= _VISIBLE[data[:-2]] & (data[1:-1] == 0x0A) & solid[2:]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        latin = (data[:-1] == 0xC3) & _LATIN[data[1:]]
        letter[:-1] |= latin
        letter[1:] |= latin
        letters = np.concatenate(([0], np.cumsum(letter, dtype=np.int32)))[cuts]
        starts, ends = cuts[:-1], cuts[1:]
        one_run = np.diff(letters) == ends - starts - (data[starts] == 0x20)
        one_run &= ends - starts > (data[starts] == 0x20)

        distinct, where, piece = np.unique(tb.piece_hashes(data, cuts, _EXACT), return_index=True, return_inverse=True)
        if len(self.known) > self.remembered:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            learned = where[new]
            self._learn(raw, starts[learned], ends[learned], one_run[learned], distinct[new])
            at = np.searchsorted(self.known, distinct)
        first, count = self.first[at][piece], self.count[at][piece]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.pool[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        return ids, np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    """The encoder of a tokenizer, shared by all tasks that a worker process runs."""
    return PieceEncoder(Tokenizer.from_str(definition))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_OF_TEXT, segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every whole text, close each document with ``end_id``, and write files in doc_id order.

    A null text is empty and has only the end id. Rows with a null doc_id come first. ``path`` must not exist.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(definition.value)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            segment = pack_segment(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])

        for batch in batches:
            doc_ids = np.asarray(batch.column(0).fill_null(_NO_ID))
            for a, b, data, offsets in tb.slices(batch.column(1), ENCODE_BYTES):
                ids, counts = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((doc_ids[a:b], counts + 1, ids))
                if sum(len(x[2]) for x in held) >= segment_tokens:
                    yield close()
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # a binary value cast to string keeps its bytes, and the text writer stores them as they are
    segments = ordered.mapInArrow(write, "segment binary").select(F.col("segment").cast("string"))
    segments.write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before), n_tokens and ids_crc32 of every stored document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for number, (doc_ids, ends, codes) in enumerate(unpack_segments(content.as_py())):
                    starts = np.concatenate(([0], ends[:-1]))
                    ids = codes.decode().astype("<u4")
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                    n = len(ends)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file] * n), pa.array([number] * n, pa.int32()), pa.array(doc_ids, mask=doc_ids == _NO_ID),
                         pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                        ["file", "segment", "doc_id", "local", "n_tokens", "ids_crc32"],
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    stored = kept(files.mapInArrow(read, "file string, segment int, doc_id long, local long, n_tokens long, ids_crc32 long"))
    # one row per segment, that is per two million tokens
    segments = stored.groupBy("file", "segment").agg(F.min("doc_id").alias("lowest"), F.sum("n_tokens").alias("tokens"))
    order = Window.orderBy(F.col("lowest").asc_nulls_first(), "file", "segment").rowsBetween(Window.unboundedPreceding, -1)
    before = segments.select("file", "segment", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before"))
    return stored.join(before, ["file", "segment"]).select("doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """position and token_id of each token in the ranges (start, end exclusive), without decoding others.

    Positions count the tokens of all documents, like ``start`` in ``read_token_files``.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for number, (doc_ids, ends, _) in enumerate(unpack_segments(content.as_py())):
                    lowest = next((int(i) for i in doc_ids if i != _NO_ID), None)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file]), pa.array([number], pa.int32()), pa.array([lowest], pa.int64()), pa.array([int(ends[-1])])],
                        ["file", "segment", "lowest", "tokens"],
                    )

    files = spark.read.format("binaryFile")
    segments = files.load(path).select("path", "content").mapInArrow(measure, "file string, segment int, lowest long, tokens long").collect()
    wanted: dict[str, dict[int, tuple[int, list[tuple[int, int]]]]] = {}
    before = 0
    for s in sorted(segments, key=lambda s: (s.lowest is not None, s.lowest or 0, s.file, s.segment)):
        inside = [(max(a - before, 0), min(b - before, s.tokens)) for a, b in ranges if max(a, before) < min(b, before + s.tokens)]
        if inside:
            wanted.setdefault(s.file, {})[s.segment] = before, inside
        before += s.tokens
    if any(not 0 <= a <= b <= before for a, b in ranges):
        raise ValueError(f"ranges must lie within the {before} stored tokens")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for number, (_, _, codes) in enumerate(unpack_segments(content.as_py())):
                    if number in wanted[file]:
                        first, inside = wanted[file][number]
                        at = np.unique(np.concatenate([np.arange(a, b) for a, b in inside]))
                        yield pa.RecordBatch.from_arrays([pa.array(first + at), pa.array(codes.take(at).astype(np.int64))], ["position", "token_id"])

    schema = "position long, token_id long"
    return files.load(sorted(wanted)).select("path", "content").mapInArrow(take, schema) if wanted else spark.createDataFrame([], schema)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and return each document's place and checksum as read back.

    The vocabulary is the byte-level BPE file in the folder that TOKENIZER_DIR names.
    """
    path = posixpath.join(checkpoint_root(spark), "tokens", uuid.uuid4().hex)
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)

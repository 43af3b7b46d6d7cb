"""Vectorised text primitives over Arrow string buffers.

Word, line and shingle work on whole texts runs on the UTF-8 bytes of an Arrow batch with
numpy, many documents at a time, instead of looping over Python strings. Spans are hashed with
a polynomial over 64-bit wrap-around arithmetic: prefix sums of the weighted bytes give the hash
of any span from two look-ups, so the cost does not depend on the number of spans. The work is
done in fixed-size windows of the buffer, so a text of any length needs no more scratch memory
per byte than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one slice of a batch holds at most (a longer text forms its own slice).
SLICE_BYTES = 4 << 20
#: Bytes hashed per window.
_WINDOW = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Byte table that maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int) -> np.ndarray:
    steps = np.full(_WINDOW + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSE_POWERS = _powers(_BASE), _powers(_INVERSE)


def byte_weights(seed: int, lower: bool = False) -> np.ndarray:
    """A random odd 64-bit weight per byte value; with ``lower``, A-Z weigh the same as a-z."""
    weights = np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64) * 2 + 1
    return weights[LOWER] if lower else weights


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser, so that every output bit depends on every input bit."""
    out = values ^ (values >> np.uint64(33))
    out = out * np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    return out ^ (out >> np.uint64(33))


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after last, bytes, offsets) over a string column; null reads as empty.

    ``offsets`` has one entry more than the rows and starts at 0. Every row is in exactly one slice.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without white space), and each row's first word index.

    The third array has one entry more than the rows, so row ``i`` owns words ``first[i]:first[i+1]``.
    """
    solid = ~IS_SPACE[data]
    inner = np.empty(len(data) + 1, dtype=bool)  # inner[i]: bytes i-1 and i belong to one word
    inner[0] = inner[-1] = False
    np.logical_and(solid[1:], solid[:-1], out=inner[1:-1])
    inner[offsets] = False
    starts = np.flatnonzero(solid & ~inner[:-1])
    ends = np.flatnonzero(solid & ~inner[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, split at newline as ``str.split`` does, and each row's first line."""
    breaks = np.flatnonzero(data == 0x0A)
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts = np.empty(len(breaks) + len(offsets) - 1, dtype=np.int64)
    ends = np.empty_like(starts)
    owner = np.searchsorted(offsets[1:], breaks, side="right")
    starts[first[:-1]] = offsets[:-1]
    starts[np.arange(len(breaks)) + owner + 1] = breaks + 1
    ends[first[1:] - 1] = offsets[1:]
    ends[np.arange(len(breaks)) + owner] = breaks
    return starts, ends, first


def _prefix(weighted: np.ndarray, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Weighted prefix sum of the bytes before each of the ascending positions."""
    out = np.empty(len(positions), dtype=np.uint64)
    carry, scale, done = np.uint64(0), 1, 0
    sums = np.zeros(_WINDOW + 1, dtype=np.uint64)
    for base in range(0, max(len(data), 1), _WINDOW):
        part = data[base : base + _WINDOW]
        np.cumsum(weighted[part] * _POWERS[: len(part)], out=sums[1 : len(part) + 1])
        upto = len(positions) if base + _WINDOW >= len(data) else int(np.searchsorted(positions, base + _WINDOW))
        out[done:upto] = carry + np.uint64(scale) * sums[positions[done:upto] - base]
        carry, done = carry + np.uint64(scale) * sums[len(part)], upto
        scale = scale * int(_POWERS[_WINDOW]) & _MASK
    return out


def _finished(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes from weighted sums, made independent of where the spans start."""
    window = starts // _WINDOW
    shift, step = np.empty(int(window[-1]) + 1 if len(window) else 0, dtype=np.uint64), 1
    back = int(_INVERSE_POWERS[_WINDOW])
    for i in range(len(shift)):
        shift[i], step = step, step * back & _MASK
    return mix(raw * _INVERSE_POWERS[starts - window * _WINDOW] * shift[window] + lengths.astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """64-bit hash of every span ``data[start:end]``; both bounds must ascend."""
    with np.errstate(over="ignore"):
        return _finished(_prefix(weights, data, ends) - _prefix(weights, data, starts), starts, ends - starts)


def piece_hashes(data: np.ndarray, cuts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The same hashes for the adjoining spans between ascending cuts."""
    with np.errstate(over="ignore"):
        return _finished(np.diff(_prefix(weights, data, cuts)), cuts[:-1], np.diff(cuts))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` neighbouring words (``len - size + 1`` values)."""
    count = len(word_hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            out = (out + word_hashes[i : i + count]) * np.uint64(_BASE)
    return mix(out)


def distinct_shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct shingle hashes; a row with fewer words than ``size`` is one shingle."""
    windows = shingle_hashes(hashes, size)
    with np.errstate(over="ignore"):
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                found = np.sort(windows[a : b - size + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                # seeded by the word count, so that it never equals a full window
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = (whole + h) * np.uint64(_BASE + 2)
                yield mix(np.array([whole]))
            else:
                yield np.zeros(0, dtype=np.uint64)

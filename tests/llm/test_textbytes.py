"""The byte-level text primitives against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import textbytes as tb

TEXTS = st.lists(st.none() | st.text(alphabet="aB é\n\t\r\x0b#.", max_size=30), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_words_and_lines_match_splitting(texts, limit):
    seen = 0
    for first, last, data, offsets in tb.slices(pa.array(texts, pa.string()), limit):
        word_starts, word_ends, of_word = tb.words(data, offsets)
        line_starts, line_ends, of_line = tb.lines(data, offsets)
        for i, text in enumerate(texts[first:last]):
            raw = (text or "").encode()
            cut = lambda starts, ends, of: [bytes(data[a:b]) for a, b in zip(starts[of[i] : of[i + 1]], ends[of[i] : of[i + 1]])]
            assert cut(word_starts, word_ends, of_word) == re.findall(rb"[^\x20\x09-\x0d]+", raw)
            assert cut(line_starts, line_ends, of_line) == raw.split(b"\n")
        seen += last - first
    assert seen == len(texts)


def test_equal_spans_hash_alike_wherever_they_lie():
    data = np.frombuffer(b"ab" * 200_000 + b" xyz ab xyz", dtype=np.uint8)
    starts, ends = np.array([0, 399_998, 400_001, 400_005, 400_008]), np.array([2, 400_000, 400_004, 400_007, 400_011])
    a, b, x, c, y = tb.span_hashes(data, starts, ends, tb.byte_weights(1)).tolist()
    assert a == b == c and x == y and a != x


def test_short_texts_form_one_shingle():
    for _, _, data, offsets in tb.slices(pa.array(["a b", "a b c", "", "a b c a b c", "A B"])):
        starts, ends, first = tb.words(data, offsets)
        sets = list(tb.distinct_shingles(tb.span_hashes(data, starts, ends, tb.byte_weights(1, lower=True)), first, 3))
    assert [len(s) for s in sets] == [1, 1, 0, 3, 1]
    assert sets[0] == sets[4] != sets[1] and sets[1][0] in sets[3]

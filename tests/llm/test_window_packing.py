"""Best-fit decreasing packing of tokenised documents."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import textbytes as tb
from tessera.llm import window_packing as wp
from tests.llm.cases import documents, odd_texts, prose


#: Parts of texts that a word-level tokenizer treats in special ways.
TRICKY = ["a", "B", "é", "É", "×", "e\u0301", "\u0301", "'s", "1", "²", "Σ", "İ", "I\u0307", ".", "-", "漢", " ", "\n", "\xa0", "\x1c", "\0", "<|endoftext|>", "<|EndOfText|>"]


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def _encoder() -> wp.WordEncoder:
    return wp.WordEncoder(Tokenizer.from_file(_vocabulary()))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_each_piece_goes_to_the_fullest_window_with_room(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    chosen, offset, filled = wp.best_fit_decreasing(lengths, 64)
    level: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [f for f in level if f + lengths[i] <= 64]
        assert offset[i] == (max(fitting) if fitting else 0)
        if chosen[i] == len(level):
            assert not fitting
            level.append(0)
        assert level[chosen[i]] == offset[i]
        level[chosen[i]] += int(lengths[i])
    assert level == filled.tolist()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=40), st.sampled_from([0.0, 0.05, 0.5]))
def test_windows_hold_every_token_once_with_little_padding(lengths, padding):
    rows = wp.pack_lengths(np.array(lengths), 64, padding)
    seen, filled = [set() for _ in lengths], {}
    for doc, start, length, window, offset in rows.tolist():
        assert length > 0 and filled.get(window, 0) == offset
        filled[window] = offset + length
        assert not seen[doc] & set(range(start, start + length))
        seen[doc] |= set(range(start, start + length))
    assert [len(s) for s in seen] == lengths
    assert sorted(filled) == list(range(len(filled)))
    assert all(64 * (1 - padding) <= f <= 64 or f.bit_count() == 1 for f in filled.values())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TRICKY), max_size=12).map("".join), max_size=8))
def test_word_by_word_encoding_equals_the_tokenizer(texts):
    encoder = _encoder()
    found = [encoder.encode(data, offsets) for _, _, data, offsets in tb.slices(pa.array(texts, pa.string()))]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [int(n) for _, counts in found for n in counts] == [len(w) for w in want]
    assert [int(i) for ids, _ in found for i in ids] == [i for w in want for i in w]


def test_pieces_hold_the_ids_of_whole_documents(spark):
    docs = documents(spark, [*odd_texts(), *((i, prose(i, 3 + i * 41 % 3000)) for i in range(100, 160))]).repartition(3)
    rows = wp.pack_windows(docs, _vocabulary(), shard_tokens=40_000).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(_vocabulary())
    want = sorted([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.select("text").collect())
    whole, windows = {}, {}
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, ids))
    once = {k: [i for _, ids in v for i in ids] for k, v in whole.items() if k[0] != 10}  # document 10 stands there three times
    assert all(len(ids) == n for (_, n), ids in once.items())
    assert {tuple(ids) for ids in once.values()} <= {tuple(w) for w in want} and len(once) >= 70
    assert sum(r.length for r in rows) == sum(map(len, want))
    for pieces in windows.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    assert wp.pack_windows(docs.limit(0), _vocabulary()).count() == 0

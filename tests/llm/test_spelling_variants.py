"""Spelling variants against comparing all words of small texts with each other."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from tessera.llm import spelling_variants as sv
from tests.llm.cases import documents, odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(u: str, v: str) -> bool:
    u, v = sorted((u, v), key=len)
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v, strict=True)) == 1
    return len(v) == len(u) + 1 and any(v[:i] + v[i + 1 :] == u for i in range(len(v)))


def compared(rows: list[tuple[int | None, str | None]], misspelt: int) -> list[tuple]:
    """Compare every word with every other."""
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % misspelt else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, n_near = {}, {}
    for w, n in words.items():
        others = [(-m, v) for v, m in words.items() if near(w, v)]
        n_near[w] = len(others)
        if others and -min(others)[0] >= 2 * n:
            forms[w] = min(others)[1]

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    return sorted((w, forms.get(w) or "", root(w), n, n_near[w], words.get(forms.get(w)) or 0) for w, n in words.items())


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(5)
    letters = "aabÉé÷"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 8))) for _ in range(250)] + ["a" * n for n in range(4, 12)]
    words += [w[:i] + rng.choice(letters) + w[i:] for w in words for i in range(len(w) + 1) if rng.random() < 0.3]
    words += ["Internationalisation", "internationalization", "internationalisations", "xinternationalisation", "a" * 90, "a" * 91]
    texts = [(i, " ".join(w if rng.random() < 0.5 else w.upper() for w in rng.choices(words, weights=[1 / (k % 50 + 1) for k in range(len(words))], k=400))) for i in range(60)]
    texts += [(None, "Internationalisation " * 9), *odd_texts()]
    docs = documents(spark, texts)
    for misspelt in (97, 5):
        found = sv.spelling_variants(docs, misspelt=misspelt).collect()
        assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == compared(texts, misspelt)


def test_checksums_of_spans():
    data = np.random.default_rng(1).integers(0, 256, 5000, dtype=np.uint8)
    starts = np.sort(np.random.default_rng(2).integers(0, 4000, 300))
    ends = starts + np.random.default_rng(3).integers(1, 100, 300)
    before = np.arange(300, dtype=np.uint32) * 7_000_001
    want = [zlib.crc32(data[a:b].tobytes(), c) for a, b, c in zip(starts.tolist(), ends.tolist(), before.tolist(), strict=True)]
    assert sv.continued_crc32(data, starts, ends, before).tolist() == want


def test_no_words_no_variants(spark):
    assert sv.spelling_variants(documents(spark, [(1, None), (2, "one two")])).count() == 0
    assert sv.spelling_variants(documents(spark, [(1, None)]).limit(0)).count() == 0

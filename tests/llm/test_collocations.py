"""Phrase mining against counting every phrase of small texts one by one."""

import random
import re
from collections import Counter

import pytest

from tessera.llm import collocations
from tests.llm.cases import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def strongest(rows: list[tuple[str | None, str | None]], top: int) -> list[tuple]:
    """Count all phrases directly."""
    found = []
    for lang in {lang or "und" for lang, _ in rows}:
        f: Counter = Counter()
        for _, text in (r for r in rows if (r[0] or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
                words = re.findall(r"[^\x20\x09]+", piece)
                f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("group_suffixes", [50, 100_000])
def test_phrases_equal_direct_counts(spark, group_suffixes):
    rng = random.Random(3)
    words = ["a", "B", "b", "été", "É", "x'y", "new", "york", "City", "漢字", "z\xa0z", "~"]
    rows = [(None, None), ("en", ""), ("und", "a b"), ("en", " \t."), ("fr", "new york " * 400)]
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for _ in range(rng.randint(1, 60)))
        rows += [(rng.choice(["en", "fr", None, "und"]), text)] * (1 + (i % 9 == 0))
    docs = documents(spark, [(i, t) for i, (_, t) in enumerate(rows)]).select("doc_id", "text").repartition(4)
    langs = spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id long, lang string")
    for top in (5, 2000):
        result = collocations.collocations(docs.join(langs, "doc_id"), top=top, group_suffixes=group_suffixes)
        assert sorted(map(tuple, result.collect())) == strongest(rows, top)


def test_no_rows_no_phrases(spark):
    assert collocations.collocations(documents(spark, [(1, "a")]).limit(0)).count() == 0

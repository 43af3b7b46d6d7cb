"""Near duplicates, repeated lines, embeddings and connected components against brute force."""

import hashlib
import random

import numpy as np
import pytest

from tessera.llm import embedding_duplicates, line_dedup, near_duplicates
from tessera.llm.components import connected_components
from tests.llm.cases import documents, odd_texts, prose


def lowest(edges, ids):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 300)
    edges = list(zip(ids[:100], ids[1:101])) + [(ids[150], i) for i in ids[151:250]] + [(5, 5)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {i for edge in edges[:-1] for i in edge}
    assert got == lowest(edges[:-1], linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


@pytest.mark.parametrize("task_shingles, task_sketches", [(2_000_000, 10_000), (4000, 6)])
def test_near_duplicates_match_comparing_all_pairs(spark, monkeypatch, task_shingles, task_sketches):
    """With small tasks the groups are dealt over several parts and meet in the second round."""
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", task_shingles)
    monkeypatch.setattr(near_duplicates, "TASK_SKETCHES", task_sketches)
    rng, texts = random.Random(3), odd_texts()
    for base in range(3):
        words = prose(base, 120).split()
        for copy in range(25):
            changed = list(words)
            for _ in range(rng.randint(0, 7)):
                changed[rng.randrange(len(changed))] = prose(rng.random(), 1)
            texts.append((100 + base * 50 + copy, " ".join(changed).upper() if copy % 7 == 0 else " ".join(changed)))
    found = near_duplicates.near_duplicate_groups(documents(spark, texts), words=3, threshold=0.85).collect()
    sets = {i: shingles(t, 3) for i, t in texts if i is not None}
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = lowest(edges, sets)
    assert len(found) == len(texts) and len(set(expected.values())) < len(sets) - 20
    for row in found:
        if row.doc_id is None:
            assert row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), expected[row.doc_id], expected[row.doc_id] == row.doc_id)


def test_pages_of_one_template_are_parted_by_their_sketches(spark):
    """Pages that share half of their text meet in some band, but hardly any of them goes on to be compared by its text."""
    template = prose(1, 150)
    pages = documents(spark, [(i, f"{template} {prose(1000 + i, 75)}") for i in range(150)])
    signed = near_duplicates.signatures(pages, 3, 0.85).withColumnsRenamed({"doc_id": "id", "n_shingles": "size"})
    buckets = near_duplicates.band_buckets(signed).cache()
    assert buckets.select("id").distinct().count() > 100
    assert near_duplicates.links_within(buckets, 10_000, 0.85).count() < 5


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 80)
    docs = documents(spark, [(3, text), (1, text), (2, text + " more"), (9, prose(2, 80)), (4, None)])
    left = near_duplicates.keep_one_per_group(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 4, 9]
    assert near_duplicates.keep_one_per_group(docs.limit(0)).count() == 0


def test_sketches_estimate_how_many_samples_differ():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 1 << 32, near_duplicates.SAMPLES, dtype=np.uint32)
    other = one.copy()
    other[:30] += 1
    a, b = near_duplicates.odd_sketches(np.stack([one, other]))
    differing = int(np.bitwise_count(a ^ b).sum())
    estimate = -near_duplicates.SKETCH_BITS / 4 * np.log(1 - 2 * differing / near_duplicates.SKETCH_BITS)
    assert abs(estimate - 30) < 8


def test_repeated_lines_stay_in_the_first_document_only(spark):
    shared = ["A line that many documents share", "  a LINE that many documents share\t", "short"]
    rng = random.Random(5)
    texts = odd_texts() + [(i, "\n".join([prose(i, 5), *rng.choices([*shared, "", prose(i % 4, 9)], k=6)])) for i in range(200, 240)]
    docs = documents(spark, [t for t in texts if t[0] is not None] + [(None, shared[0])])
    first = {}
    for i, text in sorted((i, t or "") for i, t in texts if i is not None):
        for line in text.split("\n"):
            first.setdefault(line.strip().lower(), i)
    expected = {
        i: "\n".join(x for x in t.split("\n") if len(x.strip()) < 10 or first[x.strip().lower()] == i) if t else t for i, t in texts if i is not None
    }
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    for row in left.collect():
        assert row.text == (shared[0] if row.doc_id is None else expected[row.doc_id])
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_digests_of_a_written_table(spark, tmp_path):
    documents(spark, [(1, "first line here\nx"), (2, "x\nFIRST line here\nlast"), (3, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in line_dedup.repeated_lines(spark, str(tmp_path)).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert rows == {1: (2, 0, digest("first line here\nx")), 2: (3, 1, digest("x\nlast")), 3: (1, 0, digest(""))}


@pytest.mark.parametrize("block", [1024, 8])
def test_embedding_links_match_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((4, 16))
    vectors = [(int(i), (centres[i % 4] + rng.standard_normal(16) * 0.3).astype(np.float32).tolist()) for i in range(60)]
    vectors += [(60 + i, vectors[0][1]) for i in range(12)]
    odd = [(90, None), (91, []), (92, [0.0] * 16), (93, [None] + [1.0] * 15), (94, [float("nan")] * 16), (95, [float("inf")] * 16), (96, [1.0, 0.5])]
    table = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors + odd], "vec_id long, embedding array<float>, label int, id string, links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates.near_duplicate_vectors(table).collect()}
    unit = np.array([v for _, v in vectors], dtype=float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    edges = [(a, b) for a, b in zip(*np.nonzero(close)) if a != b]
    component = lowest([(int(a), int(b)) for a, b in edges], range(72))
    expected = {i: (int(close[i].sum()) - 1, component[i], component[i] == i) for i in range(72)}
    assert found == expected | {i: (0, i, True) for i, _ in odd}
    assert embedding_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_rows_with_one_doc_id_lose_their_own_lines_only(spark):
    """Differing and equal rows under one doc_id; a line is cut from all later documents, never because of its number."""
    shared, keep = "a line that stands in several documents", "keep me, I am unique"
    texts = [(1, f"{shared}\nfirst"), (3, f"{shared}\n{keep} A"), (3, f"{keep} B\n{shared}"), (3, f"{keep} B\n{shared}"), (4, f"{keep} C"), (None, shared)]
    left = line_dedup.drop_repeated_lines(documents(spark, texts))
    want = [(1, f"{shared}\nfirst"), (3, f"{keep} A"), (3, f"{keep} B"), (3, f"{keep} B"), (4, f"{keep} C"), (None, shared)]
    assert sorted(((r.doc_id or 0, r.text) for r in left.collect())) == sorted((i or 0, t) for i, t in want)
    assert {(r.doc_id, r.n_dropped) for r in line_dedup.keep_bitmaps(documents(spark, texts)).collect()} == {(3, 1)}

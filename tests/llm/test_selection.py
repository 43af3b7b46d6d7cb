"""Quality rules, source mixing and packing."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import packing, quality_rules, source_mixing
from tests.llm.cases import documents, odd_texts, prose


def test_rule_counts_match_their_definitions(spark):
    texts = ["a b c a b c x", "one\ntwo\none\n\n\n one", "#a $b <c> é!", "w " * 5, None, ""]
    rows = quality_rules.rule_statistics(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(7, 7, 0, 0, 6), (4, 12, 0, 1, 0), (4, 9, 4, 0, 0), (5, 5, 0, 0, 5), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0)]


def test_junk_is_rejected_and_prose_kept(spark):
    """Trained on half of the made-up documents, tried on the other half."""
    good = [(100 + i, prose(i, 80 + i)) for i in range(200)]
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i, 90).split())) for i in range(40)]
    junk += [(2000 + i, " | ".join(f"{w}###" for w in prose(i, 90).split())) for i in range(40)]
    docs = documents(spark, good + junk + odd_texts()[:5])
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in good[::2] + junk[::2]] + [(None, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    left = quality_rules.keep_good_documents(docs, labels)
    kept = {r.doc_id for r in left.collect()}
    assert left.columns == docs.columns
    assert len(kept & {i for i, _ in good}) >= 197 and not kept & ({i for i, _ in junk} | {1, 2, 3, 4})
    unlabelled = {r.doc_id for r in quality_rules.keep_good_documents(docs, labels.limit(0)).collect()}
    assert {i for i, _ in good} <= unlabelled
    assert quality_rules.keep_good_documents(docs.limit(0), labels).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=12), st.floats(0, 1), st.sampled_from([16, 65536]))
def test_fitted_counts_come_as_near_as_any_subset(lengths, part, exact):
    sizes, counts = np.array(list(lengths)), np.array(list(lengths.values()))
    budget = int(part * (sizes * counts).sum())
    taken = source_mixing.fit_counts(sizes, counts, budget, exact)
    assert (taken >= 0).all() and (taken <= counts).all() and (taken * sizes).sum() <= budget
    if exact == 65536:
        reachable = {0}
        for size, count in lengths.items():
            reachable = {r + k * size for r in reachable for k in range(count + 1)}
        assert (taken * sizes).sum() == max(r for r in reachable if r <= budget)


def test_mix_meets_capped_targets(spark):
    texts = [(i, prose(i, 1 + i * 7 % 90)) for i in range(400)] + [(900, None), (901, " ")]
    docs = documents(spark, texts, ["a", "a", "a", "b", None])
    counts = source_mixing.mix_counts(docs).join(docs.select("doc_id", "source"), "doc_id")
    per_source = counts.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    sizes, targets = {r.source: r.size for r in per_source}, {r.source: r.target for r in per_source}
    total = sum(sizes.values())
    # weights 5, 2 and 1 in the order a, b, null; b and null reach twice their size at most
    level = 1.5 * total / 8
    expected = {s: min(2 * sizes[s], w * level) for s, w in zip(("a", "b", None), (5, 2, 1))}
    assert sum(targets.values()) == pytest.approx(1.5 * total) and all(targets[s] >= expected[s] - 1e-6 for s in targets)
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 2 * r.size + 1e-6 for r in per_source)
    assert {r.copies for r in counts.collect()} <= {0, 1, 2}
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == counts.agg(F.sum("copies")).first()[0]
    assert sorted(source_mixing.mix_counts(docs).collect()) == sorted(source_mixing.mix_counts(docs.repartition(3)).collect())
    assert source_mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_takes_each_row_by_its_own_count(spark):
    """Documents without a doc_id and with repeated ones, up to the target of their source."""
    texts = [(None if i % 3 == 0 else i % 40, prose(i, 1 + i * 7 % 90)) for i in range(400)]
    docs = documents(spark, texts, ["a", "a", "b", "b", None])
    targets = {r.source: r.target for r in source_mixing.source_targets(source_mixing.word_sizes(docs), (5, 2, 1), 1.5, 2).collect()}
    mixed = source_mixing.mix_documents(docs)
    taken = {r.source: r.words for r in source_mixing.word_sizes(mixed).groupBy("source").agg(F.sum("size").alias("words")).collect()}
    assert taken.keys() == targets.keys() and all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert mixed.where("doc_id is null").count() > 0 and set(mixed.collect()) <= set(docs.collect())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_never_overfills(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    sequence, position, capacity = packing.best_fit(lengths, (16, 32, 64))
    for s in range(len(capacity)):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(position[own])]
        assert (np.cumsum(lengths[own]) - lengths[own] == position[own]).all()
        assert capacity[s] == min(c for c in (16, 32, 64) if c >= lengths[own].sum())


def test_every_word_is_packed_once(spark):
    lengths = [(i, i * 37 % 900) for i in range(300)] + [(1000, 20_000), (1001, None), (5, 185), (None, 12)]
    packed = packing.pack_sequences(spark.createDataFrame(lengths, "doc_id long, length long"), shard_rows=100)
    words = {}
    for r in packed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + r.length
        assert (r.sequence_id is None) == (r.length == 0)
    assert words == {i: (n or 0) + (185 if i == 5 else 0) for i, n in lengths}
    filled = packed.where("length > 0").groupBy("sequence_id").agg(F.sum("length").alias("n"), F.first("capacity").alias("size")).toPandas()
    assert (filled.n <= filled["size"]).all() and filled.n.sum() / filled["size"].sum() > 0.95
    assert packing.pack_sequences(spark.createDataFrame([], "doc_id long, length long")).count() == 0

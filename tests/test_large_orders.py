"""Running totals in slices, span overlaps and row comparison against direct computations."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.compare import row_differences
from tessera.operators.overlaps import concurrent_spans
from tessera.operators.slices import trailing_totals
from tessera.plans.event_props import leaves
from tessera.plans.orders import value_ranks


def test_trailing_totals_over_any_slices(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randint(-50, 50), rng.randint(0, 9)) for _ in range(400)]
    want = {(k, t): sum(n for q, u, n in rows if q == k and t - 7 <= u <= t) for k, t, _ in rows}
    frame = spark.createDataFrame(rows, "k string, t long, n long")
    for width in (1, 10, 1000):
        found = trailing_totals(frame, ["k"], "t", 7, ["n"], width).collect()
        assert {(r.k, r.t): r.n for r in found} == want and len(found) == len(want)


def test_ranks_with_ties_and_nulls(spark):
    rng = random.Random(2)
    values = [None if rng.random() < 0.1 else rng.choice([5.0, rng.randint(0, 40) / 4]) for _ in range(500)]
    known = [v for v in values if v is not None]
    frame = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    for slices in (2, 16):
        for r in value_ranks(frame, "v", slices).collect():
            lower = None if r.v is None else sum(k < r.v for k in known)
            assert (r.percentile_rank, r.decile) == ((None, None) if r.v is None else (lower / (len(known) - 1), 1 + 10 * lower // len(known)))
    assert value_ranks(frame.where("i = 0"), "v").first().percentile_rank == (None if values[0] is None else 0)
    assert value_ranks(frame.limit(0), "v").count() == 0


def test_overlaps_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    spans = []
    for owner in ["a", "b", "c", "d", None]:
        at = rng.randint(0, 20)
        while at < 600:
            end = at + rng.choice([0, 3, 10, 150])
            spans.append((owner, at, end))
            at = end + rng.randint(1, 40)
    frame = spark.createDataFrame(spans, "owner string, lo long, hi long")
    for width in (7, 1000):
        for r in concurrent_spans(frame, "owner", "lo", "hi", width).collect():
            met = [o for o, lo, hi in spans if o != r.owner and lo <= r.hi and hi >= r.lo]
            assert (r.others, r.owners) == (len(met), len(set(met)))


def test_differences_count_copies(spark):
    rng = random.Random(4)
    tables = [[(rng.choice([1, 2, None]), rng.choice(["x", None])) for _ in range(n)] for n in (30, 41)]
    left, right = (spark.createDataFrame(t, "a int, b string") for t in tables)
    counts = [Counter(t) for t in tables]
    want = {(*row, counts[0][row], counts[1][row]) for row in {*tables[0], *tables[1]} if counts[0][row] != counts[1][row]}
    assert {tuple(r) for r in row_differences(left, right).collect()} == want
    assert row_differences(left, left.repartition(3)).count() == 0
    assert row_differences(left, left.withColumn("b", F.lit("y")).limit(0)).count() == len(counts[0])


def test_leaves_of_json_texts():
    text = '{"a": {"b/~": [1], "c": {}, "": null}, "n": -1.50e2, "s": "\\u00e9", "t": true}'
    assert sorted(leaves(text)) == [
        ("/a/", "null", "null"), ("/a/b~1~0", "array", "[1]"), ("/a/c", "object", "{}"), ("/n", "number", "-1.50e2"), ("/s", "string", "é"), ("/t", "boolean", "true"),
    ]
    assert list(leaves(None)) == [(None, "missing", None)] and list(leaves(" 12 ")) == [("", "number", "12")]
    for text in ("", "{", "{} {}", "NaN", "{'a': 1}", "[1,]", "01"):
        assert list(leaves(text)) == [(None, "malformed", text)]

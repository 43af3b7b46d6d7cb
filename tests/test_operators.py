"""Aggregate, window, join and layout operators on small rows built here, including the
edge cases that break naive versions (ties, gaps, null and underscore keys, unlisted keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.aggregate import (
    deduplicate,
    duplicate_count,
    filtered_totals,
    key_conflicts,
    key_frequencies,
    null_profile,
    salted_sum,
)
from tessera.operators.joins import enrich, frequent_keys, has_at_most, salted_join
from tessera.operators.layout import materialized, partition_profile, write_clustered
from tessera.operators.windows import (
    period_change,
    rank_by_total,
    running_total,
    top_k,
    top_k_per_group,
    with_group_total,
)
from tessera.functions import exact_sum
from tessera.sources.generated import hot_key, modulo_key, range_table

# Made-up response times: levels in other spellings don't count, and a record may lack its server.
LOGS = [("cache", "ERROR", 30), ("cache", "DEBUG", 999), ("mail", "ERROR", 7), (None, "ERROR", 20), ("mail", "error", 500), ("cache", "ERROR", 11)]

# Made-up sales of three reps with unequal numbers of months and a gap.
SALES = [
    ("ina", "Coast", "2023-11", 10.0), ("ina", "Coast", "2023-12", 30.0), ("kim", "Hills", "2023-12", 8.0),
    ("jon", "Coast", "2023-11", 25.0), ("jon", "Coast", "2024-01", 5.0), ("jon", "Coast", "2024-02", 40.0),
]
SALES_SCHEMA = "employee_id string, region string, month string, sales_amount double"


def test_filtered_totals_largest_first(spark):
    logs = spark.createDataFrame(LOGS, "server string, level string, rt bigint")
    got = [tuple(r) for r in filtered_totals(logs, F.col("level") == "ERROR", "server", "rt", "total").collect()]
    assert got == [("cache", 41), (None, 20), ("mail", 7)]


def test_group_total_and_both_rank_grains(spark):
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    totals = {(r.employee_id): r.t for r in with_group_total(sales, ["region", "employee_id"], "sales_amount", "t").collect()}
    assert totals == {"ina": 40.0, "jon": 70.0, "kim": 8.0}
    entity = {r.employee_id: r.rk for r in rank_by_total(sales, "region", "employee_id", "sales_amount", "t", "rk").collect()}
    rows = {r.employee_id: r.rk for r in rank_by_total(sales, "region", "employee_id", "sales_amount", "t", "rk", grain="row").collect()}
    assert entity == {"jon": 1, "ina": 2, "kim": 1}
    assert rows == {"jon": 1, "ina": 4, "kim": 1}


def test_rank_ties_share_and_null_totals_rank_last(spark):
    rows = [("R", "a", 5.0), ("R", "b", 5.0), ("R", "c", 1.0), ("R", "d", None), ("R", "e", None)]
    df = spark.createDataFrame(rows, "g string, e string, v double")
    got = {r.e: r.rk for r in rank_by_total(df, "g", "e", "v", "t", "rk").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4}
    got_rows = {r.e: r.rk for r in rank_by_total(df, "g", "e", "v", "t", "rk", grain="row").collect()}
    assert got_rows == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4}


def test_period_change_and_running_total_skip_gaps(spark):
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    mom = {(r.employee_id, r.month): r.chg for r in period_change(sales, "employee_id", "month", "sales_amount", "prev", "chg").collect()}
    assert [mom[("ina", m)] for m in ["2023-11", "2023-12"]] == [None, 20.0]
    assert [mom[("jon", m)] for m in ["2023-11", "2024-01", "2024-02"]] == [None, -20.0, 35.0]
    gap = spark.createDataFrame([("E9", "2024-01", 1.0), ("E9", "2024-04", None), ("E9", "2024-05", 2.0)], "e string, m string, v double")
    changes = [r.chg for r in period_change(gap, "e", "m", "v", "prev", "chg").orderBy("m").collect()]
    assert changes == [None, None, None]
    run = [r.t for r in running_total(gap, "e", "m", "v", "t").orderBy("m").collect()]
    assert run == [1.0, 1.0, 3.0]


def test_top_k_orders_and_numbers(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 5.0), (None, 3.0)], "k string, v double")
    got = [(r.k, r.position) for r in top_k(df, [F.col("v").desc(), F.col("k").asc_nulls_first()], 3).collect()]
    assert got == [("c", 1), (None, 2), ("a", 3)]
    grouped = spark.createDataFrame([("g", "x", 1.0), ("g", "y", 2.0), ("h", "z", 1.0)], "g string, k string, v double")
    got = sorted((r.g, r.k, r.position) for r in top_k_per_group(grouped, "g", [F.col("v").desc()], 1).collect())
    assert got == [("g", "y", 1), ("h", "z", 1)]


def test_salted_sum_equals_plain_sum_for_awkward_keys(spark):
    rows = [("A_1", 1.5), ("A_2", 2.25), (None, 4.0), ("A-1", 8.0), ("A_1", 0.25)] * 50
    df = spark.createDataFrame(rows, "k string, v double")
    for buckets in (1, 3, 15):
        got = {r.k: r.total for r in salted_sum(df, "k", "v", buckets=buckets).collect()}
        assert got == {"A_1": 87.5, "A_2": 112.5, None: 200.0, "A-1": 400.0}


def test_salted_sum_on_the_skewed_range_table(spark):
    sales = range_table(
        spark,
        1_500_000,
        region=hot_key("REGION-WEST", 1_350_000, "REGION-", 4),
        revenue=lambda ids: (ids % 300 + 20).cast("double"),
    )
    freq = {r.region: r.row_count for r in key_frequencies(sales, "region").collect()}
    assert freq["REGION-WEST"] == 1_350_000 and freq["REGION-0"] == 37_500
    got = {r.region: r.total for r in salted_sum(sales, "region", "revenue", buckets=15).collect()}
    assert got == {
        "REGION-WEST": 228_825_000.0,
        "REGION-3": 6_412_500.0,
        "REGION-2": 6_375_000.0,
        "REGION-1": 6_337_500.0,
        "REGION-0": 6_300_000.0,
    }
    high = sales.filter(F.col("revenue") > 100)
    with materialized(high) as cached:
        stats = cached.agg(F.count(F.lit(1)), F.sum("revenue"), F.avg("revenue")).first()
    assert tuple(stats) == (1_095_000, 229_950_000.0, 210.0)


def test_key_frequencies_shares_sum_to_one(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    rows = key_frequencies(df, "k").collect()
    assert [r.row_count for r in rows] == [2, 1, 1]
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12


def test_duplicate_count_treats_null_keys_as_one(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert duplicate_count(df, "k").first()[0] == 2


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", None), ("n/a", "x"), (None, None)], "a string, b string")
    assert tuple(null_profile(df).first()) == (3, 1, 2)


def test_key_conflicts(spark):
    rows = [("p1", "c", "b1"), ("p1", "c", "b1"), ("p2", "c", "b1"), ("p2", "c", "b2"), ("p3", None, None), ("p4", "c", "b")]
    df = spark.createDataFrame(rows, "product string, category string, brand string")
    got = {r.product: (r.listings, r.distinct_listings, r.brand) for r in key_conflicts(df, "product", ["brand"]).collect()}
    assert got == {"p1": (2, 1, 1), "p2": (2, 2, 2)}


def test_enrich_inner_drops_and_left_keeps_unlisted(spark):
    facts = spark.createDataFrame([("North", 1), ("South", 2), ("West", 3), (None, 4)], "region string, v int")
    lookup = spark.createDataFrame([("North", "Okoro"), ("South", "Lindqvist"), ("South", "Mbeki")], "region string, m string")
    inner = sorted((r.region, r.v, r.m) for r in enrich(facts, lookup, "region").collect())
    assert inner == [("North", 1, "Okoro"), ("South", 2, "Lindqvist"), ("South", 2, "Mbeki")]
    left = enrich(facts, lookup, "region", how="left")
    assert left.columns[0] == "region" and left.count() == 5
    assert "BroadcastHashJoin" in left._jdf.queryExecution().executedPlan().toString()
    assert has_at_most(lookup, 3) and not has_at_most(lookup, 2)


def test_partition_profile_places_each_key_in_one_partition(spark):
    df = range_table(spark, 50_000, k=modulo_key(10))
    prof = partition_profile(df, 10, "k").collect()
    assert len(prof) == 10 and all(0 <= r.partition < 10 for r in prof)
    assert sorted(r.row_count for r in prof) == [5000] * 10
    assert df.repartition(10, "k").coalesce(5).rdd.getNumPartitions() == 5


def test_write_clustered_keeps_keys_whole(spark, scratch):
    import glob
    import os

    df = spark.range(2000).select((F.col("id") % 7).cast("string").alias("k"), F.col("id"))
    df = df.unionByName(spark.createDataFrame([(None, 9999)], "k string, id bigint"))
    path = os.path.join(scratch, "clustered")
    write_clustered(df, path, 3, "k")
    files = glob.glob(os.path.join(path, "*.parquet"))
    assert 1 <= len(files) <= 3
    back = spark.read.parquet(path).withColumn("f", F.input_file_name())
    assert back.groupBy("k").agg(F.count_distinct("f").alias("n")).filter("n > 1").count() == 0
    assert back.count() == 2001


def test_write_clustered_moves_equal_rows_side_by_side(spark, scratch):
    import glob
    import itertools
    import os

    import pyarrow.parquet as pq

    product = F.when(F.col("id") % 5 > 0, F.concat(F.lit("p"), F.col("id") % 5))
    df = spark.range(0, 2000, 1, 1).select((F.col("id") % 7).cast("string").alias("k"), product.alias("p"), "id")
    path = os.path.join(scratch, "grouped")
    write_clustered(df, path, 3, "k", group_by=["p"])
    rows = [[(r["k"], r["p"]) for r in pq.read_table(f).to_pylist()] for f in glob.glob(os.path.join(path, "*.parquet"))]
    assert sum(len(list(itertools.groupby(file))) for file in rows) == 7 * 5
    back = spark.read.parquet(path)
    assert back.count() == 2000 and back.exceptAll(df).isEmpty()


def test_deduplicate_with_and_without_order(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 2), (None, 5), ("b", 4)], "k string, v int")
    assert deduplicate(df, "k").count() == 3
    got = {r.k: r.v for r in deduplicate(df, "k", [F.col("v").desc()]).collect()}
    assert got == {"a": 3, None: 5, "b": 4}


def test_materialized_releases_even_when_a_consumer_fails(spark):
    from tessera.operators.quality import QualityGateError, require_min_rows

    df = range_table(spark, 100, k=modulo_key(3))
    with pytest.raises(QualityGateError):
        with materialized(df) as cached:
            assert cached.is_cached
            require_min_rows(cached, 1000)
    assert not df.is_cached


def test_checkpointed_keeps_rows_and_cuts_lineage(spark):
    from tessera.operators.layout import checkpointed

    df = range_table(spark, 1000, k=modulo_key(7)).groupBy("k").count()
    cut = checkpointed(spark, df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Aggregate" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_materialized_merges_near_empty_partitions(spark):
    df = range_table(spark, 1000, k=modulo_key(3)).repartition(50)
    with materialized(df, rows_per_partition=400) as held:
        assert held.rdd.getNumPartitions() == 3 and held.count() == 1000
    with materialized(df) as held:
        assert held.rdd.getNumPartitions() == 50


def test_money_sums_take_any_amount(spark):
    rows = [("a", 0.1), ("a", 0.2), ("a", None), ("b", 1e29), ("b", 1.5), ("c", float("nan")), ("c", 1.0), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    plain = df.groupBy("k").agg(exact_sum("v").alias("t"))
    for totals in (plain, salted_sum(df, "k", "v", "t", buckets=3).select("k", "t")):
        got = dict(map(tuple, totals.collect()))
        assert got["a"] == 0.3 and got["b"] == 1e29 and got["c"] != got["c"] and got["d"] is None


def test_salted_join_equals_the_plain_join(spark):
    """One key holds most rows, and null keys match nothing."""
    large = spark.createDataFrame([(1 if i % 3 else i % 40, i) for i in range(900)] + [(None, -1)], "k int, v int")
    other = spark.createDataFrame([(k, f"n{k}") for k in range(30)] + [(1, "again"), (None, "x")], "k int, name string")
    plain = sorted(map(tuple, large.join(other, "k").collect()))
    for buckets in (1, 15):
        assert sorted(map(tuple, salted_join(large, other, "k", buckets, share=0.1).collect())) == plain
    assert [r.k for r in frequent_keys(large, "k", 0.1).collect()] == [1]


def test_salted_left_join_keeps_rows_without_partner(spark):
    from tessera.operators.joins import salted_join

    large = spark.createDataFrame([(1, i) for i in range(20)] + [(2, 50), (3, 60), (None, 70), (None, 70)], "k int, v int")
    other = spark.createDataFrame([(1, 10), (2, 5), (2, 7), (None, 1)], "k int, w int")
    want = sorted([(1, i, 10 if i >= 10 else None) for i in range(20)] + [(2, 50, 5), (2, 50, 7), (3, 60, None), (None, 70, None), (None, 70, None)], key=str)
    got = salted_join(large, other, "k", 4, share=0.1, how="left", condition=F.col("w") <= F.col("v")).collect()
    assert sorted(map(tuple, got), key=str) == want


def test_write_ordered_spreads_a_frequent_value_over_files(spark, scratch):
    import os

    from tessera.operators.layout import write_ordered

    df = spark.range(40_000).select(F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") % 20 > 0, "").alias("k"), F.col("id"))
    path = os.path.join(scratch, "ordered")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_ordered(df, path, "k", "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    files = back.where("k = 'hot'").groupBy(F.input_file_name().alias("file")).agg(F.min("id").alias("low"), F.max("id").alias("high")).orderBy("low").collect()
    assert len(files) > 3 and all(a.high < b.low for a, b in zip(files, files[1:]))

"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import enrich
from tessera.operators.quality import net_spend
from tessera.plans import events, revenue, sales
from tests.conftest import data_root

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def test_gold_per_user_is_one_aggregate_without_a_join(spark, data_dir):
    silver = events.silver_from_raw(events.raw_events(spark, data_dir))
    plan = _plan(net_spend(silver))
    assert "Join" not in plan


def test_silver_dedup_combines_before_its_single_exchange(spark, data_dir):
    plan = _plan(events.silver_from_raw(events.raw_events(spark, data_dir)))
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan and "REPARTITION" not in plan


def test_enrich_broadcasts_only_a_small_lookup(spark, data_dir):
    facts = sales.rep_sales(spark, data_dir)
    lookup = sales.region_managers(spark, data_dir)
    assert "BroadcastExchange" in _plan(enrich(facts, lookup, "region"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastExchange" not in _plan(enrich(facts, lookup, "region", max_broadcast_rows=5))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(revenue.top_products_per_region(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_coalesce_adds_no_exchange(spark, data_dir):
    df = revenue.region_revenue(spark, data_dir).repartition(10, "region")
    assert _plan(df.coalesce(5)).count("Exchange") == 1


def test_salted_sum_keeps_salt_in_its_own_column(spark, data_dir):
    plan = _plan(revenue.salted_region_revenue(spark, data_dir))
    assert "xxhash64" in plan and "concat_ws" not in plan


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_partition_profile_is_taken_where_rows_sit(spark, data_set):
    profile = revenue.region_partition_profile(spark, os.path.join(data_root(), data_set))
    assert "REPARTITION" in _plan(profile)
    rows = profile.collect()
    bookings = revenue.region_revenue(spark, os.path.join(data_root(), data_set))
    assert sum(r.row_count for r in rows) == bookings.count() and all(0 <= r.partition < 10 for r in rows)
    assert len({r.region for r in rows}) == len(rows) == bookings.select("region").distinct().count()


def test_revenue_folder_has_at_most_five_files_with_regions_whole(spark, data_dir):
    written = revenue.write_revenue_by_region(spark, data_dir).withColumn("_file", F.input_file_name())
    assert written.select("_file").distinct().count() <= 5
    assert written.groupBy("region").agg(F.count_distinct("_file").alias("n")).filter("n > 1").count() == 0
    assert written.count() == revenue.region_revenue(spark, data_dir).count()


def test_skewed_bookings_are_not_shuffled_for_the_catalogue_join(spark, data_dir):
    plan = _plan(revenue.region_brand_revenue(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    # The only exchange is the one after the partial aggregate, above the join.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < join_at


def test_payments_of_one_unknown_booking_are_spread(spark, scratch):
    import tempfile

    from tessera.plans import payments
    from tessera.session import output_path

    data_dir = tempfile.mkdtemp(dir=scratch)
    # Made-up payments: most name a booking that does not exist, one names none.
    booking = F.when(F.col("id") == 0, None).when(F.col("id") < 100, F.col("id")).otherwise(7_000)
    time = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    paid = spark.range(5_000).select(F.col("id").alias("payment_id"), booking.alias("revenue_id"), F.lit(1.5).alias("amount"), F.lit("card").alias("method"), time.alias("paid_at"))
    booked = spark.range(1, 100).select(F.col("id").alias("revenue_id"), F.lit("r").alias("region"), F.lit("p").alias("product_id"), F.lit(2.0).alias("revenue"), time.alias("booked_at"))
    paid.write.parquet(os.path.join(data_dir, "revenue_payments.parquet"))
    booked.write.parquet(os.path.join(data_dir, "region_revenue.parquet"))
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in plain.items():
        spark.conf.set(key, value)
    try:
        payments.payment_reconciliation(spark, data_dir)
    finally:
        for key in plain:
            spark.conf.unset(key)
    unknown = spark.read.parquet(output_path(spark, "payment_reconciliation", "unknown_payments", data_dir))
    assert sorted(r.payment_id for r in unknown.collect()) == [0, *range(100, 5_000)]
    assert unknown.where("revenue_id = 7000").select(F.input_file_name()).distinct().count() > 2

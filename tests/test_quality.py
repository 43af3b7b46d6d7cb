"""Bronze / quarantine / silver / gold layers on small made-up event rows and on the tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators.quality import (
    QualityGateError,
    clean,
    land,
    net_spend,
    product_performance,
    quarantine,
    with_reason,
    with_typed,
)
from tessera.plans import events
from tessera.session import output_path
from tests.conftest import data_root

RAW_SCHEMA = "event_id string, user_id string, event_type string, product string, amount string, event_ts string"

# A made-up bookshop: a repeated row, an impossible date, a missing amount, a part refund and a view.
RAW = [
    ("K-20", "ana", "purchase", "atlas", "40.00", "2024-06-01 08:00:00"),
    ("K-21", "ana", "refund", "atlas", "15.50", "2024-06-02 08:00:00"),
    ("K-22", "bo", "purchase", "novel", "12.25", "2024-02-30 10:00:00"),
    ("K-20", "ana", "purchase", "atlas", "40.00", "2024-06-01 08:00:00"),
    ("K-23", "cy", "purchase", "novel", "12.25", "2024-06-03 19:30:00"),
    ("K-24", "cy", "purchase", "atlas", "38.00", "2024-06-04 07:10:00"),
    ("K-25", "bo", "view", "poems", "9.00", "2024-06-04 07:11:00"),
    ("K-26", "bo", "purchase", "poems", None, "2024-06-05 21:00:00"),
]
CATALOGUE = [("atlas", "Maps", "Meridian"), ("novel", "Fiction", "Quill"), ("poems", "Fiction", None)]
AT = dt.datetime(2024, 1, 16, 0, 0, 0)


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


def _checked(df):
    return with_reason(with_typed(df))


def test_quarantine_names_first_failing_rule(spark, raw):
    got = {(r.event_id, r.rejection_reason) for r in quarantine(_checked(raw), AT).collect()}
    assert got == {("K-22", "invalid_timestamp"), ("K-26", "null_amount")}


def test_silver_and_gold_of_the_small_feed(spark, raw):
    silver = clean(_checked(raw), AT)
    assert sorted(r.event_id for r in silver.collect()) == ["K-20", "K-21", "K-23", "K-24", "K-25"]
    users = {r.user_id: tuple(r)[1:] for r in net_spend(silver).collect()}
    assert users == {"ana": (40.0, 1, 15.5, 1, 24.5), "cy": (50.25, 2, 0.0, 0, 50.25)}
    products = sorted(tuple(r) for r in product_performance(silver).collect())
    assert products == [("atlas", 78.0, 2, 39.0), ("novel", 12.25, 1, 12.25)]


def test_validation_comes_before_dedup_and_survivor_is_fixed(spark):
    rows = [
        ("X1", "U1", "purchase", "p", "n/a", "2024-01-01 00:00:00"),  # invalid twin
        ("X1", "U1", "purchase", "p", "10.00", "2024-01-01 00:00:00"),  # valid twin
        ("X2", "U2", "purchase", "p", "5.00", "2024-01-02 00:00:00"),
        ("X2", "U9", "purchase", "p", "7.00", "2024-01-03 00:00:00"),  # greater amount wins
        (None, "U3", "purchase", "p", "1.00", "2024-01-02 00:00:00"),
        (None, "U4", "purchase", "p", "1.00", "2024-01-01 00:00:00"),  # earlier time wins
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    for parts in (1, 5):
        silver = {r.event_id: (r.user_id, r.amount) for r in clean(_checked(df.repartition(parts)), AT).collect()}
        assert silver == {"X1": ("U1", 10.0), "X2": ("U9", 7.0), None: ("U4", 1.0)}


def test_non_finite_and_non_positive_amounts_are_quarantined(spark):
    rows = [
        ("A", "U", "purchase", "p", "0.00", "2024-01-01 00:00:00"),
        ("B", "U", "purchase", "p", "NaN", "2024-01-01 00:00:00"),
        ("C", "U", "purchase", "p", "Infinity", "bad"),  # breaks two rules
        ("D", "U", "purchase", "p", "-Infinity", "2024-01-01 00:00:00"),
        ("E", "U", "purchase", "p", " 12.00 ", "2024-01-01 00:00:00"),
    ]
    got = {r.event_id: r.rejection_reason for r in quarantine(_checked(spark.createDataFrame(rows, RAW_SCHEMA)), AT).collect()}
    assert got == {"A": "non_positive_amount", "B": "non_finite_amount", "C": "invalid_timestamp", "D": "non_positive_amount"}


def test_refund_only_users_kept_only_on_request(spark):
    rows = [
        ("1", "U1", "purchase", "p", "10.00", "2024-01-01 00:00:00"),
        ("2", "U2", "refund", "p", "4.00", "2024-01-01 00:00:00"),
        ("3", "U3", "view", "p", "4.00", "2024-01-01 00:00:00"),
    ]
    silver = clean(_checked(spark.createDataFrame(rows, RAW_SCHEMA)), AT)
    assert [r.user_id for r in net_spend(silver).collect()] == ["U1"]
    every = {r.user_id: r.net_spend for r in net_spend(silver, include_refund_only=True).collect()}
    assert every == {"U1": 10.0, "U2": -4.0}


def test_bronze_time_is_one_value_across_reads(spark, raw):
    bronze = land(raw, "raw_events.parquet", "1.0.0")
    first = {r.ingested_at for r in bronze.collect()}
    second = {r.ingested_at for r in bronze.collect()}
    assert len(first) == 1 and first == second and bronze.count() == len(RAW)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_layers_account_for_every_raw_row(spark, data_set):
    audit = {r.measure: r.row_count for r in events.medallion_events(spark, os.path.join(data_root(), data_set)).collect()}
    quarantined = sum(v for k, v in audit.items() if k.startswith("quarantine_"))
    assert len(audit) == 10
    assert audit["bronze"] == quarantined + audit["duplicate"] + audit["silver"]


def test_gate_failure_writes_no_gold(spark, scratch):
    few = spark.createDataFrame(RAW[:3], RAW_SCHEMA)
    catalogue = spark.createDataFrame(CATALOGUE, "product string, category string, brand string")
    with pytest.raises(QualityGateError):
        events.run_medallion(spark, few, catalogue, "gate_check", "few")
    assert os.path.exists(output_path(spark, "gate_check", "silver", "few").replace("file:", ""))
    assert not os.path.exists(output_path(spark, "gate_check", "gold_users", "few").replace("file:", ""))


def test_outputs_of_different_inputs_stay_apart(spark):
    first = events.silver_events(spark, os.path.join(data_root(), "sf0.001"))
    rows = first.count()
    events.silver_events(spark, os.path.join(data_root(), "odd"))
    assert first.count() == rows
    again = events.silver_events(spark, os.path.join(data_root(), "sf0.001"))
    assert again.inputFiles()[0].rpartition("/")[0] == first.inputFiles()[0].rpartition("/")[0]


def test_silver_rerun_gives_same_rows(spark):
    data_dir = os.path.join(data_root(), "odd")
    cols = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]
    first = Counter(tuple(r) for r in events.silver_events(spark, data_dir).select(*cols).collect())
    second = Counter(tuple(r) for r in events.silver_events(spark, data_dir).select(*cols).collect())
    assert first == second


def test_silver_row_gate_reports(spark):
    row = events.silver_row_gate(spark, os.path.join(data_root(), "sf0.001")).first()
    assert row.passed and row.silver_rows >= 5


def test_enriched_left_keeps_every_silver_event(spark):
    data_dir = os.path.join(data_root(), "odd")
    silver_ids = events.silver_from_raw(events.raw_events(spark, data_dir)).select("event_id").distinct().count()
    left = events.enriched_silver_events_left(spark, data_dir)
    assert left.select("event_id").distinct().count() == silver_ids
    assert left.filter(F.col("category").isNull() & F.col("brand").isNull()).count() > 0


def test_silver_with_a_hot_null_id_combines_before_the_shuffle(spark):
    # Made-up feed where a third of the rows share one (null) event id.
    hot = [(None, f"U{i % 7}", "purchase", "p", f"{1 + i % 50}.00", "2024-01-01 00:00:00") for i in range(3000)]
    cold = [(f"E{i}", "U1", "purchase", "p", "5.00", "2024-01-02 00:00:00") for i in range(6000)]
    raw = spark.createDataFrame(hot + cold, RAW_SCHEMA).repartition(6)
    silver = events.silver_from_raw(raw, AT)
    best = silver.filter(F.col("event_id").isNull()).first()
    assert silver.count() == 6001 and best.amount == 50.0 and best.user_id == "U0"
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_min") > plan.index("Exchange")


def test_gate_jobs_fail_on_a_feed_with_too_few_valid_rows(spark, scratch):
    import tempfile

    data_dir = tempfile.mkdtemp(dir=scratch)
    # Made-up feed with two events, a repeat and two junk rows.
    spark.createDataFrame(RAW[:4] + [("E9", "U9", "purchase", "p", "n/a", "bad")], RAW_SCHEMA).write.parquet(
        os.path.join(data_dir, "raw_events.parquet")
    )
    spark.createDataFrame(CATALOGUE, "product string, category string, brand string").write.parquet(
        os.path.join(data_dir, "product_catalogue.parquet")
    )
    with pytest.raises(QualityGateError):
        events.silver_row_gate(spark, data_dir)
    with pytest.raises(QualityGateError):
        events.medallion_events(spark, data_dir)

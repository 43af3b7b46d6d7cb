"""Layer jobs whose rows carry the run's timestamp: every other column equals the SQL
restatement of the layer, and the timestamp is one value for the whole run."""

from __future__ import annotations

import os

import pytest

from tessera.plans import events
from tessera.plans.sql_fragments import SILVER_PREFIX
from tests.conftest import data_root
from tests.oracle import duckdb_over, rows_of_spark, rows_of_sql

RAW = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_bronze_is_the_raw_feed_with_metadata(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    bronze = events.bronze_events(spark, data_dir)
    assert rows_of_spark(bronze, RAW) == rows_of_sql(duckdb_over(data_dir), "SELECT * FROM raw_events")
    meta = bronze.select("ingested_at", "source_file", "pipeline_version").distinct().collect()
    assert len(meta) == 1 and meta[0].source_file == "raw_events.parquet" and meta[0].pipeline_version == "1.0.0"


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_quarantine_matches_sql(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    got = events.quarantined_events(spark, data_dir)
    sql = SILVER_PREFIX + " SELECT " + ", ".join(RAW) + ", rejection_reason FROM checked WHERE rejection_reason IS NOT NULL"
    assert rows_of_spark(got, RAW + ["rejection_reason"]) == rows_of_sql(duckdb_over(data_dir), sql)
    assert got.select("quarantined_at").distinct().count() == 1


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_silver_matches_sql(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    got = events.silver_events(spark, data_dir)
    cols = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]
    sql = SILVER_PREFIX + " SELECT * FROM silver"
    assert rows_of_spark(got, cols) == rows_of_sql(duckdb_over(data_dir), sql, cols)
    assert got.select("cleaned_at").distinct().count() == 1
    assert dict(got.dtypes)["event_ts"] == "timestamp_ntz"

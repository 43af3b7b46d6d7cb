"""Declared schemas (as DDL text) of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps raw text columns as text,
fails fast on drift, and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "raw_events": (
        "event_id string, user_id string, event_type string, product string, "
        "amount string, event_ts string"
    ),
    "server_logs": (
        "log_id bigint, server string, level string, logged_at string, "
        "received_at timestamp_ntz, response_time_ms bigint, message string"
    ),
    "region_revenue": (
        "revenue_id bigint, region string, product_id string, revenue double, "
        "booked_at timestamp_ntz"
    ),
    "revenue_payments": "payment_id bigint, revenue_id bigint, amount double, method string, paid_at timestamp_ntz",
    "txn_feed": "txn_id string, customer_id string, raw_description string",
    "rep_sales": "employee_id string, region string, month string, sales_amount double",
    "region_managers": "region string, regional_manager string",
    "product_catalogue": "product string, category string, brand string",
    "return_orders": (
        "order_id string, category string, customer_tier string, order_amount double, "
        "prior_returns bigint, returned bigint"
    ),
    "new_orders": (
        "order_id string, category string, customer_tier string, order_amount double, "
        "prior_returns bigint, returned bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

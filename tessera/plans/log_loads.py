"""Server logs loaded month by month into a stored daily summary.

Logs arrive by month but may tell of earlier days. A load therefore never rewrites the summary as a whole: it
stores its own share of each day that it touches, and a day is the sum of its shares. Each month has a folder of
its own, replaced when the month is loaded again, so a load can be repeated at any time.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import month_text, parse_strict_timestamp
from tessera.plans.logs import ERROR_LEVEL, server_logs
from tessera.session import output_path


def received_in(logs: DataFrame, month: str) -> DataFrame:
    """Records received in a month ('yyyy-MM'), as a range that file statistics can skip by."""
    start = _dt.date.fromisoformat(f"{month}-01")
    end = (start + _dt.timedelta(days=31)).replace(day=1)
    return logs.where(f"received_at >= TIMESTAMP_NTZ'{start}' AND received_at < TIMESTAMP_NTZ'{end}'")


def load_month(logs: DataFrame, month: str, root: str) -> None:
    """Store a month's share of every day's figures, and the records whose ``logged_at`` can't be read.

    Re-sent copies of a record count once. Both outputs replace those of an earlier load of the month.
    """
    day = F.to_date(parse_strict_timestamp("logged_at"))
    batch = received_in(logs, month)
    records = batch.select("log_id", "level", "response_time_ms", day.alias("day")).where("day IS NOT NULL").distinct()
    shares = records.groupBy("day").agg(
        F.count(F.lit(1)).alias("record_count"), F.count(F.when(F.col("level") == ERROR_LEVEL, 1)).alias("error_count"),
        F.sum("response_time_ms").alias("total_response_time_ms"),
    )
    shares.withColumn("batch", F.lit(month)).write.mode("overwrite").parquet(posixpath.join(root, "days", month))
    unread = batch.where(day.isNull()).distinct()
    unread.withColumn("batch", F.lit(month)).write.mode("overwrite").parquet(posixpath.join(root, "quarantine", month))


def stored(spark: SparkSession, root: str, table: str, months: list[str]) -> DataFrame:
    """What the loads of ``months`` stored in one of their tables ('days' or 'quarantine')."""
    return spark.read.parquet(*[posixpath.join(root, table, month) for month in months])


def daily_summary(shares: DataFrame) -> DataFrame:
    """One row per day from the shares of all loads, with the first and last load that touched it."""
    return shares.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("record_count", "error_count", "total_response_time_ms")],
        F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"),
    )


def monthly_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months of server logs, earliest first, and return the daily summary."""
    logs, root = server_logs(spark, data_dir), output_path(spark, "monthly_log_load", "loads", data_dir)
    received = logs.select(month_text("received_at").alias("month")).where("month IS NOT NULL").distinct()
    months = sorted(row.month for row in received.collect()) or ["1970-01"]  # an empty table makes one empty load
    for month in months:
        load_month(logs, month, root)
    return daily_summary(stored(spark, root, "days", months))


MONTHLY_LOG_LOAD_SQL = """
WITH u AS (SELECT DISTINCT log_id, level, response_time_ms, strftime(received_at, '%Y-%m') AS batch, logged_at FROM server_logs),
d AS (SELECT *, CAST(try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM u
      WHERE regexp_full_match(logged_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}'))
SELECT day, count(*) AS record_count, count(*) FILTER (level = 'ERROR') AS error_count,
       CAST(sum(response_time_ms) AS BIGINT) AS total_response_time_ms, min(batch) AS first_batch, max(batch) AS last_batch
FROM d WHERE day IS NOT NULL GROUP BY day
"""

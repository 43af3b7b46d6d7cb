"""Jobs over payments received on revenue bookings, where one booking collects most payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import exact_sum
from tessera.operators.joins import salted_join
from tessera.operators.layout import write_table
from tessera.plans.revenue import SALT_BUCKETS, region_revenue
from tessera.plans.sql_fragments import money
from tessera.session import output_path
from tessera.sources import read_table


def revenue_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments table with its declared schema."""
    return read_table(spark, data_dir, "revenue_payments")


def salted_skew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments joined to their bookings, the payments of a frequent booking spread over salts."""
    payments = revenue_payments(spark, data_dir).select("revenue_id", "payment_id", "amount", "paid_at")
    bookings = region_revenue(spark, data_dir).select("revenue_id", "region", "product_id", "revenue")
    return salted_join(payments, bookings, "revenue_id", buckets=SALT_BUCKETS).select(
        "payment_id", "revenue_id", "amount", "paid_at", "region", "product_id", "revenue"
    )


SALTED_SKEW_JOIN_SQL = """
SELECT p.payment_id, p.revenue_id, p.amount, p.paid_at, b.region, b.product_id, b.revenue
FROM revenue_payments p JOIN region_revenue b ON p.revenue_id = b.revenue_id
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed, paid and open amount per booking; payments that name no booking are also written, unchanged,
    to a quarantine table. Payments are summed per booking before they meet the bookings; the search for unknown bookings
    spreads the payments of a frequent one."""
    payments, bookings = revenue_payments(spark, data_dir), region_revenue(spark, data_dir)
    paid = payments.groupBy("revenue_id").agg(F.count(F.lit(1)).alias("payments"), exact_sum("amount").alias("paid"))
    booked = bookings.select("revenue_id", "region", F.col("revenue").alias("billed"), F.lit(True).alias("known"))
    status = F.when(F.col("known").isNull(), "unknown_booking").when(F.col("payments").isNull(), "unpaid").otherwise("matched")
    total = F.coalesce("paid", F.lit(0.0))
    result = booked.join(paid, "revenue_id", "full").select(
        "revenue_id", status.alias("status"), "region", "billed", F.coalesce("payments", F.lit(0)).alias("payments"),
        total.alias("paid"), F.round(F.col("billed") - total, 2).alias("open_amount"),
    )
    unknown = salted_join(payments, bookings.select("revenue_id"), "revenue_id", buckets=SALT_BUCKETS, how="left_anti").select(payments.columns)
    write_table(unknown, output_path(spark, "payment_reconciliation", "unknown_payments", data_dir))
    return write_table(result, output_path(spark, "payment_reconciliation", "reconciliation", data_dir))


PAYMENT_RECONCILIATION_SQL = f"""
WITH paid AS (SELECT revenue_id, count(*) AS payments, {money('amount')} AS paid FROM revenue_payments GROUP BY revenue_id)
SELECT coalesce(b.revenue_id, p.revenue_id) AS revenue_id,
  CASE WHEN b.revenue_id IS NULL THEN 'unknown_booking' WHEN p.payments IS NULL THEN 'unpaid' ELSE 'matched' END AS status,
  b.region, b.revenue AS billed, coalesce(p.payments, 0) AS payments, coalesce(p.paid, 0) AS paid,
  round(b.revenue - coalesce(p.paid, 0), 2) AS open_amount
FROM region_revenue b FULL JOIN paid p ON b.revenue_id = p.revenue_id
"""

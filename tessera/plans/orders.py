"""Jobs over the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.slices import quantile_slices, running_totals
from tessera.sources import read_table

RANK_SLICES = 64


def value_ranks(df: DataFrame, value: str, slices: int = RANK_SLICES) -> DataFrame:
    """``df`` with ``percentile_rank`` and ``decile`` of each row's value among all rows.

    Only counts per distinct value are ordered, in slices of about equal size. Rows with a null value have null ranks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_own"))
    counts = counts.withColumn("_piece", quantile_slices(counts, "_value", slices)).withColumn("_upto", F.col("_own"))
    lower = running_totals(counts, [], "_piece", ["_value"], ["_upto"]).select("_value", (F.col("_upto") - F.col("_own")).alias("_lower"))
    rows = df.agg(F.count(value).alias("_rows"))
    share = F.when(F.col("_rows") == 1, 0.0).otherwise(F.try_divide("_lower", F.col("_rows") - 1))
    ranked = df.join(lower, F.col(value) == F.col("_value"), "left").join(F.broadcast(rows))  # one row with the total
    return ranked.select(
        *df.columns, F.when(F.col("_lower").isNotNull(), share).alias("percentile_rank"),
        (1 + F.floor(F.try_divide(10 * F.col("_lower"), F.col("_rows")))).cast("int").alias("decile"),
    )


def order_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile rank and decile of every order by its price among all orders."""
    return value_ranks(read_table(spark, data_dir, "orders").select("o_orderkey", "o_totalprice"), "o_totalprice")


ORDER_PRICE_RANKS_SQL = """
WITH r AS (SELECT *, rank() OVER (ORDER BY o_totalprice) - 1 AS b, count(*) OVER () AS n FROM orders WHERE o_totalprice IS NOT NULL)
SELECT o_orderkey, o_totalprice, CASE WHEN n = 1 THEN 0 ELSE b / (n - 1) END AS percentile_rank, CAST(1 + 10 * b // n AS INTEGER) AS decile FROM r
UNION ALL SELECT o_orderkey, o_totalprice, NULL, NULL FROM orders WHERE o_totalprice IS NULL
"""

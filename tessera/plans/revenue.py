"""Jobs over revenue bookings by region, where one region holds about 90% of the rows:
skew profiles, partition layout, clustered writes, salted and plain totals, top products and
day-over-day change, and enrichment with the product catalogue.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import MONEY, exact_sum
from tessera.operators.aggregate import key_frequencies, salted_sum
from tessera.operators.joins import enrich
from tessera.operators.layout import partition_profile, write_clustered
from tessera.operators.slices import trailing_totals
from tessera.operators.windows import period_change, top_k_per_group
from tessera.plans.sql_fragments import money
from tessera.session import output_path
from tessera.sources import read_table

PROFILE_PARTITIONS = 10
OUTPUT_FILES = 5
SALT_BUCKETS = 15
HIGH_REVENUE = 100
TOP_PRODUCTS = 5
TRAILING_DAYS = 7


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue bookings table with its declared schema."""
    return read_table(spark, data_dir, "region_revenue")


def region_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-partition bookings by region into ten partitions; rows per (partition, region)."""
    return partition_profile(region_revenue(spark, data_dir), PROFILE_PARTITIONS, "region").select(
        F.col("partition").cast("int"), "region", "row_count"
    )


def write_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bookings as Parquet in at most five files, each region whole in one file, and
    return the folder read back (every row unchanged).

    Bookings of one product are laid side by side where they are read, which makes them smaller to move. Nothing is
    sorted where they are written: the task writing the dominant region holds most of the table, and sorting it there
    would only add a spill-heavy external sort.
    """
    path = output_path(spark, "write_revenue_by_region", "revenue_by_region", data_dir)
    write_clustered(region_revenue(spark, data_dir), path, OUTPUT_FILES, "region", group_by=["product_id"])
    return spark.read.parquet(path)


WRITE_REVENUE_BY_REGION_SQL = "SELECT * FROM region_revenue"


def region_key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per region with their share of all rows, most frequent first."""
    return key_frequencies(region_revenue(spark, data_dir), "region")


REGION_KEY_FREQUENCIES_SQL = """
SELECT region, count(*) AS row_count, count(*) / (SELECT count(*) FROM region_revenue) AS share
FROM region_revenue GROUP BY region
"""


def salted_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region summed in two salted stages (15 buckets), largest first.

    Exact decimal partial sums make the result identical to a plain grouped sum.
    """
    totals = salted_sum(
        region_revenue(spark, data_dir).select("region", "revenue"),
        "region",
        "revenue",
        total_name="total_revenue",
        buckets=SALT_BUCKETS,
    )
    return totals.orderBy(F.col("total_revenue").desc_nulls_last())


SALTED_REGION_REVENUE_SQL = f"""
SELECT region, {money('revenue')} AS total_revenue FROM region_revenue GROUP BY region
"""


def high_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean revenue of bookings above 100, from one shared filtered scan.

    The three figures come from a single aggregate over the filtered rows, so the filter runs
    once (pushed into the Parquet scan) without caching anything.
    """
    kept = region_revenue(spark, data_dir).filter(F.col("revenue") > HIGH_REVENUE)
    return kept.agg(
        F.count(F.lit(1)).alias("row_count"),
        exact_sum("revenue").alias("total_revenue"),
        (exact_sum("revenue") / F.count("revenue")).alias("avg_revenue"),
    )


HIGH_REVENUE_STATS_SQL = f"""
SELECT count(*) AS row_count, {money('revenue')} AS total_revenue,
       {money('revenue')} / count(revenue) AS avg_revenue
FROM region_revenue WHERE revenue > 100
"""


def region_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per region, category and brand; the catalogue is broadcast (size-checked), so
    the skewed bookings are never shuffled for the join."""
    catalogue = read_table(spark, data_dir, "product_catalogue").withColumnRenamed(
        "product", "product_id"
    )
    matched = enrich(region_revenue(spark, data_dir), catalogue, "product_id")
    return matched.groupBy("region", "category", "brand").agg(
        F.count(F.lit(1)).alias("row_count"), exact_sum("revenue").alias("total_revenue")
    )


REGION_BRAND_REVENUE_SQL = f"""
SELECT r.region, c.category, c.brand, count(*) AS row_count, {money('r.revenue')} AS total_revenue
FROM region_revenue r JOIN product_catalogue c ON r.product_id = c.product
GROUP BY r.region, c.category, c.brand
"""


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest revenue in each region (ties by product id)."""
    totals = (
        region_revenue(spark, data_dir)
        .groupBy("region", "product_id")
        .agg(exact_sum("revenue").alias("total_revenue"))
        .filter(F.col("total_revenue").isNotNull())
    )
    order = [F.col("total_revenue").desc(), F.col("product_id").asc()]
    return top_k_per_group(totals, "region", order, TOP_PRODUCTS).select(
        "region", F.col("position").cast("int"), "product_id", "total_revenue"
    )


TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH t AS (SELECT region, product_id, {money('revenue')} AS total_revenue
           FROM region_revenue GROUP BY region, product_id)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, product_id)
                    AS INTEGER) AS position, product_id, total_revenue
FROM t WHERE total_revenue IS NOT NULL QUALIFY position <= 5
"""


def region_daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per region and its change from the region's previous day with bookings."""
    daily = (
        region_revenue(spark, data_dir)
        .groupBy("region", F.to_date("booked_at").alias("day"))
        .agg(exact_sum("revenue").alias("total_revenue"))
    )
    return period_change(daily, "region", "day", "total_revenue", "prev_total_revenue", "change")


REGION_DAILY_REVENUE_CHANGE_SQL = f"""
WITH d AS (SELECT region, CAST(booked_at AS DATE) AS day, {money('revenue')} AS total_revenue
           FROM region_revenue GROUP BY 1, 2)
SELECT region, day, total_revenue,
       lag(total_revenue) OVER (PARTITION BY region ORDER BY day) AS prev_total_revenue,
       total_revenue - lag(total_revenue) OVER (PARTITION BY region ORDER BY day) AS change
FROM d
"""


def booking_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and revenue of each booking's region in the seven days up to and including it."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("booked_at"))
    bookings = region_revenue(spark, data_dir).select("revenue_id", "region", "booked_at", "revenue", micros.alias("at"))
    measured = bookings.select(
        "region", "at", F.lit(1).cast("bigint").alias("trailing_bookings"), F.when(F.col("revenue").isNotNull(), 1).otherwise(0).cast("bigint").alias("priced"),
        F.coalesce(F.col("revenue").cast(MONEY), F.lit(0)).cast("decimal(28,10)").alias("total"),
    )
    day = 86_400_000_000
    totals = trailing_totals(measured, ["region"], "at", TRAILING_DAYS * day, ["trailing_bookings", "priced", "total"], slice_width=day)
    own = bookings.alias("b").join(totals.alias("t"), F.col("b.at").eqNullSafe(F.col("t.at")) & F.col("b.region").eqNullSafe(F.col("t.region")))
    revenue = F.when(F.col("priced") > 0, F.round(F.col("total"), 2).cast("double"))
    return own.select("revenue_id", "b.region", "booked_at", "trailing_bookings", revenue.alias("trailing_revenue"))


BOOKING_TRAILING_REVENUE_SQL = """
SELECT revenue_id, region, booked_at, count(*) OVER w AS trailing_bookings,
  CAST(round(sum(CAST(revenue AS DECIMAL(28,10))) OVER w, 2) AS DOUBLE) AS trailing_revenue
FROM region_revenue WINDOW w AS (PARTITION BY region ORDER BY booked_at RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW)
"""

"""Jobs over monthly sales per rep: leaderboards, month-over-month change, running totals,
manager enrichment and restatement checks.

Rows are aggregated to one row per rep (or rep and month) before any window, so windows sort
reps, not raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import exact_sum
from tessera.operators.aggregate import key_conflicts
from tessera.operators.joins import enrich
from tessera.operators.windows import (
    period_change,
    rank_by_total,
    running_total,
    top_k,
    with_group_total,
)
from tessera.plans.sql_fragments import money
from tessera.sources import read_table

TOP_REPS = 10


def rep_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly rep sales table with its declared schema."""
    return read_table(spark, data_dir, "rep_sales")


def region_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small region-to-manager lookup."""
    return read_table(spark, data_dir, "region_managers")


def monthly_rep_sales(sales: DataFrame) -> DataFrame:
    """One row per (employee_id, month): the sum of its non-null amounts (null if all null)."""
    return sales.groupBy("employee_id", "month").agg(exact_sum("sales_amount").alias("sales_amount"))


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reps ranked within each region by total sales; ties share a rank, null totals last."""
    return rank_by_total(
        rep_sales(spark, data_dir),
        "region",
        "employee_id",
        "sales_amount",
        total_name="employee_total",
        rank_name="rank_in_region",
    )


_PAIR_TOTALS = f"""
WITH t AS (SELECT region, employee_id, {money('sales_amount')} AS employee_total, count(*) AS n
           FROM rep_sales GROUP BY region, employee_id)"""

REP_LEADERBOARD_SQL = _PAIR_TOTALS + """
SELECT region, employee_id, employee_total,
       CAST(rank() OVER (PARTITION BY region ORDER BY employee_total DESC NULLS LAST) AS INTEGER)
         AS rank_in_region
FROM t
"""


def rep_leaderboard_row_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep ranking at monthly-row grain: a rank counts the rows of better reps, not the reps."""
    return rank_by_total(
        rep_sales(spark, data_dir),
        "region",
        "employee_id",
        "sales_amount",
        total_name="employee_total",
        rank_name="rank_in_region",
        grain="row",
    )


REP_LEADERBOARD_ROW_GRAIN_SQL = _PAIR_TOTALS + """
SELECT a.region, a.employee_id, a.employee_total,
       CAST(1 + coalesce((SELECT sum(b.n) FROM t b WHERE b.region = a.region AND
              (CASE WHEN a.employee_total IS NULL THEN b.employee_total IS NOT NULL
                    ELSE b.employee_total > a.employee_total END)), 0) AS INTEGER) AS rank_in_region
FROM t a
"""


def rep_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep's monthly sales and the change from the rep's previous month with rows."""
    monthly = monthly_rep_sales(rep_sales(spark, data_dir))
    return period_change(monthly, "employee_id", "month", "sales_amount", "prev_month_sales", "mom_change")


_MONTHLY = f"""
WITH m AS (SELECT employee_id, month, {money('sales_amount')} AS sales_amount
           FROM rep_sales GROUP BY employee_id, month)"""

REP_MONTH_OVER_MONTH_SQL = _MONTHLY + """
SELECT employee_id, month, sales_amount,
       lag(sales_amount) OVER (PARTITION BY employee_id ORDER BY month) AS prev_month_sales,
       sales_amount - lag(sales_amount) OVER (PARTITION BY employee_id ORDER BY month) AS mom_change
FROM m
"""


def rep_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rep's cumulative sales to date, month by month."""
    monthly = monthly_rep_sales(rep_sales(spark, data_dir))
    return running_total(monthly, "employee_id", "month", "sales_amount", "running_total")


REP_RUNNING_TOTAL_SQL = _MONTHLY + """
SELECT employee_id, month, sales_amount,
       CAST(sum(CAST(sales_amount AS DECIMAL(38,10))) OVER (PARTITION BY employee_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM m
"""


def rep_rows_with_employee_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its rep's total in that region attached."""
    return with_group_total(
        rep_sales(spark, data_dir), ["region", "employee_id"], "sales_amount", "employee_total"
    )


REP_ROWS_WITH_EMPLOYEE_TOTAL_SQL = _PAIR_TOTALS + """
SELECT s.employee_id, s.region, s.month, s.sales_amount, t.employee_total
FROM rep_sales s JOIN t ON s.region = t.region AND s.employee_id = t.employee_id
"""


def rep_sales_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with the regional manager (broadcast lookup); unmatched regions dropped."""
    return enrich(rep_sales(spark, data_dir), region_managers(spark, data_dir), "region")


REP_SALES_WITH_MANAGER_SQL = """
SELECT s.region, s.employee_id, s.month, s.sales_amount, m.regional_manager
FROM rep_sales s JOIN region_managers m ON s.region = m.region
"""


def rep_sales_with_manager_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with the regional manager, keeping rows whose region has none."""
    return enrich(rep_sales(spark, data_dir), region_managers(spark, data_dir), "region", how="left")


REP_SALES_WITH_MANAGER_LEFT_SQL = REP_SALES_WITH_MANAGER_SQL.replace(" JOIN ", " LEFT JOIN ")


def region_totals_with_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and rep head-count per region, one row per manager of the region."""
    totals = rep_sales(spark, data_dir).groupBy("region").agg(
        exact_sum("sales_amount").alias("total_sales"),
        F.count_distinct("employee_id").alias("rep_count"),
    )
    return enrich(totals, region_managers(spark, data_dir), "region", how="left").select(
        "region", "regional_manager", "total_sales", "rep_count"
    )


REGION_TOTALS_WITH_MANAGER_SQL = f"""
WITH t AS (SELECT region, {money('sales_amount')} AS total_sales,
                  count(DISTINCT employee_id) AS rep_count FROM rep_sales GROUP BY region)
SELECT t.region, m.regional_manager, t.total_sales, t.rep_count
FROM t LEFT JOIN region_managers m ON t.region = m.region
"""


def top_reps_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reps with the highest total sales across regions and months."""
    totals = (
        rep_sales(spark, data_dir)
        .groupBy("employee_id")
        .agg(exact_sum("sales_amount").alias("total_sales"))
        .filter(F.col("total_sales").isNotNull())
    )
    order = [F.col("total_sales").desc(), F.col("employee_id").asc()]
    return top_k(totals, order, TOP_REPS).select(
        F.col("position").cast("int"), "employee_id", "total_sales"
    )


TOP_REPS_OVERALL_SQL = f"""
WITH t AS (SELECT employee_id, {money('sales_amount')} AS total_sales FROM rep_sales GROUP BY employee_id)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, employee_id) AS INTEGER) AS position,
       employee_id, total_sales
FROM t WHERE total_sales IS NOT NULL QUALIFY position <= 10
"""


def rep_month_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rep, month) pairs reported more than once, with row counts and the amount spread."""
    conflicts = key_conflicts(rep_sales(spark, data_dir), ["employee_id", "month"], spread="sales_amount")
    return conflicts.select(
        "employee_id",
        "month",
        F.col("listings").alias("row_count"),
        F.col("distinct_listings").alias("distinct_rows"),
        "min_amount",
        "max_amount",
    )


REP_MONTH_CONFLICTS_SQL = """
WITH d AS (SELECT employee_id, month, region, sales_amount, count(*) AS n
           FROM rep_sales GROUP BY ALL)
SELECT employee_id, month, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       min(sales_amount) AS min_amount, max(sales_amount) AS max_amount
FROM d GROUP BY employee_id, month HAVING sum(n) >= 2
"""

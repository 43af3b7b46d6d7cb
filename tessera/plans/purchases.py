"""Jobs on how customers buy: buyers at every level of the catalogue, returns followed by another purchase, the way
from a view to a purchase, and products with buyers in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import money_parts, money_total, month_text
from tessera.operators.cooccurrence import shared_groups
from tessera.operators.joins import enrich
from tessera.operators.layout import write_table
from tessera.operators.windows import top_k_per_group
from tessera.plans.events import raw_events, silver_from_raw
from tessera.plans.sql_fragments import SILVER_PREFIX
from tessera.session import output_path
from tessera.sources import read_table

LEVELS = ["brand", "product", "month"]
REPURCHASE_HOURS = 720
RECOMMENDATIONS = 5


def buyer_counts(purchases: DataFrame) -> DataFrame:
    """Revenue and a mergeable count of buyers per brand, product and month.

    ``buyers`` is a sketch: those of any groups can be united and then tell the distinct buyers of all of them.
    """
    exact, large = money_parts("amount")
    return purchases.groupBy(*LEVELS).agg(
        F.sum(exact).alias("exact_revenue"), F.sum(large).alias("large_revenue"), F.hll_sketch_agg("user_id").alias("buyers")
    )


def level_subtotals(counts: DataFrame) -> DataFrame:
    """Totals of ``buyer_counts`` over every subset of brand, product and month, the empty one included."""
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in LEVELS])
    return counts.cube(*LEVELS).agg(
        named.alias("grouped_by"), money_total(F.sum("exact_revenue"), F.sum("large_revenue")).alias("revenue"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("approx_buyers"),
    ).select("grouped_by", *LEVELS, "revenue", "approx_buyers")


def buyer_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct buyers by brand, product and month with all subtotals.

    The finest level is written first; the subtotals, and any later ones, are formed from that table.
    """
    silver = silver_from_raw(raw_events(spark, data_dir)).where(F.col("event_type") == "purchase")
    listed = enrich(silver, read_table(spark, data_dir, "product_catalogue"), "product", "inner")
    counts = buyer_counts(listed.withColumn("month", month_text("event_ts")))
    return level_subtotals(write_table(counts, output_path(spark, "buyer_revenue_subtotals", "buyer_counts", data_dir)))


def repurchase_cycles(events: DataFrame, hours: int = REPURCHASE_HOURS) -> DataFrame:
    """Purchases that were refunded and followed by another purchase of the product within ``hours``.

    Between two purchases in a row lies a step; it can close a cycle if it holds a refund and is short enough. A
    purchase that closes a cycle opens none, so in a run of such steps the first, third, fifth and so on count.
    Events of one user and product are ordered by time and event_id, once for all windows; nothing else has to fit in
    one task.
    """
    own = Window.partitionBy("user_id", "product").orderBy("event_ts", F.col("event_id").asc_nulls_first())
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    bought = F.col("event_type") == "purchase"
    event = F.struct("event_ts", "event_id")
    # Only the first refund after a purchase matters, so a purchase is followed by that refund, if any, and the next purchase.
    steps = (
        events.where(F.col("event_type").isin("purchase", "refund") & F.col("user_id").isNotNull() & F.col("product").isNotNull())
        .withColumn("after", F.lag("event_type").over(own)).where(bought | (F.col("after") == "purchase"))
        .withColumns({"refunded": F.lead("event_type").over(own) == "refund", "refund": F.lead(event).over(own), "closed": F.lead(event, 2).over(own)})
        .where(bought)
    )
    in_time = F.col("closed.event_ts") <= F.col("event_ts") + F.expr(f"interval {hours} hours")
    runs = (
        steps.withColumn("fits", F.coalesce(F.col("refunded") & in_time, F.lit(False))).withColumn("step", F.row_number().over(own))
        .withColumn("place", F.col("step") - F.coalesce(F.max(F.when(~F.col("fits"), F.col("step"))).over(so_far), F.lit(0)))
    )
    return runs.where("fits and place % 2 = 1").select(
        "user_id", "product", F.col("event_id").alias("purchase_event_id"), F.col("event_ts").alias("purchase_ts"),
        F.col("refund.event_id").alias("refund_event_id"), F.col("refund.event_ts").alias("refund_ts"),
        F.col("closed.event_id").alias("repurchase_event_id"), F.col("closed.event_ts").alias("repurchase_ts"),
    )


def refund_repurchase_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought a product, had it refunded and bought it again within 30 days."""
    return repurchase_cycles(silver_from_raw(raw_events(spark, data_dir)))


def product_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: users who viewed it, then put it in the cart, then purchased it, each at or after the step before."""
    silver = silver_from_raw(raw_events(spark, data_dir)).where("user_id is not null and product is not null")
    when = lambda kind: F.when(F.col("event_type") == kind, F.col("event_ts"))
    viewed = F.min(when("view")).over(Window.partitionBy("user_id", "product"))
    users = (
        silver.where(F.col("event_type").isin("view", "add_to_cart", "purchase")).withColumn("viewed", viewed).where("viewed is not null")
        .groupBy("user_id", "product")
        .agg(F.min(F.when(F.col("event_ts") >= F.col("viewed"), when("add_to_cart"))).alias("carted"), F.max(when("purchase")).alias("purchased"))
    )
    count = lambda condition: F.count(F.when(condition, 1))
    return users.groupBy("product").agg(
        F.count(F.lit(1)).alias("viewers"), count(F.col("carted").isNotNull()).alias("carted"),
        count(F.col("purchased") >= F.col("carted")).alias("purchased"),
    ).withColumn("conversion", F.col("purchased") / F.col("viewers"))


PRODUCT_PURCHASE_FUNNEL_SQL = SILVER_PREFIX + """,
v AS (SELECT user_id, product, min(event_ts) AS viewed FROM silver WHERE event_type = 'view' AND user_id IS NOT NULL AND product IS NOT NULL GROUP BY ALL),
c AS (SELECT user_id, product, min(event_ts) AS carted FROM v JOIN silver s USING (user_id, product) WHERE event_type = 'add_to_cart' AND event_ts >= viewed GROUP BY ALL),
p AS (SELECT DISTINCT user_id, product FROM c JOIN silver s USING (user_id, product) WHERE event_type = 'purchase' AND event_ts >= carted)
SELECT v.product, count(*) AS viewers, count(c.user_id) AS carted, count(p.user_id) AS purchased, count(p.user_id) / count(*) AS conversion
FROM v LEFT JOIN c USING (user_id, product) LEFT JOIN p USING (user_id, product) GROUP BY v.product
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others that most of its buyers also bought."""
    silver = silver_from_raw(raw_events(spark, data_dir))
    bought = silver.where("event_type = 'purchase' AND user_id IS NOT NULL AND product IS NOT NULL").select("user_id", "product").distinct()
    bought = write_table(bought, output_path(spark, "products_bought_together", "buyers", data_dir))
    shared = shared_groups(bought, "user_id", "product").toDF("product", "other_product", "shared_buyers")
    best = top_k_per_group(shared, "product", [F.desc("shared_buyers"), F.asc("other_product")], RECOMMENDATIONS)
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    return best.join(buyers, "product").select(
        "product", "other_product", "position", "shared_buyers", "buyers", (F.col("shared_buyers") / F.col("buyers")).alias("share")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = SILVER_PREFIX + """,
b AS (SELECT DISTINCT user_id, product FROM silver WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product IS NOT NULL),
s AS (SELECT a.product, o.product AS other_product, count(*) AS shared_buyers FROM b a JOIN b o ON a.user_id = o.user_id AND a.product <> o.product GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY shared_buyers DESC, other_product) AS position FROM s)
SELECT product, other_product, position, shared_buyers, n.buyers, shared_buyers / n.buyers AS share
FROM r JOIN (SELECT product, count(*) AS buyers FROM b GROUP BY product) n USING (product) WHERE position <= 5
"""

"""Jobs over the raw purchase/refund event feed: profiling, the bronze / silver / gold
pipeline, enrichment with the product catalogue, and skew-aware per-user aggregates.

Every job reads ``raw_events`` with its declared all-text schema; jobs that publish a layer
write it under ``<output root>/<job>/<table>`` and return the table read back.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import exact_sum, is_finite, month_text
from tessera.operators.aggregate import (
    duplicate_count,
    key_conflicts,
    key_frequencies,
    null_profile,
    salted_sum,
)
from tessera.operators.joins import enrich
from tessera.operators.layout import write_table
from tessera.operators.quality import (
    REJECTION_REASONS,
    QualityGateError,
    clean,
    land,
    net_spend,
    product_performance as product_gold,
    quarantine,
    require_min_rows,
    with_reason,
    with_typed,
)
from tessera.operators.windows import period_change, rank_by_total
from tessera.plans.sql_fragments import SILVER_PREFIX, money
from tessera.session import output_path, run_timestamp
from tessera.sources import read_table

_log = logging.getLogger(__name__)

SOURCE_FILE = "raw_events.parquet"
PIPELINE_VERSION = "1.0.0"
MIN_SILVER_ROWS = 5
ENRICHED_COLUMNS = ["event_id", "user_id", "product", "category", "brand", "amount"]


# --------------------------------------------------------------------------- shared layers


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event feed with its declared all-text schema."""
    return read_table(spark, data_dir, "raw_events")


def checked_events(raw: DataFrame) -> DataFrame:
    """Raw rows with typed amount and time and the first failing rule (null when valid)."""
    return with_reason(with_typed(raw))


def silver_from_raw(raw: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Silver from raw rows: parse and validate where the rows are read, then keep one row
    per event id.

    The per-id choice is combined inside each map task before the shuffle, so even an id
    that holds a large share of the rows (all null ids count as one) reaches the shuffle as
    one row per task.
    """
    return clean(checked_events(raw), at or run_timestamp())


def enriched_events(silver: DataFrame, catalogue: DataFrame, how: str = "inner") -> DataFrame:
    """Silver events with catalogue ``category`` and ``brand`` (exact product match)."""
    return enrich(silver, catalogue, "product", how).select(*ENRICHED_COLUMNS)


# --------------------------------------------------------------------------- profiling


def raw_event_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the raw feed (empty strings and 'n/a' are not null)."""
    raw = raw_events(spark, data_dir)
    return null_profile(raw, raw.columns)


RAW_EVENT_NULL_PROFILE_SQL = """
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE event_id IS NULL) AS event_id_nulls,
  count(*) FILTER (WHERE user_id IS NULL) AS user_id_nulls,
  count(*) FILTER (WHERE event_type IS NULL) AS event_type_nulls,
  count(*) FILTER (WHERE product IS NULL) AS product_nulls,
  count(*) FILTER (WHERE amount IS NULL) AS amount_nulls,
  count(*) FILTER (WHERE event_ts IS NULL) AS event_ts_nulls
FROM raw_events
"""


def distinct_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with exact repeated rows removed (two nulls compare equal)."""
    return raw_events(spark, data_dir).distinct()


DISTINCT_RAW_EVENTS_SQL = "SELECT DISTINCT * FROM raw_events"


def typed_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with ``amount_value`` and ``event_time`` parsed beside the text; never fails."""
    return with_typed(raw_events(spark, data_dir))


TYPED_BRONZE_EVENTS_SQL = SILVER_PREFIX + """
SELECT event_id, user_id, event_type, product, amount, event_ts, amount_value, event_time
FROM typed
"""


def event_type_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and event type: rows, rows with a finite amount, and their total and mean.

    Rows with an unreadable time fall into a null day, which is dropped after aggregating
    (a filter before it would be pushed under the parsing and parse every row twice).
    """
    typed = with_typed(raw_events(spark, data_dir))
    finite = F.when(is_finite("amount_value"), F.col("amount_value"))
    daily = (
        typed.withColumn("_finite", finite)
        .groupBy(F.to_date("event_time").alias("day"), "event_type")
        .agg(
            F.count("event_time").alias("_dated"),
            F.count(F.lit(1)).alias("row_count"),
            F.count("_finite").alias("amount_count"),
            exact_sum("_finite").alias("total_amount"),
            (exact_sum("_finite") / F.count("_finite")).alias("avg_amount"),
        )
    )
    return daily.filter(F.col("_dated") > 0).drop("_dated")


EVENT_TYPE_DAILY_SUMMARY_SQL = SILVER_PREFIX + f"""
, finite AS (
  SELECT CAST(event_time AS DATE) AS day, event_type,
         CASE WHEN NOT isnan(amount_value) AND NOT isinf(amount_value) THEN amount_value END AS v
  FROM typed WHERE event_time IS NOT NULL)
SELECT day, event_type, count(*) AS row_count, count(v) AS amount_count,
       {money('v')} AS total_amount, {money('v')} / count(v) AS avg_amount
FROM finite GROUP BY day, event_type
"""


def user_key_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user and share of all rows, hottest first: finds keys that will skew joins."""
    return key_frequencies(raw_events(spark, data_dir), "user_id")


USER_KEY_FREQUENCIES_SQL = """
SELECT user_id, count(*) AS row_count, count(*) / (SELECT count(*) FROM raw_events) AS share
FROM raw_events GROUP BY user_id
"""

HEAVY_USER_SHARE = 0.01


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least 1% of all event rows, with their row counts and shares.

    Counts are exact: a grouped count is combined inside each map task, so even the reseller
    account that holds a tenth of the feed reaches the shuffle as one row per task. Rows with a
    null user count toward the total but are never reported.
    """
    raw = raw_events(spark, data_dir)
    total = raw.agg(F.count(F.lit(1))).scalar()
    counts = raw.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return counts.filter(F.col("_rows") >= total * HEAVY_USER_SHARE).select(
        "user_id",
        F.col("_rows").cast("double").alias("est_rows"),
        (F.col("_rows") / total).alias("est_share"),
    )


APPROX_HEAVY_USERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT count(*) AS total FROM raw_events)
SELECT user_id, CAST(n AS DOUBLE) AS est_rows, n / total AS est_share
FROM c, t WHERE n >= total * 0.01
"""


def approx_distinct_users_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct purchasing users per product (HyperLogLog++, ~2% relative error).

    The sketch is a fixed-size buffer merged across tasks, so the cost does not grow with the
    number of users per product the way an exact distinct count does.
    """
    raw = raw_events(spark, data_dir).filter(F.col("event_type") == "purchase")
    return raw.groupBy("product").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.approx_count_distinct("user_id", rsd=0.02).cast("double").alias("approx_users"),
    )


def catalogue_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed more than once in the catalogue, which would multiply enriched rows."""
    catalogue = read_table(spark, data_dir, "product_catalogue")
    return key_conflicts(catalogue, "product", distinct_values=["brand", "category"]).select(
        "product",
        "listings",
        "distinct_listings",
        F.col("brand").alias("brands"),
        F.col("category").alias("categories"),
    )


CATALOGUE_KEY_CONFLICTS_SQL = """
SELECT product, count(*) AS listings,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalogue c2
                              WHERE c2.product = c.product)) AS distinct_listings,
       count(DISTINCT brand) AS brands, count(DISTINCT category) AS categories
FROM product_catalogue c GROUP BY product HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- medallion layers


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed unchanged with ``ingested_at``, ``source_file`` and ``pipeline_version``."""
    bronze = land(raw_events(spark, data_dir), SOURCE_FILE, PIPELINE_VERSION, run_timestamp())
    return write_table(bronze, output_path(spark, "bronze_events", "bronze", data_dir))


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing validation with raw values, the first failing rule and ``quarantined_at``."""
    rejected = quarantine(checked_events(raw_events(spark, data_dir)), run_timestamp())
    return write_table(rejected, output_path(spark, "quarantined_events", "quarantine", data_dir))


def duplicate_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows that are extra copies of an event id already counted (validation first)."""
    checked = checked_events(raw_events(spark, data_dir))
    return duplicate_count(checked, "event_id", where=F.col("rejection_reason").isNull())


DUPLICATE_EVENT_COUNT_SQL = SILVER_PREFIX + """
SELECT CAST(count(*) - count(DISTINCT event_id)
            - max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS duplicate_rows
FROM checked WHERE rejection_reason IS NULL
"""


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed events, one per event id, with a fixed survivor so reruns agree."""
    silver = silver_from_raw(raw_events(spark, data_dir))
    return write_table(silver, output_path(spark, "silver_events", "silver", data_dir))


def silver_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality gate: reports the silver row count and fails the run below five rows."""
    silver = silver_from_raw(raw_events(spark, data_dir))
    rows = silver.count()
    passed = rows >= MIN_SILVER_ROWS
    _log.info("silver gate: %d rows, minimum %d, passed=%s", rows, MIN_SILVER_ROWS, passed)
    if not passed:
        raise QualityGateError(f"silver has {rows} rows, fewer than the required {MIN_SILVER_ROWS}")
    return spark.createDataFrame([(rows, passed)], "silver_rows bigint, passed boolean")


SILVER_ROW_GATE_SQL = SILVER_PREFIX + """
SELECT count(*) AS silver_rows, count(*) >= 5 AS passed FROM silver
"""


def user_net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold per user with a purchase: purchases, refunds and net spend, highest net first."""
    gold = net_spend(silver_from_raw(raw_events(spark, data_dir)))
    return write_table(gold, output_path(spark, "user_net_spend", "gold_users", data_dir)).orderBy(
        F.col("net_spend").desc()
    )


def _net_spend_sql(having: str) -> str:
    return SILVER_PREFIX + f"""
SELECT user_id,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(38,10))) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS total_purchases,
  count(*) FILTER (WHERE event_type = 'purchase' AND event_id IS NOT NULL) AS purchase_count,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(38,10))) FILTER (WHERE event_type = 'refund'), 0) AS DOUBLE) AS total_refunds,
  count(*) FILTER (WHERE event_type = 'refund' AND event_id IS NOT NULL) AS refund_count,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(38,10))) FILTER (WHERE event_type = 'purchase'), 0)
     - coalesce(sum(CAST(amount AS DECIMAL(38,10))) FILTER (WHERE event_type = 'refund'), 0) AS DOUBLE) AS net_spend
FROM silver WHERE event_type IN ('purchase', 'refund')
GROUP BY user_id HAVING {having}
"""


USER_NET_SPEND_SQL = _net_spend_sql("count(*) FILTER (WHERE event_type = 'purchase') > 0")


def user_net_spend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold per user including refund-only users, whose net spend is negative."""
    return net_spend(silver_from_raw(raw_events(spark, data_dir)), include_refund_only=True)


USER_NET_SPEND_ALL_USERS_SQL = _net_spend_sql("count(*) > 0")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold per product over purchases: revenue, order count and mean price, top revenue first."""
    gold = product_gold(silver_from_raw(raw_events(spark, data_dir)))
    return write_table(gold, output_path(spark, "product_performance", "gold_products", data_dir)).orderBy(
        F.col("total_revenue").desc()
    )


PRODUCT_PERFORMANCE_SQL = SILVER_PREFIX + f"""
SELECT product, {money('amount')} AS total_revenue, count(event_id) AS order_count,
       {money('amount')} / count(amount) AS avg_price
FROM silver WHERE event_type = 'purchase' GROUP BY product
"""


def enriched_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events (refunds included) with catalogue category and brand; unlisted dropped."""
    catalogue = read_table(spark, data_dir, "product_catalogue")
    enriched = enriched_events(silver_from_raw(raw_events(spark, data_dir)), catalogue)
    return write_table(enriched, output_path(spark, "enriched_silver_events", "enriched", data_dir))


ENRICHED_SILVER_EVENTS_SQL = SILVER_PREFIX + """
SELECT s.event_id, s.user_id, s.product, c.category, c.brand, s.amount
FROM silver s JOIN product_catalogue c ON s.product = c.product
"""


def enriched_silver_events_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events with category and brand, keeping events whose product is not listed."""
    catalogue = read_table(spark, data_dir, "product_catalogue")
    return enriched_events(silver_from_raw(raw_events(spark, data_dir)), catalogue, how="left")


ENRICHED_SILVER_EVENTS_LEFT_SQL = SILVER_PREFIX + """
SELECT s.event_id, s.user_id, s.product, c.category, c.brand, s.amount
FROM silver s LEFT JOIN product_catalogue c ON s.product = c.product
"""


def brand_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked within each brand by purchase revenue of enriched silver events."""
    catalogue = read_table(spark, data_dir, "product_catalogue")
    silver = silver_from_raw(raw_events(spark, data_dir)).filter(F.col("event_type") == "purchase")
    enriched = enriched_events(silver, catalogue)
    return rank_by_total(
        enriched, "brand", "product", "amount", total_name="total_revenue", rank_name="rank_in_brand"
    )


BRAND_LEADERBOARD_SQL = SILVER_PREFIX + f"""
, totals AS (
  SELECT c.brand, s.product, {money('s.amount')} AS total_revenue
  FROM silver s JOIN product_catalogue c ON s.product = c.product
  WHERE s.event_type = 'purchase' GROUP BY c.brand, s.product)
SELECT brand, product, total_revenue,
       CAST(rank() OVER (PARTITION BY brand ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_in_brand
FROM totals
"""


def category_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded over purchased amount per catalogue category of enriched silver events."""
    catalogue = read_table(spark, data_dir, "product_catalogue")
    silver = silver_from_raw(raw_events(spark, data_dir)).filter(
        F.col("event_type").isin("purchase", "refund")
    )
    enriched = enrich(silver, catalogue, "product")
    is_p, is_r = F.col("event_type") == "purchase", F.col("event_type") == "refund"
    total = lambda kind: F.coalesce(exact_sum(F.when(kind, F.col("amount"))), F.lit(0.0))
    sums = enriched.groupBy("category").agg(
        F.count_if(is_p).alias("purchase_count"),
        F.count_if(is_r).alias("refund_count"),
        total(is_p).alias("purchase_amount"),
        total(is_r).alias("refund_amount"),
    )
    return sums.withColumn(
        "refund_rate",
        F.when(F.col("purchase_amount") != 0, F.col("refund_amount") / F.col("purchase_amount")),
    )


CATEGORY_REFUND_RATE_SQL = SILVER_PREFIX + """
, sums AS (
  SELECT c.category,
    count(*) FILTER (WHERE s.event_type = 'purchase') AS purchase_count,
    count(*) FILTER (WHERE s.event_type = 'refund') AS refund_count,
    CAST(coalesce(sum(CAST(s.amount AS DECIMAL(38,10))) FILTER (WHERE s.event_type = 'purchase'), 0) AS DOUBLE) AS purchase_amount,
    CAST(coalesce(sum(CAST(s.amount AS DECIMAL(38,10))) FILTER (WHERE s.event_type = 'refund'), 0) AS DOUBLE) AS refund_amount
  FROM silver s JOIN product_catalogue c ON s.product = c.product
  WHERE s.event_type IN ('purchase', 'refund') GROUP BY c.category)
SELECT *, CASE WHEN purchase_amount <> 0 THEN refund_amount / purchase_amount END AS refund_rate FROM sums
"""


def user_monthly_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's monthly net spend and its change from the user's previous active month."""
    silver = silver_from_raw(raw_events(spark, data_dir)).filter(
        F.col("event_type").isin("purchase", "refund")
    )
    signed = F.when(F.col("event_type") == "purchase", F.col("amount")).otherwise(-F.col("amount"))
    monthly = silver.groupBy("user_id", month_text("event_ts").alias("month")).agg(
        exact_sum(signed).alias("net_spend")
    )
    return period_change(monthly, "user_id", "month", "net_spend", "prev_net_spend", "change")


USER_MONTHLY_NET_CHANGE_SQL = SILVER_PREFIX + f"""
, monthly AS (
  SELECT user_id, strftime(event_ts, '%Y-%m') AS month,
         {money("CASE WHEN event_type = 'purchase' THEN amount ELSE -amount END")} AS net_spend
  FROM silver WHERE event_type IN ('purchase', 'refund') GROUP BY user_id, month)
SELECT user_id, month, net_spend,
       lag(net_spend) OVER (PARTITION BY user_id ORDER BY month) AS prev_net_spend,
       net_spend - lag(net_spend) OVER (PARTITION BY user_id ORDER BY month) AS change
FROM monthly
"""


def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new buyers who purchase again in later months. Purchases are reduced to one row per
    user and month first, so a user with very many purchases weighs no more than others."""
    months = 12 * F.year("event_ts") + F.month("event_ts") - 1
    active = (
        silver_from_raw(raw_events(spark, data_dir)).where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
        .select("user_id", months.alias("month")).distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort", cohort).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", users).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        F.col("months_since").cast("int"), "active_users", "cohort_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


PURCHASE_COHORT_RETENTION_SQL = SILVER_PREFIX + """
, active AS (SELECT DISTINCT user_id, date_trunc('month', event_ts) AS month FROM silver WHERE event_type = 'purchase' AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_users
"""


def refund_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund with the latest earlier purchase of the same user and product, if there is one.

    Purchases and refunds of a user and product are put in time order together, and each refund
    takes the last purchase before it: one sort, and no pairs of refunds and purchases.
    """
    silver = silver_from_raw(raw_events(spark, data_dir))
    known = F.col("user_id").isNotNull() & F.col("product").isNotNull()
    is_refund = F.col("event_type") == "refund"
    events = silver.where(is_refund | (F.col("event_type") == "purchase") & known)
    purchase = F.when(~is_refund, F.struct("event_id", "amount", "event_ts"))
    # at the same time purchases come first, the greatest id last
    order = [F.col("event_ts"), is_refund, F.col("event_id").asc_nulls_first()]
    # refunds without a user or product have no purchase to find, so each stands alone
    alone = F.when(~known, F.col("event_id"))
    before = Window.partitionBy("user_id", "product", alone).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("found", F.last(purchase, ignorenulls=True).over(before)).where(is_refund).select(
        "event_id", "user_id", "product", F.col("amount").alias("refund_amount"), F.col("event_ts").alias("refund_ts"),
        F.col("found.event_id").alias("purchase_event_id"), F.col("found.amount").alias("purchase_amount"), F.col("found.event_ts").alias("purchase_ts"),
    )


REFUND_PURCHASE_MATCH_SQL = SILVER_PREFIX + """
, pairs AS (
  SELECT r.*, p.event_id AS purchase_event_id, p.amount AS purchase_amount, p.event_ts AS purchase_ts,
         row_number() OVER (PARTITION BY r.event_id ORDER BY p.event_ts DESC NULLS LAST, p.event_id DESC NULLS LAST) AS place
  FROM silver r LEFT JOIN silver p
    ON p.event_type = 'purchase' AND p.user_id = r.user_id AND p.product = r.product AND p.event_ts <= r.event_ts
  WHERE r.event_type = 'refund')
SELECT event_id, user_id, product, amount AS refund_amount, event_ts AS refund_ts, purchase_event_id, purchase_amount, purchase_ts
FROM pairs WHERE place = 1
"""

SALT_BUCKETS = 15


def salted_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase totals per user, summed in two salted stages so the hot reseller account is
    spread over many tasks; equal to a plain grouped sum whatever the bucket count."""
    silver = silver_from_raw(raw_events(spark, data_dir)).filter(F.col("event_type") == "purchase")
    totals = salted_sum(
        silver.select("user_id", "amount", "event_id"),
        "user_id",
        "amount",
        total_name="total_amount",
        buckets=SALT_BUCKETS,
        extra={"purchase_rows": F.count(F.lit(1))},
    )
    return totals.select("user_id", "purchase_rows", "total_amount")


SALTED_USER_SPEND_SQL = SILVER_PREFIX + f"""
SELECT user_id, count(*) AS purchase_rows, {money('amount')} AS total_amount
FROM silver WHERE event_type = 'purchase' GROUP BY user_id
"""


# --------------------------------------------------------------------------- whole run

AUDIT_SCHEMA = "measure string, row_count bigint"


def run_medallion(spark: SparkSession, raw: DataFrame, catalogue: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Bronze, quarantine, silver, gate, gold and enrichment in one run; returns the audit.

    Each layer is written once and read back, so later layers scan files instead of
    recomputing the chain (and survive lost executors). One run timestamp stamps every audit
    column. If silver has fewer than five rows the gate raises before any gold is written.
    A rerun of ``job`` over the same ``data_dir`` overwrites every output.
    """
    at = run_timestamp()
    bronze = write_table(land(raw, SOURCE_FILE, PIPELINE_VERSION, at), output_path(spark, job, "bronze", data_dir))
    checked = checked_events(bronze)
    rejected = write_table(quarantine(checked, at), output_path(spark, job, "quarantine", data_dir))
    silver = write_table(silver_from_raw(bronze, at), output_path(spark, job, "silver", data_dir))

    silver_rows = require_min_rows(silver, MIN_SILVER_ROWS)
    users = write_table(net_spend(silver), output_path(spark, job, "gold_users", data_dir))
    products = write_table(product_gold(silver), output_path(spark, job, "gold_products", data_dir))
    enriched = write_table(enriched_events(silver, catalogue), output_path(spark, job, "enriched", data_dir))

    by_reason = dict(rejected.groupBy("rejection_reason").count().collect())
    counts = [("bronze", bronze.count())]
    counts += [(f"quarantine_{r}", by_reason.get(r, 0)) for r in REJECTION_REASONS]
    counts += [
        ("duplicate", duplicate_count(checked, "event_id", where=F.col("rejection_reason").isNull()).first()[0]),
        ("silver", silver_rows),
        ("gold_users", users.count()),
        ("gold_products", products.count()),
        ("enriched", enriched.count()),
    ]
    return spark.createDataFrame(counts, AUDIT_SCHEMA)


def medallion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole bronze-to-gold run over the raw feed; the audit accounts for every raw row."""
    return run_medallion(
        spark,
        raw_events(spark, data_dir),
        read_table(spark, data_dir, "product_catalogue"),
        "medallion_events",
        data_dir,
    )


MEDALLION_EVENTS_SQL = SILVER_PREFIX + f"""
, reasons AS (SELECT * FROM (VALUES ('null_amount'), ('non_positive_amount'),
                                    ('invalid_timestamp'), ('non_finite_amount')) v(r)),
users AS ({USER_NET_SPEND_SQL.replace(SILVER_PREFIX, '').replace('FROM silver', 'FROM silver')}),
products AS (SELECT product FROM silver WHERE event_type = 'purchase' GROUP BY product)
SELECT 'bronze' AS measure, count(*) AS row_count FROM raw_events
UNION ALL
SELECT 'quarantine_' || r, (SELECT count(*) FROM checked WHERE rejection_reason = r) FROM reasons
UNION ALL
SELECT 'duplicate', (SELECT count(*) FROM checked WHERE rejection_reason IS NULL) - (SELECT count(*) FROM silver)
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold_users', count(*) FROM users
UNION ALL SELECT 'gold_products', count(*) FROM products
UNION ALL SELECT 'enriched', count(*) FROM silver s JOIN product_catalogue c ON s.product = c.product
"""

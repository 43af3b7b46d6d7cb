"""The event pipeline as streams: bronze landing, quarantine routing, and silver events kept
current by upsert, with incrementally maintained per-user and per-product gold.

Silver is a streaming aggregate: the best valid row per event id so far (greatest amount,
then smallest event time, user_id, event_type, product). Spark keeps that best row in its
state store, so a better copy arriving in any later micro-batch replaces the earlier one,
and nothing is dropped for lateness. Each micro-batch upserts the changed events into the
silver change log and writes gold deltas: the new survivors' contributions minus the
contributions of the survivors they replace. Summing the deltas gives exactly the gold of
the final silver.

The state also knows when an event id was first seen and when its best row arrived. Repeats that change
nothing are therefore not written, and only revised ids are looked up in the log, from the batch that
first brought one of them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import MONEY, money_parts
from tessera.operators.quality import quarantine
from tessera.plans.events import PIPELINE_VERSION, SOURCE_FILE, checked_events
from tessera.sources import SCHEMAS
from tessera.streaming.changelog import LatestByKey, SummedByKey
from tessera.streaming.common import locations, run_until_caught_up, table_location, table_stream

RAW_SCHEMA = SCHEMAS["raw_events"]
RAW_COLUMNS = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]
SILVER_SCHEMA = (
    "event_id string, user_id string, event_type string, product string, amount double, "
    "event_ts timestamp_ntz, cleaned_at timestamp"
)
#: Silver as logged: also when the id was first seen and when this row arrived, in microseconds.
SILVER_LOG_SCHEMA = f"{SILVER_SCHEMA}, known_since bigint, changed_at bigint"
SILVER_COLUMNS = ["event_id", "user_id", "event_type", "product", "amount", "event_ts", "cleaned_at"]
USER_DELTA_SCHEMA = (
    "user_id string, purchases decimal(38,10), large_purchases double, purchase_count bigint, "
    "refunds decimal(38,10), large_refunds double, refund_count bigint, purchase_rows bigint"
)
PRODUCT_DELTA_SCHEMA = "product string, revenue decimal(38,10), large_revenue double, order_count bigint, purchase_rows bigint"
BRONZE_SCHEMA = f"{RAW_SCHEMA}, ingested_at timestamp, source_file string, pipeline_version string"
QUARANTINE_SCHEMA = f"{RAW_SCHEMA}, rejection_reason string, quarantined_at timestamp"
AVAILABLE_NOW = {"availableNow": True}


def raw_event_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event table of ``data_dir`` as a file stream with the declared all-text schema."""
    return table_stream(spark, table_location(data_dir, "raw_events"), RAW_SCHEMA, max_files_per_trigger)


# --------------------------------------------------------------------------- bronze and quarantine


def start_bronze(raw: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every raw row unchanged, with the micro-batch time and source metadata."""
    landed = raw.select(
        *RAW_COLUMNS,
        F.current_timestamp().alias("ingested_at"),
        F.lit(SOURCE_FILE).alias("source_file"),
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
    )
    writer = landed.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(output)


def start_quarantine(raw: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append failing rows with their first failing rule and the micro-batch time."""
    rejected = quarantine(checked_events(raw)).withColumn("quarantined_at", F.current_timestamp())
    writer = rejected.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(output)


def stream_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event feed continuously as bronze; restartable without loss or duplicates."""
    output, checkpoint = locations(spark, "stream_bronze_events", data_dir)
    run_until_caught_up(start_bronze(raw_event_stream(spark, data_dir), output, checkpoint))
    return spark.read.schema(BRONZE_SCHEMA).parquet(output)


def stream_quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid streamed rows to a quarantine table with their first failing reason."""
    output, checkpoint = locations(spark, "stream_quarantine_events", data_dir)
    run_until_caught_up(start_quarantine(raw_event_stream(spark, data_dir), output, checkpoint))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(output)


# --------------------------------------------------------------------------- silver and gold


class SilverTables:
    """The upserted silver table and the gold delta logs of one silver stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.silver = LatestByKey(spark, posixpath.join(root, "silver"), ["event_id"], SILVER_LOG_SCHEMA)
        self.users = SummedByKey(spark, posixpath.join(root, "user_deltas"), ["user_id"], USER_DELTA_SCHEMA)
        self.products = SummedByKey(
            spark, posixpath.join(root, "product_deltas"), ["product"], PRODUCT_DELTA_SCHEMA
        )

    def silver_events(self) -> DataFrame:
        """The current silver table."""
        return self.silver.read().select(*SILVER_COLUMNS)

    def user_gold(self) -> DataFrame:
        """Per user with a purchase: purchases, refunds and net spend, highest net first."""
        sums = self.users.read(
            ["purchases", "large_purchases", "purchase_count", "refunds", "large_refunds", "refund_count", "purchase_rows"]
        )
        total = lambda exact, large: exact.cast("double") + large
        p, r, large_p, large_r = (F.col(c) for c in ("purchases", "refunds", "large_purchases", "large_refunds"))
        return (
            sums.filter(F.col("purchase_rows") > 0)
            .select(
                "user_id",
                total(p, large_p).alias("total_purchases"),
                "purchase_count",
                total(r, large_r).alias("total_refunds"),
                "refund_count",
                total(p - r, large_p - large_r).alias("net_spend"),
            )
            .orderBy(F.col("net_spend").desc())
        )

    def product_gold(self) -> DataFrame:
        """Per product over purchases: revenue, order count and mean price, top revenue first."""
        sums = self.products.read(["revenue", "large_revenue", "order_count", "purchase_rows"])
        revenue = F.col("revenue").cast("double") + F.col("large_revenue")
        return (
            sums.filter(F.col("purchase_rows") > 0)
            .select(
                "product",
                revenue.alias("total_revenue"),
                "order_count",
                (revenue / F.col("purchase_rows")).alias("avg_price"),
            )
            .orderBy(F.col("total_revenue").desc())
        )


def _amount_delta(amount: Column, name: str) -> list[Column]:
    """Columns ``<name>`` and ``large_<name>``: the exact and the oversized part of an amount, 0 if none."""
    exact, large = money_parts(amount)
    return [F.coalesce(exact, F.lit(0).cast(MONEY)).alias(name), F.coalesce(large, F.lit(0.0)).alias(f"large_{name}")]


def _user_contributions(rows: DataFrame, sign: int) -> DataFrame:
    is_p, is_r = F.col("event_type") == "purchase", F.col("event_type") == "refund"
    has_id = F.col("event_id").isNotNull()

    def amount(cond: Column, name: str) -> list[Column]:
        return _amount_delta(F.when(cond, F.col("amount") * sign), name)

    def count(cond: Column) -> Column:
        return F.when(cond, F.lit(sign)).otherwise(F.lit(0)).cast("bigint")

    return rows.filter(is_p | is_r).select(
        "user_id",
        *amount(is_p, "purchases"),
        count(is_p & has_id).alias("purchase_count"),
        *amount(is_r, "refunds"),
        count(is_r & has_id).alias("refund_count"),
        count(is_p).alias("purchase_rows"),
    )


def _product_contributions(rows: DataFrame, sign: int) -> DataFrame:
    purchases = rows.filter(F.col("event_type") == "purchase")
    return purchases.select(
        "product",
        *_amount_delta(F.col("amount") * sign, "revenue"),
        F.when(F.col("event_id").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("order_count"),
        F.lit(sign).cast("bigint").alias("purchase_rows"),
    )


def _deltas(new: DataFrame, old: DataFrame | None, contributions, key: str) -> DataFrame:
    both = contributions(new, 1)
    if old is not None:
        both = both.unionByName(contributions(old, -1))
    types = dict(both.dtypes)
    measures = [c for c in both.columns if c != key]
    return both.groupBy(key).agg(*[F.sum(m).cast(types[m]).alias(m) for m in measures])


def best_valid_events(raw: DataFrame) -> DataFrame:
    """Streaming aggregate: the best valid row of every event id that this micro-batch brought or improved.

    Rows are combined inside each task before the shuffle, so a hot id costs one row per task.
    """
    batch_time = F.unix_micros(F.current_timestamp())  # the same for all rows of a micro-batch, reruns included
    ordered = F.struct(
        (-F.col("amount_value")).alias("neg_amount"),
        F.col("event_time"),
        F.col("user_id"),
        F.col("event_type"),
        F.col("product"),
        F.col("arrived"),
    )
    valid = F.col("rejection_reason").isNull()
    checked = checked_events(raw).withColumn("arrived", batch_time)
    best = checked.groupBy("event_id").agg(
        F.min(F.when(valid, ordered)).alias("_best"), F.min(F.when(valid, F.col("arrived"))).alias("known_since")
    )
    return best.filter(F.col("_best.arrived") == batch_time)


def start_silver(
    raw: DataFrame, tables: SilverTables, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's changed events into silver and write the gold deltas."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        new = changed.select(
            "event_id",
            F.col("_best.user_id").alias("user_id"),
            F.col("_best.event_type").alias("event_type"),
            F.col("_best.product").alias("product"),
            (-F.col("_best.neg_amount")).alias("amount"),
            F.col("_best.event_time").alias("event_ts"),
            F.timestamp_micros("_best.arrived").alias("cleaned_at"),
            "known_since",
            F.col("_best.arrived").alias("changed_at"),
        )
        tables.silver.write_batch(new, batch_id)
        landed = tables.silver.changes().filter(F.col("batch_id") == batch_id).drop("batch_id")
        revised = landed.filter(F.col("known_since") < F.col("changed_at"))
        oldest = revised.agg(F.min("known_since")).first()[0]
        replaced = None
        if oldest is not None:
            replaced = tables.silver.read_keys(revised.select("event_id"), batch_id, F.col("changed_at") >= oldest)
        tables.users.write_batch(_deltas(landed, replaced, _user_contributions, "user_id"), batch_id)
        tables.products.write_batch(_deltas(landed, replaced, _product_contributions, "product"), batch_id)

    writer = best_valid_events(raw).writeStream.outputMode("update").foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start()


def _silver_run(spark: SparkSession, data_dir: str, job: str) -> SilverTables:
    """Run the silver stream of one job, which has an output and a checkpoint of its own."""
    output, checkpoint = locations(spark, job, data_dir)
    tables = SilverTables(spark, output)
    run_until_caught_up(start_silver(raw_event_stream(spark, data_dir), tables, checkpoint))
    return tables


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events kept current from the streamed feed, one per event id."""
    return _silver_run(spark, data_dir, "stream_silver_events").silver_events()


def stream_user_net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously updated gold per user over the streamed silver events."""
    return _silver_run(spark, data_dir, "stream_user_net_spend").user_gold()


def stream_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously updated gold per product over the streamed silver events."""
    return _silver_run(spark, data_dir, "stream_product_performance").product_gold()

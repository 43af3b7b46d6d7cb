"""Matching payments with the bookings they pay while both arrive as streams.

Both sides are held only as long as a partner may still come: a booking for the 30 days in which it
can be paid, a payment until all bookings up to its own time are in. The slower stream sets the
pace, so one may run ahead of the other. What is held lies in tables beside the result, so a
micro-batch is an ordinary join of what arrived with what waits.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.joins import salted_join
from tessera.sources import SCHEMAS
from tessera.streaming.changelog import BATCH_COLUMN, ChangeLog
from tessera.streaming.common import locations, run_until_caught_up, table_location, table_stream

DAYS = 30
PAYMENT = "payment_id bigint, revenue_id bigint, amount double, paid_at timestamp_ntz"
BOOKING = "revenue_id bigint, region string, revenue double, booked_at timestamp_ntz"
MATCH_SCHEMA = f"{PAYMENT}, region string, revenue double, booked_at timestamp_ntz"
CLOCKS = "paid_until timestamp_ntz, booked_until timestamp_ntz"


def match_bookings(payments: DataFrame, bookings: DataFrame, days: int = DAYS) -> DataFrame:
    """Each payment with the bookings of its revenue_id made at most ``days`` before, or with nulls."""
    in_time = F.expr(f"booked_at <= paid_at and booked_at >= paid_at - interval {24 * days} hours")
    return salted_join(payments, bookings, "revenue_id", how="left", condition=in_time)


class WaitingRows:
    """Payments and bookings that a later micro-batch may still match, and the latest time seen of each.

    A batch writes all that waits after it and reads what waited before it, in two folders that take turns. So
    a replayed batch finds the same rows again, and rows that nothing can match any more are forgotten.
    """

    TABLES = {"payments": PAYMENT, "bookings": BOOKING, "clocks": CLOCKS}

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self.spark, self.path, self.batch_id = spark, path, batch_id

    def before(self, name: str) -> DataFrame:
        if self.batch_id == 0:
            return self.spark.createDataFrame([], self.TABLES[name])
        return self.spark.read.schema(self.TABLES[name]).parquet(posixpath.join(self.path, str((self.batch_id - 1) % 2), name))

    def keep(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(posixpath.join(self.path, str(self.batch_id % 2), name))


def _match_batch(batch: DataFrame, waiting: WaitingRows, matched: ChangeLog, days: int) -> None:
    """Write the pairs that a micro-batch completes and the payments that it leaves without a booking for good."""
    clocks = batch.select(F.col("paid_at").alias("paid_until"), F.col("booked_at").alias("booked_until")).unionByName(waiting.before("clocks"))
    latest = clocks.agg(F.max("paid_until").alias("paid_until"), F.max("booked_until").alias("booked_until")).first()
    paid_until, booked_until = (F.lit(None if t is None else str(t)).cast("timestamp_ntz") for t in latest)

    def all_rows(name: str, arrived: Column, flag: str) -> DataFrame:
        held = waiting.before(name)
        return batch.where(arrived).select(*held.columns, F.lit(True).alias(flag)).unionByName(held.withColumn(flag, F.lit(False)))

    payments = all_rows("payments", F.col("is_payment"), "new_payment")
    bookings = all_rows("bookings", ~F.col("is_payment"), "new_booking")
    may_match = F.col("revenue_id").isNotNull() & F.col("paid_at").isNotNull() & F.coalesce(F.col("paid_at") >= booked_until, F.lit(True))
    found = F.col("new_booking").isNotNull()
    due = F.when(found, F.col("new_payment") | F.col("new_booking")).otherwise(~may_match)
    pairs = match_bookings(payments, bookings, days).where(due)
    matched.write_batch(pairs.select(*matched.columns), waiting.batch_id)

    waiting.keep("payments", payments.where(may_match).drop("new_payment"))
    # Also a payment that waits may need it, and none of those is older than the latest booking.
    oldest = F.when(paid_until.isNotNull() & booked_until.isNotNull(), F.least(paid_until, booked_until) - F.expr(f"interval {24 * days} hours"))
    useful = F.col("revenue_id").isNotNull() & F.col("booked_at").isNotNull() & F.coalesce(F.col("booked_at") >= oldest, F.lit(True))
    waiting.keep("bookings", bookings.where(useful).drop("new_booking"))
    waiting.keep("clocks", waiting.spark.range(1).select(paid_until.alias("paid_until"), booked_until.alias("booked_until")))


class EndOfInput:
    """Folders that a finite pair of streams also reads, where a last row tells that nothing will follow.

    Without it the last unmatched payments would be held for ever.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        for name in ("revenue_payments", "region_revenue"):
            spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(posixpath.join(path, name, "open"))

    def stream(self, name: str) -> DataFrame:
        return table_stream(self.spark, posixpath.join(self.path, name, "*"), SCHEMAS[name])

    def declare(self) -> None:
        """Move both clocks past all times; later rows would be too late."""
        # Different ids, so that the last rows don't match, and not null, as a payment without one is not held back.
        last = {
            "revenue_payments": "null, -1, null, null, timestamp_ntz'9999-01-01'",
            "region_revenue": "-2, null, null, null, timestamp_ntz'9999-01-01'",
        }
        for name, row in last.items():
            columns = [c.split() for c in SCHEMAS[name].split(", ")]
            values = self.spark.sql("select " + ", ".join(f"cast({v} as {kind}) {c}" for v, (c, kind) in zip(row.split(", "), columns, strict=True)))
            values.write.mode("ignore").parquet(posixpath.join(self.path, name, "ended"))


def start_matching(
    payments: DataFrame, bookings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, days: int = DAYS
) -> StreamingQuery:
    """Append each payment once, as soon as its booking is found or cannot come any more."""
    spark = payments.sparkSession
    names = lambda schema: [c.split()[0] for c in schema.split(", ")]
    arriving = payments.select(*names(PAYMENT), F.lit(True).alias("is_payment")).unionByName(
        bookings.select(*names(BOOKING), F.lit(False).alias("is_payment")), allowMissingColumns=True
    )
    matched, held = ChangeLog(spark, output, [], MATCH_SCHEMA), posixpath.join(output, "_waiting")

    def match(batch: DataFrame, batch_id: int) -> None:
        _match_batch(batch, WaitingRows(batch.sparkSession, held, batch_id), matched, days)

    return arriving.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def stream_payment_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its booking of the last 30 days, both tables read as streams to their end."""
    output, checkpoint = locations(spark, "stream_payment_bookings", data_dir)
    end, matched = EndOfInput(spark, posixpath.join(output, "end")), posixpath.join(output, "matched")

    def run() -> None:
        payments, bookings = (
            table_stream(spark, table_location(data_dir, name), SCHEMAS[name]).unionByName(end.stream(name))
            for name in ("revenue_payments", "region_revenue")
        )
        run_until_caught_up(start_matching(payments, bookings, matched, checkpoint))

    run()
    end.declare()
    run()
    return spark.read.schema(MATCH_SCHEMA).parquet(matched).drop(BATCH_COLUMN)

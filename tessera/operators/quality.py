"""Bronze / quarantine / silver / gold operators for a raw event feed.

Layers:

* bronze     - every raw row unchanged, plus ingestion metadata.
* typed      - bronze plus typed copies of the amount and the event time (raw text kept).
* quarantine - rows failing a validation rule, with the first failing rule's name.
* silver     - valid rows only, one per event id, typed values in place of the text.
* gold       - per-user and per-product aggregates of silver.

Validation always comes before de-duplication, so an invalid copy of an event can never
displace a valid one, and every raw row is accounted for:
``raw = quarantined + duplicates + silver``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import exact_sum, is_finite, parse_number_text, parse_strict_timestamp

RAW_EVENT_COLUMNS = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]

# Names of the validation rules in the order they are checked.
REJECTION_REASONS = ["null_amount", "non_positive_amount", "invalid_timestamp", "non_finite_amount"]


def rejection_rules() -> list[tuple[str, Column]]:
    """Validation rules over typed events, in order; each predicate is true when the row fails.

    The first failing rule names the rejection. A predicate that evaluates to null does not
    reject. ``NaN`` compares greater than every number, so the finiteness rule is what keeps
    ``NaN`` and ``Infinity`` out of the sums.
    """
    return [
        ("null_amount", F.col("amount_value").isNull()),
        ("non_positive_amount", F.col("amount_value") <= 0),
        ("invalid_timestamp", F.col("event_time").isNull()),
        ("non_finite_amount", ~is_finite("amount_value")),
    ]


class QualityGateError(RuntimeError):
    """Raised when a layer fails its quality gate; nothing downstream should be written."""


def land(
    df: DataFrame,
    source: str,
    version: str = "1.0.0",
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Bronze: keep every row unchanged and add ``ingested_at``, ``source_file``, ``pipeline_version``.

    ``at`` is the run's timestamp; pass one value for the whole run so every row and every
    read of the result carry the same time.
    """
    at = at or _dt.datetime.now()
    return df.select(
        *df.columns,
        F.lit(at).cast("timestamp").alias("ingested_at"),
        F.lit(source).alias("source_file"),
        F.lit(version).alias("pipeline_version"),
    )


def with_typed(df: DataFrame, amount: str = "amount", ts: str = "event_ts") -> DataFrame:
    """Add ``amount_value`` (double) and ``event_time`` (timestamp_ntz) beside the raw text."""
    return df.withColumns(
        {"amount_value": parse_number_text(amount), "event_time": parse_strict_timestamp(ts)}
    )


def rejection_reason(rules: Sequence[tuple[str, Column]] | None = None) -> Column:
    """Name of the first failing rule, or null for a valid row."""
    rules = rules if rules is not None else rejection_rules()
    expr = None
    for name, failing in rules:
        failing = F.coalesce(failing, F.lit(False))
        expr = F.when(failing, F.lit(name)) if expr is None else expr.when(failing, F.lit(name))
    return expr


def with_reason(typed: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Typed rows plus ``rejection_reason`` (null when the row passes every rule)."""
    return typed.withColumn("rejection_reason", rejection_reason(rules))


def quarantine(
    checked: DataFrame,
    at: _dt.datetime | None = None,
    raw_columns: Sequence[str] = RAW_EVENT_COLUMNS,
) -> DataFrame:
    """Rows failing validation: raw text columns, ``rejection_reason`` and ``quarantined_at``.

    Repeated failing rows stay repeated. ``checked`` comes from :func:`with_reason`.
    """
    at = at or _dt.datetime.now()
    return checked.filter(F.col("rejection_reason").isNotNull()).select(
        *raw_columns,
        "rejection_reason",
        F.lit(at).cast("timestamp").alias("quarantined_at"),
    )


def clean(checked: DataFrame, at: _dt.datetime | None = None, key: str = "event_id") -> DataFrame:
    """Silver: valid rows, one per ``key`` (all null keys form one key), typed values in place.

    The survivor of a key is fixed, so a rerun gives the same silver: greatest amount, then
    smallest event time, user_id, event_type and product (text, nulls first). It is picked by
    a ``min`` over an ordered struct, a plain aggregate that Spark combines inside each map
    task before the shuffle.

    Validity is applied inside the aggregate (invalid rows contribute nothing; keys with no
    valid row are dropped afterwards) rather than as a filter in front of it: a filter would be
    pushed below the parsing projection and make every valid row be parsed twice.
    """
    at = at or _dt.datetime.now()
    ordered = F.struct(
        (-F.col("amount_value")).alias("neg_amount"),
        F.col("event_time"),
        F.col("user_id"),
        F.col("event_type"),
        F.col("product"),
    )
    valid = F.col("rejection_reason").isNull()
    best = (
        checked.groupBy(key)
        .agg(F.min(F.when(valid, ordered)).alias("_best"))
        .filter(F.col("_best").isNotNull())
    )
    return best.select(
        F.col(key),
        F.col("_best.user_id").alias("user_id"),
        F.col("_best.event_type").alias("event_type"),
        F.col("_best.product").alias("product"),
        (-F.col("_best.neg_amount")).alias("amount"),
        F.col("_best.event_time").alias("event_ts"),
        F.lit(at).cast("timestamp").alias("cleaned_at"),
    )


def require_min_rows(df: DataFrame, minimum: int, layer: str = "silver") -> int:
    """Count ``df`` and raise :class:`QualityGateError` below ``minimum``; returns the count."""
    rows = df.count()
    if rows < minimum:
        raise QualityGateError(f"{layer} has {rows} rows, fewer than the required {minimum}")
    return rows


def net_spend(
    silver: DataFrame,
    entity: str = "user_id",
    kind: str = "event_type",
    amount: str = "amount",
    include_refund_only: bool = False,
    purchase: str = "purchase",
    refund: str = "refund",
) -> DataFrame:
    """Gold per entity: purchases, refunds and net spend in one conditional aggregate (no join).

    Kinds match exactly; other kinds are ignored. Counts take rows with a non-null event id.
    Entities without a purchase are absent unless ``include_refund_only``. The rows have no order.
    """
    is_p, is_r = F.col(kind) == purchase, F.col(kind) == refund
    has_id = F.col("event_id").isNotNull()
    spent, returned = F.when(is_p, F.col(amount)), F.when(is_r, F.col(amount))
    total = lambda c: F.coalesce(exact_sum(c), F.lit(0.0))
    grouped = (
        silver.filter(F.col(kind).isin(purchase, refund))
        .groupBy(entity)
        .agg(
            total(spent).alias("total_purchases"),
            F.count_if(is_p & has_id).alias("purchase_count"),
            total(returned).alias("total_refunds"),
            F.count_if(is_r & has_id).alias("refund_count"),
            F.count_if(is_p).alias("_purchase_rows"),
            total(F.coalesce(spent, -returned)).alias("net_spend"),
        )
    )
    if not include_refund_only:
        grouped = grouped.filter(F.col("_purchase_rows") > 0)
    return grouped.select(
        entity,
        "total_purchases",
        "purchase_count",
        "total_refunds",
        "refund_count",
        "net_spend",
    )


def product_performance(
    silver: DataFrame,
    product: str = "product",
    kind: str = "event_type",
    amount: str = "amount",
    purchase: str = "purchase",
) -> DataFrame:
    """Gold per product over purchases only: revenue, order count and mean price, in no order."""
    return (
        silver.filter(F.col(kind) == purchase)
        .groupBy(product)
        .agg(
            exact_sum(amount).alias("total_revenue"),
            F.count("event_id").alias("order_count"),
            (exact_sum(amount) / F.count(amount)).alias("avg_price"),
        )
    )

"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, no UDFs)."""

from tessera.functions.columns import (
    MONEY,
    exact_sum,
    hour_text,
    is_finite,
    money_parts,
    money_total,
    month_text,
    normalised_label,
    parse_number_text,
    parse_plain_decimal,
    parse_strict_timestamp,
    seeded_bucket,
    signed_amount,
)

__all__ = [
    "MONEY",
    "exact_sum",
    "hour_text",
    "is_finite",
    "money_parts",
    "money_total",
    "month_text",
    "normalised_label",
    "parse_number_text",
    "parse_plain_decimal",
    "parse_strict_timestamp",
    "seeded_bucket",
    "signed_amount",
]

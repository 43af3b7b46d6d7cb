"""Column parsers and helpers on small rows built here, including malformed text.

All values below are made up for the tests; the malformed ones are malformed on purpose.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from tessera.functions import (
    normalised_label,
    parse_number_text,
    parse_plain_decimal,
    parse_strict_timestamp,
    seeded_bucket,
    signed_amount,
)
from tessera.functions.unpack import unpack_delimited


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    return [r[0] for r in df.select(expr(F.col("a"))).collect()]


def test_number_text_accepts_decimals_spaces_and_special_values(spark):
    got = _one_col(
        spark,
        ["12.50", " 42.70 ", "-3", "+5", ".5", "NaN", "Infinity", "-Infinity",
         "n/a", "1,234.50", "", None, "1e5", "1.0d", "inf", "0x10"],
        parse_number_text,
    )
    assert got[:5] == [12.5, 42.7, -3.0, 5.0, 0.5]
    assert math.isnan(got[5]) and got[6] == math.inf and got[7] == -math.inf
    assert got[8:] == [None] * 8


def test_plain_decimal_rejects_special_values(spark):
    got = _one_col(spark, ["-34.66", " 29.91 ", "NaN", "Infinity", "abc", "9.86-PROMO", ""], parse_plain_decimal)
    assert got == [-34.66, 29.91, None, None, None, None, None]


def test_strict_timestamp(spark):
    got = _one_col(
        spark,
        ["2024-01-05 10:44:41", "2024-1-5 10:44:41", "2024-02-30 10:00:00", "2024-01-05T10:44:41Z",
         "2024-01-05", "2024-01-05 10:44:41 ", "2024-01-05 10:44:41\n", "not-a-timestamp", None, "2024-02-29 23:59:59"],
        parse_strict_timestamp,
    )
    assert got[0] == dt.datetime(2024, 1, 5, 10, 44, 41)
    assert got[1:9] == [None] * 8
    assert got[9] == dt.datetime(2024, 2, 29, 23, 59, 59)


def test_strict_timestamp_keeps_wall_clock_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on this day does not exist in that zone; the value has no zone, so it stays.
        got = _one_col(spark, ["2024-03-10 02:30:00"], parse_strict_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_signed_amount_matches_kinds_exactly(spark):
    df = spark.createDataFrame(
        [("PURCHASE", 10.0), ("REFUND", 4.0), ("purchase", 1.0), (" PURCHASE", 1.0), ("EXCHANGE", 1.0), ("REFUND", None)],
        "k string, a double",
    )
    got = [r[0] for r in df.select(signed_amount("k", "a")).collect()]
    assert got == [10.0, -4.0, None, None, None, None]


def test_normalised_label(spark):
    got = _one_col(spark, [" error", "Error ", "WARN", "\tinfo\t", None], normalised_label)
    assert got == ["ERROR", "ERROR", "WARN", "INFO", None]


def test_unpack_cuts_at_first_separators_only(spark):
    # Made-up packed descriptions, several deliberately broken.
    rows = [
        ("PURCHASE-ELECTRONICS-299.99",),
        ("REFUND-HOME--34.66",),
        ("PURCHASE-BEAUTY-118.40-PROMO",),
        ("PURCHASE-CLOTHING",),
        ("PURCHASE-BEAUTY-",),
        ("A|B|1.00",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "d string")
    out = unpack_delimited(df, "d", "-", [("t", None), ("c", None), ("amt", parse_plain_decimal)])
    got = [(r.t, r.c, r.amt) for r in out.collect()]
    assert got == [
        ("PURCHASE", "ELECTRONICS", 299.99),
        ("REFUND", "HOME", -34.66),
        ("PURCHASE", "BEAUTY", None),
        ("PURCHASE", "CLOTHING", None),
        ("PURCHASE", "BEAUTY", None),
        ("A|B|1.00", None, None),
        ("", None, None),
        (None, None, None),
    ]


def test_seeded_bucket_is_md5_prefix_mod_100(spark):
    ids = ["O001", "O999", "N00000000001", ""]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "k string").select(seeded_bucket("k", 42)).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_irregular_descriptions(spark):
    from tessera.plans.txns import parse_irregular

    # Made-up packed descriptions in several shapes.
    rows = [
        ("PURCHASE-HOME-10.00",), ("purchase|Home|10.00",), (" Refund / toys / 5 ",), ("REFUND-HOME--3.50",),
        ("EXCHANGE-BOOKS-1.00-PROMO",), ("PURCHASE-HOME_OFFICE",), ("PURCHASE-HOME-abc",), ("12.00",), ("",), (None,),
    ]
    df = spark.createDataFrame([("T", "C", r[0]) for r in rows], "txn_id string, customer_id string, raw_description string")
    got = [(r.transaction_type, r.category, r.amount, r.net_effect, r.parse_status) for r in parse_irregular(df).collect()]
    assert got == [
        ("PURCHASE", "HOME", 10.0, 10.0, "parsed"),
        ("PURCHASE", "HOME", 10.0, 10.0, "parsed"),
        ("REFUND", "TOYS", 5.0, -5.0, "parsed"),
        ("REFUND", "HOME", -3.5, 3.5, "parsed"),
        ("EXCHANGE", "BOOKS", 1.0, None, "parsed"),
        ("PURCHASE", "HOME_OFFICE", None, None, "no_amount"),
        ("PURCHASE", "HOME", None, None, "no_amount"),
        (None, None, None, None, "unparsed"),
        (None, None, None, None, "empty"),
        (None, None, None, None, "empty"),
    ]


def test_month_and_hour_text_keep_nulls(spark):
    from tessera.functions import hour_text, month_text

    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7, 8, 9),), (None,)], "t timestamp_ntz")
    got = [(r[0], r[1]) for r in df.select(month_text("t"), hour_text("t")).collect()]
    assert got == [("2024-03", "2024-03-05 07:00:00"), (None, None)]

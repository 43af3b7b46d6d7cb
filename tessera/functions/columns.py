"""Tolerant parsing and arithmetic helpers as plain Spark column expressions.

Spark 4 runs with ANSI mode on, where ``cast`` raises on malformed text. Every parser
here returns null instead of failing, so a single bad row never stops a job, and each
one accepts exactly the documented shapes rather than whatever ``cast`` happens to allow
(``cast`` alone would also read ``1e5``, ``1.0d`` or ``inf``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import WindowSpec

# Plain decimal text: optional sign, digits with an optional fraction, surrounding white space.
PLAIN_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# Text a double cast reads: a plain decimal, or the special values NaN and (signed) Infinity.
NUMBER_TEXT_PATTERN = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN|[+-]?Infinity)\s*$"
# Timestamp text in the canonical layout: zero-padded fields, hour 00-23, minute and second 00-59.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Money is summed as an exact decimal and only then turned into a double, so a total does not
# depend on how rows were split across tasks. Amounts from EXACT_BELOW on, infinities and NaN are
# added as doubles: ten trillion smaller amounts still fit the decimal.
MONEY = DecimalType(38, 10)
EXACT_BELOW = 1e15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number_text(c: str | Column) -> Column:
    """Text to double the way a cast reads text: sign, digits, spaces, ``NaN``, ``Infinity``.

    Anything else (``n/a``, ``1,234.50``, empty, null) gives null; never an error.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT_PATTERN), F.trim(c).try_cast("double"))


def parse_plain_decimal(c: str | Column) -> Column:
    """Text to double for plain signed decimals only; ``NaN``, ``Infinity`` and junk give null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_strict_timestamp(c: str | Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text to ``timestamp_ntz`` read strictly as ``fmt`` with a real calendar date.

    ISO ``T`` forms, dates alone, unpadded fields, trailing text and impossible dates such as
    February 30 give null. The result keeps the wall-clock value, independent of the session
    zone.

    For the canonical ``yyyy-MM-dd HH:mm:ss`` layout the text is checked by one regular
    expression (digits and field ranges) and the value is assembled from its fixed-position
    fields; ``try_make_timestamp_ntz`` rejects impossible dates. That is one pass per row
    instead of two formatter parses. Other layouts are validated with the formatter first, so
    the ANSI parser only ever sees text it accepts.
    """
    c = _col(c)
    if fmt == TIMESTAMP_FORMAT:

        def field(pos: int, length: int) -> Column:
            return F.substring(c, pos, length).cast("int")

        year = field(1, 4)
        value = F.try_make_timestamp_ntz(
            year, field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2)
        )
        return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN) & (year >= 1), value)
    fmt_lit = F.lit(fmt)
    valid = F.try_to_timestamp(c, fmt_lit).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, fmt_lit))


def is_finite(c: str | Column) -> Column:
    """True for numbers other than NaN and plus or minus infinity; null stays null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def signed_amount(
    kind: str | Column,
    amount: str | Column,
    signs: Mapping[str, int] | None = None,
) -> Column:
    """``amount`` times the sign of ``kind``; kinds are matched exactly (case and spaces count).

    By default ``PURCHASE`` counts positive and ``REFUND`` negative; any other kind is null.
    """
    kind, amount = _col(kind), _col(amount)
    signs = signs if signs is not None else {"PURCHASE": 1, "REFUND": -1}
    expr = None
    for name, sign in signs.items():
        value = amount if sign >= 0 else -amount
        expr = F.when(kind == name, value) if expr is None else expr.when(kind == name, value)
    return expr.otherwise(F.lit(None).cast("double"))


def normalised_label(c: str | Column) -> Column:
    """Strip surrounding white space and upper-case, so ``' error'`` and ``ERROR`` meet."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def money_parts(c: str | Column) -> tuple[Column, Column]:
    """A money column as an exact decimal and, for amounts that do not fit it, as a double.

    One of the two is null, so each can be summed on its own and no finite amount raises.
    """
    c = _col(c).cast("double")
    fits = F.abs(c) < EXACT_BELOW
    return F.when(fits, c).cast(MONEY), F.when(~fits, c)


def money_total(exact: Column, large: Column) -> Column:
    """The double that two summed :func:`money_parts` make; null if both are null."""
    return F.when(large.isNull(), exact.cast("double")).otherwise(large + F.coalesce(exact.cast("double"), F.lit(0.0)))


def exact_sum(c: str | Column, over: WindowSpec | None = None) -> Column:
    """Sum of a money column as a double, exact however the rows are split; ``over`` a window if given.

    Like a plain sum it skips nulls, and one NaN makes it NaN.
    """
    sums = [F.sum(part) for part in money_parts(c)]
    return money_total(*[s if over is None else s.over(over) for s in sums])


def seeded_bucket(key: str | Column, seed: int, buckets: int = 100) -> Column:
    """Stable bucket in ``0..buckets-1``: first 8 hex digits of ``md5('<seed>:<key>')`` mod ``buckets``.

    The bucket depends only on the key, never on partitioning or row order, so a split made
    with it is reproducible on any cluster and in any other engine that has MD5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets)).cast(
        "int"
    )


def month_text(c: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp_ntz, built from its fields (no time-zone conversion)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def hour_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:00:00`` of a timestamp_ntz, built from its fields (no time-zone conversion)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%s %02d:00:00", F.to_date(c).cast("string"), F.hour(c)))

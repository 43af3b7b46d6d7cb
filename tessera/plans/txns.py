"""Jobs over packed transaction descriptions (``TYPE-CATEGORY-AMOUNT``): unpacking into typed
columns with a signed net effect, a reject quarantine, and per-category and per-customer
totals. Malformed text gives nulls, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import exact_sum, parse_plain_decimal, signed_amount
from tessera.functions.unpack import unpack_delimited
from tessera.operators.layout import write_table
from tessera.session import output_path
from tessera.sources import read_table

PACKED_FIELDS = [
    ("transaction_type", None),
    ("category", None),
    ("amount", parse_plain_decimal),
]
PARSED_COLUMNS = ["txn_id", "customer_id", "transaction_type", "category", "amount", "net_effect"]


def txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed transaction feed with its declared schema."""
    return read_table(spark, data_dir, "txn_feed")


def parse_packed(txns: DataFrame) -> DataFrame:
    """Unpack ``raw_description`` and add ``net_effect`` (+amount PURCHASE, -amount REFUND)."""
    unpacked = unpack_delimited(txns, "raw_description", "-", PACKED_FIELDS)
    return unpacked.withColumn("net_effect", signed_amount("transaction_type", "amount"))


def parse_packed_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per packed transaction, repeats included."""
    return parse_packed(txn_feed(spark, data_dir)).select(*PARSED_COLUMNS)


# Pieces cut at the first two '-', the amount read as a plain signed decimal.
PARSED_TXNS_CTE = r"""
WITH p AS (
  SELECT txn_id, customer_id, raw_description,
    split_part(raw_description, '-', 1) AS transaction_type,
    CASE WHEN strpos(raw_description, '-') > 0 THEN split_part(raw_description, '-', 2) END AS category,
    CASE WHEN regexp_matches(raw_description, '^[^-]*-[^-]*-')
         THEN regexp_extract(raw_description, '^[^-]*-[^-]*-(.*)$', 1) END AS amount_text
  FROM txn_feed),
q AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
                 THEN TRY_CAST(trim(amount_text) AS DOUBLE) END AS amount
  FROM p),
parsed AS (
  SELECT *, CASE WHEN transaction_type = 'PURCHASE' THEN amount
                 WHEN transaction_type = 'REFUND' THEN -amount END AS net_effect
  FROM q)
"""

PARSE_PACKED_TXNS_SQL = PARSED_TXNS_CTE + """
SELECT txn_id, customer_id, transaction_type, category, amount, net_effect FROM parsed
"""


def txn_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed transactions without a signed amount, with the first failing reason, written as
    a quarantine table."""
    parsed = parse_packed(txn_feed(spark, data_dir))
    desc = F.col("raw_description")
    reason = (
        F.when(desc.isNull() | (desc == ""), "no_description")
        .when(F.col("amount").isNull(), "no_amount")
        .otherwise("unsigned_type")
    )
    rejects = parsed.filter(F.col("net_effect").isNull()).select(
        "txn_id", "customer_id", "raw_description", reason.alias("reason")
    )
    return write_table(rejects, output_path(spark, "txn_parse_rejects", "rejects", data_dir))


TXN_PARSE_REJECTS_SQL = PARSED_TXNS_CTE + """
SELECT txn_id, customer_id, raw_description,
  CASE WHEN raw_description IS NULL OR raw_description = '' THEN 'no_description'
       WHEN amount IS NULL THEN 'no_amount' ELSE 'unsigned_type' END AS reason
FROM parsed WHERE net_effect IS NULL
"""


def unique_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transactions, one per txn_id (rows sharing a txn_id are identical copies)."""
    return parse_packed(txn_feed(spark, data_dir).distinct())


def _money_total(c) -> F.Column:
    return F.coalesce(exact_sum(c), F.lit(0.0))


def category_net_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, refunds and net effect per transaction category."""
    t = F.col("transaction_type")
    return unique_parsed(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _money_total(F.when(t == "PURCHASE", F.col("amount"))).alias("purchase_total"),
        _money_total(F.when(t == "REFUND", F.col("amount"))).alias("refund_total"),
        _money_total(F.col("net_effect")).alias("net_total"),
    )


def _sum0(expr: str) -> str:
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(38,10))), 0) AS DOUBLE)"


CATEGORY_NET_EFFECT_SQL = PARSED_TXNS_CTE.replace("FROM txn_feed", "FROM (SELECT DISTINCT * FROM txn_feed)") + f"""
SELECT category, count(DISTINCT txn_id) AS txn_count,
  {_sum0("CASE WHEN transaction_type = 'PURCHASE' THEN amount END")} AS purchase_total,
  {_sum0("CASE WHEN transaction_type = 'REFUND' THEN amount END")} AS refund_total,
  {_sum0("net_effect")} AS net_total
FROM parsed GROUP BY category
"""


def customer_net_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed transaction amount per customer."""
    return unique_parsed(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count("net_effect").alias("signed_count"),
        _money_total(F.col("net_effect")).alias("net_total"),
    )


CUSTOMER_NET_EFFECT_SQL = PARSED_TXNS_CTE.replace("FROM txn_feed", "FROM (SELECT DISTINCT * FROM txn_feed)") + f"""
SELECT customer_id, count(DISTINCT txn_id) AS txn_count, count(net_effect) AS signed_count,
  {_sum0("net_effect")} AS net_total
FROM parsed GROUP BY customer_id
"""

# Irregular descriptions: fields separated by '-', '|', '/', ';' or ':' with optional spaces.
IRREGULAR_SEPARATOR = r"\s*[-|/;:]\s*"
# A type is a word; a category starts with a letter and may hold '_' and spaces.
IRREGULAR_TYPE = r"^[A-Za-z]+$"
IRREGULAR_CATEGORY = r"^[A-Za-z][A-Za-z_ ]*$"
# The amount opens the rest: a signed decimal, then nothing or further separated fields.
IRREGULAR_AMOUNT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*(?:[-|/;:].*)?$"


def parse_irregular_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transaction feed's descriptions whatever their separator, case or spacing."""
    return parse_irregular(txn_feed(spark, data_dir))


def parse_irregular(txns: DataFrame) -> DataFrame:
    """Parse descriptions whose structure varies (separator, case, spaces, extra fields).

    Type and category are upper-cased; the amount keeps its sign; extra trailing fields are
    ignored. ``parse_status`` is 'parsed', 'no_amount' (type and category found, no readable
    amount), 'unparsed' (no type and category) or 'empty' (null or blank text). All of it is
    regular-expression projections inside the JVM, no Python per row.
    """
    desc = F.col("raw_description")
    parts = F.split(F.trim(desc), IRREGULAR_SEPARATOR, 3)
    kind_text, category_text, rest = F.get(parts, 0), F.trim(F.get(parts, 1)), F.get(parts, 2)
    head_ok = F.coalesce(
        kind_text.rlike(IRREGULAR_TYPE) & category_text.rlike(IRREGULAR_CATEGORY), F.lit(False)
    )
    amount_ok = head_ok & F.coalesce(rest.rlike(IRREGULAR_AMOUNT), F.lit(False))
    amount = F.when(amount_ok, F.regexp_extract(rest, IRREGULAR_AMOUNT, 1).try_cast("double"))
    kind = F.when(head_ok, F.upper(kind_text))
    status = (
        F.when(desc.isNull() | (F.trim(desc) == ""), "empty")
        .when(~head_ok, "unparsed")
        .when(amount.isNull(), "no_amount")
        .otherwise("parsed")
    )
    return txns.select(
        "txn_id",
        "customer_id",
        "raw_description",
        kind.alias("transaction_type"),
        F.when(head_ok, F.upper(category_text)).alias("category"),
        amount.alias("amount"),
        signed_amount(kind, amount).alias("net_effect"),
        status.alias("parse_status"),
    )

"""Shared DuckDB SQL fragments used by the reference SQL of the event jobs.

They restate the parsing, validation and survivor rules of the event pipeline in SQL so each
job's reference query can be written as a handful of CTEs.
"""

# Typed copies of amount and event time, read as the pipeline reads them.
TYPED_EVENTS_CTE = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount, '\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN|[+-]?Infinity)\s*')
         THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount_value,
    CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM raw_events
)"""

# First failing validation rule per row.
CHECKED_EVENTS_CTE = r"""
checked AS (
  SELECT *,
    CASE WHEN amount_value IS NULL THEN 'null_amount'
         WHEN amount_value <= 0 THEN 'non_positive_amount'
         WHEN event_time IS NULL THEN 'invalid_timestamp'
         WHEN isnan(amount_value) OR isinf(amount_value) THEN 'non_finite_amount'
    END AS rejection_reason
  FROM typed
)"""

# One valid row per event id with the documented survivor order.
SILVER_EVENTS_CTE = r"""
silver AS (
  SELECT event_id, user_id, event_type, product, amount_value AS amount, event_time AS event_ts
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY amount_value DESC, event_time ASC NULLS FIRST, user_id ASC NULLS FIRST,
               event_type ASC NULLS FIRST, product ASC NULLS FIRST) AS rn
    FROM checked WHERE rejection_reason IS NULL)
  WHERE rn = 1
)"""

SILVER_PREFIX = "WITH " + ",".join([TYPED_EVENTS_CTE, CHECKED_EVENTS_CTE, SILVER_EVENTS_CTE])


def money(expr: str) -> str:
    """Exact decimal sum of a money expression, returned as a double."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,10))) AS DOUBLE)"

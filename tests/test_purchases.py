"""Buyer subtotals and repurchase cycles against direct computations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tessera.plans import purchases
from tessera.plans.sql_fragments import SILVER_PREFIX, money
from tests.conftest import data_root
from tests.oracle import duckdb_over

EXACT_SUBTOTALS = SILVER_PREFIX + f"""
SELECT concat_ws(',', CASE WHEN grouping(brand) = 0 THEN 'brand' END, CASE WHEN grouping(s.product) = 0 THEN 'product' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END), brand, s.product, month, {money('amount')}, count(DISTINCT user_id)
FROM (SELECT *, strftime(event_ts, '%Y-%m') AS month FROM silver WHERE event_type = 'purchase') s JOIN product_catalogue c ON s.product = c.product
GROUP BY CUBE (brand, s.product, month)"""


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_subtotals_are_exact_and_buyers_nearly(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    exact = {r[:4]: r[4:] for r in duckdb_over(data_dir).execute(EXACT_SUBTOTALS).fetchall()}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in purchases.buyer_revenue_subtotals(spark, data_dir).collect()}
    assert found.keys() == exact.keys() and len(found) > 1000
    for key, (revenue, buyers) in found.items():
        assert revenue == pytest.approx(exact[key][0], rel=1e-12)
        assert abs(buyers - exact[key][1]) <= max(2, 0.1 * exact[key][1])


def cycles(events: list[tuple]) -> Counter:
    """Read the events of each user and product one after the other."""
    found: Counter = Counter()
    for group in {(e[1], e[3]) for e in events if e[1] and e[3]}:
        opened = refund = None
        for e in sorted((e for e in events if (e[1], e[3]) == group), key=lambda e: (e[4], e[0] is not None, e[0] or "")):
            if e[2] == "refund":
                refund = refund or (e if opened else None)
            elif e[2] == "purchase":
                if opened and refund and e[4] - opened[4] <= dt.timedelta(days=30):
                    found[(*group, opened[0], refund[0], e[0])] += 1
                    opened = refund = None
                else:
                    opened, refund = e, None
    return found


def test_cycles_equal_reading_event_by_event(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    events = [
        (None if i == 7 else f"e{i}", rng.choice(["u", "v", None]), rng.choice(["purchase", "purchase", "refund", "refund", "view"]),
         rng.choice(["p", "q", "r", None]), start + dt.timedelta(days=rng.choice([0, 1, 5, 30]) * rng.randint(0, 12)))
        for i in range(600)
    ]
    frame = spark.createDataFrame(events, "event_id string, user_id string, event_type string, product string, event_ts timestamp_ntz").repartition(5)
    found = purchases.repurchase_cycles(frame).collect()
    assert Counter((r.user_id, r.product, r.purchase_event_id, r.refund_event_id, r.repurchase_event_id) for r in found) == cycles(events)
    assert len(found) > 20


def test_cycles_order_the_events_once(spark):
    rows = [("e1", "u", "purchase", "p", dt.datetime(2024, 1, 1)), ("e2", "u", "refund", "p", dt.datetime(2024, 1, 2))]
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, product string, event_ts timestamp_ntz")
    plan = purchases.repurchase_cycles(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") >= 3 and plan.count("Sort [") == 1

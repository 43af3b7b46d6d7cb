"""Approximate jobs checked against brute-force exact answers computed with DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from tessera.plans import events
from tests.conftest import data_root
from tests.oracle import duckdb_over


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_approx_distinct_users_within_tolerance(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    exact = dict(
        ((p, (n, u)) for p, n, u in duckdb_over(data_dir).execute(
            "SELECT product, count(*), count(DISTINCT user_id) FROM raw_events "
            "WHERE event_type = 'purchase' GROUP BY product").fetchall())
    )
    got = {r.product: (r.purchase_rows, r.approx_users) for r in events.approx_distinct_users_by_product(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for product, (rows, approx) in got.items():
        rows_exact, users = exact[product]
        assert rows == rows_exact
        allowed = 2 if users < 20 else 0.15 * users
        assert abs(approx - users) <= allowed, (product, approx, users)


def test_heavy_users_include_every_user_above_one_percent(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    total, = duckdb_over(data_dir).execute("SELECT count(*) FROM raw_events").fetchone()
    heavy = {r.user_id: r.est_rows for r in events.approx_heavy_users(spark, data_dir).collect()}
    freq = {r.user_id: r.row_count for r in events.user_key_frequencies(spark, data_dir).collect()}
    for user, n in freq.items():
        if user is not None and n >= 0.01 * total:
            assert user in heavy
        if n < 0.005 * total:
            assert user not in heavy
    assert "U9990000001" in heavy

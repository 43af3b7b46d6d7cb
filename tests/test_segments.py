"""Segments of buyers: the laws that any good segmentation keeps."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel

from tessera.plans import segments
from tessera.plans.sql_fragments import SILVER_PREFIX, money
from tessera.session import output_path
from tests.oracle import duckdb_over

HABITS_SQL = SILVER_PREFIX + f"""
SELECT user_id, count(*), {money('amount')}, CAST(floor(epoch((SELECT max(event_ts) FROM silver WHERE event_type = 'purchase' AND user_id IS NOT NULL) - max(event_ts)) / 86400) AS INT)
FROM silver WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id"""


def test_segments_are_compact_and_ordered(spark, sf001):
    rows = segments.user_spend_segments(spark, sf001).collect()
    assert {tuple(r)[:4] for r in rows} == set(duckdb_over(sf001).execute(HABITS_SQL).fetchall())
    logs = np.log1p(np.array([tuple(r)[1:4] for r in rows], dtype=float))
    points, segment = (logs - logs.mean(axis=0)) / logs.std(axis=0, ddof=1), np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4}
    centres = np.array([points[segment == s].mean(axis=0) for s in range(1, 5)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segment).mean() >= 0.99
    assert distances[np.arange(len(rows)), segment - 1].sum() <= 0.45 * (points**2).sum()
    spend = np.array([r.spend for r in rows])
    means = [spend[segment == s].mean() for s in range(1, 5)]
    assert means == sorted(means, reverse=True)

    model = PipelineModel.load(output_path(spark, "user_spend_segments", "model", sf001))
    habits = spark.read.parquet(output_path(spark, "user_spend_segments", "habits", sf001))
    assert {tuple(r) for r in segments.assign_segments(model, habits).collect()} == {tuple(r) for r in rows}


def test_few_or_equal_buyers_get_a_segment(spark):
    habits = spark.createDataFrame([("a", 1, 5.0, 0), ("b", 1, 5.0, 0)], "user_id string, purchases long, spend double, days_since_purchase int")
    rows = segments.assign_segments(segments.fit_segments(habits), habits).collect()
    assert sorted((r.user_id, r.segment) for r in rows) == [("a", 1), ("b", 1)]

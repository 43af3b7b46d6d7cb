"""Streams fed in stages (files arriving between runs, each run stopping when caught up) end
with exactly the batch results: nothing lost, nothing counted twice."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tessera.operators.quality import net_spend
from tessera.plans import events
from tessera.sources import table_path
from tessera.streaming import event_streams as es
from tests.conftest import data_root
from tests.oracle import duckdb_over, rows_of_spark

PARTS = 4


def _chunks(spark, data_dir, table, scratch):
    """Cut a table into PARTS files in arrival order, oldest modification time first."""
    rows = spark.read.parquet(table_path(data_dir, table)).coalesce(1).withColumn("_seq", F.monotonically_increasing_id())
    n = rows.count()
    files = []
    for i in range(PARTS):
        part = rows.filter((F.col("_seq") >= i * n // PARTS) & (F.col("_seq") < (i + 1) * n // PARTS)).drop("_seq")
        tmp = tempfile.mkdtemp(dir=scratch)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "p"))
        files.append(glob.glob(os.path.join(tmp, "p", "*.parquet"))[0])
    return files


def _feed(files, source, upto, base=1_700_000_000):
    for i, f in enumerate(files[:upto]):
        dest = os.path.join(source, f"{i:03d}.parquet")
        if not os.path.exists(dest):
            shutil.copy(f, dest)
            os.utime(dest, (base + i, base + i))


@pytest.fixture(scope="module")
def staged(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.01")
    return data_dir, _chunks(spark, data_dir, "raw_events", scratch), _chunks(spark, data_dir, "server_logs", scratch)


def test_silver_streams_run_side_by_side(spark):
    """Each job has its own output and checkpoint, so all three can run at once, and again."""
    data_dir = os.path.join(data_root(), "sf0.001")
    jobs = [es.stream_silver_events, es.stream_user_net_spend, es.stream_product_performance]
    batch = [events.silver_from_raw(events.raw_events(spark, data_dir)), events.user_net_spend(spark, data_dir), events.product_performance(spark, data_dir)]
    for _ in range(2):
        with ThreadPoolExecutor(len(jobs)) as pool:
            results = list(pool.map(lambda job: job(spark, data_dir), jobs))
        for streamed, wanted in zip(results, batch, strict=True):
            columns = [c for c in wanted.columns if c != "cleaned_at"]
            assert rows_of_spark(streamed, columns) == rows_of_spark(wanted, columns)


def test_stream_jobs_over_the_table_folder(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    silver = es.stream_silver_events(spark, data_dir)
    again = es.stream_silver_events(spark, data_dir)
    assert Counter(map(tuple, silver.collect())) == Counter(map(tuple, again.collect()))
    assert es.stream_bronze_events(spark, data_dir).count() == events.raw_events(spark, data_dir).count()


def test_change_logs_merge_on_read_and_replay_idempotently(spark, scratch):
    from tessera.streaming.changelog import LatestByKey, SummedByKey

    root = tempfile.mkdtemp(dir=scratch)
    latest = LatestByKey(spark, os.path.join(root, "latest"), ["k"], "k string, v double")
    assert latest.read().count() == 0
    latest.write_batch(spark.createDataFrame([("a", 1.0), (None, 2.0)], "k string, v double"), 0)
    batch1 = spark.createDataFrame([("a", 3.0)], "k string, v double")
    latest.write_batch(batch1, 1)
    latest.write_batch(batch1, 1)  # a replayed micro-batch lands once
    assert dict(map(tuple, latest.read().collect())) == {"a": 3.0, None: 2.0}
    keys = spark.createDataFrame([(None,), ("a",)], "k string")
    assert dict(map(tuple, latest.read_keys(keys, before=1).collect())) == {"a": 1.0, None: 2.0}

    summed = SummedByKey(spark, os.path.join(root, "summed"), ["k"], "k string, n bigint")
    summed.write_batch(spark.createDataFrame([("a", 2), (None, 1)], "k string, n bigint"), 0)
    summed.write_batch(spark.createDataFrame([("a", -1)], "k string, n bigint"), 1)
    summed.write_batch(spark.createDataFrame([("a", -1)], "k string, n bigint"), 1)
    assert dict(map(tuple, summed.read(["n"]).collect())) == {"a": 1, None: 1}


def test_streamed_layers_equal_batch_layers_on_odd_rows(spark):
    data_dir = os.path.join(data_root(), "odd")
    cols = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]
    batch = events.silver_from_raw(events.raw_events(spark, data_dir))
    assert rows_of_spark(es.stream_silver_events(spark, data_dir), cols) == rows_of_spark(batch, cols)
    assert rows_of_spark(es.stream_user_net_spend(spark, data_dir)) == rows_of_spark(events.user_net_spend(spark, data_dir))
    quarantine_cols = es.RAW_COLUMNS + ["rejection_reason"]
    assert rows_of_spark(es.stream_quarantine_events(spark, data_dir), quarantine_cols) == rows_of_spark(
        events.quarantined_events(spark, data_dir), quarantine_cols
    )

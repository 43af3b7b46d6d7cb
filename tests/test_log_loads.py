"""Monthly loads of server logs: loading again, correcting a month, and unreadable times."""

from __future__ import annotations

import datetime as dt

from tessera.plans import log_loads

SCHEMA = "log_id long, level string, logged_at string, received_at timestamp_ntz, response_time_ms long"


def test_a_month_loaded_again_replaces_its_earlier_load(spark, tmp_path):
    jan, feb = dt.datetime(2024, 1, 31, 23, 59, 59, 999999), dt.datetime(2024, 2, 1)
    logs = spark.createDataFrame([
        (1, "ERROR", "2024-01-31 10:00:00", jan, 5), (1, "ERROR", "2024-01-31 10:00:00", jan, 5), (2, "error", "2024-01-31 11:00:00", feb, None),
        (3, "INFO", "2024-02-30 11:00:00", feb, 1), (4, "INFO", None, jan, 1), (5, "INFO", "2024-02-01 00:00:00", feb, None),
    ], SCHEMA)
    root, months = str(tmp_path), ["2024-01", "2024-02"]
    summary = lambda: sorted(tuple(r) for r in log_loads.daily_summary(log_loads.stored(spark, root, "days", months)).collect())
    for month in [*months, "2024-01"]:
        log_loads.load_month(logs, month, root)
    late = (dt.date(2024, 1, 31), 2, 1, 5, "2024-01", "2024-02")
    assert summary() == [late, (dt.date(2024, 2, 1), 1, 0, None, "2024-02", "2024-02")]
    assert {r.log_id for r in log_loads.stored(spark, root, "quarantine", months).collect()} == {3, 4}

    log_loads.load_month(logs.where("log_id <> 5"), "2024-02", root)  # the month was delivered again without a record
    assert summary() == [late]

"""Property tests over generated small tables: salted sums equal plain sums whatever the
bucket count, pipeline layers add up to the raw rows, cleaning is idempotent, and keyed
splits are disjoint, complete and independent of partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.aggregate import salted_sum
from tessera.operators.ml import keyed_split
from tessera.operators.quality import clean, quarantine, with_reason, with_typed

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from(["A_1", "A_2", "A-1", "a", "", "REGION_CENTRAL"]))
amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2).map(float))


@SETTINGS
@given(rows=st.lists(st.tuples(keys, amounts), min_size=1, max_size=40), buckets=st.integers(1, 20))
def test_salted_sum_equals_plain_sum(spark, rows, buckets):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.total for r in salted_sum(df, "k", "v", buckets=buckets).collect()}
    want = {}
    for k, v in rows:
        want.setdefault(k, None)
        if v is not None:
            want[k] = round((want[k] or 0.0) + v, 2)
    assert {k: (round(v, 2) if v is not None else None) for k, v in got.items()} == want


# Made-up raw event text, dirty on purpose: junk amounts and malformed times.
amount_text = st.sampled_from(["10.00", "0.00", "-5.00", "n/a", "NaN", "Infinity", " 7.50 ", None, "1,234.50"])
time_text = st.sampled_from(["2024-01-01 10:00:00", "2024-02-30 10:00:00", "2024-1-1 1:00:00", "bad", None, "2024-03-05 23:59:59"])
event = st.tuples(
    st.sampled_from(["E1", "E2", "E3", None]),
    st.sampled_from(["U1", "U2", None]),
    st.sampled_from(["purchase", "refund", "view"]),
    st.sampled_from(["p1", "p2", None]),
    amount_text,
    time_text,
)
RAW = "event_id string, user_id string, event_type string, product string, amount string, event_ts string"


@SETTINGS
@given(rows=st.lists(event, min_size=1, max_size=30))
def test_layers_add_up_and_cleaning_is_idempotent(spark, rows):
    raw = spark.createDataFrame(rows, RAW)
    checked = with_reason(with_typed(raw))
    quarantined = quarantine(checked).count()
    valid = checked.filter("rejection_reason IS NULL").count()
    silver = clean(checked)
    assert quarantined + valid == len(rows)
    assert silver.count() == len({r[0] for r in checked.filter("rejection_reason IS NULL").collect()})
    as_text = silver.selectExpr(
        "event_id", "user_id", "event_type", "product", "CAST(amount AS STRING) AS amount",
        "CAST(event_ts AS STRING) AS event_ts",
    )
    again = clean(with_reason(with_typed(as_text)))
    cols = ["event_id", "user_id", "event_type", "product", "amount", "event_ts"]
    assert Counter(map(tuple, again.select(*cols).collect())) == Counter(map(tuple, silver.select(*cols).collect()))


@SETTINGS
@given(ids=st.lists(st.text(min_size=1, max_size=8), min_size=1, max_size=30, unique=True), parts=st.integers(1, 7))
def test_keyed_split_is_disjoint_complete_and_stable(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "order_id string")
    one = {r.order_id: r.split for r in keyed_split(df.coalesce(1), "order_id", 42, 80).collect()}
    many = {r.order_id: r.split for r in keyed_split(df.repartition(parts), "order_id", 42, 80).collect()}
    assert one == many and set(one) == set(ids) and set(one.values()) <= {"train", "test"}

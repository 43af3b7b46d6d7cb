"""Order-return classifier: split determinism, feature laws, model reload, metric laws and
quality, unseen categories and null numerics."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators.ml import exact_auc, fit_classifier, keyed_split, score
from tessera.plans import returns
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


def test_split_does_not_depend_on_partitioning(spark, data_dir):
    orders = returns.return_orders(spark, data_dir)
    one = {r.order_id: r.split for r in keyed_split(orders.coalesce(1), "order_id", 42, 80).collect()}
    seven = {r.order_id: r.split for r in keyed_split(orders.repartition(7), "order_id", 42, 80).collect()}
    assert one == seven
    share = sum(1 for s in one.values() if s == "train") / len(one)
    assert 0.75 < share < 0.85


@pytest.mark.parametrize("job", [returns.return_features_scaled, returns.return_features_sparse_scaled])
def test_feature_slots_are_standardised(spark, data_dir, job):
    rows = [r.features for r in job(spark, data_dir).collect()]
    n, width = len(rows), len(rows[0])
    index = returns.category_frequency_index(spark, data_dir).collect()
    kc = sum(1 for r in index if r.feature == "category")
    kt = sum(1 for r in index if r.feature == "customer_tier")
    assert width == kc + kt
    for j in range(width):
        col = [r[j] for r in rows]
        mean = sum(col) / n
        sd = math.sqrt(sum((x - mean) ** 2 for x in col) / (n - 1))
        if job is returns.return_features_scaled:
            assert abs(mean) < 1e-9
        assert abs(sd - 1.0) < 1e-9 or sd == 0.0


def _pairwise_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_metrics_match_their_definitions_and_quality(spark, data_dir):
    preds = returns.return_model_test_predictions(spark, data_dir).collect()
    auc = returns.return_model_auc(spark, data_dir).first().auc
    acc = returns.return_model_accuracy(spark, data_dir).first().accuracy
    assert abs(auc - _pairwise_auc([(r.returned, r.probability) for r in preds])) < 1e-12
    assert abs(acc - sum(1 for r in preds if r.prediction == r.returned) / len(preds)) < 1e-12
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in preds)
    assert auc >= 0.65 and acc >= 0.62


def test_saved_model_scores_identically_and_handles_unseen_values(spark, data_dir, scratch):
    train = returns.training_rows(spark, data_dir)
    model = fit_classifier(train, returns.CATEGORICAL, returns.NUMERIC, returns.LABEL)
    path = os.path.join(scratch, "model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    new = returns.new_orders(spark, data_dir)
    a = {r.order_id: r.probability for r in score(model, new, returns.NUMERIC).collect()}
    b = {r.order_id: r.probability for r in score(reloaded, new, returns.NUMERIC).collect()}
    assert a == b
    # Made-up orders: an unseen category, a null tier, a null amount.
    odd = spark.createDataFrame(
        [("Z1", "Pets", "Premium", 50.0, 1, None), ("Z2", "Clothing", None, 50.0, 1, None), ("Z3", "Clothing", "Basic", None, 1, None)],
        "order_id string, category string, customer_tier string, order_amount double, prior_returns bigint, returned bigint",
    )
    got = {r.order_id: (r.probability, r.prediction) for r in score(reloaded, odd, returns.NUMERIC).collect()}
    assert got["Z1"][0] is not None and got["Z2"][0] is not None
    assert got["Z3"] == (None, None)


def test_auc_is_null_with_one_class(spark):
    one = spark.createDataFrame([(1, 0.3), (1, 0.9)], "returned bigint, probability double")
    assert exact_auc(one, "returned") is None


def test_whole_job_counts(spark, data_dir):
    row = returns.order_return_model_job(spark, data_dir).first()
    split = returns.return_split(spark, data_dir)
    assert row.scored_rows == returns.new_orders(spark, data_dir).count()
    assert row.train_rows + row.test_rows <= split.count()
    assert row.auc >= 0.65 and row.accuracy >= 0.62
    weights = returns.return_model_train(spark, data_dir)
    assert weights.filter(F.col("feature") == "intercept").count() == 1


def test_score_new_orders_uses_the_saved_model(spark, data_dir):
    returns.return_model_train(spark, data_dir)
    saved = PipelineModel.load(returns.model_path(spark, data_dir))
    direct = {r.order_id: r.probability for r in score(saved, returns.new_orders(spark, data_dir), returns.NUMERIC).collect()}
    scored = {r.order_id: r.probability for r in returns.score_new_orders(spark, data_dir).collect()}
    assert scored == direct and len(scored) == returns.new_orders(spark, data_dir).count()


def test_model_weights_follow_the_frequency_index(spark, data_dir):
    index = returns.category_frequency_index(spark, data_dir).collect()
    expected = []
    for feature in returns.CATEGORICAL:
        values = sorted((r.idx, r.value) for r in index if r.feature == feature)
        expected += [f"{feature}={v}" for _, v in values[:-1]]
    expected += returns.NUMERIC + ["intercept"]
    assert [r.feature for r in returns.return_model_train(spark, data_dir).collect()] == expected


def test_chosen_penalty_has_the_best_mean_auc(spark):
    rows = returns.return_cross_validation(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert [r.reg_param for r in rows] == returns.CV_REG_PARAMS
    assert [r.mean_auc for r in rows if r.chosen] == [max(r.mean_auc for r in rows)]


def test_boosted_trees_rank_held_out_orders(spark):
    row = returns.return_gbt_model(spark, os.path.join(data_root(), "sf0.01")).first()
    assert row.auc >= 0.65 and 0.5 < row.accuracy <= 1


def test_changed_orders_are_not_scored_by_an_older_model(spark, scratch):
    import tempfile

    data_dir = tempfile.mkdtemp(dir=scratch)
    orders = returns.return_orders(spark, os.path.join(data_root(), "sf0.01"))
    slopes = []
    for labels in (F.col("returned"), 1 - F.col("returned")):
        orders.withColumn("returned", labels).write.mode("overwrite").parquet(os.path.join(data_dir, "return_orders.parquet"))
        slopes.append(returns.load_or_train(spark, data_dir).stages[-1].coefficients[-1])
    assert slopes[0] * slopes[1] < 0


def test_a_model_can_be_loaded_while_another_is_saved(spark, scratch):
    import tempfile

    data_dir = tempfile.mkdtemp(dir=scratch)
    returns.return_orders(spark, os.path.join(data_root(), "sf0.001")).write.parquet(os.path.join(data_dir, "return_orders.parquet"))
    returns.train_and_save(spark, data_dir)
    earlier = returns.model_path(spark, data_dir)
    returns.train_and_save(spark, data_dir)
    assert returns.model_path(spark, data_dir) != earlier
    # A job that had found the earlier model before the second one was saved can still read all of it.
    assert len(PipelineModel.load(earlier).stages) == len(returns.load_or_train(spark, data_dir).stages)


def test_new_orders_are_scored_while_models_are_saved(spark, scratch):
    import tempfile
    from concurrent.futures import ThreadPoolExecutor

    data_dir = tempfile.mkdtemp(dir=scratch)
    for name in ("return_orders", "new_orders"):
        spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet")).write.parquet(os.path.join(data_dir, f"{name}.parquet"))
    returns.train_and_save(spark, data_dir)
    with ThreadPoolExecutor(3) as pool:
        saving = [pool.submit(returns.train_and_save, spark, data_dir) for _ in range(4)]
        scored = [returns.score_new_orders(spark, data_dir).count() for _ in range(3)]
        assert all(job.result() for job in saving)
    assert set(scored) == {returns.new_orders(spark, data_dir).count()}

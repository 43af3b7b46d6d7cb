"""Order-return prediction: a reproducible keyed split, feature indexing and scaling, a
logistic-regression classifier with held-out evaluation, model persistence and scoring of new
orders, plus cross-validated tuning and a gradient-boosted alternative.

Usable rows are distinct orders whose five model columns are all non-null. The split is a
seeded MD5 bucket of the order id, so it never depends on partitioning.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import seeded_bucket
from tessera.operators.layout import materialized, write_table
from tessera.operators.ml import (
    accuracy,
    exact_auc,
    feature_names,
    feature_stages,
    fit_classifier,
    frequency_index,
    keyed_split,
    logistic_regression,
    score,
)
from tessera.session import output_path
from tessera.sources import read_table

SEED = 42
TRAIN_PERCENT = 80
CATEGORICAL = ["category", "customer_tier"]
NUMERIC = ["order_amount", "prior_returns"]
LABEL = "returned"
MODEL_COLUMNS = [*CATEGORICAL, *NUMERIC, LABEL]
MAX_ITER = 10
REG_PARAM = 0.1
CV_REG_PARAMS = [0.01, 0.1, 1.0]
# Training rows per partition while fitting: iterative passes over near-empty partitions
# cost more in task overhead than they save.
FIT_ROWS_PER_PARTITION = 100_000
CV_FOLDS = 3
CV_FOLD_SEED = 7
GBT_TREES = 20
SAVED_MODEL_SCHEMA = "rows bigint, digest bigint, saved_at timestamp, folder string"


def return_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled orders with their declared schema."""
    return read_table(spark, data_dir, "return_orders")


def split_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders (copies share an order id) with their bucket and split."""
    return keyed_split(orders.distinct(), "order_id", SEED, TRAIN_PERCENT)


def usable(split: DataFrame, part: str) -> DataFrame:
    """Rows of one split whose five model columns are all non-null."""
    cond = F.col("split") == part
    for c in MODEL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return split.filter(cond).drop("bucket", "split")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable distinct orders of the training split."""
    return usable(split_orders(return_orders(spark, data_dir)), "train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable distinct orders of the test split."""
    return usable(split_orders(return_orders(spark, data_dir)), "test")


def _saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per finished classifier for ``data_dir``: its folder, when it was saved and what it was trained on.

    Fails with an AnalysisException when none was ever saved.
    """
    return spark.read.schema(SAVED_MODEL_SCHEMA).parquet(posixpath.join(output_path(spark, "return_model", "saved", data_dir), "*", "trained_on"))


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the classifier last trained on the orders in ``data_dir``."""
    return _saved_models(spark, data_dir).orderBy(F.desc("saved_at"), "folder").first().folder


def return_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment of orders by a seeded hash of the order id."""
    return split_orders(return_orders(spark, data_dir).select("order_id")).select(
        "order_id", "bucket", "split"
    )


RETURN_SPLIT_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM return_orders),
b AS (SELECT order_id, CAST(CAST(('0x' || substr(md5('42:' || order_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket FROM o)
SELECT order_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM b
"""

# Distinct orders with every column, their seeded bucket and their split.
_SPLIT_ORDERS_SQL = """
SELECT *, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT *, CAST(CAST(('0x' || substr(md5('42:' || order_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM (SELECT DISTINCT * FROM return_orders))
"""

RETURN_RATE_BY_SEGMENT_SQL = """
SELECT category, customer_tier, count(*) AS orders, count(*) FILTER (WHERE returned = 1) AS returns,
       count(*) FILTER (WHERE returned = 1) / count(*) AS return_rate
FROM (SELECT DISTINCT * FROM return_orders) WHERE returned IS NOT NULL
GROUP BY category, customer_tier
"""


def return_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed return rate per order category and customer tier (distinct orders, known label)."""
    orders = return_orders(spark, data_dir).distinct().filter(F.col(LABEL).isNotNull())
    return orders.groupBy("category", "customer_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col(LABEL) == 1).alias("returns"),
    ).withColumn("return_rate", F.col("returns") / F.col("orders"))


def category_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and tier values of the training orders indexed by descending frequency."""
    return frequency_index(training_rows(spark, data_dir), CATEGORICAL).select(
        "feature", "value", "row_count", "idx"
    )


CATEGORY_FREQUENCY_INDEX_SQL = f"""
WITH s AS ({_SPLIT_ORDERS_SQL}),
t AS (SELECT * FROM s WHERE split = 'train' AND category IS NOT NULL AND customer_tier IS NOT NULL
      AND order_amount IS NOT NULL AND prior_returns IS NOT NULL AND returned IS NOT NULL),
c AS (SELECT 'category' AS feature, category AS value, count(*) AS row_count FROM t GROUP BY 2
      UNION ALL
      SELECT 'customer_tier', customer_tier, count(*) FROM t GROUP BY 2)
SELECT feature, value, row_count,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, value) - 1 AS INTEGER) AS idx
FROM c
"""


def _scaled_features(spark: SparkSession, data_dir: str, with_mean: bool) -> DataFrame:
    train = training_rows(spark, data_dir)
    with materialized(train, FIT_ROWS_PER_PARTITION) as rows:
        stages, _ = feature_stages(rows, CATEGORICAL, NUMERIC, with_mean=with_mean)
        model = Pipeline(stages=stages).fit(rows)
    features = model.transform(train)
    return features.select("order_id", vector_to_array("features").alias("features"))


def return_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred and standardised feature vectors of the training orders."""
    return _scaled_features(spark, data_dir, with_mean=True)


def return_features_sparse_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature vectors divided by their standard deviation without centring, which
    keeps wide one-hot vectors sparse."""
    return _scaled_features(spark, data_dir, with_mean=False)


def fit_on(train: DataFrame) -> PipelineModel:
    """Fit the classifier with the training rows computed once for all passes.

    Indexers, scaler and every L-BFGS iteration each read the training rows; holding them
    keeps the de-duplication and split from being recomputed on every pass.
    """
    with materialized(train, FIT_ROWS_PER_PARTITION) as rows:
        return fit_classifier(rows, CATEGORICAL, NUMERIC, LABEL, MAX_ITER, REG_PARAM)


def _fingerprint(rows: DataFrame) -> DataFrame:
    """One row that changes whenever the set of rows does."""
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*rows.columns)).alias("digest"))


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """Fit the classifier on training orders and save it with a fingerprint of them; also returns its folder.

    It takes the place of any earlier model, but has a folder of its own: another job may be loading the earlier one. The
    fingerprint is written last, so an unfinished model is never found.
    """
    train = training_rows(spark, data_dir)
    model = fit_on(train)
    version = posixpath.join(output_path(spark, "return_model", "saved", data_dir), uuid.uuid4().hex)
    folder = posixpath.join(version, "model")
    model.save(folder)
    saved = _fingerprint(train).withColumns({"saved_at": F.current_timestamp(), "folder": F.lit(folder)})
    saved.write.parquet(posixpath.join(version, "trained_on"))
    return model, folder


def return_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the return classifier; report one row per weight and the intercept."""
    model, _ = train_and_save(spark, data_dir)
    lr = model.stages[-1]
    names = feature_names(model, CATEGORICAL, NUMERIC)
    weights = [(n, float(w)) for n, w in zip(names, lr.coefficients.toArray())]
    weights.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(weights, "feature string, weight double")


def _test_predictions(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    scored = score(model, test_rows(spark, data_dir), NUMERIC)
    return scored.select("order_id", LABEL, "probability", "prediction")


def return_model_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out test orders scored by the saved classifier trained on the training orders."""
    return _test_predictions(spark, data_dir, load_or_train(spark, data_dir))


def return_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve on the test orders (null with fewer than two classes)."""
    predictions = return_model_test_predictions(spark, data_dir)
    return spark.createDataFrame([(exact_auc(predictions, LABEL),)], "auc double")


def return_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test orders whose prediction equals the observed outcome."""
    return return_model_test_predictions(spark, data_dir).agg(accuracy(LABEL).alias("accuracy"))


def load_or_train(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved classifier; trained and saved first when there is none for these very orders."""
    orders = _fingerprint(training_rows(spark, data_dir)).first()
    same = F.col("rows").eqNullSafe(orders["rows"]) & F.col("digest").eqNullSafe(orders["digest"])
    try:
        known = _saved_models(spark, data_dir).where(same).orderBy(F.desc("saved_at"), "folder").first()
    except AnalysisException:  # nothing saved yet
        known = None
    return PipelineModel.load(known.folder if known else train_and_save(spark, data_dir)[1])


def new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled orders to score, with their declared schema."""
    return read_table(spark, data_dir, "new_orders")


def score_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved classifier, score new orders and write them as a table."""
    model = load_or_train(spark, data_dir)
    scored = score(model, new_orders(spark, data_dir), NUMERIC).select(
        "order_id", "category", "probability", "prediction"
    )
    return write_table(scored, output_path(spark, "score_new_orders", "scored_orders", data_dir))


def order_return_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit, evaluate on held-out orders, save, reload and score new orders in one run."""
    with materialized(split_orders(return_orders(spark, data_dir)), FIT_ROWS_PER_PARTITION) as orders:
        return _model_job(spark, data_dir, usable(orders, "train"), usable(orders, "test"))


def _model_job(spark: SparkSession, data_dir: str, train: DataFrame, test: DataFrame) -> DataFrame:
    model = fit_classifier(train, CATEGORICAL, NUMERIC, LABEL, MAX_ITER, REG_PARAM)
    path = output_path(spark, "order_return_model_job", "model", data_dir)
    model.write().overwrite().save(path)

    predictions = score(model, test, NUMERIC)
    auc = exact_auc(predictions, LABEL)
    test_rows, acc = predictions.agg(F.count(F.lit(1)), accuracy(LABEL)).first()

    reloaded = PipelineModel.load(path)
    scored = score(reloaded, new_orders(spark, data_dir), NUMERIC).select(
        "order_id", "category", "probability", "prediction"
    )
    scored = write_table(scored, output_path(spark, "order_return_model_job", "scored_orders", data_dir))
    row = (train.count(), test_rows, auc, acc, scored.count())
    return spark.createDataFrame(
        [row], "train_rows bigint, test_rows bigint, auc double, accuracy double, scored_rows bigint"
    )


def return_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the L2 penalty by 3-fold cross-validation (AUC) on the training orders.

    Folds come from the seeded order-id bucket, so they are reproducible. One row per
    candidate penalty with its mean AUC; ``chosen`` marks the best.
    """
    train = training_rows(spark, data_dir).withColumn(
        "fold", seeded_bucket("order_id", CV_FOLD_SEED, CV_FOLDS)
    )
    train = train.withColumn(LABEL, F.col(LABEL).cast("double"))
    with materialized(train, FIT_ROWS_PER_PARTITION) as rows:
        return _cross_validate(spark, rows)


def _cross_validate(spark: SparkSession, train: DataFrame) -> DataFrame:
    stages, _ = feature_stages(train, CATEGORICAL, NUMERIC)
    lr = logistic_regression(LABEL, MAX_ITER, REG_PARAM)
    grid = ParamGridBuilder().addGrid(lr.regParam, CV_REG_PARAMS).build()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol=LABEL, metricName="areaUnderROC", numBins=0
    )
    cv = CrossValidator(
        estimator=Pipeline(stages=[*stages, lr]),
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        parallelism=len(CV_REG_PARAMS),
        seed=SEED,
    )
    fitted = cv.fit(train)
    metrics = list(fitted.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    rows = [(CV_REG_PARAMS[i], float(metrics[i]), i == best) for i in range(len(metrics))]
    return spark.createDataFrame(rows, "reg_param double, mean_auc double, chosen boolean")


def return_gbt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the same (unscaled) features; held-out AUC and accuracy.

    Trees split on thresholds, so the scaling stage adds nothing here; the one-hot and
    unseen-value handling is shared with the logistic model.
    """
    orders = split_orders(return_orders(spark, data_dir))
    train, test = usable(orders, "train"), usable(orders, "test")
    gbt = GBTClassifier(
        labelCol=LABEL, featuresCol="raw_features", maxIter=GBT_TREES, maxDepth=4, seed=SEED
    )
    labelled = train.withColumn(LABEL, F.col(LABEL).cast("double"))
    with materialized(labelled, FIT_ROWS_PER_PARTITION) as rows:
        stages, _ = feature_stages(rows, CATEGORICAL, NUMERIC, with_mean=False)
        model = Pipeline(stages=[*stages[:-1], gbt]).fit(rows)
    predictions = score(model, test, NUMERIC)
    auc = exact_auc(predictions, LABEL)
    acc = predictions.agg(accuracy(LABEL)).first()[0]
    return spark.createDataFrame(
        [("gbt", GBT_TREES, auc, acc)], "model string, trees int, auc double, accuracy double"
    )


# --------------------------------------------------------------------------- drift of new orders

#: Width of the value ranges whose counts are accumulated first.
DRIFT_CELL = 10.0


def _greatest_gap(values: DataFrame) -> DataFrame:
    """Per feature, the greatest difference between the shares of known and new values at most x.

    ``values`` has feature, value, known and new (row counts). Counts are accumulated over ranges of
    values first and within each range after that, so no task orders all values of a feature.
    """
    cells = values.withColumn("cell", F.floor(F.col("value") / DRIFT_CELL))
    ranges = cells.groupBy("feature", "cell").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    before = Window.partitionBy("feature").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = ranges.select(
        "feature", "cell", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("known", "new")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("known", "new")],
    )
    upto = Window.partitionBy("feature", "cell").orderBy("value")
    share = lambda c: F.try_divide(F.sum(c).over(upto) + F.col(f"{c}_before"), F.col(f"{c}_all"))
    gaps = cells.join(ranges, ["feature", "cell"]).select("feature", F.abs(share("known") - share("new")).alias("gap"))
    return gaps.groupBy("feature").agg(F.max("gap").alias("distance"))


def new_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how far new orders differ from the known ones: nulls, unseen values, distribution."""
    sides = return_orders(spark, data_dir).distinct().withColumn("side", F.lit("known")).unionByName(
        new_orders(spark, data_dir).withColumn("side", F.lit("new"))
    )
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("label"), F.lit(None).cast("double").alias("value")) for c in CATEGORICAL]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("label"), number(c).alias("value")) for c in NUMERIC]
    on = lambda side: F.count_if(F.col("side") == side).alias(side)
    counts = sides.select("side", F.inline(F.array(*cells))).groupBy("feature", "label", "value").agg(on("known"), on("new"))

    given = F.col("label").isNotNull() | F.col("value").isNotNull()
    total = lambda c, where=None: F.coalesce(F.sum(F.when(where, F.col(c)) if where is not None else F.col(c)), F.lit(0))
    features = counts.groupBy("feature").agg(
        *[F.try_divide(total(c, ~given), total(c)).alias(f"{c}_null_share") for c in ("known", "new")],
        *[total(c, given).alias(f"{c}_given") for c in ("known", "new")],
        F.min(F.when(F.col("known") > 0, F.col("value"))).alias("low"), F.max(F.when(F.col("known") > 0, F.col("value"))).alias("high"),
    )
    judged = counts.where(given).join(F.broadcast(features), "feature")
    outside = F.when(F.col("label").isNotNull(), F.col("known") == 0).otherwise((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    share = lambda c: F.try_divide(F.col(c), F.col(f"{c}_given"))
    seen = judged.groupBy("feature").agg(
        F.when((F.first("new_given") > 0) & (F.first("known_given") > 0), total("new", outside) / F.first("new_given")).alias("unseen_share"),
        (F.sum(F.abs(share("known") - share("new"))) / 2).alias("spread"),
    )
    gaps = _greatest_gap(counts.where("value is not null").select("feature", "value", "known", "new"))
    return features.join(seen, "feature", "left").join(gaps, "feature", "left").select(
        "feature", "known_null_share", "new_null_share", "unseen_share",
        F.when(F.col("feature").isin(CATEGORICAL), F.col("spread")).otherwise(F.col("distance")).alias("distance"),
    )


def _drift_sql(feature: str) -> str:
    value = f"CASE WHEN isnan(CAST({feature} AS DOUBLE)) THEN NULL ELSE {feature} END" if feature in NUMERIC else feature
    sides = f"""WITH k AS (SELECT {value} AS v FROM (SELECT DISTINCT * FROM return_orders)), n AS (SELECT {value} AS v FROM new_orders)"""
    if feature in NUMERIC:
        unseen = "v < (SELECT min(v) FROM k) OR v > (SELECT max(v) FROM k)"
        distance = """max(abs((SELECT count(*) FROM k WHERE k.v <= x.v) / (SELECT count(v) FROM k)
                            - (SELECT count(*) FROM n WHERE n.v <= x.v) / (SELECT count(v) FROM n)))"""
    else:
        unseen = "v NOT IN (SELECT v FROM k WHERE v IS NOT NULL)"
        distance = """sum(abs((SELECT count(*) FROM k WHERE k.v = x.v) / (SELECT count(v) FROM k)
                            - (SELECT count(*) FROM n WHERE n.v = x.v) / (SELECT count(v) FROM n))) / 2"""
    return f"""SELECT * FROM ({sides}
SELECT '{feature}' AS feature, (SELECT 1 - count(v) / count(*) FROM k) AS known_null_share, (SELECT 1 - count(v) / count(*) FROM n) AS new_null_share,
  (SELECT count(*) FILTER (WHERE {unseen}) / count(*) FROM n WHERE v IS NOT NULL) AS unseen_share,
  (SELECT {distance} FROM (SELECT v FROM k WHERE v IS NOT NULL UNION SELECT v FROM n WHERE v IS NOT NULL) x) AS distance)
"""


NEW_ORDER_DRIFT_SQL = " UNION ALL ".join(map(_drift_sql, [*CATEGORICAL, *NUMERIC]))

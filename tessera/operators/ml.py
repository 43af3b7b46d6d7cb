"""Classifier pipeline on tables: keyed split, frequency indexing, one-hot encoding, scaling,
logistic regression, evaluation and model persistence, all with Spark MLlib.

Category values never seen in training (or null) are mapped to the last-indexed training
value by the first pipeline stage, so they get the same all-zero one-hot slots instead of
failing the scoring job or widening the feature vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import seeded_bucket


def keyed_split(df: DataFrame, key: str, seed: int, train_percent: int) -> DataFrame:
    """Add ``bucket`` (0..99 from a seeded hash of ``key``) and ``split`` ('train' or 'test').

    Membership depends only on the key, never on partitioning, row order or other rows.
    """
    bucket = seeded_bucket(key, seed, 100)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_percent, "train").otherwise("test")
    )


def frequency_index(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index each feature's values by descending frequency, ties by value ascending.

    Columns: feature, value, row_count, idx (0-based). This is the order StringIndexer uses.
    """
    from pyspark.sql import Window

    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])
    counts = df.select(F.inline(values)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("feature").orderBy(F.col("row_count").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fit_indexer(train: DataFrame, categorical: Sequence[str]) -> StringIndexerModel:
    """One frequency-ordered StringIndexer for all categorical columns, fitted on the training
    rows in a single pass. It reads the ``<column>_key`` columns made by :func:`unseen_to_last`."""
    indexer = StringIndexer(
        inputCols=list(categorical),
        outputCols=[f"{c}_idx" for c in categorical],
        stringOrderType="frequencyDesc",
        handleInvalid="error",
    )
    return indexer.fit(train).setInputCols([f"{c}_key" for c in categorical])


def unseen_to_last(indexer: StringIndexerModel, categorical: Sequence[str]) -> Transformer:
    """Stage mapping values absent from training (and nulls) to the last-indexed training value."""
    cases = []
    for c, labels in zip(categorical, indexer.labelsArray):
        labels = list(labels)
        known = ", ".join(_sql_text(v) for v in labels)
        cases.append(
            f"CASE WHEN `{c}` IN ({known}) THEN `{c}` ELSE {_sql_text(labels[-1])} END AS `{c}_key`"
        )
    return SQLTransformer(statement="SELECT *, " + ", ".join(cases) + " FROM __THIS__")


def feature_stages(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    with_mean: bool = True,
) -> tuple[list, StringIndexerModel]:
    """Stages from raw columns to a scaled ``features`` vector, with the fitted indexer.

    One-hot vectors drop the last-indexed value (all zeros); nulls in numeric columns become
    NaN so the row's score is NaN (reported as null) rather than an error.
    """
    indexer = fit_indexer(train, categorical)
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_ohe" for c in categorical],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_ohe" for c in categorical] + list(numeric),
        outputCol="raw_features",
        handleInvalid="keep",
    )
    scaler = StandardScaler(
        inputCol="raw_features", outputCol="features", withMean=with_mean, withStd=True
    )
    stages = [unseen_to_last(indexer, categorical), indexer, encoder, assembler, scaler]
    return stages, indexer


def logistic_regression(label: str, max_iter: int = 10, reg_param: float = 0.1) -> LogisticRegression:
    """Binary logistic regression with intercept and an L2 penalty on the scaled features."""
    return LogisticRegression(
        labelCol=label,
        featuresCol="features",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=False,
        threshold=0.5,
    )


def fit_classifier(
    train: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    max_iter: int = 10,
    reg_param: float = 0.1,
) -> PipelineModel:
    """Fit every stage (index, encode, assemble, scale, regress) on the training rows only."""
    stages, _ = feature_stages(train, categorical, numeric)
    model = Pipeline(stages=[*stages, logistic_regression(label, max_iter, reg_param)])
    return model.fit(train)


def feature_names(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """Names of the feature slots in order: ``<column>=<value>`` per one-hot slot, then numerics."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    names = []
    for c, labels in zip(categorical, indexer.labelsArray):
        names += [f"{c}={v}" for v in list(labels)[:-1]]
    return names + list(numeric)


def score(model: PipelineModel, df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Add ``probability`` (of the positive class) and ``prediction`` (1.0 above 0.5).

    Rows with a null numeric feature get null for both. A row's result depends only on that
    row and the model.
    """
    complete = F.lit(True)
    for c in numeric:
        complete = complete & F.col(c).isNotNull()
    probability = F.when(complete, vector_to_array("probability")[1])
    scored = model.transform(df).select(*[F.col(c) for c in df.columns], probability.alias("probability"))
    prediction = F.when(F.col("probability") > 0.5, 1.0).when(F.col("probability").isNotNull(), 0.0)
    return scored.withColumn("prediction", prediction)


def exact_auc(scored: DataFrame, label: str, score_col: str = "probability") -> float | None:
    """Area under the ROC curve over all pairs, ties counting one half; None with one class.

    ``numBins=0`` keeps every distinct score as a curve point, so no down-sampling happens;
    the scores are grouped and sorted by the evaluator across the cluster.
    """
    classes = scored.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).first()
    if not classes["pos"] or not classes["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.withColumn(label, F.col(label).cast("double"))))


def accuracy(label: str) -> Column:
    """Aggregate expression: share of rows whose prediction equals the label (null if none)."""
    return F.avg((F.col("prediction") == F.col(label).cast("double")).cast("double"))

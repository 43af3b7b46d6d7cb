"""Buyers in four segments by how often, how much and how recently they purchased."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import exact_sum
from tessera.operators.layout import materialized, write_table
from tessera.plans.events import raw_events, silver_from_raw
from tessera.session import output_path

SEGMENTS = 4
HABITS = ["purchases", "spend", "days_since_purchase"]
MAX_ROUNDS = 200
#: Starts of the clustering; the one with the least distance to the centres is kept.
SEEDS = [1, 2, 3]
ROWS_PER_PARTITION = 500_000


def purchase_habits(events: DataFrame) -> DataFrame:
    """Number, total and age in days of each user's purchases; the latest purchase of all has age 0."""
    users = events.where("event_type = 'purchase' AND user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), exact_sum("amount").alias("spend"), F.max("event_ts").alias("latest")
    )
    newest = users.agg(F.max("latest").alias("newest"))
    age = F.expr("CAST(EXTRACT(DAY FROM newest - latest) AS INT)").alias("days_since_purchase")
    return users.join(F.broadcast(newest)).select("user_id", "purchases", "spend", age)


def positions(habits: DataFrame) -> DataFrame:
    """The logarithms of the habits that users are compared by."""
    return habits.withColumns({f"log_{name}": F.log1p(name) for name in HABITS})


def fit_segments(habits: DataFrame) -> PipelineModel:
    """Standardise the logarithms and find the segments' centres, from the best of several starts.

    Users at fewer than four different positions form that many segments (the other solver fails on them).
    """
    placed = positions(habits)
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{name}" for name in HABITS], outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="position", withMean=True, withStd=True),
    ]).fit(placed)
    with materialized(scaling.transform(placed).select("position"), ROWS_PER_PARTITION) as points:
        fits = [KMeans(k=SEGMENTS, featuresCol="position", predictionCol="cluster", maxIter=MAX_ROUNDS, seed=s, solver="row").fit(points) for s in SEEDS]
    return PipelineModel([*scaling.stages, min(fits, key=lambda fit: fit.summary.trainingCost)])


def assign_segments(model: PipelineModel, habits: DataFrame) -> DataFrame:
    """Each user's segment, numbered from the one whose users spend most on average."""
    assigned = model.transform(positions(habits)).select("user_id", *HABITS, "cluster")
    means = assigned.groupBy("cluster").agg(F.avg("spend").alias("mean")).select(F.struct(F.negative("mean").alias("rank"), "cluster").alias("found"))
    order = F.broadcast(means.agg(F.expr("transform(array_sort(collect_list(found)), f -> f.cluster)").alias("clusters")))
    return assigned.join(order).select("user_id", *HABITS, F.array_position("clusters", F.col("cluster")).cast("int").alias("segment"))


def user_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the segmentation of all buyers, and assign them by the saved model."""
    path = lambda table: output_path(spark, "user_spend_segments", table, data_dir)
    habits = write_table(purchase_habits(silver_from_raw(raw_events(spark, data_dir))), path("habits"))
    if habits.isEmpty():
        return habits.withColumn("segment", F.lit(None).cast("int"))
    fit_segments(habits).write().overwrite().save(path("model"))
    return assign_segments(PipelineModel.load(path("model")), habits)

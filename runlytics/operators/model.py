"""The expected-heart-rate model: clean, split, train, evaluate, calibrate, save and load.

Features, in this order: cadence, elevation, distance, temperature, humidity, aqi; the label
is heart_rate. The model is a two-stage Spark ML pipeline (vector assembler, random-forest
regressor with 30 trees of depth at most 6). The fatigue threshold is the holdout RMSE
rounded half up to two decimals, stored beside the model so that the scorer can read it
again for each batch.

The split is a hash split: every row falls into one of 10,000 buckets by a hash of its seven
values, and the first buckets that hold about 30% of the rows form the holdout. Identical rows
share a side, and the same input always gives the same split whatever its partitioning.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runlytics.context import path_exists
from runlytics.schemas import FEATURE_COLUMNS, LABEL_COLUMN

TRAINING_COLUMNS = FEATURE_COLUMNS + [LABEL_COLUMN]
HOLDOUT_SHARE = 0.3
SPLIT_SEED = 42
NUM_TREES = 30
MAX_DEPTH = 6
FOREST_SEED = 42
# Hash buckets of the split; its share is exact to about one bucket.
SPLIT_BUCKETS = 10_000
# The forest keeps its rows in memory, about 300 bytes each, far more than they take in a file.
ROWS_PER_PART = 250_000


def training_rows(runs: DataFrame) -> DataFrame:
    """Training rows with all six features and the label; repeats stay."""
    cond = None
    for c in TRAINING_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return runs.filter(cond).select(*TRAINING_COLUMNS)


def _hash_bucket(seed: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in TRAINING_COLUMNS]), F.lit(SPLIT_BUCKETS))


def split_rows(
    clean: DataFrame, holdout_share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Tag every clean row ``train`` or ``holdout`` by a hash of its values.

    Rows are counted in a fixed number of hash buckets, and the holdout is the first buckets
    that come closest to its share, so the split does not depend on partitioning.
    """
    hashed = clean.withColumn("_bucket", _hash_bucket(seed))
    counts = np.zeros(SPLIT_BUCKETS + 1)
    for row in hashed.groupBy("_bucket").count().collect():
        counts[row["_bucket"] + 1] = row["count"]
    before = np.cumsum(counts)
    cut = int(np.abs(before - holdout_share * before[-1]).argmin())
    subset = F.when(F.col("_bucket") < cut, F.lit("holdout")).otherwise(F.lit("train"))
    return hashed.withColumn("subset", subset).drop("_bucket")


def hold_out_keys(
    rows: DataFrame, key: str, holdout_share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Tag all rows of a key together as ``train`` or ``holdout``, by a hash of the key.

    About ``holdout_share`` of the keys are held out, the same ones on every run. With two keys or
    more, both sides have some; a single key is for training.
    """
    hashed = F.xxhash64(F.lit(seed), key)
    low, high = rows.agg(*[F.coalesce(f(hashed), F.lit(0)) for f in (F.min, F.max)]).first()
    cut = max(int((holdout_share - 0.5) * 2**64), low)
    held_out = (hashed <= cut) & (hashed < high)
    return rows.withColumn("subset", F.when(held_out, "holdout").otherwise("train"))


def in_even_parts(rows: DataFrame, size: int = ROWS_PER_PART) -> DataFrame:
    """All rows, in partitions of about ``size`` rows at most, so that what a training task holds
    does not grow with the table. Rows that fit into one partition stay where they are."""
    parts = -(-rows.count() // size)
    return rows.repartition(max(parts, rows.rdd.getNumPartitions())) if parts > 1 else rows


def build_pipeline(
    num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = FOREST_SEED
) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL_COLUMN,
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest])


def predict(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``prediction``; without a model the prediction is the observed heart rate."""
    if model is None:
        return df.withColumn("prediction", F.col(LABEL_COLUMN).cast("double"))
    return model.transform(df).drop("features")


def regression_metrics(predicted: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """RMSE, MAE and R² of ``prediction`` against the label, in one aggregate."""
    err = F.col(label) - F.col("prediction")
    agg = predicted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        F.var_pop(label).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("rows")
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.sqrt("mse").alias("rmse"),
        F.col("mae"),
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )


def runner_thresholds(split: DataFrame, model: PipelineModel, default: float) -> DataFrame:
    """Each athlete's fatigue threshold: the model's error on the athlete's runs it has not seen.

    ``split`` holds ``athlete_id``, ``run_id`` and ``subset`` next to the training columns. Athletes
    without held-out rows get the default.
    """
    held_out = F.col("subset") == "holdout"
    counts = split.groupBy("athlete_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("clean_rows"),
        F.count_if(held_out).alias("holdout_rows"),
    )
    error = F.col(LABEL_COLUMN) - F.col("prediction")
    errors = predict(split.filter(held_out), model).groupBy("athlete_id").agg(
        F.sqrt(F.avg(error * error)).alias("rmse")
    )
    threshold = F.coalesce(calibrated_threshold(F.col("rmse")), F.lit(default))
    return counts.join(errors, "athlete_id", "left").withColumn("threshold", threshold)


def calibrated_threshold(rmse: F.Column) -> F.Column:
    """The fatigue threshold: RMSE rounded half up to two decimals."""
    return F.round(rmse, 2)


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Each feature paired with its importance in the trained forest."""
    assembler, forest = model.stages[0], model.stages[-1]
    names = assembler.getInputCols()
    values = forest.featureImportances.toArray().tolist()
    rows = [(i, name, float(v)) for i, (name, v) in enumerate(zip(names, values))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


@dataclass
class FatigueModel:
    """A trained model with its holdout and calibration."""

    model: PipelineModel
    split: DataFrame
    threshold: float
    path: str

    @property
    def holdout(self) -> DataFrame:
        return self.split.filter(F.col("subset") == "holdout").drop("subset")

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("subset") == "train").drop("subset")


def save_model(model: PipelineModel, threshold: float, path: str) -> None:
    """Save the model (overwriting) and store its threshold beside it."""
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(float(threshold),)], "threshold double").write.mode(
        "overwrite"
    ).parquet(f"{path}/threshold")


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load a saved model; a missing one gives None, an unreadable one raises."""
    return PipelineModel.load(f"{path}/model") if path_exists(spark, f"{path}/model") else None


def load_threshold(spark: SparkSession, path: str, default: float) -> DataFrame:
    """One-row threshold table stored beside the model, or the default when absent."""
    try:
        stored = spark.read.parquet(f"{path}/threshold")
        return stored.agg(F.coalesce(F.max("threshold"), F.lit(default)).alias("threshold"))
    except AnalysisException:
        return spark.range(1).select(F.lit(default).alias("threshold"))


def model_key(source: str) -> str:
    """Stable folder name for the model trained on one training table."""
    params = f"{source}|{NUM_TREES}|{MAX_DEPTH}|{FOREST_SEED}|{HOLDOUT_SHARE}|{SPLIT_SEED}|v1"
    return hashlib.sha1(params.encode("utf-8")).hexdigest()[:16]

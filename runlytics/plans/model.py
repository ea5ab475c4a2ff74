"""Expected-heart-rate model jobs: clean, split, train, calibrate and validate.

Training saves the pipeline model, the tagged split, the holdout CSV with a header and the
threshold into one folder. The newest model replaces earlier ones for every later job, also in
other applications, until the files of the training table change.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from runlytics.context import files_version, model_dir, path_exists, table_path
from runlytics.operators import model as m
from runlytics.operators.fatigue import DEFAULT_THRESHOLD
from runlytics.plans.environment import environment_asof_points
from runlytics.sources import tables
from runlytics.sources.sinks import write_holdout

PREDICTION_REPORT_SIZE = 20
FINISHED_SCHEMA = "path string, trained_at double"
RUNNER_SCHEMA = (
    "athlete_id bigint, runs bigint, clean_rows bigint, holdout_rows bigint, rmse double, threshold double"
)
COMPARISON_SCHEMA = (
    "model string, train_rows bigint, holdout_rows bigint, rmse double, mae double, r2 double, kept boolean"
)
_LOADED: dict[tuple[str, str], m.FatigueModel] = {}


def _model_folder(spark: SparkSession, data_dir: str, table: str = "historical_runs") -> str:
    """Folder of the models trained on the present files of a training table."""
    return _folder_for(spark, table_path(data_dir, table))


def _folder_for(spark: SparkSession, source: str) -> str:
    return f"{model_dir(spark)}/fatigue-{m.model_key(f'{source}|{files_version(spark, source)}')}"


def saved_model(spark: SparkSession, data_dir: str) -> m.FatigueModel | None:
    """The newest model that any application trained on the training table as it is now."""
    return _load(spark, _model_folder(spark, data_dir))


def live_model(spark: SparkSession, data_dir: str) -> m.FatigueModel | None:
    """The model that the live pipeline uses: the one last kept by a retraining, or else the
    newest one trained."""
    folder = _model_folder(spark, data_dir)
    return _load(spark, folder, "kept") or _load(spark, folder)


def _load(spark: SparkSession, folder: str, listing: str = "finished") -> m.FatigueModel | None:
    if not path_exists(spark, f"{folder}/{listing}"):
        return None
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{folder}/{listing}")
    path = finished.agg(F.max_by("path", "trained_at")).first()[0]
    if path is None:
        return None
    return m.FatigueModel(
        model=m.load_model(spark, path),
        split=spark.read.parquet(f"{path}/split"),
        threshold=m.load_threshold(spark, path, None).first()["threshold"],
        path=path,
    )


def _list(spark: SparkSession, folder: str, path: str, listing: str = "finished") -> None:
    """List a complete model folder, from where later applications find it."""
    row = spark.createDataFrame([(path, time.time())], FINISHED_SCHEMA)
    row.write.mode("append").parquet(f"{folder}/{listing}")


def _fit_and_save(
    spark: SparkSession, split: DataFrame, folder: str
) -> tuple[m.FatigueModel, Row]:
    """Write a tagged split, train on one side of it, calibrate on the other, and save all."""
    split.write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    model = m.build_pipeline().fit(m.in_even_parts(split.filter(F.col("subset") == "train")))
    metrics = m.regression_metrics(m.predict(split.filter(F.col("subset") == "holdout"), model))
    found = metrics.withColumn("threshold", m.calibrated_threshold(F.col("rmse"))).first()
    threshold = DEFAULT_THRESHOLD if found["threshold"] is None else found["threshold"]
    m.save_model(model, threshold, folder)
    return m.FatigueModel(model=model, split=split, threshold=threshold, path=folder), found


def train(spark: SparkSession, data_dir: str) -> m.FatigueModel:
    """Train, calibrate and save the model from the training table of a data folder."""
    return _train(spark, _model_folder(spark, data_dir), tables.historical_runs(spark, data_dir))[0]


def _train(spark: SparkSession, models: str, runs: DataFrame) -> tuple[m.FatigueModel, Row]:
    """Each training has a folder of its own and is listed once it is complete, so applications
    that still read an earlier model are not disturbed."""
    folder = f"{models}/{uuid.uuid4().hex}"
    fitted, found = _fit_and_save(spark, m.split_rows(m.training_rows(runs)), folder)
    write_holdout(fitted.holdout, f"{folder}/holdout_csv")
    _list(spark, models, folder)
    return fitted, found


def release_from_csv(spark: SparkSession, path: str) -> dict:
    """Train on CSV files of past runs and release the model, its holdout and its threshold.

    A later release for the same path replaces this one. Returns the row counts and the error
    on the holdout.
    """
    runs = tables.read_training_csv(spark, path)
    fitted, found = _train(spark, _folder_for(spark, path), runs)
    return {
        "csv_rows": runs.count(),
        "train_rows": fitted.train.count(),
        "holdout_rows": found["rows"],
        "trained_rmse": found["rmse"],
    }


def validate_release(spark: SparkSession, path: str) -> dict:
    """Measure the newest model released for CSV files again, on the holdout saved as CSV."""
    released = _load(spark, _folder_for(spark, path))
    if released is None:
        raise FileNotFoundError(f"no model was released for the present files of {path}")
    holdout = tables.read_training_csv(spark, f"{released.path}/holdout_csv")
    found = m.regression_metrics(m.predict(holdout, released.model)).first()
    return {"validated_rmse": found["rmse"], "threshold": released.threshold}


def fatigue_model(spark: SparkSession, data_dir: str, retrain: bool = False) -> m.FatigueModel:
    """The model for a data folder: loaded once per application, trained when missing."""
    folder = _model_folder(spark, data_dir)
    key = (spark.sparkContext.applicationId, folder)
    if not retrain and key in _LOADED:
        return _LOADED[key]
    fitted = None if retrain else _load(spark, folder)
    if fitted is None:
        fitted = train(spark, data_dir)
    _LOADED[key] = fitted
    return fitted


def training_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that have all six features and the label."""
    return m.training_rows(tables.historical_runs(spark, data_dir))


def split_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training rows tagged 70% ``train`` and 30% ``holdout``, repeatably."""
    return m.split_rows(training_rows_clean(spark, data_dir))


def _holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fatigue_model(spark, data_dir)
    return m.regression_metrics(m.predict(fitted.holdout, fitted.model))


def train_fatigue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and report split sizes, holdout metrics and the threshold."""
    fitted = fatigue_model(spark, data_dir, retrain=True)
    counts = fitted.split.agg(
        F.count_if(F.col("subset") == "train").alias("train_rows"),
        F.count_if(F.col("subset") == "holdout").alias("holdout_rows"),
    ).first()
    metrics = m.regression_metrics(m.predict(fitted.holdout, fitted.model))
    return metrics.select(
        F.lit(counts["train_rows"]).cast("bigint").alias("train_rows"),
        F.lit(counts["holdout_rows"]).cast("bigint").alias("holdout_rows"),
        "rmse",
        "mae",
        "r2",
        m.calibrated_threshold(F.col("rmse")).alias("threshold"),
    )


def fatigue_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated threshold stored beside the model (15.0 without a model)."""
    fitted = fatigue_model(spark, data_dir)
    return m.load_threshold(spark, fitted.path, DEFAULT_THRESHOLD)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of the model on the holdout."""
    return _holdout_metrics(spark, data_dir).select("rmse", "mae", "r2")


def validate_fatigue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout row count and error metrics of the saved model."""
    return _holdout_metrics(spark, data_dir).select("rows", "rmse", "mae", "r2")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the six features with its importance in the trained forest."""
    return m.feature_importances(spark, fatigue_model(spark, data_dir).model)


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 holdout rows in feature order with their prediction to two decimals."""
    fitted = fatigue_model(spark, data_dir)
    first = fitted.holdout.orderBy(m.LABEL_COLUMN, *m.FEATURE_COLUMNS).limit(
        PREDICTION_REPORT_SIZE
    )
    predicted = m.predict(first, fitted.model)
    return predicted.select(
        *m.FEATURE_COLUMNS,
        m.LABEL_COLUMN,
        F.round("prediction", 2).alias("predicted_heart_rate"),
    )


def runner_fatigue_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fatigue threshold for every runner, from the error of one common model on whole runs that
    it has never seen. The model and the thresholds are saved side by side."""
    folder = f"{_model_folder(spark, data_dir, 'athlete_runs')}/{uuid.uuid4().hex}"
    columns = ["athlete_id", "run_id", *m.TRAINING_COLUMNS]
    clean = tables.athlete_runs(spark, data_dir).select(*columns).dropna()
    if clean.isEmpty():
        return spark.createDataFrame([], RUNNER_SCHEMA)
    fitted, _ = _fit_and_save(spark, m.hold_out_keys(clean, "run_id"), folder)
    thresholds = m.runner_thresholds(fitted.split, fitted.model, DEFAULT_THRESHOLD)
    thresholds.write.parquet(f"{folder}/runner_thresholds")
    return spark.read.parquet(f"{folder}/runner_thresholds")


def retrain_on_recorded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model on the recorded points, compare it with the present one on sessions that
    neither has seen, and keep the better one for the live pipeline."""
    models = _model_folder(spark, data_dir)
    folder = f"{models}/{uuid.uuid4().hex}"
    present = fatigue_model(spark, data_dir)
    recorded = environment_asof_points(spark, data_dir).filter(F.col("session_id").isNotNull())
    recorded = recorded.select("session_id", *m.TRAINING_COLUMNS)
    if recorded.isEmpty():
        raise ValueError("there are no recorded sessions to train on")
    fitted, new = _fit_and_save(spark, m.hold_out_keys(recorded, "session_id"), folder)
    old = m.regression_metrics(m.predict(fitted.holdout, present.model)).first()
    better = new["rmse"] is not None and new["rmse"] < old["rmse"]
    _list(spark, models, fitted.path if better else present.path, "kept")
    rows = [
        (name, model.train.count(), found["rows"], found["rmse"], found["mae"], found["r2"], kept)
        for name, model, found, kept in (
            ("historical", present, old, not better), ("recorded", fitted, new, better)
        )
    ]
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)

"""Train, save and apply imputation models for failed sensors."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.jobs.run import JobResult, Run
from stationlake.models.stand_ins import ImputationSpec
from stationlake.scaling.checkpoints import freeze
from stationlake.sinks.versions import VersionedTable

# Hold out whole hours to limit data leakage, since adjacent minutes are highly correlated.
IS_HELD_OUT = "hour(ts) % 4 = 0"

_MODEL_SCHEMA = "cell string, ratio double, n_examples bigint"


def _model_versions(
    spec: ImputationSpec, examples: DataFrame, folder: str
) -> VersionedTable:
    return VersionedTable(
        examples.sparkSession, f"{folder}/models/from_{spec.model.given}"
    )


def score(spec: ImputationSpec, examples: DataFrame, folder: str) -> DataFrame:
    """Predict with the latest model that ``train`` saved to ``folder``."""
    model_table = _model_versions(spec, examples, folder)
    if model_table.current() is None:
        raise FileNotFoundError(f"There is no model in {folder}; train it first")
    predictions = spec.model.predict(examples, model_table.read(_MODEL_SCHEMA))
    return predictions.select("acronym", "ts", spec.model.given, "actual", "predicted")


def _compute_error_metrics(
    spec: ImputationSpec, train_df: DataFrame, predictions: DataFrame
) -> DataFrame:
    baseline_ratio = train_df.agg(*named_columns(ratio=spec.baseline_ratio)).scalar()
    errors_df = add_columns(
        predictions.withColumn("ratio", baseline_ratio),
        model="predicted - actual",
        baseline=f"{spec.model.given} * ratio - actual",
    )
    return errors_df.agg(
        *named_columns(
            n_readings="count(actual)",
            model_mae="avg(abs(model))",
            baseline_mae="avg(abs(baseline))",
            model_rmse="sqrt(avg(model * model))",
            baseline_rmse="sqrt(avg(baseline * baseline))",
        )
    )


def train(
    spec: ImputationSpec, examples: DataFrame, folder: str, run_time: datetime
) -> JobResult:
    """Fit and save a model, then report model and baseline errors on the held-out hours.

    The result contains predictions for held-out readings and for readings from failed sensors.
    """
    run = Run(examples.sparkSession, folder, "train", run_time, given=spec.model.given)
    examples = freeze(examples)
    is_unseen = f"{IS_HELD_OUT} OR actual IS NULL"
    train_df = examples.filter(f"NOT ({is_unseen})")
    model_df = spec.model.fit(spec.augment(train_df))
    run.step(
        "model",
        lambda: _model_versions(spec, examples, folder).publish(model_df.write.parquet),
    )
    predictions = score(spec, examples.filter(is_unseen), folder)
    run.report(
        "held_out_error",
        _compute_error_metrics(spec, train_df, predictions),
        logging.INFO,
    )
    return JobResult(predictions, run)

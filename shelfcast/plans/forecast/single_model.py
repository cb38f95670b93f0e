"""Fit one model, predict the train, validation and scoring sets, and report its error metrics.

Each job returns the predictions and logs the train RMSE and the validation RMSE, R2 and MAE. If
``output_dir`` is set, it writes the model, ``<model>_predictions`` and ``<model>_errors`` there.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import MODEL_ID_COLUMNS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.models.suite import TrainingRun, required_features
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import run_concurrently
from shelfcast.sinks.outputs import OutputStore

logger = logging.getLogger(__name__)


def boosted_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict next month's units for all three splits using boosted trees with early stopping."""
    return _run_model_forecast("boosted", spark, data_dir, output_dir, config)


def forest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict next month's units for all three splits using a random forest."""
    return _run_model_forecast("forest", spark, data_dir, output_dir, config)


def linear_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict next month's units for all three splits using least squares on scaled features."""
    return _run_model_forecast("linear", spark, data_dir, output_dir, config)


def _run_model_forecast(
    model_name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    config: ForecastConfig,
) -> DataFrame:
    pipeline = PreparationPipeline.read(
        spark, data_dir, config, required_features(config, [model_name])
    )
    outputs = OutputStore.open(spark, data_dir, output_dir, config)
    training_run = TrainingRun(
        model_name, lambda: pipeline.labelled, config, outputs if output_dir else None
    )

    def predict() -> DataFrame:
        model_inputs = pipeline.model_inputs
        return training_run.model.predict(model_inputs).select(
            *MODEL_ID_COLUMNS, "label", "prediction"
        )

    errors, predictions = run_concurrently(
        spark,
        lambda: outputs.table(f"{model_name}_errors", training_run.errors).first(),
        lambda: (
            outputs.table(f"{model_name}_predictions", predict)
            if output_dir
            else predict()
        ),
    )
    logger.info("errors: %s", errors.asDict())
    return predictions

"""Stacked ensemble of the three base models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import MODEL_ID_COLUMNS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import create_literal_table
from shelfcast.models.linear import fit_linear
from shelfcast.models.suite import (
    MODEL_NAMES,
    TrainingSuite,
    required_features,
    predict_all,
)
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.outputs import OutputStore

logger = logging.getLogger(__name__)

PREDICTION_COLUMNS = tuple(f"{name}_prediction" for name in MODEL_NAMES)


def stacked_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Blend the base models' validation and scoring predictions with a least-squares meta-model.

    The meta-model is fitted on the validation set, which the base models were not trained on, so
    its own validation errors are optimistic. Its intercept and weights are logged and written to
    ``blend_weights``.
    """
    pipeline = PreparationPipeline.read(
        spark, data_dir, config, required_features(config)
    )
    outputs = OutputStore.open(spark, data_dir, output_dir, config)
    suite = TrainingSuite(
        spark, lambda: pipeline.labelled, config, outputs if output_dir else None
    )

    def predict() -> DataFrame:
        model_inputs = pipeline.separate_sets.filter("split <> 'train'")
        return predict_all(suite.models(), model_inputs, [*MODEL_ID_COLUMNS, "label"])

    forecasts = outputs.table("model_forecasts", predict)
    meta_model = fit_linear(
        forecasts.filter("split = 'validation'"), PREDICTION_COLUMNS, scaled=False
    )
    terms = meta_model.raw_terms()
    weights = create_literal_table(spark, terms, "term STRING, weight DOUBLE")
    outputs.table("blend_weights", lambda: weights)
    logger.info("blend: %s", dict(terms))
    return meta_model.predict(forecasts)

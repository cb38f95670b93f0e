"""Separate training and batch scoring jobs, and submission generation from the best model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import REQUEST_COLUMNS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.folders import Location
from shelfcast.models.suite import (
    TrainingSuite,
    required_features,
    load_models,
    predict_each,
)
from shelfcast.operators.lookup import shuffle_join
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import run_concurrently
from shelfcast.sinks.outputs import OutputStore, resolve_output_folder
from shelfcast.sources.csv_files import restore_header_names
from shelfcast.sources.layouts import SUBMISSION
from shelfcast.sources.tables import read_table


def train_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> None:
    """Fit the three models and save each with its features and its scaling bounds or best round."""
    pipeline = PreparationPipeline.read(
        spark, data_dir, config, required_features(config)
    )
    outputs = OutputStore.open(spark, data_dir, model_dir, config)
    TrainingSuite(spark, lambda: pipeline.labelled, config, outputs).models()


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the saved models and write one prediction per request and model, without retraining."""
    models = load_models(Location(spark, model_dir))

    def predict() -> DataFrame:
        features = {feature for model in models.values() for feature in model.features}
        scoring = PreparationPipeline.read(spark, data_dir, config, features).scoring
        return predict_each(models, scoring, REQUEST_COLUMNS)

    outputs = OutputStore.open(spark, data_dir, output_dir, config, model_dir=model_dir)
    return outputs.table("predictions", predict)


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Train and save the three models, then reload them and score every request."""
    output_root = resolve_output_folder(spark, output_dir, "saved-models")
    model_dir = (output_root / "training").path
    scoring_dir = (output_root / "scoring").path
    train_models(spark, data_dir, model_dir, config)
    return score_with_saved_models(spark, data_dir, model_dir, scoring_dir, config)


def best_model_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Populate the submission template using the model with the lowest validation RMSE.

    Ties are broken alphabetically by model name. Template rows with no matching request get a null
    prediction. Writes the submission CSV, error metrics and requests missing from the template.
    """
    outputs = OutputStore.open(spark, data_dir, output_dir, config)
    pipeline = PreparationPipeline.read(
        spark, data_dir, config, required_features(config)
    )
    template = read_table(spark, data_dir, "submission_template").select("request_id")
    unmatched_requests = shuffle_join(
        pipeline.inputs.requests, template, ["request_id"], "anti"
    )
    suite = TrainingSuite(
        spark, lambda: pipeline.labelled, config, outputs if output_dir else None
    )
    errors, *_ = run_concurrently(
        spark,
        lambda: outputs.table("model_errors", suite.errors),
        lambda: pipeline.scoring,
        lambda: outputs.table("requests_missing_from_form", lambda: unmatched_requests),
    )
    best_model_name = (
        errors.orderBy(F.asc_nulls_last("validation_rmse"), "model").first().model
    )

    def build_submission() -> DataFrame:
        forecasts = suite.models()[best_model_name].predict(
            pipeline.scoring, "item_cnt_month"
        )
        return shuffle_join(template, forecasts, ["request_id"], "left").selectExpr(
            "request_id",
            "shop_id IS NOT NULL AS is_requested",
            f"'{best_model_name}' AS model",
            "item_cnt_month",
        )

    submission = outputs.table("submission", build_submission)
    outputs.csv("submission.csv", restore_header_names(submission, SUBMISSION))
    return submission

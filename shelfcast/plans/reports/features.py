"""Data quality reports on model inputs: imputed values and values outside the training range."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import with_columns, union_all
from shelfcast.operators.profiling import compute_feature_ranges, count_imputed_values
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import run_concurrently


def imputation_report(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count nulls per split and feature by outcome: shop median, global mean or not imputed."""
    pipeline = PreparationPipeline.read(spark, data_dir, config)

    def count_labelled_imputations() -> DataFrame:
        return count_imputed_values(
            pipeline.encoded, pipeline.fillable, pipeline.validation_fills
        )

    def count_scoring_imputations() -> DataFrame:
        unimputed = with_columns(pipeline.unfilled_scoring, split="'scoring'")
        return count_imputed_values(
            unimputed, pipeline.fillable, pipeline.scoring_fills
        )

    return union_all(
        run_concurrently(spark, count_labelled_imputations, count_scoring_imputations)
    )


def feature_ranges_by_split(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each feature's range per split, and count values outside the training range."""
    pipeline = PreparationPipeline.read(spark, data_dir, config)
    return compute_feature_ranges(pipeline.model_inputs, pipeline.fillable)

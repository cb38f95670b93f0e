"""Jobs that build model inputs: target encoding, request features, imputation and scaling."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    CALENDAR_COLUMNS,
    MODEL_ID_COLUMNS,
    MODEL_SPLITS,
    SHOP_ITEM_COLUMNS,
    REQUEST_COLUMNS,
    TARGET_MEANS,
)
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import with_columns, union_all
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators import encoding
from shelfcast.operators.imputation import approximate_shop_medians, impute_group_median
from shelfcast.operators.scaling import MinMaxScaler
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.outputs import OutputStore


def target_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and store the mean next-month units per shop, item, pair, year and month of the year."""

    def build_target_means() -> DataFrame:
        series = PreparationPipeline.read(spark, data_dir, config).series
        fitted_means = encoding.fit_target_means(
            series, list(TARGET_MEANS), config.calendar
        )
        named_means = (
            with_columns(df, mean_name=f"'{name}'") for name, df in fitted_means.items()
        )
        return union_all(named_means).select(
            "mean_name", *SHOP_ITEM_COLUMNS, *CALENDAR_COLUMNS, "n_rows", "target_mean"
        )

    outputs = OutputStore.open(spark, data_dir, output_dir, config)
    return outputs.partitioned_table(
        "target_means", build_target_means, "mean_name", TARGET_MEANS
    )


def encoded_rows(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return train and validation rows with the five target means, null for keys unseen in train."""
    return PreparationPipeline.read(spark, data_dir, config).encoded


def latest_records(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each shop-item pair's latest labelled row, which supplies its requests' features."""
    return PreparationPipeline.read(spark, data_dir, config).latest


def scoring_rows(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build request features, imputing shop medians for new items and global means for new shops."""
    pipeline = PreparationPipeline.read(spark, data_dir, config)
    return pipeline.scoring.select("request_id", *pipeline.features, "has_history")


def approx_median_imputation(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    accuracy: int = 1000,
) -> DataFrame:
    """Impute the requests' missing item and pair means with single-pass approximate shop medians."""
    columns = ["item_mean", "shop_item_mean"]
    unimputed = PreparationPipeline.read(
        spark, data_dir, config, columns
    ).unfilled_scoring
    medians = approximate_shop_medians(unimputed, columns, accuracy)
    flagged = with_columns(unimputed, had_gap=f"NOT ({all_not_null(columns)})")
    return impute_group_median(flagged, medians).select(
        *REQUEST_COLUMNS, "had_gap", *columns
    )


def prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the model-ready train, validation and scoring sets, partitioned by split."""
    outputs = OutputStore.open(spark, data_dir, output_dir, config)
    return write_model_inputs(
        PreparationPipeline.read(spark, data_dir, config), outputs
    )


def write_model_inputs(
    pipeline: PreparationPipeline, outputs: OutputStore
) -> DataFrame:
    """Write and return a table of the three splits, skipping preparation if it already exists."""
    return outputs.partitioned_table(
        "model_inputs", lambda: pipeline.separate_sets, "split", MODEL_SPLITS
    )


def minmax_scaled_features(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Min-max scale the linear model's features in all three splits using the train set's range."""
    features = config.linear.features
    pipeline = PreparationPipeline.read(spark, data_dir, config, features)
    scaler = MinMaxScaler.fit(pipeline.train, features)
    return scaler.apply(pipeline.model_inputs).select(
        *MODEL_ID_COLUMNS, "label", *features
    )

"""Linear model error metrics, per-segment breakdowns and naive baseline comparisons."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import aggregate, aggregate_to_rows, with_columns
from shelfcast.functions.metrics import Errors
from shelfcast.functions.numeric import double_literal
from shelfcast.models.examples import WEIGHT_COLUMN, WEIGHTED_ERRORS, WeightedExamples
from shelfcast.models.linear import fit_linear
from shelfcast.operators.lookup import Lookup
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.scratch import materialize

SEGMENTS = {
    "shop": "shop_id",
    "category": "item_category_id",
    "month": "date_block_num",
}


def linear_errors(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the linear model's RMSE, MAE and R2 on the train and validation sets."""
    features = config.linear.features
    examples = WeightedExamples.of(
        PreparationPipeline.read(spark, data_dir, config, features).labelled, features
    )
    errors = aggregate(
        fit_linear(examples.train, features, weight=WEIGHT_COLUMN).predict(
            examples.rows
        ),
        ["split"],
        n_skipped=f"sum(IF(prediction IS NULL, {WEIGHT_COLUMN}, 0))",
        **WEIGHTED_ERRORS.figures(),
    )
    return errors.select("split", "n_rows", "n_skipped", "rmse", "mae", "r2")


def baseline_errors(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute validation errors for four naive baselines that a fitted model should outperform."""
    pipeline = PreparationPipeline.read(
        spark, data_dir, config, ["item_cnt", "shop_item_mean"]
    )
    baselines = {
        "zero": "0D",
        "train_mean": double_literal(
            aggregate(pipeline.train, [], mean="avg(label)").first().mean
        ),
        "last_month": "item_cnt",
        "pair_mean": "shop_item_mean",
    }
    return aggregate_to_rows(
        pipeline.validation,
        [],
        (
            {"baseline": f"'{name}'", **Errors(expr).figures()}
            for name, expr in baselines.items()
        ),
    )


def errors_by_segment(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the linear model's validation errors by shop, by actual item category and by month."""
    pipeline = PreparationPipeline.read(spark, data_dir, config, config.linear.features)
    stack_args = ", ".join(f"'{name}', {column}" for name, column in SEGMENTS.items())
    categorised = pipeline.scope.items.attach(
        _get_validation_forecasts(pipeline), skewed=False
    )
    segmented = categorised.selectExpr(
        "label",
        "prediction",
        f"stack({len(SEGMENTS)}, {stack_args}) AS (segment_type, segment_id)",
    )
    return aggregate(
        segmented,
        ["segment_type", "segment_id"],
        n_rows="count(*)",
        actual_units="sum(label)",
        predicted_units="sum(prediction)",
        rmse=Errors().rmse,
        mae=Errors().mae,
    )


def largest_forecast_misses(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    per_shop: int = 10,
) -> DataFrame:
    """Return each shop's largest validation errors, with item names for manual review."""
    pipeline = PreparationPipeline.read(spark, data_dir, config, config.linear.features)
    largest_errors = find_largest_errors(_get_validation_forecasts(pipeline), per_shop)
    return _add_item_names(
        materialize(largest_errors, "misses"), pipeline.inputs.catalog
    )


def find_largest_errors(forecasts: DataFrame, per_shop: int) -> DataFrame:
    """Return each shop's top ``per_shop`` rows by absolute error.

    Each task applies the rank limit before the shuffle, so large shops do not cause skew.
    """
    errors = with_columns(forecasts, abs_error="abs(prediction - label)")
    window_spec = (
        "PARTITION BY shop_id ORDER BY abs_error DESC, item_id, date_block_num"
    )
    ranked = with_columns(errors, miss_rank=f"row_number() OVER ({window_spec})")
    return ranked.filter(f"miss_rank <= {per_shop}")


def _add_item_names(errors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join item names from the catalog, scanning it once without shuffling or broadcasting it."""
    item_names = Lookup(
        catalog.select("item_id", "item_name"), ("item_id",), is_small=False
    )
    return (
        item_names.narrowed_to(errors)
        .attach(errors, skewed=False)
        .select(
            "shop_id",
            "miss_rank",
            "item_id",
            "item_name",
            "date_block_num",
            "label",
            "prediction",
            "abs_error",
        )
    )


def _get_validation_forecasts(pipeline: PreparationPipeline) -> DataFrame:
    """Fit the linear model and return predictions for the validation rows it can score."""
    model = fit_linear(pipeline.train, pipeline.config.linear.features)
    return model.predict(pipeline.validation.filter(model.applies))

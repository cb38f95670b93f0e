"""Linear model jobs: coefficients, recursive and holdout forecasts, and planning totals."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SHOP_ITEM_COLUMNS, REQUEST_COLUMNS, lag_columns
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import aggregate, with_columns, create_literal_table
from shelfcast.models.linear import LinearModel, fit_linear
from shelfcast.operators.features import item_trend
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import run_concurrently


def linear_coefficients(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the intercept, the scaled features' coefficients and their min-max scaling bounds."""
    features = config.linear.features
    model = fit_linear(
        PreparationPipeline.read(spark, data_dir, config, features).train, features
    )
    schema = "term STRING, coefficient DOUBLE, train_min DOUBLE, train_max DOUBLE"
    return create_literal_table(spark, model.terms(), schema)


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    horizons: int = 6,
) -> DataFrame:
    """Forecast several months ahead by feeding each prediction back in as the latest month.

    Units, lags and trend are updated at each step; the other features and the model stay fixed.
    """
    if config.lags != tuple(range(1, len(config.lags) + 1)):
        raise ValueError(
            "rolling a forecast forward needs the lags 1, 2, 3, ... without gaps"
        )
    history_columns = ("item_cnt", *lag_columns(config.lags))
    pipeline = PreparationPipeline.read(
        spark, data_dir, config, [*config.linear.features, *history_columns]
    )
    model = fit_and_build_scoring_set(pipeline)
    prediction_columns = [f"prediction_{horizon}" for horizon in range(1, horizons + 1)]
    df = pipeline.scoring
    for column in prediction_columns:
        shifted_columns = dict(
            zip(history_columns, (column, *history_columns[:-1]), strict=True)
        )
        df = item_trend(
            with_columns(model.predict(df, column), **shifted_columns), config.lags
        )
    stack_args = ", ".join(
        f"{horizon}, {column}"
        for horizon, column in enumerate(prediction_columns, start=1)
    )
    return df.selectExpr(
        *REQUEST_COLUMNS, f"stack({horizons}, {stack_args}) AS (horizon, prediction)"
    )


def holdout_month_forecast(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast the month after the holdout using the holdout month's features.

    Requests whose shop-item pair has no usable holdout row fall back to the standard forecast.
    """
    return forecast_from_holdout(
        PreparationPipeline.read(spark, data_dir, config, config.linear.features)
    )


def forecast_from_holdout(pipeline: PreparationPipeline) -> DataFrame:
    """Compute ``holdout_month_forecast`` from an existing preparation pipeline."""
    model = fit_and_build_scoring_set(pipeline)
    holdout = model.predict(pipeline.split_rows("holdout"), "from_newest")
    fallback = model.predict(pipeline.scoring).select(*REQUEST_COLUMNS, "prediction")
    return pipeline.attach_to_requests(
        fallback, holdout.select(*SHOP_ITEM_COLUMNS, "from_newest")
    ).selectExpr(
        *REQUEST_COLUMNS,
        "from_newest IS NOT NULL AS from_holdout",
        "coalesce(from_newest, prediction) AS prediction",
    )


def forecast_totals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum forecast units by shop and category for stock planning, counting each pair once."""
    pipeline = PreparationPipeline.read(spark, data_dir, config, config.linear.features)
    model = fit_and_build_scoring_set(pipeline)
    return aggregate(
        pipeline.scope.items.attach(
            forecast_pairs(pipeline.scoring, model), skewed=False
        ),
        ["shop_id", "item_category_id"],
        n_pairs="count(*)",
        n_without_history="count_if(NOT has_history)",
        forecast_units="sum(prediction)",
    )


def forecast_pairs(scoring: DataFrame, model: LinearModel) -> DataFrame:
    """Return one forecast per requested shop-item pair; its requests all have the same prediction."""
    return aggregate(
        model.predict(scoring),
        SHOP_ITEM_COLUMNS,
        has_history="max(has_history)",
        prediction="max(prediction)",
    )


def fit_and_build_scoring_set(pipeline: PreparationPipeline) -> LinearModel:
    """Fit and return the linear model, building the pipeline's scoring set concurrently."""
    features = pipeline.config.linear.features
    model, _ = run_concurrently(
        pipeline.spark,
        lambda: fit_linear(pipeline.train, features),
        lambda: pipeline.scoring,
    )
    return model

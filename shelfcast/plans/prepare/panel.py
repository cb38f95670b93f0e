"""Jobs that build the dense monthly panel and time series features for each shop-item pair."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    SHOP_ITEM_MONTH_COLUMNS,
    SHOP_ITEM_COLUMNS,
    TIME_SPLITS,
    feature_row_columns,
    lag_columns,
)
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import aggregate, union_all
from shelfcast.operators.features import build_feature_rows
from shelfcast.operators.panel import build_panel_rows
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.outputs import OutputStore


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's distinct shops and items with their cell counts and first and last months.

    This helps identify items that sold in few months but still add a full series for every shop.
    """
    unpivot_expr = (
        "stack(2, 'shop_id', shop_id, 'item_id', item_id) AS (key_name, key_value)"
    )
    return aggregate(
        PreparationPipeline.read(spark, data_dir).rollup.selectExpr(
            "date_block_num", unpivot_expr
        ),
        ["key_name", "key_value"],
        n_cells="count(*)",
        first_month="min(date_block_num)",
        last_month="max(date_block_num)",
    )


def panel_grid(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the months with sales, empty months and outlier months for each pair in the panel."""
    return PreparationPipeline.read(spark, data_dir, config).kept_series.selectExpr(
        *SHOP_ITEM_COLUMNS,
        "bigint(size(cells)) AS n_sold",
        f"{config.calendar.periods}L - size(cells) - size(dropped) AS n_empty",
        "bigint(size(dropped)) AS n_outliers",
    )


def dense_panel(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Densify the rollup to one row per month, shop and item, zero-filled where nothing sold."""
    return build_panel_rows(
        PreparationPipeline.read(spark, data_dir, config).panel_series, config.calendar
    )


def panel_features(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the outlier-filtered panel with next-month units, unit price, lags and trend."""
    series = PreparationPipeline.read(spark, data_dir, config).kept_series
    return build_feature_rows(series, config).select(*feature_row_columns(config.lags))


def pair_lag_features(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute standard lags and trend per shop-item pair, treating empty months as zero units."""
    series = PreparationPipeline.read(spark, data_dir, config).kept_series
    features_df = build_feature_rows(series, config, by_category=False)
    return features_df.select(
        *SHOP_ITEM_MONTH_COLUMNS, "item_cnt", *lag_columns(config.lags), "item_trend"
    )


def time_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the feature rows as train, validation and holdout sets, partitioned by split."""
    pipeline = PreparationPipeline.read(spark, data_dir, config, features=())
    outputs = OutputStore.open(spark, data_dir, output_dir, config)
    return outputs.partitioned_table(
        "time_split",
        lambda: union_all(map(pipeline.split_rows, TIME_SPLITS)),
        "split",
        TIME_SPLITS,
    )

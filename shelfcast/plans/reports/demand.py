"""Demand reports by month, category and shop, over the full panel before outlier removal."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.operators import reports
from shelfcast.preparation import PreparationPipeline


def seasonal_totals(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum units by month of the year (January is 0) across all years."""
    return reports.seasonal_totals(
        PreparationPipeline.read(spark, data_dir).rollup, config.calendar
    )


def category_mean_units(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute mean monthly units per category. Category 0 also includes all empty cells."""
    panel = PreparationPipeline.read(spark, data_dir, config).weighted_panel
    return reports.compute_mean_units(panel, "item_category_id")


def shop_mean_units(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each shop's mean monthly units per item, including empty cells."""
    return reports.compute_mean_units(
        PreparationPipeline.read(spark, data_dir, config).weighted_panel, "shop_id"
    )

"""Reports on the distribution of monthly units and prices, and the effect of the outlier filter."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SHOP_ITEM_MONTH_COLUMNS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import aggregate, with_columns
from shelfcast.operators.features import outlier_reason_sql
from shelfcast.operators.panel import get_cells_with_sales, filter_to_calendar
from shelfcast.operators.reports import (
    evaluate_outlier_bounds,
    find_boxplot_outliers,
    compute_boxplot_stats,
)
from shelfcast.preparation import PreparationPipeline


def units_box_stats(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute box-plot statistics of monthly units over the full panel, including empty cells."""
    return compute_boxplot_stats(
        PreparationPipeline.read(spark, data_dir, config).weighted_panel,
        weight="n_cells",
    )


def units_box_outliers(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly unit values outside the panel's box-plot fences, with their cell counts."""
    return find_boxplot_outliers(
        PreparationPipeline.read(spark, data_dir, config).weighted_panel, "n_cells"
    )


def category_box_stats(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute box-plot statistics per category, excluding empty cells so zeros do not dominate."""
    monthly = filter_to_calendar(
        PreparationPipeline.read(spark, data_dir).rollup, config.calendar
    )
    return compute_boxplot_stats(monthly, ["item_category_id"])


def outlier_cells(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cells dropped by the outlier filter, each with the first bound it violates."""
    cells = get_cells_with_sales(
        PreparationPipeline.read(spark, data_dir).rollup, config.calendar
    )
    outliers = with_columns(cells, reason=outlier_reason_sql(config.bounds)).filter(
        "reason IS NOT NULL"
    )
    return outliers.select(*SHOP_ITEM_MONTH_COLUMNS, "item_cnt", "item_price", "reason")


def outlier_bound_sweep(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    unit_bounds: Sequence[int] = (5, 10, 20, 40, 100),
    price_bounds: Sequence[int] = (100_000, 400_000, 1_600_000),
) -> DataFrame:
    """Count the cells and units the outlier filter would retain for each combination of bounds."""
    candidate_bounds = [
        replace(config.bounds, max_units=units, max_price=price)
        for units in unit_bounds
        for price in price_bounds
    ]
    return evaluate_outlier_bounds(
        PreparationPipeline.read(spark, data_dir, config).weighted_panel,
        candidate_bounds,
    )


def approx_monthly_quantiles(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    percents: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of monthly units and price sums per shop, for choosing outlier bounds.

    Each estimate is a value observed in the shop, with relative rank error at most 1 / ``accuracy``.
    """
    monthly = filter_to_calendar(
        PreparationPipeline.read(spark, data_dir).rollup, config.calendar
    )
    measures = ["item_cnt", "item_price"]
    percents_expr = f"array({', '.join(map(str, percents))})"
    probabilities_expr = (
        f"array({', '.join(f'{percent / 100}D' for percent in percents)})"
    )
    quantile_exprs = {
        name: f"map_from_arrays({percents_expr}, percentile_approx({name}, {probabilities_expr}, {accuracy}))"
        for name in measures
    }
    return (
        aggregate(monthly, ["shop_id"], n_cells="count(*)", **quantile_exprs)
        .unpivot(["shop_id", "n_cells"], measures, "measure", "estimates")
        .selectExpr("*", "explode(estimates) AS (pct, estimate)")
        .select("shop_id", "measure", "pct", "n_cells", "estimate")
    )

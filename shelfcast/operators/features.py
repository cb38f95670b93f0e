"""Outlier removal, labels and features derived from each shop-item series.

Outliers are removed first and offsets count the remaining rows, so a label or lag can skip a month.
Each offset is an array lookup, which needs no window, sort or shuffle. The label and lag functions
therefore expect rows directly from ``explode_series``, with the series arrays still present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import lag_columns
from shelfcast.config import ForecastConfig, OutlierBounds
from shelfcast.frames import with_columns
from shelfcast.functions.numeric import double_literal, floor_divide
from shelfcast.operators.panel import explode_series


def outlier_reason_sql(
    bounds: OutlierBounds, units_col: str = "item_cnt", price_col: str = "item_price"
) -> str:
    """Build SQL that names the first violated outlier bound, or is null if there is none."""
    return f"""CASE
        WHEN {units_col} < {double_literal(bounds.min_units)} THEN 'negative_units'
        WHEN {units_col} > {double_literal(bounds.max_units)} THEN 'too_many_units'
        WHEN {price_col} >= {double_literal(bounds.max_price)} THEN 'price_too_high'
    END"""


def filter_outliers(series_df: DataFrame, bounds: OutlierBounds) -> DataFrame:
    """Drop, rather than clip, the outlier months of each series."""
    reason = outlier_reason_sql(bounds, "cell.item_cnt", "cell.item_price")
    return with_columns(
        series_df,
        cells=f"filter(cells, cell -> {reason} IS NULL)",
        dropped=f"dropped || filter(cells, cell -> {reason} IS NOT NULL).date_block_num",
    )


def add_next_period_label(df: DataFrame) -> DataFrame:
    """Add ``item_cnt_month``: the units in the series' next row, or null for its last row."""
    next_units = f"coalesce({_units_at_position_sql('position + 1')}, 0D)"
    return with_columns(
        df, item_cnt_month=f"IF(position + 1 < size(months), {next_units}, NULL)"
    )


def add_lag_features(
    df: DataFrame, lags: Sequence[int], by_category: bool = True
) -> DataFrame:
    """Add a lagged units column for each offset in ``lags``, with 0 where there is no such row.

    With ``by_category``, lags are also partitioned by category. Months without sales have category
    0, so for an item in any other category, months with sales and months without are lagged
    separately. Otherwise, lags run over every month of the shop-item pair.
    """

    def lagged_units_sql(lag: int) -> str:
        series_lag = _units_at_position_sql(f"position - {lag}")
        if not by_category:
            return series_lag
        sales_lag = f"get(sold_units, cell_position - {lag})"
        return f"IF(sold_category = 0, {series_lag}, {sales_lag})"

    lag_exprs = (f"coalesce({lagged_units_sql(lag)}, 0D)" for lag in lags)
    return with_columns(df, **dict(zip(lag_columns(lags), lag_exprs, strict=True)))


def item_trend(df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Add ``item_trend``: current units minus all lagged units, divided by the number of terms."""
    terms = ("item_cnt", *lag_columns(lags))
    # Never null, but coalesce marks it non-nullable so Spark won't recompute the lags for a null check.
    return with_columns(
        df, item_trend=f"coalesce(({' - '.join(terms)}) / {len(terms)}, 0D)"
    )


def add_unit_price(df: DataFrame) -> DataFrame:
    """Add ``item_price_unit``, which is infinite where returns cancel out a month's sales."""
    return with_columns(df, item_price_unit=floor_divide("item_price", "item_cnt"))


def build_feature_rows(
    series_df: DataFrame,
    config: ForecastConfig,
    by_category: bool = True,
    only: range | str | None = None,
) -> DataFrame:
    """Explode series into monthly rows and add the label, unit price, lags and trend."""
    df = add_next_period_label(explode_series(series_df, config.calendar, only))
    return item_trend(
        add_lag_features(add_unit_price(df), config.lags, by_category), config.lags
    )


def _units_at_position_sql(position: str) -> str:
    """Build SQL for the units at ``position``; null if out of range or the month has no sales."""
    return f"get(sold_units, try_element_at(cell_positions, get(months, {position})))"

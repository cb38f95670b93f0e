"""Column name groups shared across pipeline stages."""

from collections.abc import Iterable

SHOP_ITEM_COLUMNS = ("shop_id", "item_id")
SHOP_ITEM_MONTH_COLUMNS = ("date_block_num", *SHOP_ITEM_COLUMNS)
REQUEST_COLUMNS = ("request_id", *SHOP_ITEM_COLUMNS)
MODEL_ID_COLUMNS = ("split", "request_id", *SHOP_ITEM_MONTH_COLUMNS)

# Reordered for sorts and sort-merge joins, which are fastest with a high-cardinality leading key.
SHOP_ITEM_KEY = SHOP_ITEM_COLUMNS[::-1]
SHOP_ITEM_MONTH_KEY = SHOP_ITEM_MONTH_COLUMNS[::-1]

SALE_COLUMNS = ("sale_date", *SHOP_ITEM_MONTH_COLUMNS, "item_price", "item_cnt_day")
MEASURE_COLUMNS = (
    "item_price",
    "mean_item_price",
    "item_cnt",
    "mean_item_cnt",
    "transactions",
)
ROLLUP_COLUMNS = (
    "date_block_num",
    "shop_id",
    "item_category_id",
    "item_id",
    *MEASURE_COLUMNS,
)
CALENDAR_COLUMNS = ("year", "month")
PANEL_COLUMNS = (
    *SHOP_ITEM_MONTH_COLUMNS,
    "item_category_id",
    *MEASURE_COLUMNS,
    *CALENDAR_COLUMNS,
)

# Values of the ``split`` column in the feature table and in the model inputs, respectively.
TIME_SPLITS = ("train", "validation", "holdout")
MODEL_SPLITS = ("train", "validation", "scoring")

# Maps each target-encoded feature to its grouping columns.
TARGET_MEANS = {
    "shop_mean": ("shop_id",),
    "item_mean": ("item_id",),
    "shop_item_mean": SHOP_ITEM_COLUMNS,
    "year_mean": ("year",),
    "month_mean": ("month",),
}


def lag_columns(lags: Iterable[int]) -> tuple[str, ...]:
    """Return the names of the lagged unit sales columns."""
    return tuple(f"item_cnt_shifted{lag}" for lag in lags)


def derived_columns(lags: Iterable[int]) -> tuple[str, ...]:
    """Return the names of the features derived from a shop-item pair's own time series."""
    return ("item_price_unit", *lag_columns(lags), "item_trend")


def feature_row_columns(lags: Iterable[int]) -> tuple[str, ...]:
    """Return the panel columns followed by the label and derived features."""
    return (*PANEL_COLUMNS, "item_cnt_month", *derived_columns(lags))


def model_feature_columns(lags: Iterable[int]) -> tuple[str, ...]:
    """Return all features available to a model, in the column order of the prepared datasets."""
    return (
        *SHOP_ITEM_COLUMNS,
        *MEASURE_COLUMNS,
        *CALENDAR_COLUMNS,
        *derived_columns(lags),
        *TARGET_MEANS,
    )

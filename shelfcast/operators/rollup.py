"""Aggregate daily sales by month, shop and item.

The rollup first computes additive sums and counts, which can be merged across loads and
micro-batches. The published measures are derived from them in a final step.
"""

from pyspark.sql import DataFrame

from shelfcast.columns import ROLLUP_COLUMNS
from shelfcast.frames import with_columns
from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.sales import Scope, aggregate_cells

CELL_TOTALS = {
    "price_sum": "sum(item_price)",
    "n_prices": "count(item_price)",
    "units_sum": "sum(item_cnt_day)",
    "n_units": "count(item_cnt_day)",
}

CELL_TOTALS_SCHEMA = (
    "date_block_num BIGINT, shop_id BIGINT, item_id BIGINT, item_category_id BIGINT, "
    "price_sum DOUBLE, n_prices BIGINT, units_sum DOUBLE, n_units BIGINT"
)


def monthly_rollup(sales: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate in-scope sales to one row per month, shop and item with sales."""
    return compute_monthly_measures(aggregate_cells(sales, scope, **CELL_TOTALS))


def compute_monthly_measures(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive the five monthly measures from cell totals and append ``passthrough_cols``.

    ``item_price`` is the sum of the row prices, not revenue. It is rounded to cents so that it
    does not depend on summation order. NaN results from adding -inf and +inf become null.
    """
    measures = with_columns(
        totals,
        item_price=nan_to_null("round(coalesce(price_sum, 0D), 2)"),
        mean_item_price=nan_to_null("try_divide(price_sum, n_prices)"),
        item_cnt=nan_to_null("coalesce(units_sum, 0D)"),
        mean_item_cnt=nan_to_null("try_divide(units_sum, n_units)"),
        transactions="n_units",
    )
    return measures.select(*ROLLUP_COLUMNS, *passthrough_cols)

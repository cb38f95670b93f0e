"""Compute summary statistics for the dense panel without building it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.config import Calendar, OutlierBounds
from shelfcast.frames import aggregate, aggregate_to_rows, with_columns, union_all
from shelfcast.functions.months import month_of_year
from shelfcast.operators.features import outlier_reason_sql
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.panel import in_calendar_sql, get_cells_with_sales
from shelfcast.operators.quantiles import compute_exact_quantiles, value_counts
from shelfcast.operators.sales import distinct_keys

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Distance of the Tukey fences from Q1 and Q3, as a multiple of the interquartile range.
IQR_MULTIPLIER = 1.5


def weighted_panel(monthly: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the panel cells, with each shop's empty cells collapsed into one weighted row.

    ``n_cells`` is the number of cells a row represents. ``monthly`` is scanned three times.
    """
    cells_per_shop = calendar.periods * distinct_keys(monthly, "item_id").count()
    n_sales_cells = f"count_if({in_calendar_sql(calendar)})"
    empty_cells = aggregate(
        monthly, ["shop_id"], n_cells=f"{cells_per_shop}L - {n_sales_cells}"
    )
    empty_cells = with_columns(
        empty_cells, item_category_id="0L", item_price="0D", item_cnt="0D"
    )
    sales_cells = with_columns(get_cells_with_sales(monthly, calendar), n_cells="1L")
    return union_all(
        [sales_cells.select(*empty_cells.columns), empty_cells.filter("n_cells > 0")]
    )


def seasonal_totals(monthly: DataFrame, calendar: Calendar) -> DataFrame:
    """Sum units by month of year across all years. Months without sales get 0."""
    totals = aggregate(monthly, ["date_block_num"], units="sum(item_cnt)")
    month_grid = with_columns(
        totals, month=f"explode(sequence(0L, {min(calendar.holdout_month, 11)}L))"
    )
    matches_month = (
        f"{in_calendar_sql(calendar)} AND {month_of_year('date_block_num')} = month"
    )
    return aggregate(
        month_grid,
        ["month"],
        total_units=f"coalesce(sum(IF({matches_month}, units, 0D)), 0D)",
    )


def compute_mean_units(cells: DataFrame, by: str) -> DataFrame:
    """Compute the cell count and mean units for each group of a weighted panel."""
    weighted_mean = "sum(item_cnt * n_cells) / sum(n_cells)"
    return aggregate(cells, [by], n_cells="sum(n_cells)", mean_units=weighted_mean)


def compute_boxplot_stats(
    cells: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute box plot statistics for ``item_cnt`` per group, or overall if ``by`` is empty.

    Quartiles are exact. Whiskers extend to the most extreme values within the fences.
    """
    inlier_value = "IF(value BETWEEN low AND high, value, NULL)"
    return aggregate(
        _value_counts_with_fences(cells, by, weight),
        by,
        n_cells="coalesce(sum(n_rows), 0)",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_low=f"min({inlier_value})",
        whisker_high=f"max({inlier_value})",
        n_below="coalesce(sum(IF(value < low, n_rows, 0)), 0)",
        n_above="coalesce(sum(IF(value > high, n_rows, 0)), 0)",
        min_units="min(value)",
        max_units="max(value)",
    )


def find_boxplot_outliers(cells: DataFrame, weight: str = "1") -> DataFrame:
    """Return the ``item_cnt`` values outside the box plot fences, with their counts."""
    return (
        _value_counts_with_fences(cells, (), weight)
        .filter("value < low OR value > high")
        .selectExpr(
            "value AS item_cnt",
            "IF(value < low, 'below', 'above') AS side",
            "n_rows AS n_cells",
        )
    )


def evaluate_outlier_bounds(
    cells: DataFrame, candidates: Sequence[OutlierBounds]
) -> DataFrame:
    """Count the cells and units of a weighted panel that each candidate keeps and drops.

    Cells are aggregated in a single pass, grouped by their keep flags for all candidates.
    """
    keep_flags = {
        f"keeps{n}": f"{outlier_reason_sql(c)} IS NULL"
        for n, c in enumerate(candidates)
    }
    totals_by_flags = aggregate(
        with_columns(cells, **keep_flags),
        keep_flags,
        n_cells="sum(n_cells)",
        units="sum(item_cnt * n_cells)",
    )
    metric_exprs = (
        {
            "max_cnt": f"bigint({bounds.max_units})",
            "max_price": f"bigint({bounds.max_price})",
            "n_kept": f"coalesce(sum(n_cells) FILTER (WHERE {keep_flag}), 0)",
            "n_dropped": f"coalesce(sum(n_cells) FILTER (WHERE NOT {keep_flag}), 0)",
            "units_kept": f"coalesce(sum(units) FILTER (WHERE {keep_flag}), 0)",
            "units_dropped": f"coalesce(sum(units) FILTER (WHERE NOT {keep_flag}), 0)",
        }
        for keep_flag, bounds in zip(keep_flags, candidates, strict=True)
    )
    return aggregate_to_rows(totals_by_flags, [], metric_exprs)


def _value_counts_with_fences(
    cells: DataFrame, by: Sequence[str], weight: str
) -> DataFrame:
    """Return each group's value counts with its quartiles and ``low`` and ``high`` fences."""
    group_cols = list(by) or ["all_cells"]
    counts = value_counts(
        with_columns(cells, all_cells="true"), group_cols, "item_cnt", weight
    )
    quartiles = Lookup.short(
        compute_exact_quantiles(counts, group_cols, QUARTILES), *group_cols
    )
    fence_offset = f"IF(q1 = q3, 0D, {IQR_MULTIPLIER}D * (q3 - q1))"
    return with_columns(
        quartiles.attach(counts),
        low=f"q1 - {fence_offset}",
        high=f"q3 + {fence_offset}",
    )

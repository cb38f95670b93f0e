"""Build the month x shop x item panel, stored as one sparse series per shop-item pair.

About 90% of panel cells are empty, so the panel is shuffled and stored as *series*: one row per
pair, with two array columns:

* ``cells``: the measures for months with sales, sorted by month;
* ``dropped``: the months removed from the pair's series as outliers.

All other months are implicit empty cells, and both arrays are bounded by the calendar length.
``explode_series`` expands each series to one row per month within the task that scans it, so the
dense rows are never shuffled or sorted.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    MEASURE_COLUMNS,
    SHOP_ITEM_COLUMNS,
    SHOP_ITEM_KEY,
    PANEL_COLUMNS,
)
from shelfcast.config import Calendar
from shelfcast.frames import aggregate, with_columns, union_all
from shelfcast.functions.months import month_of_year, year_of
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.sales import distinct_keys

CELL_VALUES = ("item_category_id", *MEASURE_COLUMNS)

SHOPS_PER_BLOCK = 4096

TASK_SETTING = "spark.shelfcast.panelRowsPerTask"
DEFAULT_ROWS_PER_TASK = 5_000_000


def build_panel_grid(
    monthly: DataFrame, shops_per_block: int = SHOPS_PER_BLOCK
) -> DataFrame:
    """Return the Cartesian product of the distinct shops and items in the monthly rollup.

    An array of shop IDs is exploded for each item. If there are more than ``shops_per_block``
    shops, they are hashed into blocks and each item is joined to every block.
    """
    shops = distinct_keys(monthly, "shop_id")
    items = distinct_keys(monthly, "item_id")
    shop_ids = sorted(row.shop_id for row in shops.take(shops_per_block + 1))
    if len(shop_ids) <= shops_per_block:
        shop_ids_sql = ", ".join(f"{shop_id}L" for shop_id in shop_ids)
        items_with_shops = with_columns(
            items, shops=f"CAST(array({shop_ids_sql}) AS ARRAY<BIGINT>)"
        )
    else:
        n_blocks = math.ceil(shops.count() / shops_per_block)
        hashed_shops = with_columns(shops, block=f"pmod(xxhash64(shop_id), {n_blocks})")
        shop_blocks = aggregate(hashed_shops, ["block"], shops="collect_list(shop_id)")
        item_blocks = with_columns(
            items, block=f"explode(sequence(0L, {n_blocks - 1}L))"
        )
        items_with_shops = Lookup.computed(shop_blocks, "block").attach(
            item_blocks, "inner"
        )
    return items_with_shops.selectExpr("explode(shops) AS shop_id", "item_id")


def zero_fill(cells: DataFrame) -> DataFrame:
    """Fill null cell values with 0. Empty cells get category 0 regardless of the item."""
    return with_columns(cells, **{name: f"coalesce({name}, 0)" for name in CELL_VALUES})


def in_calendar_sql(calendar: Calendar) -> str:
    """Return a SQL predicate that checks whether a row's month is in the calendar range."""
    return f"(date_block_num BETWEEN 0 AND {calendar.holdout_month})"


def filter_to_calendar(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to rows whose month is in the calendar range."""
    return df.filter(in_calendar_sql(calendar))


def get_cells_with_sales(monthly: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the panel cells that have sales records, with nulls filled with 0."""
    return zero_fill(filter_to_calendar(monthly, calendar))


def estimate_explode_tasks(
    spark: SparkSession, n_pairs: int, calendar: Calendar
) -> int | None:
    """Return the task count for exploding the series, or None if default parallelism is enough.

    Spark sizes tasks by stored bytes, but each byte of series data explodes to about one row.
    """
    rows_per_task = int(spark.conf.get(TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    n_tasks = math.ceil(n_pairs * calendar.periods / rows_per_task)
    return n_tasks if n_tasks > spark.sparkContext.defaultParallelism else None


def repartition_by_pair(df: DataFrame, n_tasks: int | None) -> DataFrame:
    """Repartition by shop-item pair into ``n_tasks`` partitions, or let Spark choose if unset."""
    return (
        df.repartition(n_tasks, *SHOP_ITEM_KEY)
        if n_tasks
        else df.repartition(*SHOP_ITEM_KEY)
    )


def densify_panel(
    grid: DataFrame, monthly: DataFrame, calendar: Calendar, n_tasks: int | None = None
) -> DataFrame:
    """Build one series spanning the full calendar for each pair in ``grid`` or ``monthly``."""
    cell_expr = f"struct(date_block_num, {', '.join(CELL_VALUES)}) AS cell"
    sales_cells = get_cells_with_sales(monthly, calendar).selectExpr(
        *SHOP_ITEM_COLUMNS, cell_expr
    )
    # A pair has at most one row per month, so partial aggregation would only increase shuffle size.
    partitioned = repartition_by_pair(union_all([sales_cells, grid]), n_tasks)
    series = aggregate(
        partitioned, SHOP_ITEM_KEY, cells="sort_array(collect_list(cell))"
    )
    return with_columns(series, dropped="CAST(array() AS ARRAY<BIGINT>)")


def add_calendar_features(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``year`` and zero-based ``month`` columns derived from ``date_block_num``."""
    return with_columns(
        df,
        year=year_of("date_block_num", calendar.base_year),
        month=month_of_year("date_block_num"),
    )


def retained_months_sql(calendar: Calendar) -> str:
    """Return a SQL expression for a series' months in ascending order, excluding ``dropped``."""
    all_months = f"sequence(0L, {calendar.holdout_month}L)"
    return f"IF(size(dropped) = 0, {all_months}, array_except({all_months}, dropped))"


def count_rows_before_sql(month: int) -> str:
    """Return a SQL expression that counts a series' rows before ``month``."""
    return f"({month} - size(filter(dropped, gone -> gone < {month})))"


def explode_series(
    series: DataFrame, calendar: Calendar, only: range | str | None = None
) -> DataFrame:
    """Explode each series to one row per month, adding the panel columns to the existing ones.

    ``position`` is the row's index in ``months``, the series' retained months. ``cell_position`` is
    its index in ``cells``, or null for an empty cell; ``cell_positions`` maps months to these
    indices. ``only`` limits the output to a range of months, or to the position given by a SQL
    expression.
    """
    indexed_series = with_columns(
        series,
        months=retained_months_sql(calendar),
        sold_units="cells.item_cnt",
        sold_category="get(cells, 0).item_category_id",
        cell_positions=(
            "map_from_arrays(cells.date_block_num, "
            f"slice(sequence(0, {calendar.holdout_month}), 1, size(cells)))"
        ),
    )
    if only is None:
        df = indexed_series.selectExpr(
            "*", "posexplode(months) AS (position, date_block_num)"
        )
    elif isinstance(only, range):
        # A generator containing a lambda skips codegen and copies the series into each row.
        months_slice = "slice(months, n_skipped + 1, n_reached - n_skipped)"
        df = with_columns(
            indexed_series,
            n_skipped=count_rows_before_sql(only.start),
            n_reached=count_rows_before_sql(only.stop),
        )
        df = df.selectExpr(
            "*", f"posexplode({months_slice}) AS (position, date_block_num)"
        )
        df = with_columns(df, position="n_skipped + position").drop("n_reached")
    else:
        df = with_columns(indexed_series, position=only).filter("position >= 0")
        df = with_columns(df, date_block_num="get(months, position)")
    df = with_columns(
        df, cell_position="try_element_at(cell_positions, date_block_num)"
    )
    df = with_columns(
        df, **{name: f"get(cells, cell_position).{name}" for name in CELL_VALUES}
    )
    return add_calendar_features(zero_fill(df), calendar)


def build_panel_rows(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the dense panel: one row per month, shop and item, with no nulls."""
    return explode_series(series, calendar).select(*PANEL_COLUMNS)

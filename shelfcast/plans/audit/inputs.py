"""Profile the raw inputs, run data quality checks and report late-arriving sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SHOP_ITEM_COLUMNS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import aggregate, with_columns, union_all
from shelfcast.functions.months import month_close_time
from shelfcast.operators import profiling
from shelfcast.operators.panel import filter_to_calendar
from shelfcast.operators.sales import Scope, scope_to_requests
from shelfcast.operators.validation import check_catalog, check_requests, check_sales
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.layouts import LAYOUTS
from shelfcast.sources.tables import (
    ForecastInputs,
    read_raw_table,
    read_sales,
    read_table,
)

PROFILED_TABLES = ("daily_sales", "item_catalog", "shops", "item_categories")
PREVIEWED_TABLES = {
    "submission_template": "request_id",
    "item_categories": "item_category_id",
}


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column names, types and non-null counts for sales and its three dimension tables."""
    tables = {name: read_raw_table(spark, data_dir, name) for name in PROFILED_TABLES}
    return profiling.profile_schemas(tables)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the six input tables as a quick completeness check."""
    tables = {
        layout.table: read_raw_table(spark, data_dir, layout.table)
        for layout in LAYOUTS
    }
    return profiling.get_table_shapes(tables)


def input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with input sizes, maximum IDs and the in-scope sales count."""
    inputs = ForecastInputs(
        read_raw_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "item_catalog"),
        read_table(spark, data_dir, "forecast_requests"),
    )
    scope = Scope.of(inputs.requests, inputs.catalog)
    return summarize_inputs(
        inputs, read_table(spark, data_dir, "item_categories"), scope
    )


def summarize_inputs(
    inputs: ForecastInputs, categories: DataFrame, scope: Scope
) -> DataFrame:
    """Compute the ``input_summary`` row for tables from any source, scanning the sales once."""
    pair_counts = aggregate(
        inputs.sales,
        SHOP_ITEM_COLUMNS,
        n_rows="count(*)",
        date_block_num="max(date_block_num)",
    )
    pair_counts = materialize(pair_counts, "pair-counts")
    n_sales = "coalesce(sum(n_rows), 0)"
    n_columns = len(inputs.sales.columns)
    return profiling.combine_single_rows(
        aggregate(pair_counts, [], n_sales=n_sales, n_sales_columns=f"{n_columns}L"),
        aggregate(scope_to_requests(pair_counts, scope), [], n_scoped_sales=n_sales),
        categories.selectExpr("count(*) AS n_categories"),
        inputs.requests.selectExpr("count(*) AS n_requests"),
        profiling.get_max_keys(pair_counts, ["shop_id", "date_block_num", "item_id"]),
        profiling.get_max_keys(inputs.catalog, ["item_category_id"]),
    )


def table_previews(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows by ID of the submission template and category tables."""
    return union_all(
        profiling.preview_table(read_table(spark, data_dir, name), key, n_rows)
        .withColumnRenamed(key, "row_id")
        .selectExpr(f"'{name}' AS table_name", "*")
        for name, key in PREVIEWED_TABLES.items()
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the rows that fail each of the twelve data quality checks. A row may fail several."""
    inputs = ForecastInputs.read(spark, data_dir)
    shops = read_table(spark, data_dir, "shops")
    return union_all(
        [
            check_sales(inputs.sales, inputs.catalog, shops, config.calendar),
            check_catalog(
                inputs.catalog, read_table(spark, data_dir, "item_categories")
            ),
            check_requests(inputs.requests, inputs.catalog, shops),
        ]
    )


def late_sales_restatement(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each shop's units at month close with the final totals, to help schedule refreshes.

    A month closes at the end of the first day of the following month.
    """
    sales = filter_to_calendar(read_sales(spark, data_dir), config.calendar)
    closes_at = month_close_time("date_block_num", config.calendar.base_year)
    return aggregate(
        with_columns(
            sales.filter("shop_id IS NOT NULL"), is_late=f"received_at >= {closes_at}"
        ),
        ["date_block_num", "shop_id"],
        n_rows="count(*)",
        n_late="count_if(is_late)",
        units_at_close="coalesce(sum(item_cnt_day) FILTER (WHERE NOT is_late), 0D)",
        units_final="coalesce(sum(item_cnt_day), 0D)",
    )

"""Jobs that enrich, filter, sort and aggregate daily sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SALE_COLUMNS
from shelfcast.operators import sales as sales_steps
from shelfcast.operators.ordering import add_row_numbers, sort_rows
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.outputs import OutputStore
from shelfcast.sources.tables import read_sales, read_table


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each daily sale with its item, shop and category names."""
    return sales_steps.enrich_sales(
        read_sales(spark, data_dir).select(*SALE_COLUMNS),
        catalog=read_table(spark, data_dir, "item_catalog"),
        shops=read_table(spark, data_dir, "shops"),
        categories=read_table(spark, data_dir, "item_categories"),
    )


def scope_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to sales whose shop and item each appear in some request, and add the item category."""
    pipeline = PreparationPipeline.read(spark, data_dir)
    return sales_steps.scope_to_requests(pipeline.inputs.sales, pipeline.scope).select(
        "sale_date",
        "date_block_num",
        "shop_id",
        "item_category_id",
        "item_id",
        "item_price",
        "item_cnt_day",
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prices, units and transactions of in-scope sales by month, shop and item."""
    return PreparationPipeline.read(spark, data_dir).rollup


def sorted_sales_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sales in deterministic order, sorted by date string and then every other column."""
    outputs = OutputStore.open(spark, data_dir, output_dir)
    sales = read_sales(spark, data_dir).select(*SALE_COLUMNS)
    return add_row_numbers(
        outputs.table("sorted_sales", lambda: sort_rows(sales, SALE_COLUMNS))
    )

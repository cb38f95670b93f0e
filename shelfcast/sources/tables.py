"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.frames import with_columns
from shelfcast.functions.numeric import nan_to_null
from shelfcast.session import map_concurrently

SCHEMAS = {
    "daily_sales": (
        "sale_date STRING, date_block_num BIGINT, shop_id BIGINT, item_id BIGINT, "
        "item_price DOUBLE, item_cnt_day DOUBLE, received_at TIMESTAMP_NTZ"
    ),
    "item_catalog": "item_id BIGINT, item_name STRING, item_category_id BIGINT",
    "shops": "shop_id BIGINT, shop_name STRING",
    "item_categories": "item_category_id BIGINT, item_category_name STRING",
    "forecast_requests": "request_id BIGINT, shop_id BIGINT, item_id BIGINT",
    "submission_template": "request_id BIGINT, item_cnt_month DOUBLE",
    "csv_files": "file_id BIGINT, file_kind STRING, fetched_at TIMESTAMP_NTZ, csv_text STRING",
    "ad_spend": "market_id BIGINT, tv DOUBLE, radio DOUBLE, newspaper DOUBLE, product_sales DOUBLE",
}

# The ingestion timestamp is not in the source files. Only jobs on late-arriving sales need it.
OPTIONAL_COLUMNS = {"received_at"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema stored in its files."""
    path = get_table_path(data_dir, name)
    if not Location(spark, path).exists():
        raise InputError(f"missing input table {path}")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of an input table, cast to their declared types.

    The file schema is validated first, because Spark would read a missing column as all nulls.
    """
    raw_df = read_raw_table(spark, data_dir, name)
    declared_types = dict(field.split() for field in SCHEMAS[name].split(", "))
    missing_columns = declared_types.keys() - set(raw_df.columns)
    if missing_required := sorted(missing_columns - OPTIONAL_COLUMNS):
        raise InputError(
            f"{get_table_path(data_dir, name)} lacks the column(s) {', '.join(missing_required)}"
        )
    present_columns = (
        column for column in declared_types if column not in missing_columns
    )
    return raw_df.selectExpr(
        *(f"CAST({c} AS {declared_types[c]}) AS {c}" for c in present_columns)
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily sales with NaN replaced by null, ready for aggregation."""
    return replace_nan_with_null(read_table(spark, data_dir, "daily_sales"))


def replace_nan_with_null(sales_df: DataFrame) -> DataFrame:
    """Replace NaN prices and units with null, since a single NaN would propagate through a sum."""
    return with_columns(
        sales_df, **{name: nan_to_null(name) for name in ("item_price", "item_cnt_day")}
    )


@dataclass(frozen=True)
class ForecastInputs:
    """The three input tables required for a forecast. ``sales`` contains no NaN values."""

    sales: DataFrame
    catalog: DataFrame
    requests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ForecastInputs:
        names = ("daily_sales", "item_catalog", "forecast_requests")
        tables = map_concurrently(
            spark, names, lambda name: read_table(spark, data_dir, name)
        )
        sales_df, catalog_df, requests_df = tables.values()
        return cls(replace_nan_with_null(sales_df), catalog_df, requests_df)

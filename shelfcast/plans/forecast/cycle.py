"""Month-end forecast runs and the stored forecast history."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SHOP_ITEM_COLUMNS, SHOP_ITEM_KEY, REQUEST_COLUMNS
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.months import month_close_time
from shelfcast.functions.numeric import nan_to_null
from shelfcast.operators.lookup import salted_join
from shelfcast.plans.forecast.linear import forecast_from_holdout
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import map_concurrently
from shelfcast.sinks.outputs import resolve_output_folder
from shelfcast.sources.tables import ForecastInputs, read_sales

HISTORY_SCHEMA = "request_id BIGINT, shop_id BIGINT, item_id BIGINT, prediction DOUBLE, forecast_month BIGINT"
MONTH_PARTITION_PREFIX = "forecast_month="


def monthly_forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    closing_months: Sequence[int] | None = None,
) -> DataFrame:
    """Forecast at each month close (default: the last three) and return the history with actuals."""
    last_closed_month = config.calendar.holdout_month
    history_dir = resolve_output_folder(spark, output_dir, "forecast-history").path
    months = closing_months or range(last_closed_month - 2, last_closed_month + 1)
    map_concurrently(
        spark, months, partial(close_month, spark, data_dir, history_dir, config=config)
    )
    return read_forecast_history(spark, data_dir, history_dir, last_closed_month)


def close_month(
    spark: SparkSession,
    data_dir: str,
    history_dir: str,
    month: int,
    config: ForecastConfig = DEFAULT_CONFIG,
) -> None:
    """Refit the pipeline on sales as of the close of ``month`` and write the next month's forecast.

    The validation window keeps its length and ends just before ``month``. Each forecast is written
    atomically and never overwritten, so reruns and late-arriving sales cannot change it.
    """
    month_offset = month - config.calendar.holdout_month
    validation_start = config.calendar.validation_start + month_offset
    calendar = replace(
        config.calendar, validation_start=validation_start, holdout_month=month
    )

    def write_forecast(staging_dir: Location) -> None:
        inputs = ForecastInputs.read(spark, data_dir)
        cutoff = month_close_time(str(month), calendar.base_year)
        sales_snapshot = inputs.sales.filter(
            f"date_block_num <= {month} AND received_at < {cutoff}"
        )
        pipeline = PreparationPipeline(
            replace(inputs, sales=sales_snapshot),
            replace(config, calendar=calendar),
            config.linear.features,
        )
        forecast_from_holdout(pipeline).select(
            *REQUEST_COLUMNS, "prediction"
        ).write.parquet(staging_dir.path)

    (Location(spark, history_dir) / f"{MONTH_PARTITION_PREFIX}{month + 1}").publish(
        write_forecast
    )


def read_forecast_history(
    spark: SparkSession, data_dir: str, history_dir: str, last_closed_month: int
) -> DataFrame:
    """Read all stored forecasts and join the actual units sold for closed months."""
    months = [
        name.removeprefix(MONTH_PARTITION_PREFIX)
        for name in Location(spark, history_dir).names()
    ]
    if not months:
        raise InputError(f"{history_dir} holds no forecasts")
    sales = with_columns(read_sales(spark, data_dir), forecast_month="date_block_num")
    actuals = aggregate(
        sales.filter(
            f"forecast_month IN ({', '.join(months)}) AND forecast_month <= {last_closed_month}"
        ),
        ["forecast_month", *SHOP_ITEM_COLUMNS],
        units="sum(item_cnt_day)",
    )
    history = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
    joined = salted_join(
        history, actuals, [*SHOP_ITEM_KEY, "forecast_month"], "left", "request_id"
    )
    actual_expr = f"IF(forecast_month <= {last_closed_month}, {nan_to_null('coalesce(units, 0D)')}, NULL)"
    return joined.selectExpr(
        "forecast_month",
        *REQUEST_COLUMNS,
        "prediction",
        f"{actual_expr} AS actual_units",
    )

"""Report data volumes per pipeline stage and sales history coverage per forecast request."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    SHOP_ITEM_MONTH_COLUMNS,
    SHOP_ITEM_COLUMNS,
    REQUEST_COLUMNS,
    TIME_SPLITS,
)
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.frames import aggregate, with_columns
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.panel import filter_to_calendar
from shelfcast.operators.profiling import compute_stage_totals
from shelfcast.operators.sales import (
    filter_eligible_sales,
    distinct_keys,
    scope_to_requests,
)
from shelfcast.operators.splits import compute_split_totals
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.scratch import materialize

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def stage_reconciliation(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count rows, shops, items and units per preparation stage to trace added and dropped data.

    Each stage is first aggregated by shop-item pair. Dense stages are counted from their series.
    """
    pipeline = PreparationPipeline.read(spark, data_dir, config, features=["item_cnt"])
    calendar = config.calendar

    def aggregate_by_pair(df: DataFrame, units_col: str = "item_cnt") -> DataFrame:
        return aggregate(
            df, SHOP_ITEM_COLUMNS, n_rows="count(*)", item_cnt=f"sum({units_col})"
        )

    def add_series_totals(series: DataFrame) -> DataFrame:
        units_expr = "aggregate(cells.item_cnt, 0D, (sum, units) -> sum + units)"
        return with_columns(
            series, n_rows=f"{calendar.periods} - size(dropped)", item_cnt=units_expr
        )

    sales = materialize(
        aggregate_by_pair(pipeline.inputs.sales, "item_cnt_day"), "pair-sales"
    )
    return compute_stage_totals(
        {
            "daily_sales": sales,
            "scope_sales": scope_to_requests(sales, pipeline.scope),
            "monthly_rollup": aggregate_by_pair(pipeline.monthly),
            "dense_panel": add_series_totals(pipeline.panel_series),
            "panel_features": add_series_totals(pipeline.series),
            **{
                split: compute_split_totals(pipeline.series, calendar, split)
                for split in TIME_SPLITS
            },
            "latest_records": with_columns(pipeline.latest, n_rows="1"),
            "scoring_rows": aggregate_by_pair(pipeline.scoring),
        }
    )


def request_coverage(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each request's months with sales and flag whether its pair, shop or item is new."""
    pipeline = PreparationPipeline.read(spark, data_dir, config)
    pair_stats = aggregate(
        filter_to_calendar(pipeline.rollup, config.calendar),
        SHOP_ITEM_COLUMNS,
        months_with_sales="count(*)",
        last_month="max(date_block_num)",
    )
    history = materialize(pair_stats, "pair-history")
    requests = pipeline.attach_to_requests(pipeline.inputs.requests, history)
    for key, flag in (("shop_id", "shop_has_sold"), ("item_id", "item_has_sold")):
        keys_with_sales = with_columns(distinct_keys(history, key), **{flag: "true"})
        lookup = Lookup.computed(
            keys_with_sales, key, max_rows=pipeline.scope.n_requests
        )
        requests = lookup.attach(requests)
    coverage_expr = """CASE
        WHEN last_month IS NOT NULL THEN 'sold_here'
        WHEN shop_has_sold AND item_has_sold THEN 'not_sold_here'
        WHEN shop_has_sold THEN 'new_item'
        WHEN item_has_sold THEN 'new_shop'
        ELSE 'new_both'
    END"""
    return requests.selectExpr(
        *REQUEST_COLUMNS,
        f"{coverage_expr} AS coverage",
        "coalesce(months_with_sales, 0) AS months_with_sales",
        "last_month",
    )


def approx_panel_size(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate panel size and density from HyperLogLog sketches of sales, for cluster sizing."""
    pipeline = PreparationPipeline.read(spark, data_dir, config)

    def approx_distinct_sql(*keys: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(keys)}), {SKETCH_BITS}))"

    estimates = aggregate(
        filter_eligible_sales(pipeline.inputs.sales, pipeline.scope),
        [],
        n_sales="count(*)",
        est_shops=approx_distinct_sql("shop_id"),
        est_items=approx_distinct_sql("item_id"),
        est_pairs=approx_distinct_sql(*SHOP_ITEM_COLUMNS),
        est_observed_cells=approx_distinct_sql(*SHOP_ITEM_MONTH_COLUMNS),
    )
    return with_columns(
        estimates, est_panel_cells=f"{config.calendar.periods} * est_shops * est_items"
    )

"""Data quality checks for the forecast inputs.

Each check returns ``check_name``, the table's row count ``n_rows``, and the violation count
``n_bad``. Rows are pre-aggregated by key so that hot keys do not skew the joins.
"""

from pyspark.sql import DataFrame

from shelfcast.columns import SHOP_ITEM_COLUMNS, SALE_COLUMNS
from shelfcast.config import Calendar
from shelfcast.frames import aggregate, aggregate_to_rows, with_columns, union_all
from shelfcast.functions.months import parse_iso_date, to_month_number
from shelfcast.operators.lookup import Lookup, shuffle_join
from shelfcast.operators.panel import in_calendar_sql
from shelfcast.sinks.scratch import materialize


def check_sales(
    sales: DataFrame, catalog: DataFrame, shops: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count null and unknown keys, invalid measures and dates, and duplicate sales rows.

    The sales are scanned once to aggregate violations by shop and item.
    """
    deduplicated = with_columns(
        aggregate(sales, SALE_COLUMNS, copies="count(*)"),
        day=parse_iso_date("sale_date"),
    )
    month_from_date = to_month_number("day", calendar.base_year)
    checks = {
        "null_key": _conditional_count_sql(
            "date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL"
        ),
        "month_out_of_range": _conditional_count_sql(
            f"NOT {in_calendar_sql(calendar)}"
        ),
        "bad_price": _conditional_count_sql("item_price IS NULL OR item_price <= 0"),
        "missing_units": _conditional_count_sql("item_cnt_day IS NULL"),
        "bad_date": _conditional_count_sql("day IS NULL"),
        "month_mismatch": _conditional_count_sql(
            f"{month_from_date} <> date_block_num"
        ),
        "repeated_sale": "copies - 1",
    }
    agg_exprs = {name: f"sum({count_expr})" for name, count_expr in checks.items()}
    pair_counts = materialize(
        aggregate(deduplicated, SHOP_ITEM_COLUMNS, **agg_exprs, copies="sum(copies)"),
        "pair-faults",
    )
    unmatched_count = _conditional_count_sql("id IS NOT NULL AND is_known IS NULL")
    return union_all(
        [
            _count_violations(pair_counts, **{name: name for name in checks}),
            _count_violations(
                _join_referenced_ids(pair_counts, shops, "shop_id"),
                unknown_shop=unmatched_count,
            ),
            _count_violations(
                _join_referenced_ids(pair_counts, catalog, "item_id"),
                unknown_item=unmatched_count,
            ),
        ]
    )


def check_catalog(catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Count items with a null or unknown category."""
    category_counts = _join_referenced_ids(
        with_columns(catalog, copies="1L"), categories, "item_category_id"
    )
    return _count_violations(
        category_counts, bad_category=_conditional_count_sql("is_known IS NULL")
    )


def check_requests(
    requests: DataFrame, catalog: DataFrame, shops: DataFrame
) -> DataFrame:
    """Count requests for unknown shops or items, and duplicate requests for a shop-item pair."""
    pair_counts = aggregate(requests, SHOP_ITEM_COLUMNS, copies="count(*)")
    for key, dimension in (("shop_id", shops), ("item_id", catalog)):
        pair_counts = Lookup.stored(
            dimension.selectExpr(key, f"true AS known_{key}"), key
        ).attach(pair_counts)
    return _count_violations(
        pair_counts,
        unknown_request_key=_conditional_count_sql(
            "known_shop_id IS NULL OR known_item_id IS NULL"
        ),
        repeated_pair="copies - 1",
    )


def _join_referenced_ids(
    counts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    key_counts = aggregate(
        counts.withColumnRenamed(key, "id"), ["id"], copies="sum(copies)"
    )
    dimension_keys = dimension.selectExpr(f"{key} AS id", "true AS is_known")
    return shuffle_join(key_counts, dimension_keys, ["id"], "left")


def _conditional_count_sql(condition: str) -> str:
    return f"IF({condition}, copies, 0)"


def _count_violations(counts: DataFrame, **n_bad: str) -> DataFrame:
    checks = (
        {
            "check_name": f"'{name}'",
            "n_rows": "coalesce(sum(copies), 0)",
            "n_bad": f"coalesce(sum({count_expr}), 0)",
        }
        for name, count_expr in n_bad.items()
    )
    return aggregate_to_rows(counts, [], checks)

"""Incremental refresh of the stored feature table from new and late-arriving sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    CALENDAR_COLUMNS,
    SHOP_ITEM_MONTH_COLUMNS,
    SHOP_ITEM_MONTH_KEY,
    SHOP_ITEM_COLUMNS,
    SHOP_ITEM_KEY,
    feature_row_columns,
    lag_columns,
)
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.folders import Location
from shelfcast.frames import with_columns, union_all
from shelfcast.operators.features import build_feature_rows, filter_outliers
from shelfcast.operators.lookup import Lookup, shuffle_join
from shelfcast.operators.panel import densify_panel, build_panel_grid
from shelfcast.operators.rollup import monthly_rollup
from shelfcast.operators.sales import Scope, aggregate_cells, distinct_keys
from shelfcast.plans.incremental.arrivals import (
    count_daily_arrivals,
    find_days_with_new_rows,
    received_on_sql,
)
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.item_parts import repartition_for_write, item_partition_sql
from shelfcast.sinks.outputs import resolve_output_folder
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable

# Differences within this tolerance are written to the table but not reported as changes.
CHANGE_TOLERANCE = 1e-6

INTEGER_COLUMNS = (
    *SHOP_ITEM_MONTH_COLUMNS,
    "item_category_id",
    "transactions",
    *CALENDAR_COLUMNS,
)


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    first_built_on: date = date(2015, 10, 1),
) -> DataFrame:
    """Refresh the stored feature table and return the rows whose units, label or lags changed.

    If the table does not exist, it is first built from sales received before ``first_built_on``.
    Rows deleted because they became outliers are returned with their old values.
    """
    pipeline = PreparationPipeline.read(spark, data_dir, config)
    sales = pipeline.inputs.sales
    feature_table = StoredFeatures(
        resolve_output_folder(spark, output_dir, "features"), config
    )
    if not feature_table.exists():
        feature_table.build(
            sales.filter(f"received_at < TIMESTAMP_NTZ '{first_built_on}'"),
            pipeline.scope,
        )
    changes = feature_table.refresh(sales, pipeline.scope)

    tracked_columns = ("item_cnt", "item_cnt_month", *lag_columns(config.lags))
    change_predicate = " OR ".join(
        f"abs(old.{name} - new.{name}) > {CHANGE_TOLERANCE} "
        f"OR (old.{name} IS NULL) <> (new.{name} IS NULL)"
        for name in tracked_columns
    )
    value_exprs = (f"coalesce(new, old).{name} AS {name}" for name in tracked_columns)
    return changes.filter(change_predicate).selectExpr(
        *SHOP_ITEM_MONTH_COLUMNS, "change_type", *value_exprs
    )


class StoredFeatures:
    """Feature table keyed by shop, item and month, with incremental refresh.

    Also tracks the known shops and items and the processed row counts per arrival date. Sales must
    be append-only but may have any timestamp. The catalog and requests must not change.
    """

    def __init__(
        self, folder: Location, config: ForecastConfig = DEFAULT_CONFIG
    ) -> None:
        self._folder = folder
        self._config = config
        self._columns = feature_row_columns(config.lags)
        # Committed after the features, so a failure in between only reprocesses the same sales.
        self._axes = KeyedTable(folder / "axes", (), "shop_id BIGINT, item_id BIGINT")

    def exists(self) -> bool:
        return bool(self._axes.next_version())

    def read(self) -> DataFrame:
        """Read the feature rows as of the last build or refresh."""
        return self._table().read()

    def build(self, sales: DataFrame, scope: Scope) -> None:
        """Compute and write the features for every shop-item pair."""
        arrival_counts = count_daily_arrivals(sales)
        monthly = materialize(monthly_rollup(sales, scope), "monthly")
        pairs = build_panel_grid(monthly)
        partition_expr = item_partition_sql(
            pairs, pairs.count() * self._config.calendar.periods
        )
        self._table(partition_expr).merge(
            0, self._features(pairs, monthly, partition_expr), note=partition_expr
        )
        self._axes.merge(0, _get_panel_axes(monthly), note=arrival_counts)

    def refresh(self, sales: DataFrame, scope: Scope) -> DataFrame:
        """Merge changes from appended sales and return each changed row's ``old`` and ``new`` values.

        A sale can affect labels and lags throughout its own time series, but not in any other. Only
        pairs with a sale received on a day that has new rows are recomputed, along with pairs
        introduced by a new shop or item.
        """
        arrival_counts = count_daily_arrivals(sales)
        partition_expr = self._table().note()
        changed_days = find_days_with_new_rows(arrival_counts, self._axes.note())
        table = self._table(partition_expr)
        incoming = aggregate_cells(
            sales.filter(received_on_sql(changed_days)), scope, n_sales="count(*)"
        )
        updated_pairs = Lookup.computed(
            incoming.select(*SHOP_ITEM_COLUMNS).distinct(), *SHOP_ITEM_KEY
        )
        monthly = materialize(
            monthly_rollup(updated_pairs.attach(sales, "semi"), scope), "monthly"
        )

        known_axes = self._axes.read()
        new_axes = materialize(
            _get_panel_axes(updated_pairs.table).subtract(known_axes.hint("merge")),
            "axes",
        )
        affected_pairs = (
            updated_pairs
            if new_axes.isEmpty()
            else _add_new_pairs(updated_pairs, known_axes, new_axes)
        )
        old_df = affected_pairs.attach(
            table.read(table.parts_of(affected_pairs.table)), "semi", skewed=False
        )
        new_df = self._features(affected_pairs.table, monthly, partition_expr)
        changes = materialize(self._differences(old_df, new_df), "feature-changes")
        if changed_days:
            merge_source = with_columns(changes, kept="coalesce(new, old)").select(
                *SHOP_ITEM_MONTH_COLUMNS, "kept.*", "change_type"
            )
            table.merge(
                table.next_version(),
                repartition_for_write(merge_source, partition_expr),
                "change_type = 'delete'",
                partition_expr,
            )
            self._axes.merge(self._axes.next_version(), new_axes, note=arrival_counts)
        return changes

    def _table(self, partition_expr: str = "0") -> KeyedTable:
        column_defs = (
            f"{c} {'BIGINT' if c in INTEGER_COLUMNS else 'DOUBLE'}"
            for c in self._columns
        )
        return KeyedTable(
            self._folder, SHOP_ITEM_MONTH_KEY, ", ".join(column_defs), partition_expr
        )

    def _features(
        self, pairs: DataFrame, monthly: DataFrame, partition_expr: str
    ) -> DataFrame:
        panel = repartition_for_write(
            densify_panel(pairs, monthly, self._config.calendar), partition_expr
        )
        features = build_feature_rows(
            filter_outliers(panel, self._config.bounds), self._config
        )
        return features.select(*self._columns)

    def _differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        struct_expr = f"struct({', '.join(name for name in self._columns if name not in SHOP_ITEM_MONTH_COLUMNS)})"
        old_values = old_df.selectExpr(
            *SHOP_ITEM_MONTH_COLUMNS, f"{struct_expr} AS old"
        )
        joined = shuffle_join(
            old_values,
            new_df.selectExpr(*SHOP_ITEM_MONTH_COLUMNS, f"{struct_expr} AS new"),
            SHOP_ITEM_MONTH_KEY,
            "full",
        )
        change_type_expr = (
            "IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update'))"
        )
        return with_columns(
            joined.filter("old IS DISTINCT FROM new"), change_type=change_type_expr
        )


def _get_panel_axes(pairs: DataFrame) -> DataFrame:
    """Return one row per distinct shop and one per distinct item, with the other ID set to null."""
    return union_all(distinct_keys(pairs, key) for key in SHOP_ITEM_COLUMNS)


def _add_new_pairs(
    updated_pairs: Lookup, known_axes: DataFrame, new_axes: DataFrame
) -> Lookup:
    """Add the pairs from cross joining new shops with all items and new items with all shops."""
    all_axes = union_all([known_axes, new_axes])
    new_pairs = (
        build_panel_grid(union_all([new_axes.select(key), all_axes.select(other_key)]))
        for key, other_key in (SHOP_ITEM_COLUMNS, SHOP_ITEM_COLUMNS[::-1])
    )
    return Lookup.computed(
        union_all([updated_pairs.table, *new_pairs]).distinct(), *SHOP_ITEM_KEY
    )

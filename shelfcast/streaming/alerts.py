"""Alerts for shop-item-months whose running total of units exceeds the outlier threshold."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.columns import SHOP_ITEM_MONTH_COLUMNS, SHOP_ITEM_MONTH_KEY
from shelfcast.folders import Location
from shelfcast.frames import aggregate
from shelfcast.functions.numeric import double_literal, nan_to_null
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.quantiles import running_total
from shelfcast.operators.sales import Scope, filter_eligible_sales
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable
from shelfcast.sources.tables import replace_nan_with_null
from shelfcast.streaming.job import StreamJob, for_each_batch

CELL_SCHEMA = "date_block_num BIGINT, shop_id BIGINT, item_id BIGINT"
LEDGER_SCHEMA = f"{CELL_SCHEMA}, received_at TIMESTAMP_NTZ, units DOUBLE"
ALERT_SCHEMA = f"{CELL_SCHEMA}, crossed_at TIMESTAMP_NTZ, units_at_crossing DOUBLE, final_units DOUBLE"


def find_first_crossings(ledger_df: DataFrame, threshold: float) -> DataFrame:
    """Return each shop-item-month's first ``threshold`` crossing (null if none) and final total.

    Entries with the same ``received_at`` are summed before the running total is computed.
    """
    units_by_time_df = aggregate(
        ledger_df, [*SHOP_ITEM_MONTH_COLUMNS, "received_at"], units="sum(units)"
    )
    minute_sql = "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', received_at)"
    exceeds_threshold = f"{nan_to_null('running_total')} > {double_literal(threshold)}"
    return aggregate(
        running_total(
            units_by_time_df, SHOP_ITEM_MONTH_KEY, "received_at", minute_sql, "units"
        ),
        SHOP_ITEM_MONTH_COLUMNS,
        crossed_at=f"min(received_at) FILTER (WHERE {exceeds_threshold})",
        units_at_crossing=f"min_by(running_total, received_at) FILTER (WHERE {exceeds_threshold})",
        final_units=nan_to_null("sum(units)"),
    )


class OutlierAlerts(StreamJob):
    """Maintains one alert per shop-item-month whose running total ever exceeds the threshold.

    Units accumulate in ``received_at`` order, and subsequent product returns do not clear an alert.
    Batches may arrive out of order, so a running total in streaming state is not enough. Instead,
    sales are appended to a ledger, and affected keys are recomputed from it if their gross sales
    (excluding returns) exceed the threshold. Each batch reads only the partitions for its months.
    """

    source_table = "daily_sales"

    def __init__(self, folder: Location, prepared: PreparationPipeline) -> None:
        super().__init__(folder, prepared)
        self._bound = prepared.config.bounds.max_units
        self._ledger = KeyedTable(
            folder / "ledger", (), LEDGER_SCHEMA, part="date_block_num"
        )
        self._alerts = KeyedTable(folder / "alerts", SHOP_ITEM_MONTH_KEY, ALERT_SCHEMA)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scope = self.prepared.scope.stored()
        return for_each_batch(
            replace_nan_with_null(stream_df), partial(self._take_batch, scope)
        )

    def _take_batch(self, scope: Scope, sales_df: DataFrame, batch_id: int) -> None:
        units_sql = "coalesce(sum(item_cnt_day), 0D)"
        entries_df = aggregate(
            filter_eligible_sales(sales_df, scope),
            [*SHOP_ITEM_MONTH_COLUMNS, "received_at"],
            units=units_sql,
        )
        batch_df = materialize(entries_df, "entries")
        n_entries, months = aggregate(
            batch_df, [], n_entries="count(*)", months="collect_set(date_block_num)"
        ).first()
        if not n_entries:
            return
        self._ledger.merge(batch_id, batch_df)
        affected_keys = Lookup.computed(
            batch_df.select(*SHOP_ITEM_MONTH_COLUMNS).distinct(),
            *SHOP_ITEM_MONTH_KEY,
            max_rows=n_entries,
        )
        history_df = materialize(
            affected_keys.attach(self._ledger.read(months), "semi"), "history"
        )
        gross_sales_df = aggregate(
            history_df, SHOP_ITEM_MONTH_COLUMNS, sold="sum(greatest(units, 0D))"
        )
        candidates_df = gross_sales_df.filter(
            f"sold > {double_literal(self._bound)}"
        ).select(*SHOP_ITEM_MONTH_COLUMNS)
        candidate_history_df = Lookup.computed(
            candidates_df, *SHOP_ITEM_MONTH_KEY, max_rows=n_entries
        ).attach(history_df, "semi")
        crossings_df = find_first_crossings(candidate_history_df, self._bound)
        self._alerts.merge(batch_id, crossings_df, delete_where="crossed_at IS NULL")

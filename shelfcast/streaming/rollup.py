"""Incrementally update the monthly rollup from a stream of daily sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.columns import SHOP_ITEM_MONTH_COLUMNS, SHOP_ITEM_MONTH_KEY
from shelfcast.folders import Location
from shelfcast.frames import aggregate
from shelfcast.operators.rollup import (
    CELL_TOTALS,
    CELL_TOTALS_SCHEMA,
    compute_monthly_measures,
)
from shelfcast.operators.sales import Scope, filter_eligible_cells, prefilter_sales
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable
from shelfcast.sources.tables import replace_nan_with_null
from shelfcast.streaming.job import StreamJob, for_each_batch


class RollupStream(StreamJob):
    """Aggregates in-scope sales by (shop, item, month) cell and upserts the changed cells.

    Sales are shuffled only by cell, after partial aggregation, so no shop or item can cause skew.
    """

    source_table = "daily_sales"

    def __init__(self, folder: Location, prepared: PreparationPipeline) -> None:
        super().__init__(folder, prepared)
        self._cells = KeyedTable(
            folder / "cells", SHOP_ITEM_MONTH_KEY, CELL_TOTALS_SCHEMA
        )

    def result(self) -> DataFrame:
        return compute_monthly_measures(self._cells.read())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scope = self.prepared.scope.stored()
        totals_df = aggregate(
            prefilter_sales(replace_nan_with_null(stream_df), scope),
            SHOP_ITEM_MONTH_COLUMNS,
            **CELL_TOTALS
        )
        return for_each_batch(totals_df, partial(self._take_batch, scope))

    def _take_batch(
        self, scope: Scope, changed_cells_df: DataFrame, batch_id: int
    ) -> None:
        # Fully evaluate the batch once, even if it is already committed to the table; otherwise
        # the aggregation state would not be updated.
        self._cells.merge(
            batch_id,
            filter_eligible_cells(materialize(changed_cells_df, "cells"), scope),
        )

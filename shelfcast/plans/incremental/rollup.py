"""Incrementally maintain a stored monthly sales rollup, one load at a time."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SHOP_ITEM_MONTH_COLUMNS, SHOP_ITEM_MONTH_KEY
from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.months import to_month_number
from shelfcast.operators.lookup import Lookup, shuffle_join
from shelfcast.operators.rollup import CELL_TOTALS, compute_monthly_measures
from shelfcast.operators.sales import Scope, aggregate_cells
from shelfcast.plans.incremental.arrivals import (
    count_daily_arrivals,
    find_days_with_new_rows,
    received_on_sql,
)
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.outputs import resolve_output_folder
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable

SCHEMA = """date_block_num BIGINT, shop_id BIGINT, item_id BIGINT, item_category_id BIGINT,
    loads ARRAY<STRUCT<
        load_no INT, price_sum DOUBLE, n_prices BIGINT, units_sum DOUBLE, n_units BIGINT>>"""


def monthly_rollup_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_monthly_load: date = date(2015, 9, 1),
) -> DataFrame:
    """Upsert loads with new rows and return the rollup with each cell's first and last load.

    Load 0 is everything received before the month of ``first_monthly_load``; from then on each
    calendar month of ``received_at`` is one load. A late-arriving row updates its month of sale.
    The job can run at any time, including before a load's month has ended.
    """
    pipeline = PreparationPipeline.read(spark, data_dir)
    rollup = StoredRollup(
        resolve_output_folder(spark, output_dir, "rollup"),
        LoadSchedule(first_monthly_load),
    )
    rollup.apply_loads(pipeline.inputs.sales, pipeline.scope)
    return rollup.read()


@dataclass(frozen=True)
class LoadSchedule:
    """Maps arrival dates to load numbers: 0 before the month of ``first_monthly``, then 1, 2, ..."""

    first_monthly: date = date(2015, 9, 1)

    def of_day(self, day: date) -> int:
        start = self.first_monthly
        return max((day.year - start.year) * 12 + day.month - start.month + 1, 0)

    def of_rows(self) -> str:
        month_expr = to_month_number("received_at", self.first_monthly.year)
        return f"greatest({month_expr} - {self.first_monthly.month - 1} + 1, 0)"


class StoredRollup:
    """Stores totals per cell and load. Reapplying a load replaces its totals, so it is idempotent."""

    def __init__(self, folder: Location, loads: LoadSchedule = LoadSchedule()) -> None:
        self._cells = KeyedTable(
            folder, SHOP_ITEM_MONTH_KEY, SCHEMA, part="date_block_num"
        )
        self._loads = loads

    def applied_loads(self) -> list[int]:
        """Return the load numbers already merged into the table, in ascending order."""
        return sorted({self._load_of(day) for day in self._cells.note() or {}})

    def apply_loads(self, sales: DataFrame, scope: Scope) -> None:
        """Merge each load of ``sales`` that has unprocessed rows, in load order.

        Only those loads' sales are aggregated. Each merge reads only the affected month
        partitions and writes only the affected cells.
        """
        arrival_counts, processed_counts = (
            count_daily_arrivals(sales),
            self._cells.note() or {},
        )
        pending_loads = sorted(
            {
                self._loads.of_day(day)
                for day in find_days_with_new_rows(arrival_counts, processed_counts)
            }
        )
        if not pending_loads:
            return
        days = [
            date.fromisoformat(day)
            for day in arrival_counts
            if self._load_of(day) in pending_loads
        ]
        pending_totals = materialize(self.load_totals(sales, scope, days), "loads")
        for load_no in pending_loads:
            load_df = pending_totals.filter(f"load_no = {load_no}").selectExpr(
                *SHOP_ITEM_MONTH_COLUMNS,
                "item_category_id",
                f"array(struct(load_no, {', '.join(CELL_TOTALS)})) AS loads",
            )
            updates = (
                self._with_other_loads(load_df, load_no)
                if processed_counts
                else load_df
            )
            processed_counts |= {
                day: n
                for day, n in arrival_counts.items()
                if self._load_of(day) == load_no
            }
            rebalanced = updates.hint("rebalance", "date_block_num")
            self._cells.merge(
                self._cells.next_version(), rebalanced, note=processed_counts
            )

    def load_totals(
        self, sales: DataFrame, scope: Scope, days: list[date]
    ) -> DataFrame:
        """Aggregate the sales received on ``days`` by cell and load."""
        received_sales = with_columns(
            sales.filter(received_on_sql(days)), load_no=self._loads.of_rows()
        )
        return aggregate_cells(received_sales, scope, ["load_no"], **CELL_TOTALS)

    def read(self) -> DataFrame:
        """Return the rollup as of the last applied load."""
        sum_exprs = {
            name: f"""aggregate(slice(loads.{name}, 2, size(loads)), loads[0].{name},
                (total, value) -> coalesce(total + value, total, value))"""
            for name in CELL_TOTALS
        }
        totals = with_columns(
            self._cells.read(),
            **sum_exprs,
            first_load="array_min(loads.load_no)",
            last_load="array_max(loads.load_no)",
        )
        return compute_monthly_measures(totals, "first_load", "last_load")

    def _load_of(self, day: str) -> int:
        return self._loads.of_day(date.fromisoformat(day))

    def _with_other_loads(self, load_df: DataFrame, load_no: int) -> DataFrame:
        n_cells, months = aggregate(
            load_df, [], n="count(*)", m="collect_set(date_block_num)"
        ).first()
        affected_keys = Lookup.computed(
            load_df.select(*SHOP_ITEM_MONTH_COLUMNS),
            *SHOP_ITEM_MONTH_KEY,
            max_rows=n_cells,
        )
        existing = affected_keys.attach(
            self._cells.read(months), "semi", skewed=False
        ).selectExpr(
            *SHOP_ITEM_MONTH_COLUMNS,
            f"filter(loads, load -> load.load_no <> {load_no}) AS others",
        )
        joined = shuffle_join(load_df, existing, SHOP_ITEM_MONTH_KEY, "left")
        return with_columns(
            joined, loads="sort_array(loads || coalesce(others, array()))"
        ).drop("others")

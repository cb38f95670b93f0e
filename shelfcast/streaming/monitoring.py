"""Track per-shop forecast errors as actual sales for the forecast month arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.columns import SHOP_ITEM_COLUMNS, SHOP_ITEM_KEY
from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns, union_all
from shelfcast.plans.forecast.linear import fit_and_build_scoring_set, forecast_pairs
from shelfcast.preparation import PreparationPipeline
from shelfcast.sinks.item_parts import PairTable, lookup_pairs
from shelfcast.sinks.scratch import materialize
from shelfcast.sinks.versions import KeyedTable
from shelfcast.sources.tables import replace_nan_with_null
from shelfcast.streaming.job import StreamJob, for_each_batch

SOLD_PAIR_SCHEMA = "shop_id BIGINT, item_id BIGINT, actual DOUBLE"
TOTALS_SCHEMA = (
    "shop_id BIGINT, n_pairs BIGINT, forecast_units DOUBLE, actual_units DOUBLE, "
    "squared_errors DOUBLE, absolute_errors DOUBLE"
)

# SQL templates for a shop-item pair's contribution to its shop's totals; ``{}`` is the units sold.
PAIR_METRIC_TEMPLATES = {
    "actual_units": "{}",
    "squared_errors": "pow(prediction - {}, 2)",
    "absolute_errors": "abs(prediction - {})",
}


class ForecastErrors(StreamJob):
    """Compares each requested pair's linear forecast with its holdout-month sales to date.

    Forecasts are persisted before the first run and are immutable. Shop totals are initialized
    assuming zero sales, and each micro-batch applies the deltas for the pairs it contains.
    """

    source_table = "daily_sales"

    def __init__(self, folder: Location, prepared: PreparationPipeline) -> None:
        super().__init__(folder, prepared)
        (folder / "forecasts").publish(
            lambda staging_dir: PairTable.write(self._forecast_pairs(), staging_dir)
        )
        self._forecasts = PairTable(folder / "forecasts")
        self._sold = KeyedTable(
            folder / "sold", SHOP_ITEM_KEY, SOLD_PAIR_SCHEMA, self._forecasts.part
        )
        # Version 0 holds the initial totals, so each batch writes version batch_id + 1.
        self._totals = KeyedTable(folder / "errors", ["shop_id"], TOTALS_SCHEMA)
        self._totals.merge(0, self._totals_if_unsold())

    def result(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "shop_id",
            "n_pairs",
            "forecast_units",
            "actual_units",
            "sqrt(greatest(squared_errors, 0D) / n_pairs) AS rmse",
            "greatest(absolute_errors, 0D) / n_pairs AS mae",
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        month = self.prepared.config.calendar.holdout_month
        sales_df = replace_nan_with_null(stream_df).filter(f"date_block_num = {month}")
        return for_each_batch(sales_df, self._take_batch)

    def _take_batch(self, sales_df: DataFrame, batch_id: int) -> None:
        units_df = materialize(
            aggregate(
                sales_df, SHOP_ITEM_COLUMNS, units="coalesce(sum(item_cnt_day), 0D)"
            ),
            "sold",
        )
        forecasts_df = self._forecasts.rows_for(units_df).attach(
            units_df, "inner", skewed=False
        )
        joined_df = lookup_pairs(self._sold, units_df).attach(
            forecasts_df, skewed=False
        )
        updated_df = with_columns(
            joined_df,
            before="coalesce(actual, 0D)",
            actual="coalesce(actual, 0D) + units",
        )

        def build_delta_sql(template: str) -> str:
            old = template.format("before")
            new = template.format("actual")
            return f"IF({new} = {old}, 0D, {new} - {old})"

        deltas_df = with_columns(
            updated_df,
            **{
                name: build_delta_sql(sql)
                for name, sql in PAIR_METRIC_TEMPLATES.items()
            },
        )
        totals_df = self._totals.read()
        sum_exprs = {
            name: f"sum({name})" for name in totals_df.columns if name != "shop_id"
        }
        totals_df = aggregate(
            union_all([totals_df, deltas_df]), ["shop_id"], **sum_exprs
        )
        # Merge the totals first: until they are committed, a replay needs each pair's old units.
        self._totals.merge(batch_id + 1, totals_df)
        self._sold.merge(batch_id, updated_df.select(*SHOP_ITEM_COLUMNS, "actual"))

    def _forecast_pairs(self) -> DataFrame:
        model = fit_and_build_scoring_set(self.prepared)
        forecasts_df = forecast_pairs(self.prepared.scoring, model)
        return forecasts_df.filter("prediction IS NOT NULL").select(
            *SHOP_ITEM_COLUMNS, "prediction"
        )

    def _totals_if_unsold(self) -> DataFrame:
        return aggregate(
            self._forecasts.table.read(),
            ["shop_id"],
            n_pairs="count(*)",
            forecast_units="sum(prediction)",
            **{
                name: f"sum({template.format('0D')})"
                for name, template in PAIR_METRIC_TEMPLATES.items()
            },
        )

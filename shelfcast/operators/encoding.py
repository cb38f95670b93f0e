"""Target encoding: mean next-month units per shop, item, shop-item pair, year and calendar month.

The means are fitted on train rows only, use the untruncated label, are not smoothed, and include
each train row's own label. Means keyed by shop or item are fitted and joined once per series, not
once per month.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.columns import CALENDAR_COLUMNS, SHOP_ITEM_COLUMNS, TARGET_MEANS
from shelfcast.config import Calendar
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.numeric import case_by_key, double_literal
from shelfcast.operators.features import add_next_period_label
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.panel import retained_months_sql, explode_series
from shelfcast.operators.splits import drop_unlabelled, count_labelled_rows_before_sql
from shelfcast.session import map_concurrently
from shelfcast.sinks.scratch import materialize


def with_train_totals(series_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add each series' train row count, train label sum and ``shop_item_mean``."""
    bounds_df = with_columns(
        series_df,
        months=retained_months_sql(calendar),
        first=count_labelled_rows_before_sql(calendar.train_start, calendar),
        after=count_labelled_rows_before_sql(calendar.validation_start, calendar),
    )
    # Each train row's label is the next row's units. Months without sales add nothing to the sum.
    sale_month = "cell.date_block_num"
    is_label = (
        f"{sale_month} > get(months, first) AND {sale_month} <= get(months, after)"
    )
    totals_df = with_columns(
        bounds_df,
        n_train="bigint(after - first)",
        train_sum=f"aggregate(cells, 0D, (sum, cell) -> sum + IF({is_label}, cell.item_cnt, 0D))",
    )
    means_df = with_columns(totals_df, shop_item_mean="try_divide(train_sum, n_train)")
    return means_df.drop("months", "first", "after")


def fit_target_means(
    series_df: DataFrame, names: Sequence[str], calendar: Calendar
) -> dict[str, DataFrame]:
    """Compute the named target means from series that already have train totals.

    The year and month means share a single aggregation with one row per train month.
    """
    monthly_df = (
        _aggregate_by_month(series_df, calendar)
        if any(map(_is_seasonal, names))
        else None
    )
    return {
        name: compute_target_mean(monthly_df if _is_seasonal(name) else series_df, name)
        for name in names
    }


def compute_target_mean(totals_df: DataFrame, name: str) -> DataFrame:
    """Compute ``n_rows`` and ``target_mean`` per key, omitting keys with no train rows."""
    keys = TARGET_MEANS[name]
    train_df = totals_df.filter("n_train > 0")
    if keys == SHOP_ITEM_COLUMNS:
        return train_df.selectExpr(
            *SHOP_ITEM_COLUMNS, "n_train AS n_rows", "shop_item_mean AS target_mean"
        )
    return aggregate(
        train_df,
        keys,
        n_rows="sum(n_train)",
        target_mean="sum(train_sum) / sum(n_train)",
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Adds fitted target means to a DataFrame. Keys with no train rows are encoded as null.

    Shop and item means are lookup tables. Year and month means are small mappings, bounded by the
    calendar. The shop-item mean needs neither, because it is already a column of each series.
    """

    tables: Mapping[str, Lookup]
    seasons: Mapping[str, Mapping[int, float]]

    @classmethod
    def fit(
        cls, series_df: DataFrame, calendar: Calendar, names: Iterable[str]
    ) -> TargetEncoder:
        """Fit the named target means concurrently on series that already have train totals."""

        def fit_encoding(name: str) -> Lookup | dict[int, float]:
            (key,) = TARGET_MEANS[name]
            means_df = means_by_name[name].selectExpr(key, f"target_mean AS {name}")
            if _is_seasonal(name):
                return dict(means_df.collect())
            return (
                Lookup.short(means_df, key)
                if key == "shop_id"
                else Lookup.computed(means_df, key)
            )

        names_to_fit = [
            name for name in names if TARGET_MEANS[name] != SHOP_ITEM_COLUMNS
        ]
        means_by_name = fit_target_means(series_df, names_to_fit, calendar)
        encodings = map_concurrently(series_df.sparkSession, names_to_fit, fit_encoding)
        return cls(
            tables={
                name: means
                for name, means in encodings.items()
                if not _is_seasonal(name)
            },
            seasons={
                name: means for name, means in encodings.items() if _is_seasonal(name)
            },
        )

    def attach_to_series(self, series_df: DataFrame) -> DataFrame:
        """Join the shop and item means. If this shuffles, materialize the result so it runs once."""
        for lookup in self.tables.values():
            series_df = lookup.attach(series_df, skewed=False)
        needs_shuffle = any(not lookup.is_small for lookup in self.tables.values())
        return materialize(series_df, "encoded-series") if needs_shuffle else series_df

    def attach_to_rows(self, df: DataFrame) -> DataFrame:
        """Add the year and month means."""
        mean_exprs = {}
        for name, means in self.seasons.items():
            (key,) = TARGET_MEANS[name]
            mean_exprs[name] = case_by_key(
                key, {period: double_literal(mean) for period, mean in means.items()}
            )
        return with_columns(df, **mean_exprs)


def _aggregate_by_month(series_df: DataFrame, calendar: Calendar) -> DataFrame:
    train_df = drop_unlabelled(
        add_next_period_label(
            explode_series(series_df, calendar, calendar.months_of("train"))
        )
    )
    totals_df = aggregate(
        train_df, CALENDAR_COLUMNS, n_train="count(*)", train_sum="sum(item_cnt_month)"
    )
    return Lookup.short(totals_df, *CALENDAR_COLUMNS).table


def _is_seasonal(name: str) -> bool:
    return TARGET_MEANS[name][0] in CALENDAR_COLUMNS

"""Split feature rows by time into train, validation and holdout sets."""

from pyspark.sql import DataFrame

from shelfcast.config import Calendar, ForecastConfig
from shelfcast.frames import with_columns
from shelfcast.operators.features import build_feature_rows
from shelfcast.operators.panel import (
    add_calendar_features,
    retained_months_sql,
    count_rows_before_sql,
)


def split_by_time(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Assign rows to train, validation or holdout, dropping months used only for lag features.

    Train and validation rows require a label. Holdout rows are not labelled yet.
    """
    split_expr = f"""CASE
        WHEN date_block_num < {calendar.validation_start} THEN 'train'
        WHEN date_block_num < {calendar.holdout_month} THEN 'validation'
        ELSE 'holdout'
    END"""
    in_split_range = (
        f"date_block_num BETWEEN {calendar.train_start} AND {calendar.holdout_month}"
    )
    labelled_or_holdout = (
        f"item_cnt_month IS NOT NULL OR date_block_num = {calendar.holdout_month}"
    )
    return with_columns(
        df.filter(in_split_range).filter(labelled_or_holdout), split=split_expr
    )


def drop_unlabelled(df: DataFrame) -> DataFrame:
    """Drop rows with a null label. No other column of a feature row can be null."""
    return df.filter("item_cnt_month IS NOT NULL")


def add_integer_label(df: DataFrame) -> DataFrame:
    """Add the model target ``label``: next month's units, truncated toward zero."""
    return with_columns(df, label="CAST(item_cnt_month AS BIGINT)")


def count_labelled_rows_before_sql(month: int, calendar: Calendar) -> str:
    """Return SQL counting a series' rows before ``month`` that get a label from the next row."""
    return f"least({count_rows_before_sql(month)}, greatest({calendar.periods} - size(dropped) - 1, 0))"


def compute_split_totals(
    series: DataFrame, calendar: Calendar, split: str
) -> DataFrame:
    """Compute each series' ``n_rows`` and total ``item_cnt`` in a split, without exploding it."""
    months = calendar.months_of(split)
    start_pos, stop_pos = (
        (
            count_rows_before_sql(month)
            if split == "holdout"
            else count_labelled_rows_before_sql(month, calendar)
        )
        for month in (months.start, months.stop)
    )
    series_with_bounds = with_columns(
        series, months=retained_months_sql(calendar), first=start_pos, after=stop_pos
    )
    in_split = (
        "cell.date_block_num BETWEEN get(months, first) AND get(months, after - 1)"
    )
    units_expr = (
        f"aggregate(cells, 0D, (sum, cell) -> sum + IF({in_split}, cell.item_cnt, 0D))"
    )
    return with_columns(series_with_bounds, n_rows="after - first", item_cnt=units_expr)


def get_latest_records(series: DataFrame, config: ForecastConfig) -> DataFrame:
    """Return the latest train or validation row for each series that has one."""
    calendar = config.calendar
    last_labelled_pos = (
        f"{count_labelled_rows_before_sql(calendar.holdout_month, calendar)} - 1"
    )
    feature_rows = build_feature_rows(series, config, only=last_labelled_pos)
    return feature_rows.filter(f"date_block_num >= {calendar.train_start}")


def assign_holdout_month(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Set each row's calendar columns to the holdout month, regardless of its original month."""
    return add_calendar_features(
        with_columns(df, date_block_num=f"{calendar.holdout_month}L"), calendar
    )

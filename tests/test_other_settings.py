"""Series features match a month-by-month Python reference across calendars, bounds and lags."""

import random
from collections import defaultdict
from itertools import product
from statistics import fmean

import pytest
from pytest import approx

from shelfcast import Calendar, ForecastConfig, OutlierBounds
from shelfcast.columns import SHOP_ITEM_MONTH_COLUMNS, TARGET_MEANS, lag_columns
from shelfcast.preparation import PreparationPipeline
from tests.awkward import make_sale
from tests.tables import collect_sorted_rows, write_tables

CONFIGS = {
    "no warm-up": ForecastConfig(
        Calendar(2020, 0, 3, 5), OutlierBounds(-1, 3, 100), lags=(1,)
    ),
    "long lags": ForecastConfig(
        Calendar(2013, 2, 13, 16), OutlierBounds(0, 2, 100), lags=(12, 2)
    ),
    "no validation": ForecastConfig(
        Calendar(2013, 1, 3, 3), OutlierBounds(0, 1, 100), lags=()
    ),
    "no train": ForecastConfig(Calendar(2013, 2, 2, 4), OutlierBounds(0, 3, 100)),
    "six years": ForecastConfig(Calendar(2013, 3, 66, 71), OutlierBounds(0, 3, 100)),
}
PAIRS = list(product(range(5), range(12)))


def build_expected_rows(units, config):
    """Return train and validation rows as dicts, given ``units`` sold per (month, shop, item)."""
    calendar = config.calendar
    bounds = config.bounds
    rows = []
    for shop_id, item_id in PAIRS:
        history_by_category = defaultdict(list)
        previous_row = None
        for month in range(calendar.periods):
            units_sold = units.get((month, shop_id, item_id), 0)
            if not bounds.min_units <= units_sold <= bounds.max_units:
                continue
            if previous_row and previous_row["date_block_num"] >= calendar.train_start:
                rows.append(previous_row | {"item_cnt_month": units_sold})
            history = history_by_category[
                item_id % 2 if (month, shop_id, item_id) in units else 0
            ]
            lag_values = [
                history[-lag] if lag <= len(history) else 0 for lag in config.lags
            ]
            history.append(units_sold)
            previous_row = {
                **dict(
                    zip(SHOP_ITEM_MONTH_COLUMNS, (month, shop_id, item_id), strict=True)
                ),
                **dict(zip(lag_columns(config.lags), lag_values, strict=True)),
                "year": calendar.base_year + month // 12,
                "month": month % 12,
                "item_trend": (units_sold - sum(lag_values)) / (len(lag_values) + 1),
            }
    for column, group_keys in TARGET_MEANS.items():
        labels_by_group = defaultdict(list)
        for row in rows:
            if row["date_block_num"] < calendar.validation_start:
                labels_by_group[tuple(map(row.get, group_keys))].append(
                    row["item_cnt_month"]
                )
        means = {key: fmean(values) for key, values in labels_by_group.items()}
        for row in rows:
            row[column] = means.get(tuple(map(row.get, group_keys)))
    return rows


@pytest.mark.parametrize("name", CONFIGS)
def test_encoded_and_latest_rows_match_reference(spark, tmp_path, name):
    config, rng = CONFIGS[name], random.Random(name)
    units = {
        (month, *pair): rng.choice([-2, -1, 0, 0.5, 1, 2, 3, 9])
        for pair in PAIRS
        for density in [rng.choice([0, 0.3, 1])]
        for month in range(config.calendar.periods + 1)
        if rng.random() < density or month == config.calendar.periods
    }
    data_dir = write_tables(
        tmp_path,
        daily_sales=[
            make_sale(*key, 10.0, units_sold) for key, units_sold in units.items()
        ],
        item_catalog=[(item_id, None, item_id % 2) for item_id in range(12)],
        forecast_requests=[
            (request_id, *pair) for request_id, pair in enumerate(PAIRS)
        ],
    )
    rows = build_expected_rows(units, config)
    latest_rows = {(row["shop_id"], row["item_id"]): row for row in rows}.values()
    pipeline = PreparationPipeline.read(spark, data_dir, config)
    columns = list(rows[0])
    for actual_df, expected_rows in (
        (pipeline.encoded, rows),
        (pipeline.latest, latest_rows),
    ):
        expected_values = sorted(tuple(row.values()) for row in expected_rows)
        assert collect_sorted_rows(actual_df, *columns) == [
            approx(row) for row in expected_values
        ]

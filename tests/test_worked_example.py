"""End-to-end tests on twenty sales over eight months, with hand-calculated expected values."""

from math import sqrt

import numpy as np
import pytest
from pytest import approx

from shelfcast import Calendar, ForecastConfig
from shelfcast.plans.audit.coverage import request_coverage, stage_reconciliation
from shelfcast.plans.evaluate import errors
from shelfcast.plans.forecast import linear
from shelfcast.plans.prepare.model_inputs import scoring_rows, target_means
from shelfcast.plans.prepare.panel import (
    distinct_keys,
    pair_lag_features,
    panel_features,
)
from shelfcast.plans.reports import demand, features, outliers
from tests.awkward import make_sale
from tests.tables import INF, collect_sorted_rows, write_tables

CONFIG = ForecastConfig(
    calendar=Calendar(train_start=3, validation_start=5, holdout_month=7)
)

# month, shop, item, price, units
SALES = [
    (0, 0, 0, 100, 1),
    (1, 0, 0, 100, 2),
    (1, 0, 0, 110, 1),
    (3, 0, 0, 100, 4),
    (4, 0, 0, 100, 25),
    (5, 0, 0, 100, 2),
    (6, 0, 0, 100, 5),
    (7, 0, 0, 100, 1),
    (2, 0, 1, 50, 1),
    (3, 0, 1, 50, 2),
    (5, 0, 1, 50, 1),
    (5, 0, 1, 50, -1),
    (6, 0, 1, 50, 3),
    (3, 1, 0, 400000, 1),
    (4, 1, 0, 90, 20),
    (5, 1, 0, 90, -1),
    (6, 1, 0, 90, 6),
    (4, 1, 1, 60, 2),
    (3, 3, 0, 100, 1),
    (3, 0, 3, 70, 1),
]

# (shop, item, month) -> (units, lag 1, trend, mean daily units, shop mean, label)
TRAIN = {
    (0, 0, 3): (4, 3, 0, 4, 2 / 3, 2),
    (0, 1, 3): (2, 1, 0.25, 2, 2 / 3, 0),
    (0, 1, 4): (0, 2, -0.75, 0, 2 / 3, 0),
    (1, 0, 4): (20, 0, 5, 20, 8 / 3, 6),
    (1, 1, 3): (0, 0, 0, 0, 8 / 3, 2),
    (1, 1, 4): (2, 0, 0.5, 2, 8 / 3, 0),
}
VALIDATION = {
    (0, 0, 5): (2, 4, -1.5, 2, 2 / 3, 5),
    (0, 0, 6): (5, 2, -1, 5, 2 / 3, 1),
    (0, 1, 5): (0, 0, -0.75, 0, 2 / 3, 3),
    (0, 1, 6): (3, 0, 0.25, 3, 2 / 3, 0),
    (1, 0, 6): (6, 20, -3.5, 6, 8 / 3, 0),
    (1, 1, 5): (0, 2, -0.5, 0, 8 / 3, 0),
    (1, 1, 6): (0, 0, -0.5, 0, 8 / 3, 0),
}

# The same features for the five forecast requests; the last two rows are imputed.
SCORING = [
    (5, 2, -1, 5, 2 / 3),
    (3, 0, 0.25, 3, 2 / 3),
    (6, 20, -3.5, 6, 8 / 3),
    (4, 1, -0.375, 4, 2 / 3),
    (4.5, 5.75, -1.15625, 4.5, 7 / 6),
]


def predicted(row):
    """Return the prediction for a row from a least-squares fit on the six training rows."""
    train = np.array([(1, *values) for values in TRAIN.values()])
    return np.linalg.lstsq(train[:, :-1], train[:, -1])[0] @ (1, *row[:5])


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        daily_sales=[make_sale(*row) for row in SALES],
        item_catalog=[(3, "d", 2), (1, "b", 0), (0, "a", 1), (2, "c", 2)],
        forecast_requests=[(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 0, 2), (4, 2, 0)],
    )


def test_row_counts_per_stage(spark, data_dir):
    assert dict(
        collect_sorted_rows(
            stage_reconciliation(spark, data_dir, CONFIG), "stage", "n_rows"
        )
    ) == {
        "daily_sales": 20,
        "scope_sales": 18,
        "monthly_rollup": 16,
        "dense_panel": 32,
        "panel_features": 29,
        "train": 6,
        "validation": 7,
        "holdout": 4,
        "latest_records": 4,
        "scoring_rows": 5,
    }


def test_labels_skip_outliers_and_lags_are_partitioned_by_category(spark, data_dir):
    columns = ["item_cnt_month", *(f"item_cnt_shifted{lag}" for lag in (1, 2, 3))]
    columns += ["item_trend", "item_price_unit"]
    rows = collect_sorted_rows(
        panel_features(spark, data_dir, CONFIG),
        "shop_id",
        "item_id",
        "date_block_num",
        *columns,
    )
    actual = {row[:3]: row[3:] for row in rows}
    expected = {
        (0, 0, 0): (3, 0, 0, 0, 0.25, 100),
        (0, 0, 1): (0, 1, 0, 0, 0.5, 70),
        (0, 0, 2): (4, 0, 0, 0, 0, 0),
        (0, 0, 3): (2, 3, 1, 0, 0, 25),
        (0, 0, 5): (5, 4, 3, 1, -1.5, 50),
        (0, 0, 6): (1, 2, 4, 3, -1, 20),
        (0, 0, 7): (None, 5, 2, 4, -2.5, 100),
        (0, 1, 4): (0, 2, 1, 0, -0.75, 0),
        (0, 1, 5): (3, 0, 2, 1, -0.75, INF),
        (0, 1, 6): (0, 0, 0, 2, 0.25, 16),
        (1, 0, 2): (20, 0, 0, 0, 0, 0),
        (1, 0, 4): (6, 0, 0, 0, 5, 4),
        (1, 0, 6): (0, 20, 0, 0, -3.5, 15),
    }
    assert {key: actual[key] for key in expected} == expected


def test_pair_lags_include_months_without_sales_and_use_configured_offsets(
    spark, data_dir
):
    config = ForecastConfig(calendar=CONFIG.calendar, lags=(1, 4))
    lags_df = pair_lag_features(spark, data_dir, config).filter(
        "shop_id = 0 AND item_id = 0"
    )
    assert collect_sorted_rows(lags_df.filter("date_block_num IN (3, 5)")) == [
        (3, 0, 0, 4, 0, 0, 4 / 3),
        (5, 0, 0, 2, 4, 1, -1),
    ]


def test_target_means(spark, data_dir):
    rows = collect_sorted_rows(
        target_means(spark, data_dir, config=CONFIG).drop("n_rows")
    )
    means = {tuple(key for key in row[:-1] if key is not None): row[-1] for row in rows}
    assert means == approx(
        {
            ("shop_mean", 0): 2 / 3,
            ("shop_mean", 1): 8 / 3,
            ("item_mean", 0): 4,
            ("item_mean", 1): 0.5,
            ("shop_item_mean", 0, 0): 2,
            ("shop_item_mean", 0, 1): 0,
            ("shop_item_mean", 1, 0): 6,
            ("shop_item_mean", 1, 1): 1,
            ("year_mean", 2013): 5 / 3,
            ("month_mean", 3): 4 / 3,
            ("month_mean", 4): 2,
        }
    )


def test_imputes_new_items_with_shop_medians_and_new_shops_with_means(spark, data_dir):
    scoring_df = scoring_rows(spark, data_dir, CONFIG)
    columns = (
        "item_cnt",
        "item_cnt_shifted1",
        "item_trend",
        "shop_mean",
        "shop_item_mean",
    )
    assert collect_sorted_rows(scoring_df, "request_id", *columns) == [
        approx((0, 5, 2, -1, 2 / 3, 2)),
        approx((1, 3, 0, 0.25, 2 / 3, 0)),
        approx((2, 6, 20, -3.5, 8 / 3, 6)),
        approx((3, 4, 1, -0.375, 2 / 3, 1)),
        approx((4, 4.5, 5.75, -1.15625, 7 / 6, 2.25)),
    ]
    assert set(collect_sorted_rows(scoring_df, "year", "month", "month_mean")) == {
        (2013, 7, None)
    }


def test_demand_reports(spark, data_dir):
    seasonal_totals = collect_sorted_rows(
        demand.seasonal_totals(spark, data_dir, CONFIG)
    )
    assert seasonal_totals == list(enumerate([1, 3, 1, 7, 47, 1, 14, 1]))
    category_means = collect_sorted_rows(
        demand.category_mean_units(spark, data_dir, CONFIG)
    )
    assert category_means == [(0, 21, 8 / 21), (1, 11, 67 / 11)]
    shop_means = collect_sorted_rows(demand.shop_mean_units(spark, data_dir, CONFIG))
    assert shop_means == [(0, 16, 2.9375), (1, 16, 1.75)]


def test_outlier_reports(spark, data_dir):
    box_stats = collect_sorted_rows(outliers.units_box_stats(spark, data_dir, CONFIG))
    assert box_stats == [(32, 0, 0, 2, -1, 5, 0, 3, -1, 25)]
    assert collect_sorted_rows(outliers.outlier_cells(spark, data_dir, CONFIG)) == [
        (3, 1, 0, 1, 400000, "price_too_high"),
        (4, 0, 0, 25, 100, "too_many_units"),
        (5, 1, 0, -1, 90, "negative_units"),
    ]
    assert collect_sorted_rows(
        outliers.units_box_outliers(spark, data_dir, CONFIG)
    ) == [(units, "above", 1) for units in (6, 20, 25)]
    assert collect_sorted_rows(
        outliers.category_box_stats(spark, data_dir, CONFIG)
    ) == [
        (0, 5, 1, 2, 2, 0, 3, 0, 0, 0, 3),
        (1, 11, 1, 3, 5.5, -1, 6, 0, 2, -1, 25),
    ]
    sweep_rows = collect_sorted_rows(
        outliers.outlier_bound_sweep(spark, data_dir, CONFIG)
    )
    expected_subset = {
        (5, 100_000, 27, 5, 24, 51),
        (20, 400_000, 29, 3, 50, 25),
        (40, 1_600_000, 31, 1, 76, -1),
    }
    assert len(sweep_rows) == 15 and expected_subset < set(sweep_rows)


def test_distinct_keys_and_request_coverage(spark, data_dir):
    assert collect_sorted_rows(distinct_keys(spark, data_dir)) == [
        ("item_id", 0, 11, 0, 7),
        ("item_id", 1, 5, 2, 6),
        ("shop_id", 0, 11, 0, 7),
        ("shop_id", 1, 5, 3, 6),
    ]
    assert collect_sorted_rows(request_coverage(spark, data_dir, CONFIG)) == [
        (0, 0, 0, "sold_here", 7, 7),
        (1, 0, 1, "sold_here", 4, 6),
        (2, 1, 0, "sold_here", 4, 6),
        (3, 0, 2, "new_item", 0, None),
        (4, 2, 0, "new_shop", 0, None),
    ]


def test_imputation_report_and_feature_ranges(spark, data_dir):
    imputation_rows = collect_sorted_rows(
        features.imputation_report(spark, data_dir, CONFIG)
    )
    assert len(imputation_rows) == 45 and set(imputation_rows) > {
        ("train", "item_cnt", 6, 0, 0, 0, 0),
        ("validation", "month_mean", 7, 7, 0, 0, 7),
        ("scoring", "item_cnt", 5, 2, 1, 1, 0),
        ("scoring", "month_mean", 5, 5, 0, 0, 5),
    }
    ranges = collect_sorted_rows(
        features.feature_ranges_by_split(spark, data_dir, CONFIG)
    )
    assert len(ranges) == 45 and set(ranges) > {
        ("train", "item_cnt", 6, 0, 0, 0, 20, 28 / 6, 0),
        ("validation", "item_cnt_shifted1", 7, 0, 0, 0, 20, 4, 2),
        ("validation", "item_price_unit", 6, 1, 0, 0, 50, 101 / 6, 1),
        ("validation", "month_mean", 0, 0, 7, None, None, None, 0),
    }


def test_baseline_error_metrics(spark, data_dir):
    error_sums = {
        "last_month": (79, 19),
        "pair_mean": (57, 15),
        "train_mean": (220 / 9, 12),
        "zero": (35, 9),
    }
    assert collect_sorted_rows(errors.baseline_errors(spark, data_dir, CONFIG)) == [
        approx(
            (
                name,
                7,
                sqrt(sum_sq_error / 7),
                sum_abs_error / 7,
                1 - sum_sq_error / (164 / 7),
            )
        )
        for name, (sum_sq_error, sum_abs_error) in error_sums.items()
    ]


def test_linear_model_segment_errors_and_largest_errors(spark, data_dir):
    def compute_segment_metrics(key_index, value):
        rows = [row for key, row in VALIDATION.items() if key[key_index] == value]
        labels, predictions = np.array([(row[-1], predicted(row)) for row in rows]).T
        abs_errors = abs(predictions - labels)
        return (
            len(rows),
            labels.sum(),
            predictions.sum(),
            sqrt(np.mean(abs_errors**2)),
            abs_errors.mean(),
        )

    assert collect_sorted_rows(errors.errors_by_segment(spark, data_dir, CONFIG)) == [
        approx(("category", 0, *compute_segment_metrics(1, 1))),
        approx(("category", 1, *compute_segment_metrics(1, 0))),
        *(
            approx(("month", month, *compute_segment_metrics(2, month)))
            for month in (5, 6)
        ),
        *(approx(("shop", shop, *compute_segment_metrics(0, shop))) for shop in (0, 1)),
    ]
    abs_errors = {key: abs(predicted(row) - row[-1]) for key, row in VALIDATION.items()}
    ranked_keys = sorted(abs_errors, key=lambda key: (key[0], -abs_errors[key]))
    largest_errors_df = errors.largest_forecast_misses(spark, data_dir, CONFIG).drop(
        "label", "prediction"
    )
    assert collect_sorted_rows(largest_errors_df) == [
        approx((shop, rank, item, "ab"[item], month, abs_errors[shop, item, month]))
        for rank, (shop, item, month) in zip(
            [1, 2, 3, 4, 1, 2, 3], ranked_keys, strict=True
        )
    ]


def test_holdout_month_forecast_and_forecast_totals(spark, data_dir):
    scoring_predictions = [predicted(row) for row in SCORING]
    holdout_features = [
        (1, 5, -2.5, 1, 2 / 3),
        (0, 3, -0.75, 0, 2 / 3),
        (0, 0, 0, 0, 8 / 3),
    ]
    forecast_df = linear.holdout_month_forecast(spark, data_dir, CONFIG)
    assert collect_sorted_rows(
        forecast_df, "request_id", "from_holdout", "prediction"
    ) == [
        (request_id, request_id < 3, approx(predicted(row)))
        for request_id, row in enumerate(holdout_features + SCORING[3:])
    ]
    assert collect_sorted_rows(linear.forecast_totals(spark, data_dir, CONFIG)) == [
        approx((0, 0, 1, 0, scoring_predictions[1])),
        approx((0, 1, 1, 0, scoring_predictions[0])),
        approx((0, 2, 1, 1, scoring_predictions[3])),
        approx((1, 1, 1, 0, scoring_predictions[2])),
        approx((2, 1, 1, 1, scoring_predictions[4])),
    ]


def test_recursive_forecast_uses_previous_prediction_as_input(spark, data_dir):
    first = predicted(SCORING[0])
    second = predicted((first, 5, (first - 5 - 2 - 4) / 4, 5, 2 / 3))
    third = predicted((second, first, (second - first - 5 - 2) / 4, 5, 2 / 3))
    forecast_df = linear.recursive_forecast(spark, data_dir, CONFIG).filter(
        "request_id = 0"
    )
    steps = collect_sorted_rows(forecast_df, "horizon", "prediction")
    assert len(steps) == 6 and [value for _, value in steps[:3]] == approx(
        [first, second, third]
    )

"""Past forecasts are immutable, and stacking weights match the least-squares solution."""

import numpy as np
from pytest import approx

from shelfcast import Calendar, ForecastConfig
from shelfcast.plans.forecast.cycle import monthly_forecast_cycle
from shelfcast.plans.forecast.linear import holdout_month_forecast
from shelfcast.plans.forecast.stacking import PREDICTION_COLUMNS, stacked_forecast
from tests.awkward import make_sale
from tests.planted import SMALL_ENSEMBLES, make_synthetic_tables
from tests.tables import (
    INF,
    assert_same_table,
    get_file_mtimes,
    collect_sorted_rows,
    run_statement,
    write_tables,
)


def test_each_run_uses_only_sales_received_before_cutoff(spark, tmp_path):
    tables = make_synthetic_tables()
    history_dir = tmp_path / "history"
    known_sales = [row for row in tables["daily_sales"] if row[1] <= 31]
    known_sales.append(make_sale(31, 0, 0, 1.0, 3.0, days_late=22.99))
    later_sales = [
        make_sale(31, 0, 1, 1.0, 7.0, days_late=23),
        make_sale(32, 0, 0, 1.0, 4.0, days_late=300),
    ]
    later_sales += [make_sale(33, 1, 1, 1.0, INF), make_sale(33, 1, 1, 1.0, -INF)]

    def write_dataset(name, sales):
        return write_tables(tmp_path / name, **tables | {"daily_sales": sales})

    history_df = monthly_forecast_cycle(
        spark, write_dataset("all", known_sales + later_sales), str(history_dir)
    )
    config = ForecastConfig(calendar=Calendar(validation_start=26, holdout_month=31))
    expected_df = holdout_month_forecast(
        spark, write_dataset("known", known_sales), config
    )
    assert_same_table(
        history_df.where("forecast_month = 32").select("request_id", "prediction"),
        expected_df.select("request_id", "prediction"),
    )
    assert history_df.count() == 3 * len(tables["forecast_requests"])
    assert set(
        collect_sorted_rows(history_df.where("forecast_month = 34"), "actual_units")
    ) == {(None,)}
    actuals_df = history_df.where(
        "forecast_month < 34 AND actual_units IS DISTINCT FROM 0"
    )
    assert collect_sorted_rows(actuals_df.drop("request_id", "prediction")) == [
        *[(32, 0, 0, 4)] * 2,
        (33, 1, 1, None),
    ]

    mtimes_before = get_file_mtimes(history_dir)
    monthly_forecast_cycle(spark, write_dataset("other", later_sales), str(history_dir))
    assert get_file_mtimes(history_dir) == mtimes_before


def test_blend_weights_are_fitted_on_validation_split(spark, planted_dir, tmp_path):
    stacked_df = stacked_forecast(spark, planted_dir, str(tmp_path), SMALL_ENSEMBLES)
    pdf = stacked_df.toPandas().assign(intercept=1.0)
    terms = ["intercept", *PREDICTION_COLUMNS]
    validation_pdf = pdf[pdf.split == "validation"]
    weights = np.linalg.lstsq(validation_pdf[terms], validation_pdf.label)[0]
    assert pdf.prediction.to_numpy() == approx(
        pdf[terms].to_numpy() @ weights, abs=1e-6
    )
    saved_weights = dict(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/blend_weights"))
    )
    assert saved_weights == approx(dict(zip(terms, weights, strict=True)), abs=1e-6)

    linear_pdf = (
        run_statement(planted_dir, "linear_forecast")
        .to_pandas()
        .query("split != 'train'")
    )
    assert pdf.split.value_counts().equals(linear_pdf.split.value_counts())


def test_cycle_and_stacking_handle_empty_input(spark, empty_dir):
    assert monthly_forecast_cycle(spark, empty_dir).isEmpty()
    assert stacked_forecast(spark, empty_dir).isEmpty()

"""Linear models match NumPy's minimum-norm least-squares solution on the same data."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from shelfcast.folders import Location
from shelfcast.frames import create_literal_table
from shelfcast.models.linear import LinearModel, fit_linear
from shelfcast.operators.scaling import MinMaxScaler
from shelfcast.plans.evaluate.refits import per_shop_linear_models, rolling_backtest
from shelfcast.plans.forecast.advertising import CHANNELS, ad_sales_regression
from tests.tables import collect_sorted_rows, run_sql, run_statement

OWN_FEATURES = ["item_cnt", "item_cnt_shifted1", "item_trend", "mean_item_cnt"]


def solve_least_squares(train_pdf, features, label_col="label", scaled=False):
    """Return the intercept and unscaled coefficients from a direct solve over all rows."""
    x = train_pdf[features].to_numpy(float)
    y = train_pdf[label_col].to_numpy(float)
    scales = np.where(np.ptp(x, axis=0) > 0, np.ptp(x, axis=0), 1) if scaled else 1
    coefs = (
        np.linalg.lstsq((x - x.mean(axis=0)) / scales, y - y.mean(), rcond=1e-9)[0]
        / scales
    )
    return y.mean() - x.mean(axis=0) @ coefs, coefs


def residuals(model, pdf, features):
    intercept, coefs = model
    return intercept + pdf[features].to_numpy(float) @ coefs - pdf.label.to_numpy(float)


def root_mean_square(errors):
    valid_errors = errors[~np.isnan(errors)]
    return np.sqrt(np.mean(np.square(valid_errors))) if len(valid_errors) else None


@pytest.fixture(scope="module")
def collinear():
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.normal(size=60), "b": rng.uniform(0, 500, 60)})
    label = 2 * pdf.a - pdf.b / 100 + rng.normal(size=60)
    return pdf.assign(mix=3 * pdf.a - pdf.b, constant=0.1, label=label)


@pytest.mark.parametrize("scaled", [True, False])
def test_collinear_features_get_minimum_norm_coefficients(spark, collinear, scaled):
    features = ["a", "b", "mix", "constant"]
    model = fit_linear(spark.createDataFrame(collinear), features, scaled=scaled)
    intercept, coefs = solve_least_squares(collinear, features, scaled=scaled)
    assert [value for _, value in model.raw_terms()] == approx(
        [intercept, *coefs], abs=1e-8
    )
    assert model.coefficients[-1] == 0


def test_centred_fit_is_numerically_stable_with_large_offsets(spark):
    df = spark.range(50).selectExpr("1e12D + id AS x", "3 * id + 1 AS label")
    scored_df = fit_linear(df, ["x"], centred=True).predict(df)
    assert [row.prediction - row.label for row in scored_df.collect()] == approx(
        [0] * 50, abs=1e-9
    )


def test_constant_labels_are_fitted_exactly(spark):
    df = spark.range(7).selectExpr("id / 3 AS x", "5 AS label")
    assert set(
        collect_sorted_rows(fit_linear(df, ["x"]).predict(df), "prediction")
    ) == {(5.0,)}


@pytest.mark.parametrize(
    "condition", ["true", "false"], ids=["fitted", "no train rows"]
)
def test_save_and_load_preserves_predictions(spark, collinear, tmp_path, condition):
    df = spark.createDataFrame(collinear)
    model_path = Location(spark, tmp_path / "model")
    model = fit_linear(df.where(condition), ["b", "a"])
    model.save(model_path)
    assert collect_sorted_rows(
        LinearModel.load(model_path).predict(df)
    ) == collect_sorted_rows(model.predict(df))


def test_scaler_does_not_clip_values_or_zero_out_constant_features(spark):
    schema = "wide DOUBLE, constant DOUBLE"
    scaler = MinMaxScaler.fit(
        create_literal_table(spark, [(0, 7), (10, 7)], schema), ["wide", "constant"]
    )
    unseen_df = create_literal_table(spark, [(20, 7), (-5, 9), (None, None)], schema)
    assert collect_sorted_rows(scaler.apply(unseen_df)) == [
        (None, None),
        (-0.5, 2),
        (2, 0),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_rolling_backtest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    features = [*OWN_FEATURES, "shop_mean"]
    pdf = (
        run_statement(data_dir, "panel_features")
        .to_pandas()
        .dropna(subset="item_cnt_month")
    )
    pdf["label"] = np.trunc(pdf.item_cnt_month)
    expected = []
    for month in sorted(set(pdf.date_block_num) & set(range(28, 33))):
        is_train = pdf.date_block_num.between(3, month - 1)
        train_labels = pdf.item_cnt_month.where(is_train)
        pdf["shop_mean"] = train_labels.groupby(pdf.shop_id).transform("mean")
        train_pdf = pdf[is_train]
        test_pdf = pdf[(pdf.date_block_num == month) & pdf.shop_mean.notna()]
        model = solve_least_squares(train_pdf, features, scaled=True)
        test_residuals = residuals(model, test_pdf, features)
        metrics = [
            root_mean_square(residuals(model, train_pdf, features)),
            root_mean_square(test_residuals),
        ]
        metrics += [
            np.abs(test_residuals).mean(),
            1 - np.square(test_residuals).mean() / test_pdf.label.var(ddof=0),
        ]
        expected.append(approx((month, len(train_pdf), len(test_pdf), *metrics)))
    assert collect_sorted_rows(rolling_backtest(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_per_shop_models(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = run_statement(data_dir, "prepare_model_inputs").to_pandas()
    pooled_pdf = (
        run_statement(data_dir, "linear_forecast")
        .to_pandas()
        .query("split == 'validation'")
    )
    expected = []
    for shop_id, train_pdf in pdf[pdf.split == "train"].groupby("shop_id"):
        validation_pdf = pdf[(pdf.split == "validation") & (pdf.shop_id == shop_id)]
        model = solve_least_squares(train_pdf, OWN_FEATURES)
        residual_arrays = [
            residuals(model, split_pdf, OWN_FEATURES)
            for split_pdf in (train_pdf, validation_pdf)
        ]
        residual_arrays.append(
            (pooled_pdf.prediction - pooled_pdf.label)[
                pooled_pdf.shop_id == shop_id
            ].to_numpy()
        )
        metrics = (
            shop_id,
            len(train_pdf),
            len(validation_pdf),
            *map(root_mean_square, residual_arrays),
        )
        expected.append(approx(metrics, abs=1e-8))
    assert collect_sorted_rows(per_shop_linear_models(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_advertising_regression(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    markets_pdf = run_sql(data_dir, "FROM ad_spend ORDER BY market_id").to_pandas()
    markets_pdf = markets_pdf.replace([np.inf, -np.inf], np.nan)
    is_train = markets_pdf.notna().all(axis=1)
    intercept, coefs = solve_least_squares(
        markets_pdf[is_train], list(CHANNELS), "product_sales"
    )
    predictions = intercept + markets_pdf[list(CHANNELS)].to_numpy() @ coefs

    actual_pdf = (
        ad_sales_regression(spark, data_dir, str(tmp_path))
        .orderBy("market_id")
        .toPandas()
    )
    assert actual_pdf.is_train.tolist() == is_train.tolist()
    np.testing.assert_allclose(actual_pdf.prediction, predictions)
    terms = dict(zip(["intercept", *CHANNELS], [intercept, *coefs], strict=True))
    assert dict(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ad_coefficients"))
    ) == approx(terms)
    metrics = spark.read.parquet(f"{tmp_path}/ad_errors").first()
    assert metrics.n_rows == is_train.sum()
    assert metrics.rmse == approx(
        root_mean_square(predictions - markets_pdf.product_sales.to_numpy())
    )

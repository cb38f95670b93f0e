"""Saved models score without retraining, and the submission uses the best model's forecasts."""

import csv
import json

import pytest
from pytest import approx

from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.models import suite
from shelfcast.plans.forecast import serving
from shelfcast.plans.forecast.single_model import linear_forecast
from tests.planted import SMALL_ENSEMBLES
from tests.tables import assert_same_table, collect_sorted_rows


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("serving")


@pytest.fixture(scope="module")
def predictions(spark, planted_dir, run_dir):
    return serving.saved_model_scoring(
        spark, planted_dir, str(run_dir), SMALL_ENSEMBLES
    )


def test_every_request_gets_one_prediction_per_model(spark, predictions, planted_dir):
    pdf = predictions.toPandas()
    assert set(pdf.groupby("request_id").model.agg(frozenset)) == {
        frozenset(suite.MODEL_NAMES)
    }
    assert set(pdf.groupby(["shop_id", "item_id", "model"]).prediction.nunique()) == {1}
    expected_df = linear_forecast(spark, planted_dir).where("split = 'scoring'")
    assert_same_table(
        predictions.where("model = 'linear'").select("request_id", "prediction"),
        expected_df.select("request_id", "prediction"),
    )


def test_scoring_does_not_retrain_models(
    spark, predictions, planted_dir, run_dir, monkeypatch
):
    monkeypatch.delattr(suite, "fit_model")
    rescored_df = serving.score_with_saved_models(
        spark, planted_dir, f"{run_dir}/training"
    )
    assert_same_table(rescored_df, predictions)


@pytest.mark.usefixtures("predictions")
def test_saved_models_store_feature_names_and_raise_on_missing_features(spark, run_dir):
    boosted_metadata = json.loads(
        (run_dir / "training/models/boosted/model.json").read_text()
    )
    assert boosted_metadata["features"] == list(SMALL_ENSEMBLES.boosted.features)
    assert 1 <= boosted_metadata["best_round"] <= SMALL_ENSEMBLES.boosted.max_rounds
    for model in suite.load_models(Location(spark, run_dir / "training")).values():
        with pytest.raises(InputError, match="lack the feature.*shop_mean"):
            model.predict(spark.range(1).selectExpr("1D AS item_cnt"))


def test_scoring_requires_saved_models(spark, planted_dir, tmp_path):
    with pytest.raises(InputError, match="lacks the saved model"):
        serving.score_with_saved_models(spark, planted_dir, str(tmp_path))


def test_submission_uses_best_model_forecasts(
    spark, predictions, planted_dir, tmp_path
):
    submission_df = serving.best_model_submission(
        spark, planted_dir, str(tmp_path), SMALL_ENSEMBLES
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/model_errors")
    _, best_model = collect_sorted_rows(metrics_df, "validation_rmse", "model")[0]
    forecasts = dict(
        collect_sorted_rows(
            predictions.where(f"model = '{best_model}'"), "request_id", "prediction"
        )
    )
    expected = {
        request_id: forecasts.get(request_id)
        for request_id in range(1, len(forecasts) + 1)
    }
    assert collect_sorted_rows(submission_df) == [
        (request_id, value is not None, best_model, approx(value))
        for request_id, value in expected.items()
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/requests_missing_from_form")
    ) == [(0, 0, 0)]

    csv_forecasts = {}
    for part_file in (tmp_path / "submission.csv").glob("part-*"):
        header, *records = csv.reader(part_file.read_text().splitlines())
        assert header == ["ID", "item_cnt_month"]
        csv_forecasts |= {
            int(request_id): float(value) if value else None
            for request_id, value in records
        }
    assert csv_forecasts == approx(expected)

"""Batch scoring of boosted trees matches MLlib's row-by-row predictions."""

from math import inf, nan

from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel
from pytest import approx

from shelfcast import BoostedSettings
from shelfcast.models.boosted import fit_boosted
from shelfcast.models.examples import WeightedExamples
from shelfcast.models.trees import TreeData


def test_single_pass_ensemble_scoring_matches_mllib(spark, monkeypatch):
    columns = (
        "id % 9 - 4 AS x",
        "id % 7 * 1E-5 AS y",
        "pmod(hash(id % 63), 100) AS label",
    )
    train_df = spark.range(630).selectExpr("'train' AS split", *columns)
    settings = BoostedSettings(
        max_rounds=3, max_depth=4, min_leaf_rows=30, feature_share=1
    )
    model = fit_boosted(TreeData(WeightedExamples.of(train_df, ["x", "y"])), settings)
    x_values = [-inf, *(i / 2 for i in range(-9, 10)), inf, nan]
    points = [(x, y) for x in x_values for y in (0.0, 2.5e-5, 6e-5, nan)]

    monkeypatch.setattr(DecisionTreeRegressionModel, "transform", None)
    scored_df = model.predict(
        spark.createDataFrame([*points, (None, 0.0)], "x DOUBLE, y DOUBLE")
    )
    tree_sums = (
        sum(tree.predict(Vectors.dense(point)) for tree in model.regressors)
        for point in points
    )
    expected = [model.start + model.rate * tree_sum for tree_sum in tree_sums]
    *predictions, null_feature_prediction = (
        row.prediction for row in scored_df.collect()
    )
    assert (
        predictions == approx(expected, rel=1e-12) and null_feature_prediction is None
    )

"""Forest metrics are computed on rows deduplicated by bin, weighted to count every input row."""

from pytest import approx

from shelfcast import ForestSettings
from shelfcast.frames import aggregate
from shelfcast.functions.metrics import Errors
from shelfcast.models.examples import WeightedExamples
from shelfcast.models.forest import ForestModel, fit_forest
from shelfcast.models.trees import TreeData


def test_binned_metrics_match_full_dataset_metrics(spark, monkeypatch):
    input_df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 'validation', 'train') AS split",
        "CASE WHEN id < 9 THEN NULL WHEN id = 9 THEN double('nan') ELSE id END AS x",
        "id DIV 2000 + id % 2 AS label",
    )
    examples = WeightedExamples.of(input_df, ["x"])
    model = fit_forest(TreeData(examples), ForestSettings(trees=2, max_depth=2))
    metrics_df = aggregate(model.predict(input_df), ["split"], **Errors().figures())
    train, validation = sorted(metrics_df.collect())
    scored_counts = []
    original_predict = ForestModel._predict

    def predict_spy(self, df, output):
        scored_counts.append(df.count())
        return original_predict(self, df, output)

    monkeypatch.setattr(ForestModel, "_predict", predict_spy)
    actual = examples.errors("forest", model).first()
    expected = (
        train.n_rows,
        validation.n_rows,
        train.rmse,
        validation.rmse,
        validation.r2,
        validation.mae,
    )
    assert actual[1:] == approx(expected)
    assert sum(scored_counts) < 150

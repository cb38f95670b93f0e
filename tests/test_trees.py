"""Tree models learn a synthetic signal, respect their hyperparameters and report accurate metrics."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel
from pytest import approx

from shelfcast import BoostedSettings, ForestSettings
from shelfcast.columns import MODEL_ID_COLUMNS
from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.metrics import Errors
from shelfcast.models import forest_trees, suite
from shelfcast.models.bins import assign_bins, make_binner
from shelfcast.models.boosted import early_stopping, fit_boosted
from shelfcast.models.examples import WeightedExamples
from shelfcast.models.forest import fit_forest
from shelfcast.models.forest_trees import grow_forest
from shelfcast.models.trees import TreeData, fit_tree
from shelfcast.plans.evaluate import models as model_jobs
from shelfcast.plans.forecast.single_model import boosted_forecast, forest_forecast
from shelfcast.preparation import PreparationPipeline
from tests.costs import count_jobs
from tests.planted import SMALL_ENSEMBLES
from tests.tables import assert_same_table, collect_sorted_rows, run_statement

FORECASTS = {"boosted": boosted_forecast, "forest": forest_forecast}


@pytest.fixture(scope="module")
def labelled(spark, planted_dir):
    return PreparationPipeline.read(spark, planted_dir).labelled.checkpoint()


@pytest.fixture(scope="module")
def models(spark, labelled):
    return suite.TrainingSuite(spark, lambda: labelled, SMALL_ENSEMBLES).models()


def compute_row_level_errors(model, labelled):
    """Compute train and validation error metrics from row-level predictions."""
    return sorted(
        aggregate(model.predict(labelled), ["split"], **Errors().figures()).collect()
    )


@pytest.mark.parametrize(
    ("errors", "best", "last"),
    [
        ([5, 4, 3], 3, 3),
        ([5, 3, 4, 4, 1], 2, 4),
        ([5, 3, 4, 2, 4], 4, 5),
        ([3, 3, 3, 3], 1, 3),
    ],
)
def test_early_stopping_with_a_patience_of_two(errors, best, last):
    settings = BoostedSettings(max_rounds=len(errors), patience=2)
    assert early_stopping(errors[:last], settings) == (best, last)
    assert all(
        early_stopping(errors[:n_rounds], settings)[1] > n_rounds
        for n_rounds in range(1, last)
    )


def test_each_boosting_round_shrinks_residuals_by_constant_factor(spark):
    df = spark.range(400).selectExpr(
        "'train' AS split", "id % 2 AS x", "id % 2 * 10 AS label"
    )
    model = fit_boosted(
        TreeData(WeightedExamples.of(df, ["x"])), BoostedSettings(max_rounds=3)
    )
    assert model.train_rmse == approx([5 * 0.7, 5 * 0.7**2, 5 * 0.7**3])


def test_boosting_subsamples_features_per_tree(spark):
    digits = {f"digit{place}": f"id DIV {4**place} % 4" for place in range(5)}
    df = with_columns(
        spark.range(4**5), split="'train'", label=" + ".join(digits.values()), **digits
    )
    settings = BoostedSettings(max_rounds=4, max_depth=6, min_leaf_rows=1)
    trees = fit_boosted(
        TreeData(WeightedExamples.of(df, list(digits))), settings
    ).regressors
    feature_subsets = {tuple(tree.featureImportances.indices) for tree in trees}
    assert len(feature_subsets) > 1 and {
        len(indices) for indices in feature_subsets
    } == {3}


def make_constant_feature_rows(spark, n_rows):
    """Build training data with one constant feature and labels alternating between 0 and 10."""
    df = spark.range(n_rows).selectExpr(
        "'train' AS split", "1D AS x", "id % 2 * 10 AS label"
    )
    return TreeData(WeightedExamples.of(df, ["x"]))


@pytest.mark.parametrize("n_rows", [31, 32, 50_000])
def test_forest_bootstraps_individual_rows_at_any_size(spark, n_rows):
    (forest,) = fit_forest(
        make_constant_feature_rows(spark, n_rows), ForestSettings()
    ).regressors
    leaf_values = [tree.predict(Vectors.dense(1)) for tree in forest.trees]
    assert np.std(leaf_values) == approx(5 / np.sqrt(n_rows), rel=0.3)


@pytest.mark.parametrize("n_rows", [31, 50_000])
def test_boosting_subsamples_individual_rows_at_any_size(spark, n_rows):
    model = fit_boosted(
        make_constant_feature_rows(spark, n_rows),
        BoostedSettings(max_rounds=12, learning_rate=0),
    )
    leaf_values = [tree.predict(Vectors.dense(1)) for tree in model.regressors]
    assert np.std(leaf_values) == approx(5 * np.sqrt(0.3 / 0.7 / n_rows), rel=0.5)


def capture_bootstrap_samples(spark, monkeypatch):
    """Patch `grow_forest` and return a list that collects each tree's bootstrap sample."""
    bootstrap_samples = []

    def grow_forest_spy(blocks, bins, weight_exprs, *args):
        arrow_table = pa.concat_tables(
            pa.ipc.open_stream(b).read_all() for (b,) in blocks.collect()
        )
        df = spark.createDataFrame(arrow_table)
        bootstrap_samples.extend(
            with_columns(df, drawn=expr).where("drawn > 0") for expr in weight_exprs
        )
        return grow_forest(blocks, bins, weight_exprs, *args)

    monkeypatch.setattr("shelfcast.models.forest.grow_forest", grow_forest_spy)
    return bootstrap_samples


def test_forest_samples_all_rows_but_fits_one_per_bin_and_label(spark, monkeypatch):
    bootstrap_samples = capture_bootstrap_samples(spark, monkeypatch)
    df = spark.range(64_000).selectExpr(
        "'train' AS split", "id AS x", "id % 2 AS label"
    )
    fit_forest(
        TreeData(WeightedExamples.of(df, ["x"])), ForestSettings(trees=2, max_depth=2)
    )
    sample_sizes = [
        sample_df.selectExpr("count(*)", "sum(drawn)").first()
        for sample_df in bootstrap_samples
    ]
    assert sample_sizes == [(64, approx(64_000, rel=0.02))] * 2


def make_noisy_rows(spark):
    label_expr = "x * y * 40 + pmod(hash(id), 1000) AS label"
    return spark.range(2000).selectExpr(
        "'train' AS split", "id % 23 AS x", "id % 7 AS y", label_expr
    )


def test_additional_trees_need_no_extra_passes(spark):
    data = TreeData(WeightedExamples.of(make_noisy_rows(spark), ["x", "y"]))
    single_tree_jobs, multi_tree_jobs = (
        count_jobs(spark, fit_forest, data, ForestSettings(trees=n_trees, max_depth=2))
        for n_trees in (1, 12)
    )
    assert multi_tree_jobs - single_tree_jobs < 11


@pytest.mark.parametrize("max_sums", [forest_trees.MAX_SUMS_PER_PASS, 700])
def test_jointly_trained_trees_match_mllib(spark, monkeypatch, max_sums):
    monkeypatch.setattr(forest_trees, "MAX_SUMS_PER_PASS", max_sums)
    bootstrap_samples = capture_bootstrap_samples(spark, monkeypatch)
    df = make_noisy_rows(spark)
    settings = ForestSettings(trees=2, max_depth=4, min_leaf_rows=90)
    model = fit_forest(TreeData(WeightedExamples.of(df, ["x", "y"])), settings)
    trees = []
    for sample_df in bootstrap_samples:
        sample_df = sample_df.withColumn("residual", sample_df.label - model.start)
        (n_sampled,) = sample_df.selectExpr("sum(drawn)").first()
        trees.append(fit_tree(sample_df, ["x_bin", "y_bin"], n_sampled, settings))
    for x, y, prediction in model.predict(df.select("x", "y").distinct()).collect():
        leaf_values = [tree.predict(Vectors.dense(x, y)) for tree in trees]
        assert prediction == approx(model.start + np.mean(leaf_values))
    importances = [tree.featureImportances.toArray() for tree in trees]
    assert model.importances == approx(np.mean(importances, axis=0))


def test_binning_is_consistent_between_training_and_scoring(spark):
    values = [-np.inf, -1.0, 0.0, 0.5, 2.0, np.inf, np.nan]
    edges = {"x": [0.5, 2.0], "y": []}
    df = spark.createDataFrame(
        [(value, value) for value in values], "x DOUBLE, y DOUBLE"
    )
    training_bins = assign_bins(df, edges, ["a", "b"]).select("a", "b").collect()
    assert make_binner(edges)([pa.array(values)] * 2).tolist() == list(
        map(list, training_bins)
    )


def test_forest_separates_rare_and_infinite_values_from_frequent_value(spark):
    x_expr = "CASE label WHEN 0 THEN double('-inf') WHEN 4 THEN double('inf') ELSE label END AS x"
    df = spark.range(5000).selectExpr(
        "'train' AS split", "IF(id < 250, id % 5, 2) AS label", x_expr
    )
    model = fit_forest(
        TreeData(WeightedExamples.of(df, ["x"])), ForestSettings(trees=2)
    )
    predictions = collect_sorted_rows(
        model.predict(df.distinct()), "label", "prediction"
    )
    assert predictions == [(label, approx(label, abs=1e-9)) for label in range(5)]


def test_boosting_round_size_does_not_grow_with_duplicate_count(spark):
    def count_bundles_and_partitions(copies):
        columns = ("'train' AS split", "id AS x", "id AS label", f"{copies}L AS copies")
        bundles_df = TreeData(
            WeightedExamples(["x"], spark.range(10).selectExpr(*columns))
        ).bundles("train")
        return bundles_df.count(), bundles_df.rdd.getNumPartitions()

    assert count_bundles_and_partitions(10**7) == count_bundles_and_partitions(
        6 * 10**7
    )


def test_sampling_pass_is_reused_and_samples_rows_independently(spark):
    data = make_constant_feature_rows(spark, 1000)
    sampled_df = data.drawn([3, 4], 0.25)
    is_sampled = f"xxhash64(bundle_id, copy, seed) & {2**32 - 1} < {2**30}"
    n_sampled = f"size(filter(sequence(1, copies), copy -> {is_sampled}))"
    expected_df = with_columns(
        sampled_df, draws=f"transform(array(3, 4), seed -> {n_sampled})"
    )
    assert sampled_df.collect() == expected_df.collect()
    assert data.drawn([3, 4], 0.25) is sampled_df


def test_boosting_round_applies_only_its_own_tree(spark, monkeypatch):
    applied_trees = []
    original_transform = DecisionTreeRegressionModel.transform

    def transform_spy(tree, df):
        applied_trees.append(tree)
        return original_transform(tree, df)

    monkeypatch.setattr(DecisionTreeRegressionModel, "transform", transform_spy)
    assert (
        applied_trees
        == fit_boosted(
            make_constant_feature_rows(spark, 100), BoostedSettings(max_rounds=4)
        ).regressors
    )


def test_all_models_learn_synthetic_demand(models, labelled):
    for name, model in models.items():
        _, validation = compute_row_level_errors(model, labelled)
        assert validation.r2 > 0.9, name


def test_error_curve_on_grouped_rows_matches_row_level_errors(models, labelled):
    train, validation = compute_row_level_errors(models["boosted"], labelled)
    assert models["boosted"].best_errors() == approx((train.rmse, validation.rmse))
    assert len(models["boosted"].regressors) == models["boosted"].best_round


@pytest.mark.parametrize("name", FORECASTS)
def test_save_and_load_preserves_predictions(spark, models, labelled, tmp_path, name):
    model_dir = Location(spark, tmp_path / name)
    models[name].save(model_dir)
    loaded = suite.MODEL_TYPES[name].load(model_dir)
    assert collect_sorted_rows(loaded.predict(labelled)) == collect_sorted_rows(
        models[name].predict(labelled)
    )


@pytest.mark.parametrize("name", FORECASTS)
def test_fit_is_independent_of_row_order_and_partitioning(models, labelled, name):
    refitted = suite.TrainingRun(
        name, lambda: labelled.repartition(5), SMALL_ENSEMBLES
    ).model
    assert_same_table(refitted.predict(labelled), models[name].predict(labelled))


def test_boosting_stops_early_when_validation_error_keeps_rising(spark):
    split_expr = "IF(id < 3000, 'train', 'validation') AS split"
    df = spark.range(4000).selectExpr(split_expr, "id % 50 AS x")
    df = df.selectExpr("*", "IF(split = 'train', x, 49 - x) AS label")
    settings = replace(SMALL_ENSEMBLES.boosted, max_depth=1)
    model = fit_boosted(TreeData(WeightedExamples.of(df, ["x"])), settings)
    assert (model.best_round, len(model.train_rmse), len(model.validation_rmse)) == (
        1,
        3,
        3,
    )
    assert model.train_rmse[2] < model.train_rmse[0]


def test_min_leaf_rows_counts_original_rows(spark):
    df = spark.range(3000).selectExpr(
        "'train' AS split", "id DIV 30 AS x", "id DIV 30 AS label"
    )
    settings = BoostedSettings(max_rounds=1, row_share=1)
    model = fit_boosted(TreeData(WeightedExamples.of(df, ["x"])), settings)
    leaf_sizes = collect_sorted_rows(
        aggregate(model.predict(df), ["prediction"], n_rows="count(*)"), "n_rows"
    )
    assert len(leaf_sizes) > 10
    assert min(leaf_sizes) >= (100,)


def test_forest_respects_min_leaf_rows(spark):
    df = spark.range(3000).selectExpr(
        "'train' AS split", "id DIV 30 AS x", "id DIV 30 AS label"
    )
    settings = ForestSettings(trees=1, min_leaf_rows=700)
    model = fit_forest(TreeData(WeightedExamples.of(df, ["x"])), settings)
    assert 2 <= model.predict(df).select("prediction").distinct().count() <= 4


@pytest.mark.parametrize("n_rows", [1, 3])
def test_predictions_stay_within_label_range_on_tiny_datasets(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "'train' AS split", "id AS x", "id + 5 AS label"
    )
    data = TreeData(WeightedExamples.of(df, ["x"]))
    for model in (
        fit_forest(data, ForestSettings()),
        fit_boosted(data, SMALL_ENSEMBLES.boosted),
    ):
        assert all(
            5 <= row.prediction <= 4 + n_rows for row in model.predict(df).collect()
        )


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_covers_every_row_and_reports_error_metrics(
    spark, awkward_dir, tmp_path, name
):
    forecast = FORECASTS[name](
        spark, awkward_dir, str(tmp_path), SMALL_ENSEMBLES
    ).toPandas()
    inputs = run_statement(awkward_dir, "prepare_model_inputs").to_pandas()
    merged = inputs.merge(
        forecast, on=[*MODEL_ID_COLUMNS, "label"], validate="one_to_one"
    )
    features = list(getattr(SMALL_ENSEMBLES, name).features)
    assert len(merged) == len(inputs) == len(forecast)
    assert merged.prediction.isna().any()
    assert merged.prediction.isna().equals(merged[features].isna().any(axis=1))
    assert merged.groupby(features).prediction.nunique().max() == 1

    errors_by_split = (merged.prediction - merged.label).dropna().groupby(merged.split)
    train = errors_by_split.get_group("train")
    validation = errors_by_split.get_group("validation")
    metrics = spark.read.parquet(f"{tmp_path}/{name}_errors").first()
    assert metrics[1:] == approx(
        (
            len(train),
            len(validation),
            np.sqrt(np.mean(train**2)),
            np.sqrt(np.mean(validation**2)),
            1 - np.mean(validation**2) / merged.label[validation.index].var(ddof=0),
            validation.abs().mean(),
        )
    )
    assert metrics.train_rmse < merged.label[train.index].std(ddof=0)


def test_models_make_no_predictions_without_training_rows(spark, empty_dir):
    report = collect_sorted_rows(model_jobs.compare_models(spark, empty_dir))
    assert report == [
        (name, 0, 0, None, None, None, None) for name in suite.MODEL_NAMES
    ]


def test_learning_curve_lists_every_round(spark, awkward_dir):
    config = replace(
        SMALL_ENSEMBLES, boosted=replace(SMALL_ENSEMBLES.boosted, max_rounds=12)
    )
    _, train, validation, is_best = zip(
        *collect_sorted_rows(
            model_jobs.boosted_early_stopping(spark, awkward_dir, config)
        ),
        strict=True,
    )
    recorded_errors = [error for error in validation if error is not None]
    best_round = recorded_errors.index(min(recorded_errors)) + 1
    assert is_best == tuple(round_number == best_round for round_number in range(1, 13))
    assert len(recorded_errors) == min(best_round + config.boosted.patience, 12)
    assert (
        train[len(recorded_errors) :]
        == validation[len(recorded_errors) :]
        == (None,) * (12 - len(recorded_errors))
    )


def test_grid_search_flags_lowest_validation_error(spark, planted_dir):
    grid_df = model_jobs.boosted_grid_search(
        spark, planted_dir, SMALL_ENSEMBLES, (1, 3), (20, 400)
    )
    rows = grid_df.orderBy(
        "validation_rmse", "max_depth", grid_df.min_leaf_rows.desc()
    ).collect()
    assert {row[:3] for row in rows} == {
        (d, leaf, 240) for d in (1, 3) for leaf in (20, 400)
    }
    assert [row.is_best for row in rows] == [True, False, False, False]
    assert rows[0].min_leaf_rows == 20


def test_feature_importance_concentrates_on_informative_features(spark, planted_dir):
    ranking = model_jobs.tree_feature_importance(
        spark, planted_dir, SMALL_ENSEMBLES
    ).toPandas()
    assert set(ranking.model) == set(FORECASTS)
    for name, rows in ranking.sort_values("rank").groupby("model"):
        assert sorted(rows.feature) == sorted(getattr(SMALL_ENSEMBLES, name).features)
        assert rows.importance.sum() == approx(1)
        assert rows.importance.is_monotonic_decreasing
        assert (
            rows.importance[rows.feature.isin(["shop_mean", "shop_id", "year"])].sum()
            < 0.02
        )


def test_default_models_beat_train_mean_baseline_on_validation_months(
    spark, larger_sample_dir
):
    baselines = (
        run_statement(larger_sample_dir, "baseline_errors")
        .to_pandas()
        .set_index("baseline")
    )
    linear = (
        run_statement(larger_sample_dir, "linear_errors").to_pandas().set_index("split")
    )
    report = (
        model_jobs.compare_models(spark, larger_sample_dir)
        .toPandas()
        .set_index("model")
    )
    assert (report.validation_rmse < 0.95 * baselines.rmse["train_mean"]).all()
    assert (report.n_train == linear.n_rows["train"]).all()
    assert report.validation_rmse["linear"] == approx(linear.rmse["validation"])


def test_all_default_grid_models_beat_train_mean_baseline(spark, larger_sample_dir):
    baselines = (
        run_statement(larger_sample_dir, "baseline_errors")
        .to_pandas()
        .set_index("baseline")
    )
    grid = model_jobs.boosted_grid_search(spark, larger_sample_dir).toPandas()
    assert (
        len(grid) == 4
        and (grid.validation_rmse < 0.95 * baselines.rmse["train_mean"]).all()
    )

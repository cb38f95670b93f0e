"""Model comparison, plus early stopping, tuning and feature importance for the tree models."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, BoostedSettings, ForecastConfig
from shelfcast.frames import create_literal_table
from shelfcast.models.boosted import fit_boosted
from shelfcast.models.examples import WeightedExamples
from shelfcast.models.suite import MODEL_NAMES, TrainingSuite, required_features
from shelfcast.models.trees import TreeData
from shelfcast.preparation import PreparationPipeline
from shelfcast.session import map_concurrently

TREE_MODELS = ("boosted", "forest")


def compare_models(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit the boosted, forest and linear models on the same data and return their error metrics."""
    return _build_suite(spark, data_dir, config, MODEL_NAMES).errors()


def boosted_early_stopping(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return train and validation RMSE per boosting round, with nulls after early stopping."""
    model = fit_boosted(_build_boosting_data(spark, data_dir, config), config.boosted)
    rounds = range(1, config.boosted.max_rounds + 1)
    learning_curve = zip_longest(rounds, model.train_rmse, model.validation_rmse)
    return create_literal_table(
        spark,
        (
            (round_no, *errors, round_no == model.best_round)
            for round_no, *errors in learning_curve
        ),
        "round_no INT, train_rmse DOUBLE, validation_rmse DOUBLE, is_best BOOLEAN",
    )


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig = DEFAULT_CONFIG,
    depths: Sequence[int] = (4, 8),
    leaf_sizes: Sequence[int] = (100, 300),
) -> DataFrame:
    """Tune the boosted model's depth and leaf size on the validation months.

    Candidates are fitted concurrently on the same materialized data. Ties go to the simpler model.
    """
    data = _build_boosting_data(spark, data_dir, config)
    param_grid = [
        replace(config.boosted, max_depth=depth, min_leaf_rows=leaf_size)
        for depth in depths
        for leaf_size in leaf_sizes
    ]
    models = map_concurrently(spark, param_grid, partial(fit_boosted, data))

    def sort_key(settings: BoostedSettings) -> tuple[float, int, int]:
        _, rmse = models[settings].best_errors()
        return (
            math.inf if rmse is None else rmse,
            settings.max_depth,
            -settings.min_leaf_rows,
        )

    best_settings = min(param_grid, key=sort_key)
    return create_literal_table(
        spark,
        (
            (
                settings.max_depth,
                settings.min_leaf_rows,
                data.size("validation").n_rows,
                model.best_round,
                *model.best_errors(),
                settings == best_settings,
            )
            for settings, model in models.items()
        ),
        "max_depth INT, min_leaf_rows INT, n_validation BIGINT, best_round INT, "
        "train_rmse DOUBLE, validation_rmse DOUBLE, is_best BOOLEAN",
    )


def tree_feature_importance(
    spark: SparkSession, data_dir: str, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the features of the boosted and forest models by their share of the error reduction."""
    rows = []
    for name, model in (
        _build_suite(spark, data_dir, config, TREE_MODELS).models().items()
    ):
        importances = zip(model.features, model.importances, strict=True)
        ranked = sorted(importances, key=lambda entry: (-entry[1], entry[0]))
        rows += [(name, *entry, rank) for rank, entry in enumerate(ranked, start=1)]
    return create_literal_table(
        spark, rows, "model STRING, feature STRING, importance DOUBLE, rank INT"
    )


def _build_suite(
    spark: SparkSession,
    data_dir: str,
    config: ForecastConfig,
    model_names: Sequence[str],
) -> TrainingSuite:
    pipeline = PreparationPipeline.read(
        spark, data_dir, config, required_features(config, model_names)
    )
    return TrainingSuite(spark, lambda: pipeline.labelled, config, names=model_names)


def _build_boosting_data(
    spark: SparkSession, data_dir: str, config: ForecastConfig
) -> TreeData:
    features = config.boosted.features
    labelled = PreparationPipeline.read(spark, data_dir, config, features).labelled
    return TreeData(WeightedExamples.of(labelled, features))

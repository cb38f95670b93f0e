"""Gradient-boosted trees with squared-error loss and early stopping on validation error.

Each round fits one MLlib regression tree to the current residuals. MLlib's ``GBTRegressor`` is
unsuitable: it has no early stopping patience, and it gives its first tree full weight regardless of
the learning rate, which overfits features as strongly correlated with the label as ``shop_item_mean``.
"""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.config import BoostedSettings
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.numeric import double_literal
from shelfcast.models.examples import WEIGHT_COLUMN
from shelfcast.models.trees import (
    TreeData,
    TreeModel,
    sample_count_sql,
    fit_tree,
    assemble_features,
)
from shelfcast.sinks.scratch import WorkingTable

logger = logging.getLogger(__name__)

SPLITS = ("train", "validation")

# Below this many distinct training rows, merging them takes longer than fitting the tree directly.
MIN_ROWS_TO_MERGE = 50_000


@dataclass(frozen=True)
class BoostedModel(TreeModel):
    """An ensemble of the mean label and the trees up to ``best_round``, with full RMSE history."""

    regressor_type = DecisionTreeRegressionModel

    best_round: int | None = None
    train_rmse: Sequence[float] = ()
    validation_rmse: Sequence[float] = ()

    def best_errors(self) -> tuple[float | None, ...]:
        """Return the train and validation RMSE at the best round, with None for an empty split."""
        curves = (self.train_rmse, self.validation_rmse)
        return tuple(curve[self.best_round - 1] if curve else None for curve in curves)


def early_stopping(
    validation_errors: Sequence[float], settings: BoostedSettings
) -> tuple[int, int]:
    """Return the best round and the round to stop at if the validation error does not improve.

    Rounds are 1-based. Ties for the lowest error go to the earliest round.
    """
    best_round = int(np.argmin(validation_errors)) + 1
    return best_round, min(best_round + settings.patience, settings.max_rounds)


def fit_boosted(data: TreeData, settings: BoostedSettings) -> BoostedModel:
    """Boost on the train split until validation error has not improved for ``patience`` rounds.

    If the validation split is empty, all rounds are trained and kept.
    """
    if not data.size("train").n_rows:
        return BoostedModel.unfitted(data.features)
    best_round = stop_round = settings.max_rounds
    with WorkingTable("residuals") as residuals_table:
        booster = _Booster(data, settings, residuals_table)
        while len(booster.trees) < stop_round:
            booster.add_tree()
            if booster.rmse["validation"]:
                best_round, stop_round = early_stopping(
                    booster.rmse["validation"], settings
                )
    logger.info("boosted %d rounds; round %d is best", len(booster.trees), best_round)

    squared_errors = [
        data.size("train").variance,
        *np.square(booster.rmse["train"][:best_round]),
    ]
    return BoostedModel(
        features=data.features,
        start=data.size("train").mean,
        rate=settings.learning_rate,
        regressors=[tree for tree in booster.trees[:best_round] if tree],
        importances=_feature_importances(
            booster.trees[:best_round], squared_errors, len(data.features)
        ),
        best_round=best_round,
        train_rmse=booster.rmse["train"],
        validation_rmse=booster.rmse["validation"],
    )


class _Booster:
    """Boosting state: the fitted trees and a materialized table of residuals for both splits.

    Each round applies only its new tree to that table. The same pass computes the errors and the
    next round's sample, with ``drawn`` holding the sample count of each weighted row. Cost therefore
    scales with the number of weighted rows.
    """

    def __init__(
        self, data: TreeData, settings: BoostedSettings, table: WorkingTable
    ) -> None:
        self.trees: list[DecisionTreeRegressionModel | None] = []
        self.rmse: dict[str, list[float]] = {split: [] for split in SPLITS}
        self._data = data
        self._settings = settings
        self._table = table
        rng = random.Random(settings.seed)
        features = list(data.features)
        n_sampled_features = max(int(len(features) * settings.feature_share), 1)
        self._seeds, self._offered = [], []
        for _ in range(settings.max_rounds):
            self._seeds.append(rng.getrandbits(31))
            self._offered.append(rng.sample(features, n_sampled_features))
        df = data.drawn(self._seeds, settings.row_share)
        mean_sql = double_literal(data.size("train").mean)
        self._store(with_columns(df, residual=f"label - {mean_sql}").drop("label"))

    def add_tree(self) -> None:
        """Fit and append a tree on the sampled rows and features, or None if the sample is empty."""
        df = self._rows
        tree = self._fit_tree() if self._totals["drawn"] else None
        if tree:
            scored_df = tree.transform(assemble_features(df, self._data.features))
            update_sql = f"{double_literal(self._settings.learning_rate)} * prediction"
            df = with_columns(scored_df, residual=f"residual - {update_sql}").drop(
                "features", "prediction"
            )
        self.trees.append(tree)
        self._store(df)
        for split in SPLITS:
            if n_rows := self._data.size(split).n_rows:
                self.rmse[split].append(math.sqrt(self._totals[split] / n_rows))

    def _store(self, df: DataFrame) -> None:
        next_round = len(self.trees)
        sample_rate = self._settings.row_share
        is_last = next_round == len(self._seeds)
        df = with_columns(
            df,
            drawn=(
                "0"
                if is_last
                else sample_count_sql(self._seeds, next_round, sample_rate)
            ),
        )
        error_exprs = (
            f"sum(IF(split = '{s}', {WEIGHT_COLUMN} * pow(residual, 2), 0)) AS {s}"
            for s in SPLITS
        )
        observation = Observation()
        observed_df = df.observe(
            observation, *map(F.expr, ("sum(drawn) AS drawn", *error_exprs))
        )
        self._rows = self._table.replace(observed_df)
        self._totals = observation.get

    def _fit_tree(self) -> DecisionTreeRegressionModel:
        features = list(self._data.features)
        settings = self._settings
        sampled_features = [
            name for name in features if name in self._offered[len(self.trees)]
        ]
        # Masking with a constant prevents splits on a feature and keeps vector indices stable across trees.
        mask_exprs = {name: "0D" for name in features if name not in sampled_features}
        with WorkingTable("merged-residuals") as table:
            df = self._rows
            if self._data.size("train").n_distinct >= MIN_ROWS_TO_MERGE:
                df = _merge_equivalent_rows(df, sampled_features, table)
            return fit_tree(
                with_columns(df, **mask_exprs),
                features,
                self._totals["drawn"],
                settings,
            )


def _merge_equivalent_rows(
    df: DataFrame, sampled_features: Sequence[str], table: WorkingTable
) -> DataFrame:
    """Group sampled rows by ``sampled_features``, computing their count and weighted mean residual.

    No split can separate the rows in a group, so split gains and leaf values are unchanged.
    """
    # Use the same column names and order in every round so Spark compiles these steps only once.
    key_exprs = {
        f"key{i}": f"double({name})" for i, name in enumerate(sampled_features)
    }
    merged_df = aggregate(
        with_columns(df.filter("drawn > 0"), **key_exprs),
        key_exprs,
        drawn="sum(double(drawn))",
        residual="sum(drawn * residual) / sum(double(drawn))",
    )
    return table.replace(merged_df.sortWithinPartitions(*key_exprs)).toDF(
        *sampled_features, "drawn", "residual"
    )


def _feature_importances(
    trees: Sequence[DecisionTreeRegressionModel | None],
    squared_errors: Sequence[float],
    n_features: int,
) -> list[float]:
    """Return normalized feature importances, weighting each tree by its squared error reduction."""
    importances = np.zeros(n_features)
    for tree, error_reduction in zip(trees, -np.diff(squared_errors), strict=True):
        if tree and error_reduction > 0:
            importances += error_reduction * tree.featureImportances.toArray()
    return (importances / (importances.sum() or 1.0)).tolist()

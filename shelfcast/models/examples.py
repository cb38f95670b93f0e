"""Labelled examples for training and evaluation, deduplicated into weighted rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shelfcast.frames import aggregate
from shelfcast.functions.metrics import Errors
from shelfcast.models.base import Model
from shelfcast.sinks.scratch import materialize

WEIGHT_COLUMN = "copies"
WEIGHTED_ERRORS = Errors(weight=WEIGHT_COLUMN)


@dataclass(frozen=True)
class WeightedExamples:
    """A materialized table of distinct (split, features, label) rows, weighted by ``copies``.

    Most panel rows are empty and have identical values. After one aggregation, training and
    evaluation process a fraction of the rows while still accounting for all of them. ``cells``
    caches the coarser aggregates used to train and evaluate models on binned features.
    """

    features: Sequence[str]
    rows: DataFrame
    cells: dict[tuple, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def of(cls, labelled_df: DataFrame, features: Sequence[str]) -> WeightedExamples:
        """Build weighted examples by counting rows grouped by split, ``features`` and label."""
        counts_df = aggregate(
            labelled_df, ["split", *features, "label"], **{WEIGHT_COLUMN: "count(*)"}
        )
        return cls(features, materialize(counts_df, "examples"))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    def errors(self, model_name: str, model: Model) -> DataFrame:
        """Return one row with the model's train RMSE and its validation RMSE, R2 and MAE."""
        train_metrics, validation_metrics = map(
            WEIGHTED_ERRORS.in_split, ("train", "validation")
        )
        return aggregate(
            model.predict_examples(self),
            [],
            model=f"'{model_name}'",
            n_train=train_metrics.n_rows,
            n_validation=validation_metrics.n_rows,
            train_rmse=train_metrics.rmse,
            validation_rmse=validation_metrics.rmse,
            validation_r2=validation_metrics.r2,
            validation_mae=validation_metrics.mae,
        )

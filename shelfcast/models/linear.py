"""Ordinary least squares with an intercept and no regularization.

Fitting uses a single aggregation instead of MLlib's ``LinearRegression`` for three reasons: it
computes the scaling bounds in the same pass, it fits any number of groups at once, and it has a
well-defined solution when features are collinear.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions import least_squares
from shelfcast.functions.numeric import double_literal, all_not_null
from shelfcast.models.base import MODEL_FILE, Model
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.scaling import MinMaxScaler, min_max_aggregates

# Pickle the solver by value with the UDF that calls it, so executors do not need this package.
cloudpickle.register_pickle_by_value(least_squares)


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model on min-max scaled features. ``intercept`` is None if the model is unfitted."""

    scaler: MinMaxScaler
    intercept: float | None
    coefficients: Sequence[float]

    @property
    def formula(self) -> str:
        """The prediction as a SQL expression over the raw features."""
        terms = [double_literal(self.intercept)]
        for feature, coefficient in zip(
            self.scaler.bounds, self.coefficients, strict=True
        ):
            terms.append(
                f"{double_literal(coefficient)} * {self.scaler.scaled(feature)}"
            )
        return f"({' + '.join(terms)})"

    @property
    def applies(self) -> str:
        """A SQL predicate for whether a row can be scored, cheaper than evaluating ``formula``."""
        return "false" if self.intercept is None else all_not_null(self.features)

    def terms(self) -> list[tuple[str, float, float | None, float | None]]:
        """Return the name, coefficient and training range of the intercept and each scaled feature."""
        if self.intercept is None:
            return []
        slopes = zip(self.scaler.bounds.items(), self.coefficients, strict=True)
        scaled_terms = [
            (feature, coefficient, *bounds) for (feature, bounds), coefficient in slopes
        ]
        return [("intercept", self.intercept, None, None), *scaled_terms]

    def raw_terms(self) -> list[tuple[str, float]]:
        """Return the name and coefficient of each term on the original feature scale."""
        if self.intercept is None:
            return []
        slopes = {
            name: value / self.scaler.divisor(name)
            for name, value, *_ in self.terms()[1:]
        }
        offset = sum(
            slope * self.scaler.bounds[name][0] for name, slope in slopes.items()
        )
        return [("intercept", self.intercept - offset), *slopes.items()]

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return with_columns(df, **{output_col: self.formula})

    def save(self, folder: Location) -> None:
        (folder / MODEL_FILE).write_json(
            {
                "features": self.features,
                "bounds": self.scaler.bounds,
                "intercept": self.intercept,
                "coefficients": self.coefficients,
            }
        )

    @classmethod
    def load(cls, folder: Location) -> LinearModel:
        params = (folder / MODEL_FILE).read_json()
        return cls(scaler=MinMaxScaler(params.pop("bounds")), **params)


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str = "label",
    weight: str = "1D",
    scaled: bool = True,
    centred: bool = False,
) -> LinearModel:
    """Fit a linear model to labelled rows, excluding rows with a null feature.

    If the solution is not unique, use the minimum-norm slopes, measured on the scaled features if
    ``scaled`` and on the raw features otherwise. ``centred`` subtracts a reference row before
    summing, which costs a small job but preserves precision for large values with low variance.
    """
    columns = [*features, label_col]
    complete_df = train_df.where(all_not_null(features))
    origin = (centred and complete_df.select(*columns).first()) or [0.0] * len(columns)
    stats = aggregate(complete_df, [], **_totals(columns, origin, weight)).first()
    return _solve_linear_model(stats, features, origin, scaled)


def fit_linear_folds(
    train_df: DataFrame, fold_col: str, features: Sequence[str], weight: str
) -> dict[int, LinearModel]:
    """Fit one weighted model per fold in a single pass. Intended for a small number of folds."""
    columns = [*features, "label"]
    origin = [0.0] * (len(features) + 1)
    stats_df = aggregate(
        train_df.where(all_not_null(features)),
        [fold_col],
        **_totals(columns, origin, weight),
    )
    return {
        row[fold_col]: _solve_linear_model(row, features, origin, scaled=True)
        for row in stats_df.collect()
    }


@dataclass(frozen=True)
class GroupedLinearModels:
    """Per-group linear models on raw features, stored as a table to scale to many groups."""

    features: Sequence[str]
    solutions: Lookup

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        group_col: str,
        features: Sequence[str],
        weight: str = "1D",
    ) -> GroupedLinearModels:
        """Aggregate each group's sums of products and solve for its coefficients on the executors."""

        @F.pandas_udf("array<double>")
        def solve(sums: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.Series:
            groups = zip(sums, highs - lows, strict=True)
            return pd.Series(
                [
                    least_squares.solve_least_squares(*group, scaled=False)
                    for group in groups
                ]
            )

        columns = [*features, "label"]
        origin = [0.0] * (len(features) + 1)
        stats_df = aggregate(
            train_df.where(all_not_null(features)),
            [group_col],
            **_totals(columns, origin, weight),
        )
        solutions_df = stats_df.select(
            group_col, solve("sums", "lows", "highs").alias("solution")
        )
        return cls(features, Lookup.short(solutions_df, group_col))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Score each row with its group's model. The prediction is null if the group has no model."""
        terms = (f"solution[{i}] * {name}" for i, name in enumerate(self.features, 1))
        formula = " + ".join(["solution[0]", *terms])
        return with_columns(self.solutions.attach(df), **{output_col: formula}).drop(
            "solution"
        )


def _totals(
    columns: Sequence[str], origin: Sequence[float], weight: str = "1D"
) -> dict[str, str]:
    """Build the SQL aggregates needed for a fit. ``columns`` lists the features, then the label."""
    centred_exprs = [
        f"({c} - {double_literal(value)})"
        for c, value in zip(columns, origin, strict=True)
    ]
    return {
        "sums": least_squares.product_sums(centred_exprs, weight),
        **min_max_aggregates(columns),
    }


def _solve_linear_model(
    stats: Row, features: Sequence[str], origin: Sequence[float], scaled: bool
) -> LinearModel:
    if stats.sums[0] is None:
        return LinearModel(features, MinMaxScaler({}), None, ())
    ranges = np.subtract(stats.highs, stats.lows)
    centred_intercept, *slopes = least_squares.solve_least_squares(
        stats.sums, ranges, scaled
    )
    intercept = (
        origin[-1]
        + centred_intercept
        + np.dot(slopes, np.subtract(stats.lows, origin)[:-1])
    )
    scaler = MinMaxScaler.of(features, stats.lows[:-1], stats.highs[:-1])
    return LinearModel(
        features, scaler, float(intercept), (slopes * ranges[:-1]).tolist()
    )

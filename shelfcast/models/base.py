"""Common interface for fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from shelfcast.errors import InputError
from shelfcast.folders import Location

if TYPE_CHECKING:
    from shelfcast.models.examples import WeightedExamples

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Model(ABC):
    """Base class for a fitted regressor and its input features."""

    features: Sequence[str]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, without clipping or rounding.

        The prediction is null if any feature is null or the training set was empty.
        """
        if missing := [name for name in self.features if name not in df.columns]:
            raise InputError(
                f"the rows to score lack the feature(s) {', '.join(missing)}"
            )
        return self._predict(df, output_col)

    def predict_examples(self, examples: WeightedExamples) -> DataFrame:
        """Return split, label, ``copies`` and prediction. Models may merge equivalent rows."""
        return self.predict(examples.rows)

    @abstractmethod
    def _predict(self, df: DataFrame, output_col: str) -> DataFrame: ...

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Write everything that ``load`` needs into a new folder."""

    @classmethod
    @abstractmethod
    def load(cls, folder: Location) -> Model:
        """Load a model written by ``save``."""

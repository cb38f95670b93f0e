"""Min-max feature scaling fitted on the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.numeric import double_literal


def min_max_aggregates(features: Sequence[str]) -> dict[str, str]:
    """Return SQL aggregates for the per-feature minimums (``lows``) and maximums (``highs``)."""
    return {
        name: f"array({', '.join(f'double({agg_func}({feature}))' for feature in features)})"
        for name, agg_func in (("lows", "min"), ("highs", "max"))
    }


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each feature's training range to [0, 1], without clipping.

    Constant features are only shifted, whereas MLlib's scaler would set them to 0.5. If the
    training set is empty, the bounds are None and all scaled values are null.
    """

    bounds: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> MinMaxScaler:
        """Fit the scaler to the training data in one pass."""
        return cls.of(
            features, *aggregate(train, [], **min_max_aggregates(features)).first()
        )

    @classmethod
    def of(
        cls, features: Sequence[str], min_values: Sequence, max_values: Sequence
    ) -> MinMaxScaler:
        """Build a scaler from the values computed by ``min_max_aggregates``."""
        return cls(
            dict(zip(features, zip(min_values, max_values, strict=True), strict=True))
        )

    def divisor(self, feature: str) -> float:
        """Return the feature's training range (max - min), or 1 if it is zero or undefined."""
        low, high = self.bounds[feature]
        return 1.0 if low == high else high - low

    def scaled(self, feature: str) -> str:
        """Return a SQL expression that scales the raw feature column."""
        low, _ = self.bounds[feature]
        return f"(({feature} - {double_literal(low)}) / {double_literal(self.divisor(feature))})"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value."""
        return with_columns(
            df, **{feature: self.scaled(feature) for feature in self.bounds}
        )

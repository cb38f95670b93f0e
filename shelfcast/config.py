"""Forecast configuration. The defaults describe the standard monthly run."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from shelfcast.columns import TIME_SPLITS
from shelfcast.errors import InputError


@dataclass(frozen=True)
class Calendar:
    """Train, validation and holdout boundaries, as month numbers from January of ``base_year``.

    Months before ``train_start`` only feed lag features. The panel ends with ``holdout_month``.
    """

    base_year: int = 2013
    train_start: int = 3
    validation_start: int = 28
    holdout_month: int = 33

    def __post_init__(self) -> None:
        if not 0 <= self.train_start <= self.validation_start <= self.holdout_month:
            raise ValueError(
                "expected 0 <= train_start <= validation_start <= holdout_month"
            )

    @property
    def periods(self) -> int:
        """Number of months in the panel."""
        return self.holdout_month + 1

    def months_of(self, *splits: str) -> range:
        """Return the contiguous range of months that covers the given time splits."""
        bounds = (
            self.train_start,
            self.validation_start,
            self.holdout_month,
            self.periods,
        )
        split_indices = [TIME_SPLITS.index(split) for split in splits]
        return range(bounds[min(split_indices)], bounds[max(split_indices) + 1])


@dataclass(frozen=True)
class OutlierBounds:
    """Keep panel rows with units in ``[min_units, max_units]`` and a price sum < ``max_price``."""

    min_units: float = 0
    max_units: float = 20
    max_price: float = 400_000

    def __post_init__(self) -> None:
        if not (self.min_units <= 0 <= self.max_units and self.max_price > 0):
            raise ValueError(
                "the bounds must keep an empty cell, which has 0 units and price 0"
            )


@dataclass(frozen=True)
class BoostedSettings:
    """Gradient-boosted tree settings; ``patience`` is the number of early stopping rounds."""

    features: tuple[str, ...] = (
        "item_cnt",
        "item_cnt_shifted1",
        "item_cnt_shifted2",
        "item_cnt_shifted3",
        "shop_mean",
        "shop_item_mean",
        "item_trend",
        "mean_item_cnt",
    )
    max_rounds: int = 50
    max_depth: int = 8
    min_leaf_rows: int = 100
    learning_rate: float = 0.3
    row_share: float = 0.7
    feature_share: float = 0.7
    patience: int = 20
    max_bins: int = 64
    seed: int = 0


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a bootstrapped random forest that considers all features at every split."""

    features: tuple[str, ...] = (
        "shop_id",
        "item_id",
        "item_cnt",
        "transactions",
        "year",
        "item_cnt_shifted1",
        "item_trend",
        "shop_mean",
        "item_mean",
        "mean_item_cnt",
    )
    trees: int = 60
    max_depth: int = 8
    min_leaf_rows: int = 4
    max_bins: int = 32
    seed: int = 0


@dataclass(frozen=True)
class LinearSettings:
    """Settings for ordinary least squares on min-max scaled features."""

    features: tuple[str, ...] = (
        "item_cnt",
        "item_cnt_shifted1",
        "item_trend",
        "mean_item_cnt",
        "shop_mean",
    )


@dataclass(frozen=True)
class ForecastConfig:
    """All settings that affect the results of a run."""

    calendar: Calendar = Calendar()
    bounds: OutlierBounds = OutlierBounds()
    lags: tuple[int, ...] = (1, 2, 3)
    boosted: BoostedSettings = BoostedSettings()
    forest: ForestSettings = ForestSettings()
    linear: LinearSettings = LinearSettings()

    def __post_init__(self) -> None:
        if len(set(self.lags)) != len(self.lags) or any(lag < 1 for lag in self.lags):
            raise ValueError("lags must be distinct and at least 1")


DEFAULT_CONFIG = ForecastConfig()


def read_config(path: Path) -> ForecastConfig:
    """Return the defaults with overrides from a TOML file keyed by ``ForecastConfig`` field."""
    try:
        return _apply_overrides(
            DEFAULT_CONFIG, tomllib.loads(path.read_text(encoding="utf-8"))
        )
    except (OSError, AttributeError, TypeError, ValueError) as error:
        raise InputError(f"cannot use the settings in {path}: {error}") from error


def _apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    def convert(name: str, value: Any) -> Any:
        if isinstance(value, dict):
            return _apply_overrides(getattr(settings, name), value)
        return tuple(value) if isinstance(value, list) else value

    return replace(
        settings, **{name: convert(name, value) for name, value in overrides.items()}
    )

"""Monthly retail demand forecasting on PySpark, from daily sales to scored requests."""

from shelfcast.config import (
    BoostedSettings,
    Calendar,
    ForecastConfig,
    ForestSettings,
    LinearSettings,
    OutlierBounds,
)

__all__ = [
    "BoostedSettings",
    "Calendar",
    "ForecastConfig",
    "ForestSettings",
    "LinearSettings",
    "OutlierBounds",
]

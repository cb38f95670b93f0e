"""A made-up chain with steady demand, which any working model can learn, and quick settings."""

import random
from itertools import product

from shelfcast import BoostedSettings, ForecastConfig, ForestSettings
from tests.awkward import make_sale

# For behaviour that does not depend on the size of an ensemble; every tree level costs a job.
SMALL_ENSEMBLES = ForecastConfig(
    boosted=BoostedSettings(max_rounds=6, max_depth=3, min_leaf_rows=20, patience=2),
    forest=ForestSettings(trees=8, max_depth=4),
)


def make_synthetic_tables():
    """Each pair sells at its own level, give or take a unit; shop 4 and item 12 are new."""
    chance = random.Random(11)
    levels = {
        pair: chance.choice([0, 0, 2, 5, 12]) for pair in product(range(4), range(12))
    }
    pairs = [*product(range(5), range(13)), (0, 0)]
    return {
        "daily_sales": [
            make_sale(month, *pair, 10.0, level + chance.choice([-1, 0, 1]))
            for pair, level in levels.items()
            for month in range(34)
            if level
        ],
        "item_catalog": [(item, f"item {item}", item % 3) for item in range(13)],
        "forecast_requests": [(number, *pair) for number, pair in enumerate(pairs)],
        "submission_template": [(number, 0.5) for number in range(1, len(pairs) + 1)],
    }

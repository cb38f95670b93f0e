"""Impute missing feature values with the shop median, falling back to the global mean."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.numeric import double_literal, nan_to_null
from shelfcast.operators.lookup import Lookup, fits_broadcast
from shelfcast.operators.quantiles import compute_exact_quantiles, value_counts

MEDIAN_SUFFIX = "_median"


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[str]]:
    """Return the row count and the subset of ``columns`` that contain nulls."""
    count_exprs = {name: f"count({name})" for name in columns}
    counts = aggregate(df, [], n_rows="count(*)", **count_exprs).first()
    return counts.n_rows, [name for name in columns if counts[name] < counts.n_rows]


def compute_shop_medians(df: DataFrame, columns: Sequence[str], n_rows: int) -> Lookup:
    """Compute the exact median of each column per shop, regardless of skew.

    The built-in median collects a shop's distinct values in one task, so it is only used when all
    ``n_rows`` rows fit within the broadcast limit.
    """
    if fits_broadcast(df.select(*columns), n_rows):
        median_exprs = {
            name + MEDIAN_SUFFIX: nan_to_null(f"median({name})") for name in columns
        }
        return Lookup.short(aggregate(df, ["shop_id"], **median_exprs), "shop_id")
    keys = ["shop_id", "feature"]
    long_df = df.unpivot("shop_id", columns, "feature", "value")
    medians_df = compute_exact_quantiles(
        value_counts(long_df, keys, "value"), keys, {"median": 0.5}
    )
    median_exprs = {
        name + MEDIAN_SUFFIX: f"max(median) FILTER (WHERE feature = '{name}')"
        for name in columns
    }
    return Lookup.short(aggregate(medians_df, ["shop_id"], **median_exprs), "shop_id")


def approximate_shop_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int
) -> Lookup:
    """Approximate each column's median per shop, within a relative rank error of 1 / ``accuracy``."""
    median_exprs = {
        name + MEDIAN_SUFFIX: f"percentile_approx({name}, 0.5, {accuracy})"
        for name in columns
    }
    return Lookup.short(aggregate(df, ["shop_id"], **median_exprs), "shop_id")


def impute_group_median(df: DataFrame, medians: Lookup) -> DataFrame:
    """Fill nulls with the group's medians. Nulls remain where a group has no median."""
    median_cols = [name for name in medians.table.columns if name not in medians.keys]
    source_by_target = {
        source.removesuffix(MEDIAN_SUFFIX): source for source in median_cols
    }
    fill_exprs = {
        name: f"coalesce({name}, {source})" for name, source in source_by_target.items()
    }
    return with_columns(medians.attach(df), **fill_exprs).drop(*median_cols)


def compute_global_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's mean, or None if it has no values or contains both +inf and -inf."""
    mean_exprs = {name: nan_to_null(f"avg({name})") for name in columns}
    return aggregate(df, [], **mean_exprs).first().asDict()


def impute_global_mean(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Fill the remaining nulls in each column with its global mean."""
    fill_exprs = {
        name: f"coalesce({name}, {double_literal(mean)})"
        for name, mean in means.items()
    }
    return with_columns(df, **fill_exprs)


@dataclass(frozen=True)
class ImputationValues:
    """Fill values for one dataset. Each dataset is imputed from its own statistics."""

    medians: Lookup | None = None
    means: Mapping[str, float | None] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], n_rows: int, mean_fallback: bool
    ) -> ImputationValues:
        """Compute shop medians and, optionally, the global means after median imputation."""
        if not columns:
            return cls()
        medians = compute_shop_medians(df, columns, n_rows)
        if not mean_fallback:
            return cls(medians)
        return cls(
            medians, compute_global_means(impute_group_median(df, medians), columns)
        )

    def apply_medians(self, df: DataFrame) -> DataFrame:
        """Impute with the shop medians only."""
        return impute_group_median(df, self.medians) if self.medians else df

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute with the shop medians, then the global means. Non-null values are unchanged."""
        return impute_global_mean(self.apply_medians(df), self.means)

    def save(self, folder: Location) -> None:
        """Save the fill values so that new data can be imputed consistently."""
        if self.medians:
            self.medians.table.write.parquet((folder / "shop_medians").path)
        (folder / "means.json").write_json(self.means)

    @classmethod
    def load(cls, folder: Location) -> ImputationValues:
        """Load the fill values written by ``save``."""
        means = (folder / "means.json").read_json()
        medians_dir = folder / "shop_medians"
        if not medians_dir.exists():
            return cls(None, means)
        return cls(
            Lookup.stored(folder.spark.read.parquet(medians_dir.path), "shop_id"), means
        )

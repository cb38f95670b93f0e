"""Feature binning. Rows with identical bin indices are indistinguishable to a tree."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from math import inf, nan

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row

from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.numeric import double_literal, all_not_null
from shelfcast.models.examples import WEIGHT_COLUMN, WeightedExamples
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.scratch import materialize

BinEdges = Mapping[str, Sequence[float]]
Binner = Callable[[Sequence[pa.Array]], np.ndarray]

# Number of quantile ranges per bin used to pre-aggregate each feature's distinct values.
RANGES_PER_BIN = 8


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> BinEdges:
    """Compute each feature's edges for at most ``max_bins`` roughly equal-frequency bins."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    values_df = df.selectExpr(
        f"stack({len(features)}, {stack_args}) AS (feature, value)", WEIGHT_COLUMN
    )
    values_df = materialize(
        aggregate(values_df, ["feature", "value"], n_rows=f"sum({WEIGHT_COLUMN})"),
        "values",
    )

    n_ranges = RANGES_PER_BIN * max_bins
    quantiles = ", ".join(f"{i / n_ranges}D" for i in range(n_ranges))
    bounds_sql = f"array_distinct(percentile_approx(value, array({quantiles})))"
    bounds_lookup = Lookup.computed(
        aggregate(values_df, ["feature"], bounds=bounds_sql), "feature"
    )
    indexed_df = with_columns(
        bounds_lookup.attach(values_df),
        place="size(filter(bounds, bound -> bound < value))",
    )
    ranges = aggregate(
        indexed_df,
        ["feature", "place"],
        low="min(value)",
        high="max(value)",
        n_rows="sum(n_rows)",
    )
    ranges = sorted(ranges.collect())
    return {
        name: _edges_from_ranges([r for r in ranges if r.feature == name], max_bins)
        for name in features
    }


def assign_bins(
    df: DataFrame, edges: BinEdges, output_cols: Sequence[str]
) -> DataFrame:
    """Add each feature's bin index as ``output_cols``. Null values get a null index."""
    input_exprs = {
        f"{out}_value": f"{name} + 0D"
        for name, out in zip(edges, output_cols, strict=True)
    }
    # Bucketizer requires at least two bins. A dummy edge is harmless for a constant training feature.
    splits = [[-inf, *(inner_edges or [0.0]), inf] for inner_edges in edges.values()]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(input_exprs),
        outputCols=list(output_cols),
        handleInvalid="keep",
    )
    binned_df = bucketizer.transform(with_columns(df, **input_exprs)).drop(*input_exprs)
    # Strip Bucketizer's categorical metadata, which would make trees ignore the bin order.
    return with_columns(binned_df, **{name: f"{name} + 0D" for name in output_cols})


def bin_columns(features: Iterable[str]) -> list[str]:
    """Return the names of the bin index columns produced by ``binned_examples``."""
    return [f"{name}_bin" for name in features]


def binned_examples(examples: WeightedExamples, edges: BinEdges) -> DataFrame:
    """Count examples with no null features by split, bins and label. Cached per set of edges."""
    cache_key = tuple((name, *inner_edges) for name, inner_edges in edges.items())
    if cache_key not in examples.cells:
        bin_cols = bin_columns(edges)
        binned_df = assign_bins(
            examples.rows.filter(all_not_null(edges)), edges, bin_cols
        )
        counts_df = aggregate(
            binned_df,
            ["split", *bin_cols, "label"],
            **{WEIGHT_COLUMN: f"sum({WEIGHT_COLUMN})"},
        )
        examples.cells[cache_key] = materialize(counts_df, "cells")
    return examples.cells[cache_key]


def bins_to_lower_bounds(binned_df: DataFrame, edges: BinEdges) -> DataFrame:
    """Restore feature columns on ``binned_examples`` output using each bin's lower bound."""
    feature_exprs = {}
    for (name, inner_edges), bin_col in zip(
        edges.items(), bin_columns(edges), strict=True
    ):
        lower_bounds = ", ".join(
            map(double_literal, [-inf, *(inner_edges or [0.0]), nan])
        )
        feature_exprs[name] = f"array({lower_bounds})[int({bin_col})]"
    return with_columns(binned_df, **feature_exprs)


def make_binner(edges: BinEdges) -> Binner:
    """Build an executor-side ``assign_bins`` that maps double columns to a bin index matrix."""
    return make_binner_from_bounds(
        [np.array([*(inner_edges or [0.0]), nan]) for inner_edges in edges.values()],
        "right",
    )


def make_binner_from_bounds(bounds: Sequence[np.ndarray], side: str) -> Binner:
    """Build a binner from ascending per-column bounds. Boundary values go to the ``side`` bin."""

    def to_bins(columns: Sequence[pa.Array]) -> np.ndarray:
        bins = [
            column_bounds.searchsorted(column.to_numpy(zero_copy_only=False), side)
            for column_bounds, column in zip(bounds, columns, strict=True)
        ]
        return np.stack(bins, axis=1, dtype=np.int32)

    return to_bins


def _edges_from_ranges(ranges: Sequence[Row], max_bins: int) -> list[float]:
    """Choose edges between ascending ranges. A range above the target size counts as one bin."""
    sizes = np.array([r.n_rows for r in ranges])
    bins = np.arange(len(ranges))
    if len(ranges) > max_bins:
        totals_without_largest = np.cumsum(np.sort(sizes))[::-1][:max_bins]
        target_size = np.min(totals_without_largest / np.arange(max_bins, 0, -1))
        sizes = np.minimum(sizes, target_size)
        bins = (np.cumsum(sizes) - sizes / 2) // target_size
    lows, highs = np.nan_to_num([(r.low, r.high) for r in ranges]).T
    return np.unique((highs[:-1] / 2 + lows[1:] / 2)[np.diff(bins) > 0]).tolist()

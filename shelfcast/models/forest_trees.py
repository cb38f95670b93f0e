"""Histogram-based forest training, with all trees stored in a single node table.

Each pass over the data adds one level to every tree. It sums sample counts and labels by node,
feature and bin, scores every split with a window over the bins, and collects only the best split
per node. Task functions are closures, so executors do not need this package installed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ForestSettings
from shelfcast.frames import aggregate, with_columns
from shelfcast.models.bins import Binner

# Each task holds two sums per node, feature and bin. Levels that exceed this limit take extra passes.
MAX_SUMS_PER_PASS = 8_000_000


class Node(NamedTuple):
    """A tree node. Rows with a ``feature`` bin above ``cut`` go to ``left + 1``, others to ``left``.

    ``left`` is None for a leaf. ``gain`` is the split's reduction in squared error.
    """

    tree: int
    depth: int = 0
    value: float = 0.0
    feature: int = 0
    cut: int = np.iinfo(np.int32).max
    left: int | None = None
    gain: float = 0.0


@dataclass(frozen=True)
class Forest:
    """A forest stored as a flat sequence of ``nodes``. The first ``n_trees`` are the roots."""

    n_trees: int
    nodes: Sequence[Node]

    @property
    def trees(self) -> list["Tree"]:
        return [Tree(self, tree_id) for tree_id in range(self.n_trees)]

    def router(self) -> Callable[[np.ndarray, int], np.ndarray]:
        """Return a function that maps a bin index matrix and a tree ID to each row's leaf ID."""
        features = np.array([node.feature for node in self.nodes])
        thresholds = np.array([node.cut for node in self.nodes], np.int32)
        left_ids = np.array(
            [node.left or node_id for node_id, node in enumerate(self.nodes)]
        )
        max_depth = max(node.depth for node in self.nodes)

        def find_leaves(bins: np.ndarray, tree_id: int) -> np.ndarray:
            node_ids = left_ids[tree_id] + (
                bins[:, features[tree_id]] > thresholds[tree_id]
            )
            offsets = np.arange(0, bins.size, bins.shape[1])
            for _ in range(max_depth - 1):
                node_ids = left_ids.take(node_ids) + (
                    bins.take(offsets + features.take(node_ids))
                    > thresholds.take(node_ids)
                )
            return node_ids

        return find_leaves

    def leaf_total(self, features: Sequence[str], to_bins: Binner) -> Column:
        """Sum each row's leaf values across trees, deduplicating binned rows per batch first."""
        find_leaves, n_trees = self.router(), self.n_trees
        node_values = np.array([node.value for node in self.nodes])

        @F.arrow_udf("double")
        def leaf_total(*columns: pa.Array) -> pa.Array:
            bins = to_bins(columns)
            key_type = pa.binary(len(columns) * bins.itemsize)
            keys = pa.Array.from_buffers(
                key_type, len(bins), [None, pa.py_buffer(bins)]
            )
            keys = keys.dictionary_encode()
            inverse_indices = keys.indices.to_numpy()
            distinct_bins = np.empty_like(bins[: len(keys.dictionary)])
            distinct_bins[inverse_indices] = bins
            totals = sum(
                node_values.take(find_leaves(distinct_bins, tree_id))
                for tree_id in range(n_trees)
            )
            return pa.array(totals[inverse_indices])

        return leaf_total(*(F.col(name).cast("double") for name in features))

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's normalized gain, averaged over trees with at least one split."""
        gains = np.zeros((self.n_trees, n_features))
        for node in self.nodes:
            gains[node.tree, node.feature] += node.gain
        gains = gains[gains.any(axis=1)]
        importance_sums = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0)
        return (importance_sums / max(len(gains), 1)).tolist()


class Tree(NamedTuple):
    """A view of a single tree in a forest, for inspection."""

    forest: Forest
    number: int

    def predict(self, bins: Sequence[float]) -> float:
        """Return the leaf value for a single row of bin indices."""
        (leaf_id,) = self.forest.router()(np.array([list(bins)]), self.number)
        return self.forest.nodes[leaf_id].value


def grow_forest(
    blocks: DataFrame,
    bins: Sequence[str],
    draws: Sequence[str],
    start: float,
    settings: ForestSettings,
) -> Forest:
    """Fit one tree to ``label - start`` for each bootstrap sample count column in ``draws``.

    Input rows are serialized as Arrow IPC streams, one per ``block``. Transferring this many
    columns to Python row by row would cost more than the aggregation itself.
    """
    nodes = [Node(tree_id) for tree_id in range(len(draws))]
    node_queue = list(range(len(nodes)))
    # Reserve an extra bin for NaN.
    n_bins = settings.max_bins + 1
    nodes_per_pass = max(MAX_SUMS_PER_PASS // (2 * len(bins) * n_bins), 1)
    while node_queue:
        leaves = node_queue[:nodes_per_pass]
        node_queue = node_queue[nodes_per_pass:]
        sums_df = _partial_sums(
            blocks, bins, draws, Forest(len(draws), nodes), leaves, n_bins
        )
        for split in sorted(
            _find_best_splits(sums_df, settings.min_leaf_rows).collect()
        ):
            node = nodes[split.node]._replace(value=split.mean - start)
            if split.gain > 0 and node.depth < settings.max_depth:
                left_id, depth = len(nodes), node.depth + 1
                node = node._replace(
                    feature=split.feature, cut=split.bin, left=left_id, gain=split.gain
                )
                nodes += [
                    Node(node.tree, depth, mean - start)
                    for mean in (split.below, split.above)
                ]
                node_queue += (
                    [left_id, left_id + 1] if depth < settings.max_depth else []
                )
            nodes[split.node] = node
    return Forest(len(draws), nodes)


def _partial_sums(
    blocks: DataFrame,
    bins: Sequence[str],
    draws: Sequence[str],
    forest: Forest,
    leaves: Sequence[int],
    n_bins: int,
) -> DataFrame:
    """Compute each partition's sample count ``n`` and label sum ``total`` by leaf, feature and bin."""
    find_leaves = forest.router()
    leaf_offsets = np.full(len(forest.nodes), -1)
    leaves_by_tree = {}
    for leaf_id in leaves:
        leaves_by_tree.setdefault(forest.nodes[leaf_id].tree, []).append(leaf_id)
    for leaf_ids in leaves_by_tree.values():
        leaf_offsets[leaf_ids] = np.arange(len(leaf_ids)) * n_bins

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pack the count (real) and label sum (imaginary) into a complex number to update both at once.
        histograms = {
            t: np.zeros((len(bins), len(ids) * n_bins), complex)
            for t, ids in leaves_by_tree.items()
        }
        streams = (
            pa.ipc.open_stream(block.as_buffer())
            for block_batch in batches
            for block in block_batch["block"]
        )
        for batch in chain.from_iterable(streams):
            bin_matrix = np.stack(
                [batch[name].to_numpy() for name in bins], axis=1
            ).astype(np.int32)
            row_stats = 1 + 1j * batch["label"].to_numpy()
            for tree_id, tree_histogram in histograms.items():
                sample_counts = batch[draws[tree_id]].to_numpy()
                row_indices = np.flatnonzero(sample_counts > 0)
                sampled_bins = bin_matrix.take(row_indices, axis=0)
                offsets = leaf_offsets.take(find_leaves(sampled_bins, tree_id))
                weighted_stats = row_stats.take(row_indices) * (
                    sample_counts.take(row_indices) * (offsets >= 0)
                )
                offsets = np.maximum(offsets, 0)
                for feature_bins, feature_histogram in zip(
                    sampled_bins.T, tree_histogram, strict=True
                ):
                    np.add.at(feature_histogram, offsets + feature_bins, weighted_stats)
        for tree_id, tree_histogram in histograms.items():
            counts = tree_histogram.real
            label_sums = tree_histogram.imag
            features, slots = nonzero = counts.nonzero()
            keys = (
                np.take(leaves_by_tree[tree_id], slots // n_bins),
                features,
                slots % n_bins,
            )
            yield pa.record_batch(
                [*keys, counts[nonzero], label_sums[nonzero]], output_cols
            )

    output_cols = ["node", "feature", "bin", "n", "total"]
    schema = "node LONG, feature LONG, bin LONG, n DOUBLE, total DOUBLE"
    return blocks.mapInArrow(build_histograms, schema)


def _find_best_splits(sums: DataFrame, min_leaf_rows: int) -> DataFrame:
    """Return each node's highest-gain split, ``mean`` label and child means (``below``, ``above``).

    Ties go to the lowest feature and bin index. A split with too few rows in a child has zero gain.
    """
    group_cols = ["node", "feature", "bin"]
    sums = aggregate(
        sums.repartition("node"), group_cols, n="sum(n)", total="sum(total)"
    )
    window_prefix = (
        "PARTITION BY node, feature ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    cumulative_df = with_columns(
        sums,
        n_below=f"sum(n) OVER ({window_prefix} CURRENT ROW)",
        total_below=f"sum(total) OVER ({window_prefix} CURRENT ROW)",
        n_all=f"sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
        total_all=f"sum(total) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    means_df = with_columns(
        cumulative_df,
        mean="total_all / n_all",
        below="total_below / n_below",
        above="try_divide(total_all - total_below, n_all - n_below)",
    )
    is_valid_sql = f"least(n_below, n_all - n_below) >= {max(min_leaf_rows, 1)}"
    gain_sql = "n_below * (n_all - n_below) / n_all * pow(below - above, 2)"
    candidates_df = with_columns(means_df, gain=f"IF({is_valid_sql}, {gain_sql}, 0D)")
    best_split_sql = "max_by(struct(feature, bin, gain, mean, below, above), struct(gain, -feature, -bin))"
    return aggregate(candidates_df, ["node"], best=best_split_sql).select(
        "node", "best.*"
    )

"""Random forest regression with squared-error loss.

Rows are aggregated by bins and label, but each original row is still sampled independently. MLlib
cannot fit this efficiently: ``RandomForestRegressor`` samples a weighted row as a single unit, and
a separate ``DecisionTreeRegressor`` per tree scans the data about a dozen times for each tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, fields
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.config import ForestSettings
from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.frames import with_columns
from shelfcast.functions.numeric import double_literal, all_not_null
from shelfcast.models.base import MODEL_FILE
from shelfcast.models.bins import (
    BinEdges,
    bin_columns,
    compute_bin_edges,
    binned_examples,
    make_binner,
    bins_to_lower_bounds,
)
from shelfcast.models.examples import WEIGHT_COLUMN, WeightedExamples
from shelfcast.models.forest_trees import Forest, Node, grow_forest
from shelfcast.models.trees import TreeData, TreeModel
from shelfcast.sinks.scratch import WorkingTable

# Sampling is seeded per partition, so the partition count must not depend on the cluster.
CELLS_PER_TASK = 250_000

# Small files let later scans use all cores even when only a few tasks wrote the samples.
BLOCKS_PER_FILE = 3

TREES_FILE = "trees.json"


@dataclass(frozen=True)
class ForestModel(TreeModel):
    """A random forest whose mean tree prediction is bounded by the training ``label_range``.

    The trees split on the bin indices defined by ``edges``.
    """

    regressors: Sequence[Forest]
    label_range: Sequence[float | None] = (None, None)
    edges: BinEdges = field(default_factory=dict)

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        if not self.regressors:
            return with_columns(df, **{output_col: "double(NULL)"})
        # Clipping only corrects rounding error from subtracting the mean label and adding it back.
        mean_label, min_label, max_label = map(
            double_literal, (self.start, *self.label_range)
        )
        clipped_sql = (
            f"least(greatest({mean_label} + `{output_col}`, {min_label}), {max_label})"
        )
        (forest,) = self.regressors
        leaf_total = forest.leaf_total(self.features, make_binner(self._ordered_edges))
        scored_df = df.withColumn(output_col, leaf_total / forest.n_trees)
        return with_columns(
            scored_df,
            **{output_col: f"IF({all_not_null(self.features)}, {clipped_sql}, NULL)"},
        )

    def predict_examples(self, examples: WeightedExamples) -> DataFrame:
        if not self.regressors:
            return super().predict_examples(examples)
        edges = self._ordered_edges
        return self.predict(
            bins_to_lower_bounds(binned_examples(examples, edges), edges)
        )

    @property
    def _ordered_edges(self) -> BinEdges:
        return {name: self.edges[name] for name in self.features}

    def save(self, folder: Location) -> None:
        params = {field.name: getattr(self, field.name) for field in fields(self)}
        (folder / TREES_FILE).write_json(
            [vars(forest) for forest in params.pop("regressors")]
        )
        (folder / MODEL_FILE).write_json(params)

    @classmethod
    def load(cls, folder: Location) -> Self:
        if not (folder / TREES_FILE).exists():
            raise InputError(f"{folder} lacks {TREES_FILE}; train the forest again")
        forests = [
            Forest(params["n_trees"], [Node(*node) for node in params["nodes"]])
            for params in (folder / TREES_FILE).read_json()
        ]
        return cls(regressors=forests, **(folder / MODEL_FILE).read_json())


def fit_forest(data: TreeData, settings: ForestSettings) -> ForestModel:
    """Fit each tree on its own bootstrap sample of the full training set."""
    train_stats = data.size("train")
    if not train_stats.n_rows:
        return ForestModel.unfitted(data.features)
    bin_cols = bin_columns(data.features)
    edges = compute_bin_edges(data.examples("train"), data.features, settings.max_bins)
    binned_df = (
        binned_examples(data.source, edges).filter("split = 'train'").drop("split")
    )
    sample_count_cols = [f"drawn{i}" for i in range(settings.trees)]
    with WorkingTable("bootstraps") as table:
        n_partitions = math.ceil(binned_df.count() / CELLS_PER_TASK)
        binned_df = binned_df.repartition(
            n_partitions, *binned_df.columns
        ).sortWithinPartitions(*binned_df.columns)
        blocks_df = table.replace(
            _build_bootstrap_blocks(binned_df, sample_count_cols, settings.seed),
            BLOCKS_PER_FILE,
        )
        forest = grow_forest(
            blocks_df, bin_cols, sample_count_cols, train_stats.mean, settings
        )
    return ForestModel(
        features=data.features,
        start=train_stats.mean,
        rate=1.0,
        regressors=[forest],
        importances=forest.importances(len(bin_cols)),
        label_range=(train_stats.least, train_stats.greatest),
        edges=edges,
    )


def _build_bootstrap_blocks(
    binned_df: DataFrame, sample_count_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add per-tree bootstrap sample counts and serialize each batch into one ``block``.

    As in MLlib, each original row is sampled Poisson(1) times, so a row with weight n gets a
    Poisson(n) count. The sampled counts depend on the input's partitioning and row order.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = None
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            rng = rng or np.random.default_rng([seed % 2**64, batch["part"][0].as_py()])
            counts = rng.poisson(
                batch[WEIGHT_COLUMN].to_numpy()[:, None],
                (len(batch), len(sample_count_cols)),
            )
            counts = counts.astype(
                np.min_scalar_type(-1 - counts.max(initial=2**15 - 1))
            )
            sampled_batch = pa.record_batch(
                [*batch.columns, *counts.T], [*batch.schema.names, *sample_count_cols]
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, sampled_batch.schema, options=options
            ) as writer:
                writer.write(sampled_batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return with_columns(binned_df, part="spark_partition_id()").mapInArrow(
        sample_partition, "block BINARY"
    )

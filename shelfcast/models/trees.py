"""Training data preparation for the tree models, and a base class for MLlib tree ensembles."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import BoostedSettings
from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns
from shelfcast.functions.numeric import double_literal, all_not_null
from shelfcast.models.base import MODEL_FILE, Model
from shelfcast.models.bins import Binner, make_binner_from_bounds
from shelfcast.models.examples import WEIGHT_COLUMN, WeightedExamples
from shelfcast.models.forest_trees import Forest, Node
from shelfcast.session import map_concurrently, estimate_task_count
from shelfcast.sinks.scratch import materialize

# (min, max) cap on group size. Duplicate rows are grouped, and large groups are split to avoid skew.
# Within this range, splitting adds about ``N_SPLIT_CANDIDATES`` groups regardless of the row count.
ROWS_PER_GROUP_RANGE = (256, 65_536)
N_SPLIT_CANDIDATES = 20_000

# Up to this size, sampling a group on demand is faster than materializing its sample counts.
SMALL_GROUP_ROWS = 12

# Each task shuffles a histogram of all open nodes per tree level, regardless of its row count. Its
# memory usage depends only on its number of groups.
MIN_ROWS_PER_TASK = 40_000
MAX_GROUPS_PER_TASK = 500_000

HISTOGRAM_MEGABYTES_PER_TASK = 64

NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SplitStats:
    """Row counts and label statistics for one dataset split."""

    n_rows: int = 0
    mean: float | None = None
    variance: float = 0.0
    least: float | None = None
    greatest: float | None = None
    n_distinct: int = 0


class TreeData:
    """Training data for the tree models, excluding examples with null features."""

    def __init__(self, examples: WeightedExamples) -> None:
        self.source = examples
        self.features = examples.features
        self._rows = examples.rows.filter(all_not_null(self.features))
        mean_expr = f"sum({WEIGHT_COLUMN} * double(label)) / sum({WEIGHT_COLUMN})"
        stats_df = aggregate(
            self._rows,
            ["split"],
            n_rows=f"sum({WEIGHT_COLUMN})",
            mean=mean_expr,
            variance=f"sum({WEIGHT_COLUMN} * pow(label, 2)) / sum({WEIGHT_COLUMN}) - pow({mean_expr}, 2)",
            least="double(min(label))",
            greatest="double(max(label))",
            n_distinct="count(*)",
        )
        self._sizes = {
            split: SplitStats(*stats) for split, *stats in stats_df.collect()
        }
        self._draws: dict[tuple, DataFrame] = {}
        self._drawing = threading.Lock()

    def size(self, split: str) -> SplitStats:
        """Return the statistics for one split."""
        return self._sizes.get(split, SplitStats())

    def examples(self, *splits: str) -> DataFrame:
        """Return the distinct rows of the given splits, with their counts in ``copies``."""
        return self._rows.filter(self._rows["split"].isin(*splits))

    def bundles(self, *splits: str) -> DataFrame:
        """Return the splits as groups of ``copies`` identical rows, each with a ``bundle_id``.

        Partitioning, ordering and ids depend only on the values, so sampling with a given seed is
        deterministic across input layouts and after executor loss.
        """
        n_rows = sum(self.size(split).n_rows for split in splits)
        group_size = min(
            max(n_rows // N_SPLIT_CANDIDATES, ROWS_PER_GROUP_RANGE[0]),
            ROWS_PER_GROUP_RANGE[1],
        )
        n_groups = (
            sum(self.size(split).n_distinct for split in splits) + n_rows // group_size
        )
        min_tasks = estimate_task_count(
            self._rows.sparkSession, n_rows, MIN_ROWS_PER_TASK, max(n_rows, 1)
        )
        n_tasks = max(min_tasks, math.ceil(n_groups / MAX_GROUPS_PER_TASK))
        value_cols = ["split", *self.features, "label"]
        chunked_df = with_columns(
            self.examples(*splits),
            first_copy=f"explode(sequence(0, {WEIGHT_COLUMN} - 1, {group_size}))",
        )
        groups_df = chunked_df.selectExpr(
            *value_cols,
            f"CAST(least({WEIGHT_COLUMN} - first_copy, {group_size}) AS INT) AS {WEIGHT_COLUMN}",
            f"xxhash64({', '.join(value_cols)}, first_copy) AS bundle_id",
        )
        return groups_df.repartition(n_tasks, "bundle_id").sortWithinPartitions(
            "bundle_id", *value_cols
        )

    def drawn(self, seeds: Sequence[int], fraction: float) -> DataFrame:
        """Return the train and validation groups with per-seed sample counts in ``draws``.

        Each train row is sampled independently with probability ``fraction``. All seeds are sampled
        in one pass, and the result is cached for models with the same arguments. Most groups are
        small and get null ``draws``; ``sample_count_sql`` handles both cases.
        """
        cache_key = (*seeds, fraction)
        with self._drawing:
            if cache_key not in self._draws:
                self._draws[cache_key] = materialize(
                    self._draw(seeds, fraction), "draws"
                )
            return self._draws[cache_key]

    def _draw(self, seeds: Sequence[int], fraction: float) -> DataFrame:
        groups_df = self.bundles("train", "validation")
        is_large = f"split = 'train' AND {WEIGHT_COLUMN} > {SMALL_GROUP_ROWS}"
        exploded_df = with_columns(
            groups_df, copy=f"explode(sequence(1, IF({is_large}, {WEIGHT_COLUMN}, 1)))"
        )
        # Sum as doubles: they are exact at these counts and skip the integer overflow check.
        count_exprs = (
            f"int(sum(double({_bernoulli_sample_sql('copy', str(seed), fraction)})))"
            for seed in seeds
        )
        sample_counts = f"IF({is_large}, array({', '.join(count_exprs)}), NULL)"
        counts_df = aggregate(exploded_df, groups_df.columns, draws=sample_counts)
        return counts_df.sortWithinPartitions("bundle_id", *groups_df.columns)


def sample_count_sql(seeds: Sequence[int], seed_index: int, fraction: float) -> str:
    """Build SQL for the sample count of a ``TreeData.drawn`` group under ``seeds[seed_index]``."""
    # Codegen inlines scalar literals but not arrays, so this lets all seeds share the compiled code.
    index_expr, seed_expr = (
        f"array({n}, {n})[{WEIGHT_COLUMN} & 1]" for n in (seed_index, seeds[seed_index])
    )
    copies = range(1, SMALL_GROUP_ROWS + 1)
    terms = (
        f"IF({WEIGHT_COLUMN} < {copy}, 0D, {_bernoulli_sample_sql(str(copy), seed_expr, fraction)})"
        for copy in copies
    )
    return f"IF(split = 'train', coalesce(get(draws, {index_expr}), int({' + '.join(terms)})), 0)"


def _bernoulli_sample_sql(copy_expr: str, seed_expr: str, fraction: float) -> str:
    return f"int(xxhash64(bundle_id, {copy_expr}, {seed_expr}) & {2**32 - 1} < {round(fraction * 2**32)})"


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the given columns into a ``features`` vector, replacing nulls with NaN."""
    feature_cols = (
        F.coalesce(F.col(name).cast("double"), F.lit(math.nan)) for name in features
    )
    return df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def fit_tree(
    df: DataFrame,
    features: Sequence[str],
    n_sampled: int,
    settings: BoostedSettings,
) -> DecisionTreeRegressionModel:
    """Fit a tree to ``residual``, weighted by ``drawn``. Weights count towards the minimum leaf size."""
    min_leaf_fraction = (settings.min_leaf_rows - 0.5) / n_sampled
    can_split = min_leaf_fraction < 0.5
    estimator = DecisionTreeRegressor(
        labelCol="residual",
        weightCol="drawn",
        maxDepth=settings.max_depth if can_split else 0,
        minWeightFractionPerNode=min_leaf_fraction if can_split else 0.0,
        maxBins=settings.max_bins,
        maxMemoryInMB=HISTOGRAM_MEGABYTES_PER_TASK,
        seed=settings.seed,
    )
    return estimator.fit(assemble_features(df.filter("drawn > 0"), features))


def _parse_forest(
    trees: Sequence[DecisionTreeRegressionModel], n_features: int
) -> tuple[Forest, Binner]:
    """Parse the trees into a single node table and a binner built from their split thresholds.

    PySpark only exposes tree nodes as a debug string, in depth-first order and at full precision.
    """
    nodes = [Node(tree_id) for tree_id in range(len(trees))]
    thresholds: list[dict[int, float]] = [{} for _ in range(n_features)]
    for tree_id, tree in enumerate(trees):
        stack = [tree_id]
        for feature, threshold, leaf_value in NODE_PATTERN.findall(tree.toDebugString):
            node, left = nodes[node_id := stack.pop()], len(nodes)
            if leaf_value:
                nodes[node_id] = node._replace(value=float(leaf_value))
            else:
                nodes[node_id] = node._replace(feature=int(feature), left=left)
                thresholds[int(feature)][node_id] = float(threshold)
                nodes += [Node(tree_id, node.depth + 1)] * 2
                stack += [left + 1, left]
        if stack:
            raise ValueError(f"cannot read the nodes of {tree}")
    bounds = [
        np.unique(list(feature_thresholds.values()))
        for feature_thresholds in thresholds
    ]
    for feature_thresholds, feature_bounds in zip(thresholds, bounds, strict=True):
        for node_id, threshold in feature_thresholds.items():
            nodes[node_id] = nodes[node_id]._replace(
                cut=int(feature_bounds.searchsorted(threshold))
            )
    return Forest(len(trees), nodes), make_binner_from_bounds(bounds, "left")


@dataclass(frozen=True)
class TreeModel(Model):
    """An ensemble that predicts ``start`` plus ``rate`` times the sum of its MLlib regressors.

    ``start`` is the mean train label, or None if there were no train rows. The trees are fitted to
    residuals, so a tree with an empty sample contributes nothing. ``importances`` holds each
    feature's share of the reduction in training error.
    """

    regressor_type: ClassVar[type[DecisionTreeRegressionModel]]

    start: float | None
    rate: float
    regressors: Sequence[DecisionTreeRegressionModel]
    importances: Sequence[float]

    @classmethod
    def unfitted(cls, features: Sequence[str]) -> Self:
        """Return a model that always predicts null, for use when the train split is empty."""
        return cls(features, None, 1.0, (), [0.0] * len(features))

    def _predict(self, df: DataFrame, output_col: str) -> DataFrame:
        leaf_sum = F.lit(0.0)
        if self.regressors:
            forest, binner = _parse_forest(self.regressors, len(self.features))
            leaf_sum = forest.leaf_total(self.features, binner)
        raw_prediction = f"{double_literal(self.start)} + {double_literal(self.rate)} * `{output_col}`"
        prediction = f"IF({all_not_null(self.features)}, {raw_prediction}, NULL)"
        return with_columns(
            df.withColumn(output_col, leaf_sum), **{output_col: prediction}
        )

    def save(self, folder: Location) -> None:
        params = {field.name: getattr(self, field.name) for field in fields(self)}
        trees = {
            f"{tree_id:04d}": tree
            for tree_id, tree in enumerate(params.pop("regressors"))
        }
        map_concurrently(
            folder.spark, trees, lambda name: trees[name].save(f"{folder}/trees/{name}")
        )
        (folder / MODEL_FILE).write_json(params)

    @classmethod
    def load(cls, folder: Location) -> Self:
        paths = [f"{folder}/trees/{name}" for name in (folder / "trees").names()]
        regressors = list(
            map_concurrently(folder.spark, paths, cls.regressor_type.load).values()
        )
        return cls(regressors=regressors, **(folder / MODEL_FILE).read_json())

"""Pipeline that transforms daily sales into the train, validation and scoring sets."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    CALENDAR_COLUMNS,
    MODEL_ID_COLUMNS,
    SHOP_ITEM_COLUMNS,
    SHOP_ITEM_KEY,
    REQUEST_COLUMNS,
    TARGET_MEANS,
    feature_row_columns,
    model_feature_columns,
)
from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import InputError
from shelfcast.frames import with_columns, union_all
from shelfcast.operators.encoding import TargetEncoder, with_train_totals
from shelfcast.operators.features import build_feature_rows, filter_outliers
from shelfcast.operators.imputation import ImputationValues, profile_nulls
from shelfcast.operators.lookup import salted_join
from shelfcast.operators.panel import (
    densify_panel,
    build_panel_grid,
    repartition_by_pair,
    estimate_explode_tasks,
)
from shelfcast.operators.reports import weighted_panel
from shelfcast.operators.rollup import monthly_rollup
from shelfcast.operators.sales import Scope
from shelfcast.operators.splits import (
    add_integer_label,
    get_latest_records,
    assign_holdout_month,
    split_by_time,
)
from shelfcast.session import run_concurrently
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.tables import ForecastInputs
from shelfcast.stages import stage


class PreparationPipeline:
    """Preparation stages for one set of inputs, each built lazily and memoized.

    The daily sales are scanned once. Only the rollup, the series and tables with at most one row
    per request are materialized; the dense stages are views that explode the materialized series.

    ``features`` lists the model features that the caller needs. Target encoding and imputation
    are skipped for all other features.
    """

    def __init__(
        self,
        inputs: ForecastInputs,
        config: ForecastConfig = DEFAULT_CONFIG,
        features: Iterable[str] | None = None,
    ) -> None:
        available = model_feature_columns(config.lags)
        requested = set(available if features is None else features)
        if unknown := requested.difference(available):
            raise InputError(
                f"the prepared sets lack the feature(s) {', '.join(sorted(unknown))}"
            )
        self.inputs = inputs
        self.config = config
        self.spark = inputs.sales.sparkSession
        self.features = tuple(name for name in available if name in requested)
        self.fillable = tuple(
            name
            for name in self.features
            if name not in (*SHOP_ITEM_COLUMNS, *CALENDAR_COLUMNS)
        )
        self.mean_names = tuple(name for name in self.features if name in TARGET_MEANS)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        config: ForecastConfig = DEFAULT_CONFIG,
        features: Iterable[str] | None = None,
    ) -> PreparationPipeline:
        """Create a pipeline from the Parquet tables in ``data_dir``."""
        return cls(ForecastInputs.read(spark, data_dir), config, features)

    @stage
    def scope(self) -> Scope:
        """The requested shops and items."""
        return Scope.of(self.inputs.requests, self.inputs.catalog)

    @stage
    def rollup(self) -> DataFrame:
        """The unmaterialized monthly rollup, for callers that read it once."""
        return monthly_rollup(self.inputs.sales, self.scope)

    @property
    def monthly(self) -> DataFrame:
        """The materialized monthly rollup."""
        return self._stored_rollup[0]

    @stage
    def weighted_panel(self) -> DataFrame:
        """The reporting panel, with each shop's empty cells collapsed into one weighted row."""
        return weighted_panel(self.monthly, self.config.calendar)

    @stage
    def panel_series(self) -> DataFrame:
        """One time series per shop-item pair in the panel, including outliers."""
        monthly, n_tasks = self._stored_rollup
        return densify_panel(
            build_panel_grid(monthly), monthly, self.config.calendar, n_tasks
        )

    @stage
    def kept_series(self) -> DataFrame:
        """The unmaterialized outlier-filtered series, for callers that read them once."""
        return filter_outliers(self.panel_series, self.config.bounds)

    @stage
    def series(self) -> DataFrame:
        """The materialized outlier-filtered series, with their training-period totals."""
        return materialize(
            with_train_totals(self.kept_series, self.config.calendar), "series"
        )

    @stage
    def encoder(self) -> TargetEncoder:
        """The target encoder, fitted on the training months."""
        return TargetEncoder.fit(self.series, self.config.calendar, self.mean_names)

    @stage
    def encoded_series(self) -> DataFrame:
        """The series with their shop, item and shop-item target means."""
        return self.encoder.attach_to_series(self.series)

    def split_rows(self, *splits: str) -> DataFrame:
        """Return the target-encoded rows of adjacent time splits, before imputation.

        Only those splits' months are exploded. For a single split, the ``split`` column is a
        literal, so filtering a union of splits prunes the other branches from the query plan.
        """
        calendar = self.config.calendar
        n_tasks = self._stored_rollup[1]
        series = (
            repartition_by_pair(self.encoded_series, n_tasks)
            if n_tasks
            else self.encoded_series
        )
        df = build_feature_rows(series, self.config, only=calendar.months_of(*splits))
        df = split_by_time(df, calendar)
        if len(splits) == 1:
            df = with_columns(df, split=f"'{splits[0]}'")
        return self.encoder.attach_to_rows(df).select("split", *self._encoded_columns)

    @stage
    def encoded(self) -> DataFrame:
        """Target-encoded train and validation rows, before imputation."""
        return self.split_rows("train", "validation")

    @stage
    def latest(self) -> DataFrame:
        """The latest encoded row for each shop-item pair."""
        df = get_latest_records(self.encoded_series, self.config)
        return self.encoder.attach_to_rows(df).select(*self._encoded_columns)

    @stage
    def latest_features(self) -> DataFrame:
        """The latest features for each shop-item pair, to be joined to the requests."""
        latest = self._as_doubles(self.latest)
        return latest.selectExpr(
            *SHOP_ITEM_COLUMNS, *self.fillable, "true AS has_history"
        )

    @stage
    def unfilled_scoring(self) -> DataFrame:
        """One materialized row per request, with null features if its pair has no history."""
        df = self.attach_to_requests(
            self.inputs.requests.select(*REQUEST_COLUMNS), self.latest_features
        )
        return materialize(
            with_columns(df, has_history="has_history IS NOT NULL"), "scoring"
        )

    @stage
    def scoring_fills(self) -> ImputationValues:
        """Shop medians and global means over the requests, without deduplicating pairs."""
        n_rows = self.scope.n_requests
        return ImputationValues.fit(
            self.unfilled_scoring, self.fillable, n_rows, mean_fallback=True
        )

    @stage
    def validation_fills(self) -> ImputationValues:
        """Shop medians for imputing the validation set.

        Only target means can be null here. ``shop_mean`` is skipped because a shop that lacks it
        has no median to impute from.
        """
        candidate_columns = [name for name in self.mean_names if name != "shop_mean"]
        if not candidate_columns:
            return ImputationValues()
        validation = self.split_rows("validation")
        n_rows, columns_with_nulls = profile_nulls(validation, candidate_columns)
        return ImputationValues.fit(
            validation, columns_with_nulls, n_rows, mean_fallback=False
        )

    @stage
    def scoring(self) -> DataFrame:
        """The scoring set: one imputed row per request, assigned to the holdout month."""
        df = assign_holdout_month(
            self.scoring_fills.apply(self.unfilled_scoring), self.config.calendar
        )
        return with_columns(df, split="'scoring'", label="CAST(NULL AS BIGINT)")

    @stage
    def train(self) -> DataFrame:
        """The train set. Target means are fitted on these rows, so it needs no imputation."""
        return self._model_rows(self.split_rows("train"))

    @stage
    def labelled(self) -> DataFrame:
        """The train and validation sets, produced in one pass over the series."""
        return self._model_rows(self.validation_fills.apply(self.encoded))

    @stage
    def validation(self) -> DataFrame:
        """The validation set, with nulls imputed from its own shop medians."""
        return self._model_rows(
            self.validation_fills.apply(self.split_rows("validation"))
        )

    @stage
    def model_inputs(self) -> DataFrame:
        """The union of all three splits, with the same feature columns in the same order."""
        labelled, scoring = run_concurrently(
            self.spark, lambda: self.labelled, lambda: self.scoring
        )
        return union_all([labelled, scoring.select(*labelled.columns)])

    @stage
    def separate_sets(self) -> DataFrame:
        """``model_inputs`` with one union branch per split, for reading one split at a time."""
        validation, scoring = run_concurrently(
            self.spark, lambda: self.validation, lambda: self.scoring
        )
        return union_all([self.train, validation, scoring.select(*validation.columns)])

    def attach_to_requests(
        self, requests: DataFrame, shop_item_df: DataFrame
    ) -> DataFrame:
        """Left-join requests to a shop-item table, salting to handle skew from frequent pairs."""
        n_requests = self.scope.n_requests
        return salted_join(
            requests, shop_item_df, SHOP_ITEM_KEY, "left", "request_id", n_requests
        )

    @stage
    def _stored_rollup(self) -> tuple[DataFrame, int | None]:
        """The materialized rollup and its panel's task count, estimated from write-time metrics."""
        observation = Observation()
        distinct_counts = (
            F.approx_count_distinct(key).alias(key) for key in SHOP_ITEM_COLUMNS
        )
        monthly = materialize(
            self.rollup.observe(observation, *distinct_counts), "monthly"
        )
        n_pairs = math.prod(observation.get.values())
        return monthly, estimate_explode_tasks(
            self.spark, n_pairs, self.config.calendar
        )

    @property
    def _encoded_columns(self) -> tuple[str, ...]:
        return (*feature_row_columns(self.config.lags), *self.mean_names)

    def _as_doubles(self, df: DataFrame) -> DataFrame:
        return with_columns(df, **{name: f"double({name})" for name in self.fillable})

    def _model_rows(self, encoded: DataFrame) -> DataFrame:
        df = with_columns(
            add_integer_label(self._as_doubles(encoded)),
            request_id="CAST(NULL AS BIGINT)",
        )
        return df.select(*dict.fromkeys([*MODEL_ID_COLUMNS, *self.features, "label"]))

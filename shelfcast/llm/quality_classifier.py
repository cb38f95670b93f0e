"""A quality classifier trained on trusted and unlabelled documents, without negative examples.

Texts are scanned once to compute ``text_statistics``. An initial model ranks documents by their
similarity to the trusted set. Its scores on the full corpus give an estimate of the fraction of
good documents, which the final model uses as the class prior to minimise the non-negative risk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.frames import aggregate
from shelfcast.functions.numeric import double_literal
from shelfcast.llm.corpus import bounded_sample, select_texts
from shelfcast.llm.positive_unlabelled import (
    LossFn,
    estimate_prior,
    fit_selection_odds,
    loss_sums,
    minimise_risk,
)
from shelfcast.llm.text_statistics import STATISTIC_NAMES, text_statistics
from shelfcast.llm.workers import map_batches, map_texts, to_utf8_list
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.scratch import materialize

# Maximum number of trusted training rows. Also caps the unlabelled sample used for the warm start.
MAX_SAMPLE_ROWS = 20_000

SCORE_BINS = 200

# Lower bound on the standard deviation used to scale near-constant features.
MIN_STDDEV = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on ``quality_features``."""

    weights: tuple[float, ...]
    """One weight per feature, followed by the intercept."""

    prior: float
    """The estimated fraction of good documents in the corpus."""

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each row of ``quality_features``."""
        return features.selectExpr("doc_id", f"{_score_sql(self.weights)} AS score")


def quality_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and the square roots of the ``text_statistics`` for each input row.

    Null text is treated as empty. Rows with null or duplicate ids are processed like any other.
    """
    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} FLOAT" for name in STATISTIC_NAMES)]
    )
    return materialize(
        map_texts(select_texts(docs), _features, schema), "quality-features"
    )


def fit_quality_model(
    features: DataFrame, trusted_docs: DataFrame, max_sample_rows: int = MAX_SAMPLE_ROWS
) -> QualityModel:
    """Train on rows whose ``doc_id`` is in ``trusted_docs`` as positives and all rows as unlabelled.

    Training uses at most ``max_sample_rows`` trusted rows, sampled by a hash of the id. The
    standard deviations, unlabelled risk and prior are computed over all rows. If there are no
    trusted rows, every document scores 0.5.
    """
    trusted_ids = Lookup.stored(
        trusted_docs.selectExpr("CAST(doc_id AS BIGINT)"), "doc_id"
    )
    trusted_features = trusted_ids.attach(features, "semi", skewed=False)
    positive, unlabelled = (
        _collect_sample(df, max_sample_rows) for df in (trusted_features, features)
    )
    if not len(positive):
        return QualityModel((0.0,) * (len(STATISTIC_NAMES) + 1), prior=0.5)

    stddevs = features.selectExpr(
        *(f"stddev_pop({name})" for name in STATISTIC_NAMES)
    ).first()

    # Standardises a row with a trailing 1, and also maps fitted weights back to the raw scale.
    scaling = np.diag(np.append(1 / np.maximum(list(stddevs), MIN_STDDEV), 1))
    scaling[-1, :-1] = -(positive.mean(axis=0) @ scaling)[:-1]
    positive = positive @ scaling
    unlabelled = unlabelled @ scaling

    def compute_totals(loss_fn: LossFn, weights: np.ndarray) -> np.ndarray:
        return _loss_totals(features, scaling, loss_fn, weights)

    ranking_weights = fit_selection_odds(positive, unlabelled, compute_totals)
    histograms = (
        _score_histogram(df, scaling @ ranking_weights)
        for df in (trusted_features, features)
    )
    prior = estimate_prior(*histograms)
    weights = scaling @ minimise_risk(
        positive, unlabelled, prior, ranking_weights, compute_totals
    )
    return QualityModel(tuple(weights.tolist()), prior)


def _features(batch: pa.RecordBatch) -> dict:
    features = np.sqrt(
        list(map(text_statistics, to_utf8_list(batch["text"]))), dtype=np.float32
    )
    return {
        "doc_id": batch["doc_id"],
        **dict(zip(STATISTIC_NAMES, features.T, strict=True)),
    }


def _collect_sample(features: DataFrame, max_rows: int) -> np.ndarray:
    sample = bounded_sample(features, max_rows).selectExpr(*STATISTIC_NAMES, "1D")
    return np.column_stack(sample.toArrow().columns)


def _loss_totals(
    features: DataFrame, scaling: np.ndarray, loss_fn: LossFn, weights: np.ndarray
) -> np.ndarray:
    """Compute ``loss_sums`` over all rows by aggregating one partial array per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums = loss_sums(loss_fn, np.empty((0, len(weights))), weights)
        for batch in batches:
            rows = np.column_stack([*batch.columns, np.ones(batch.num_rows)])
            sums += loss_sums(loss_fn, rows @ scaling, weights)
        yield {"place": np.arange(len(sums)), "part": sums}

    partial_sums = map_batches(
        features.select(*STATISTIC_NAMES), sum_partition, "place BIGINT, part DOUBLE"
    )
    totals = aggregate(partial_sums, ["place"], total="sum(part)").collect()
    return np.array([total for _, total in sorted(totals)])


def _score_histogram(features: DataFrame, weights: np.ndarray) -> np.ndarray:
    bins = features.selectExpr(
        f"CAST({SCORE_BINS} * {_score_sql(weights)} AS INT) AS bin"
    )
    counts = dict(aggregate(bins, ["bin"], n_rows="count(*)").collect())
    return np.array([counts.get(bin_index, 0) for bin_index in range(SCORE_BINS + 1)])


def _score_sql(weights: tuple[float, ...] | np.ndarray) -> str:
    factors = zip(map(double_literal, weights), (*STATISTIC_NAMES, "1"), strict=True)
    terms = (f"{weight} * {name}" for weight, name in factors)
    return f"(1 / (1 + exp(-({' + '.join(terms)}))))"

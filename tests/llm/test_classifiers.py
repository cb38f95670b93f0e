"""Test the quality and toxicity classifiers for held-out performance and label leakage."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from shelfcast.frames import create_literal_table
from shelfcast.llm import queries
from shelfcast.llm.corpus import bounded_sample
from shelfcast.llm.fitting import sigmoid
from shelfcast.llm.positive_unlabelled import (
    estimate_prior,
    fit_selection_odds,
    minimise_risk,
)
from shelfcast.llm.quality_classifier import fit_quality_model
from shelfcast.llm.text_statistics import STATISTIC_NAMES
from shelfcast.llm.toxicity import TrainingLimits, fit_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_pairs,
    write_corpus,
)
from tests.tables import assert_same_table

CLASSIFIERS = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}

# Synthetic insults used as toxic terms.
INSULTS = ["blorfhead", "snagwit", "quibbling"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(spark, larger_sample_dir, label):
    scores = CLASSIFIERS[label](spark, larger_sample_dir).toPandas()
    assert scores.held_out.equals(scores.doc_id.map(is_held_out))
    rows = scores[scores.held_out].merge(
        pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pandas()
    )
    recalls = (rows.predicted == rows[label]).groupby(rows[label]).mean()
    assert len(recalls) == 2 and recalls.min() > 0.85


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path, label):
    labels = [
        (
            row["doc_id"],
            *(row[name] ^ is_held_out(row["doc_id"]) for name in CLASSIFIERS),
        )
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    ]
    flipped_dir = write_corpus(tmp_path, read_pairs(sample_dir, "documents"), labels)
    assert_same_table(
        *(
            CLASSIFIERS[label](spark, d).select("doc_id", "score")
            for d in (flipped_dir, sample_dir)
        )
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_all_edge_case_rows_with_or_without_labels(
    spark, odd_corpus, tmp_path, label
):
    for data_dir in (odd_corpus, write_corpus(tmp_path, EDGE_CASE_ROWS)):
        rows = CLASSIFIERS[label](spark, data_dir).collect()
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
        assert len({row.score for row in rows if row.doc_id in (3, 7)}) == 1
    assert not any(row.predicted for row in rows)


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_recovers_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)

    def make_features(classes):
        points = rng.normal(size=(len(classes), 3)) + 2.5 * classes[:, None]
        return np.column_stack([points - 2.5, np.ones(len(classes))])

    true_labels = rng.random(8000) < prior
    positive = make_features(np.ones(3000))
    unlabelled = make_features(true_labels)
    selection_weights = fit_selection_odds(positive, unlabelled)
    histograms = (
        np.histogram(sigmoid(x @ selection_weights), 200, (0, 1))[0]
        for x in (positive, unlabelled)
    )
    estimated_prior = estimate_prior(*histograms)
    assert estimated_prior == approx(prior, abs=0.03)
    weights = minimise_risk(positive, unlabelled, estimated_prior, selection_weights)
    assert np.mean((unlabelled @ weights > 0) == true_labels) > 0.97


def test_learns_low_quality_pattern_absent_from_initial_sample(spark):
    ids_df = spark.range(2000).toDF("doc_id")
    sampled_ids = {row.doc_id for row in bounded_sample(ids_df, 400).collect()}
    low_quality_ids = [n for n in range(1700, 2000) if n not in sampled_ids]
    stats = np.random.default_rng(0).normal(1, 0.02, (2000, len(STATISTIC_NAMES)))
    stats[1300:1700, 0] += 1
    stats[low_quality_ids, 1] += 1
    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} FLOAT" for name in STATISTIC_NAMES)]
    )
    features_df = create_literal_table(
        spark, [(n, *row) for n, row in enumerate(stats.tolist())], schema
    )
    features_df, trusted_df = features_df.coalesce(2), ids_df.where("doc_id < 250")

    # The trusted row count is below both sample limits, so the fits differ only in initialization.
    sampled_model, full_model = (
        fit_quality_model(features_df, trusted_df, limit) for limit in (400, 2000)
    )
    scores = [
        sigmoid(stats @ m.weights[:-1] + m.weights[-1])
        for m in (sampled_model, full_model)
    ]
    assert scores[0][low_quality_ids].max() < 0.2 and np.median(scores[0][:1300]) > 0.7
    assert sampled_model.prior == approx(full_model.prior, abs=0.005)
    assert scores[0] == approx(scores[1], abs=0.02)


@pytest.mark.parametrize("limits", [TrainingLimits(), TrainingLimits(200, 50, 600)])
def test_detects_single_toxic_sentence_in_long_document(spark, limits):
    rng = random.Random(0)

    def make_text(n_sentences, insults=()):
        sentences = [generate_text(rng.random(), 8) for _ in range(n_sentences)]
        for insult in insults:
            sentences[rng.randrange(n_sentences)] += f" {insult}"
        return ". ".join(sentences)

    docs = [(n, make_text(10, rng.sample(INSULTS, n % 3 == 0))) for n in range(400)]
    labels_df = create_literal_table(
        spark, [(n, n % 3 == 0) for n in range(400)], "doc_id BIGINT, toxic BOOLEAN"
    )
    model = fit_toxicity_model(make_docs_df(spark, docs), labels_df, limits)

    long_text = f"{make_text(150)}!\nİ say, Snagwit 🎁? {make_text(150)}"
    toxic, clean = sorted(
        model.score(
            make_docs_df(spark, [(1, long_text), (2, make_text(300))])
        ).collect()
    )
    assert toxic.score > 0.5 and clean.score < 0.3 and not clean.offending_sentences
    assert [long_text[s.start : s.end] for s in toxic.offending_sentences] == [
        "İ say, Snagwit 🎁?"
    ]

"""Document- and sentence-level toxicity scoring, trained on document labels only.

A document is a bag of sentences, and is toxic if any sentence is (``noisy_or``). A single toxic
sentence is therefore not diluted by a long clean text, and the model can identify that sentence.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.frames import aggregate, with_columns
from shelfcast.llm.corpus import (
    bounded_sample,
    wrap_with_row_key,
    unwrap_rows,
    select_texts,
)
from shelfcast.llm.fitting import sigmoid
from shelfcast.llm.noisy_or import Bags, fit_noisy_or
from shelfcast.llm.sentence_features import SentenceFeatures, sentence_spans
from shelfcast.llm.workers import (
    to_list_column,
    map_texts,
    ragged_indices,
    prepare_workers,
    text_batches,
)
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.scratch import materialize

THRESHOLD = 0.3

FILTER_BITS = 20

SENTENCE_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
)
SCORES_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start INT, end INT, score DOUBLE>>"
)


@dataclass(frozen=True)
class TrainingLimits:
    """Limits that bound memory use during training. They do not apply to scoring."""

    max_documents: int = 20_000
    """Maximum labelled documents, sampled by a hash of the id. Texts are not truncated."""

    max_features: int = 4096
    """Maximum words and stems, keeping those most strongly associated with toxic documents."""

    max_occurrences: int = 4_000_000
    """Maximum feature occurrences in the sample. Above this, documents are downsampled."""


@dataclass(frozen=True)
class Lexicon:
    """The sorted hashes of the words and stems that a model uses as features."""

    hashes: np.ndarray

    def find(
        self, sentence_features: SentenceFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) matches as two arrays."""
        kind_idx, word_idx = np.nonzero(
            self._filter.take(sentence_features.hashes >> 64 - FILTER_BITS)
        )
        candidates = sentence_features.hashes[kind_idx, word_idx]
        feature_idx = np.searchsorted(self.hashes, candidates)
        is_known = np.append(self.hashes, 0)[feature_idx] == candidates
        pairs = np.unique(
            sentence_features.sentences[word_idx[is_known]] << 32
            | feature_idx[is_known]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    @cached_property
    def _filter(self) -> np.ndarray:
        hash_filter = np.zeros(1 << FILTER_BITS, bool)
        hash_filter[self.hashes >> 64 - FILTER_BITS] = True
        return hash_filter


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per lexicon feature, plus a bias: the log odds of a sentence with no features."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a toxicity ``score`` in [0, 1] and ``offending_sentences`` to each row.

        Each offending sentence has a ``start``, an exclusive ``end`` (in code points) and its own
        ``score``. Sentences that reach ``threshold`` are reported, or the highest-scoring ones if
        only the document reaches it. A text that is null or has no words scores 0. A row's result
        depends only on its text.
        """
        scored = wrap_with_row_key(docs).withColumn(
            "verdict", self._verdict(docs, threshold)
        )
        return unwrap_rows(
            scored, score="verdict.score", offending_sentences="verdict.sentences"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        return unwrap_rows(
            wrap_with_row_key(docs).filter(
                self._verdict(docs, threshold)["score"] < threshold
            )
        )

    def _verdict(self, docs: DataFrame, threshold: float) -> Column:
        prepare_workers(docs.sparkSession)

        @F.arrow_udf(SCORES_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = text_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [self._judge(batch["text"], threshold) for batch in batches]
            )

        return score_texts("text")

    def _judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentence_features = SentenceFeatures.of(texts)
        sentences, features = self.lexicon.find(sentence_features)
        sentences, instances = np.unique(sentences, return_inverse=True)
        bags = Bags(
            features,
            instances,
            sentence_features.texts_of(sentences),
            sentence_features.n_sentences(),
        )
        logits = bags.logits(self.weights, self.bias)
        scores = -np.expm1(-bags.hazards(logits, self.bias))
        probs = sigmoid(logits)

        offending: list[list[tuple]] = [[] for _ in scores]
        for row in np.intersect1d(np.flatnonzero(scores >= threshold), bags.bags):
            bag_slice = slice(*np.searchsorted(bags.bags, [row, row + 1]))
            spans, cutoff = sentence_spans(texts[row].as_py()), min(
                threshold, probs[bag_slice].max()
            )
            indexed_probs = zip(
                sentences[bag_slice] - sentence_features.first_sentences[row],
                probs[bag_slice],
                strict=True,
            )
            offending[row] = [
                (*spans[i], prob) for i, prob in indexed_probs if prob >= cutoff
            ]
        columns = [pa.array(scores), pa.array(offending, pa.list_(SENTENCE_TYPE))]
        return pa.StructArray.from_arrays(columns, ["score", "sentences"])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Label rows containing a null are ignored, and conflicting labels resolve to toxic. Rows that
    share an id are deduplicated with ``max(text)``. No features are learned unless both classes
    are present.
    """
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS BIGINT)", "CAST(toxic AS INT) = 1 AS toxic"
    ).dropna()
    sampled_labels = bounded_sample(
        aggregate(valid_labels, ["doc_id"], toxic="max(toxic)"), limits.max_documents
    )
    sample = Lookup.computed(sampled_labels, "doc_id").attach(
        select_texts(docs), "inner", skewed=False
    )
    sample = materialize(
        aggregate(sample, ["doc_id", "toxic"], text="max(text)"), "labelled-texts"
    )

    hashes, log_ratios, evidence = _select_features(sample, limits.max_features)
    bags, is_toxic = _collect_bags(sample, Lexicon(hashes), limits.max_occurrences)
    weights, bias = fit_noisy_or(bags, is_toxic, log_ratios, evidence)
    return ToxicityModel(Lexicon(hashes[weights > 0]), weights[weights > 0], bias)


def _select_features(sample: DataFrame, max_features: int) -> list[np.ndarray]:
    """Return the top features' hashes, toxic-to-clean log ratios and log-likelihood evidence."""
    counts = map_texts(sample, _count_features, "feature BIGINT, toxic INT, clean INT")
    counts = aggregate(counts, ["feature"], toxic="sum(toxic)", clean="sum(clean)")
    counts = materialize(counts.filter("toxic + clean > 1"), "feature-counts")
    toxic_total, clean_total = aggregate(
        counts, [], toxic="sum(toxic)", clean="sum(clean)"
    ).first()
    if not toxic_total or not clean_total:
        return [np.zeros(0, np.int64)] * 3

    base_rate = f"{toxic_total / (toxic_total + clean_total)!r}D"
    scored = with_columns(
        counts.filter(f"toxic > 1 AND toxic > {base_rate} * (toxic + clean)"),
        evidence=f"""toxic * ln(toxic / (toxic + clean) / {base_rate})
            + coalesce(clean * ln(clean / (toxic + clean) / (1 - {base_rate})), 0)""",
        log_ratio=f"ln((toxic / {base_rate} + 1) / (clean / (1 - {base_rate}) + 1))",
    )
    top_features = scored.orderBy(F.desc("evidence"), "feature").limit(max_features)
    top_features = (
        top_features.select("feature", "log_ratio", "evidence")
        .toArrow()
        .sort_by("feature")
    )
    return [column.to_numpy() for column in top_features.columns]


def _count_features(batch: pa.RecordBatch) -> dict:
    """Compute each feature's document frequency in the batch's toxic and clean texts."""
    sentence_features = SentenceFeatures.of(batch["text"])
    features = pa.array(sentence_features.hashes.ravel()).dictionary_encode()
    row_idx = np.tile(
        sentence_features.texts_of(sentence_features.sentences),
        len(sentence_features.hashes),
    )
    pairs = np.sort(features.indices.to_numpy().astype(np.int64) << 32 | row_idx)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs & 0xFFFFFFFF]
    toxic_counts, clean_counts = (
        np.bincount(pairs[class_mask] >> 32, minlength=len(features.dictionary))
        for class_mask in (is_toxic, ~is_toxic)
    )
    return {
        "feature": features.dictionary,
        "toxic": toxic_counts,
        "clean": clean_counts,
    }


def _collect_bags(
    sample: DataFrame, lexicon: Lexicon, max_occurrences: int
) -> tuple[Bags, np.ndarray]:
    schema = "doc_id BIGINT, toxic BOOLEAN, size INT, sentences ARRAY<INT>, features ARRAY<INT>"
    bag_rows = materialize(
        map_texts(sample, partial(_build_bag_rows, lexicon), schema), "toxicity-bags"
    )
    n_occurrences = (
        aggregate(bag_rows, [], n="coalesce(sum(size(features) + 1), 1)").first().n
    )
    downsampled = bag_rows.filter(
        f"pmod(hash(doc_id), 1000000) < {1e6 * max_occurrences / n_occurrences}"
    )
    table = downsampled.toArrow().sort_by("doc_id")

    sentences, features = (
        table[name].combine_chunks() for name in ("sentences", "features")
    )
    row_idx = ragged_indices(sentences.value_lengths().to_numpy())[0]
    instance_keys, instances = np.unique(
        row_idx << 32 | sentences.flatten().to_numpy(), return_inverse=True
    )
    bags = Bags(
        features.flatten().to_numpy(),
        instances,
        instance_keys >> 32,
        table["size"].to_numpy(),
    )
    return bags, table["toxic"].to_numpy().astype(bool)


def _build_bag_rows(lexicon: Lexicon, batch: pa.RecordBatch) -> dict:
    sentence_features = SentenceFeatures.of(batch["text"])
    sentences, features = lexicon.find(sentence_features)
    offsets = np.append(
        np.searchsorted(sentences, sentence_features.first_sentences), len(sentences)
    )
    return {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "size": sentence_features.n_sentences(),
        "sentences": to_list_column(sentences, offsets),
        "features": to_list_column(features, offsets),
    }

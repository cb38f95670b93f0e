"""Substring deduplication: remove long repeated passages using De Bruijn graph compaction.

Each window of k words (a k-mer) is an edge from its (k - 1)-word prefix to its suffix, and a text
is a walk along these edges. A repeated passage is a path whose edges all occur more than once.

1. Identical windows share a minimizer, so only windows with a duplicate minimizer become edges.
2. Edges are counted, and repeated edges are joined to their successors. A path extends until a
   walk enters or leaves it; only its first edge and its length are stored.
3. Each occurrence of a path's first edge gives a candidate span in a document. Candidates are
   verified against the source text and kept only if another span contains the same words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from shelfcast.frames import aggregate, with_columns
from shelfcast.llm import spans
from shelfcast.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    with_columns_once,
    wrap_with_row_key,
    unwrap_rows,
)
from shelfcast.llm.word_hashes import WordHashes
from shelfcast.llm.workers import (
    to_list_column,
    map_texts,
    sizes_to_offsets,
    ragged_indices,
    to_utf8_list,
)
from shelfcast.operators.lookup import Lookup, shuffle_join
from shelfcast.sinks.scratch import materialize

WINDOW = 35

ROW_KEY_SCHEMA = "id_key BIGINT, text_key BIGINT"

# Identifies a run of candidate windows by its document and the position of its first word.
WALK_KEY = (*ROW_KEY, "first")

# Sentinel for an edge with no successor. It matches no edge and, unlike null, is not a hot key.
NO_NEIGHBOUR_SQL = "~kmer"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (remaining words, space-joined) to each row.

    A word is removed if it is part of ``window`` consecutive words that also occur at another
    position in any text. All occurrences are removed, so duplicate rows lose every window. A null
    text has no words, and a null or duplicate ``doc_id`` does not affect the result.
    """
    repeated_spans = Lookup.computed(find_repeated_spans(docs, window), *ROW_KEY)
    rows = repeated_spans.attach_sparse(wrap_with_row_key(docs), skewed=False)
    rows = with_columns_once(
        rows, words=f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)"
    )
    gaps_sql = """zip_with(array_prepend(ends, 0), array_append(starts, size(words)),
        (first, stop) -> slice(words, first + 1, stop - first))"""
    return unwrap_rows(
        rows,
        n_words="CAST(size(words) AS BIGINT)",
        n_removed=spans.total_length("starts", "ends"),
        kept_text=f"array_join(IF(starts IS NULL, words, flatten({gaps_sql})), ' ')",
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return disjoint word spans (``starts``, ``ends``) per ``ROW_KEY`` with repeated passages."""
    rows = wrap_with_row_key(docs).select(*ROW_KEY, "text")
    candidates = Lookup.computed(_find_candidate_windows(rows, window), *ROW_KEY)
    walks = map_texts(
        candidates.attach_sparse(rows, "inner", skewed=False),
        partial(_build_kmer_walks, window),
        f"{ROW_KEY_SCHEMA}, first INT, kmers ARRAY<BIGINT>, text BINARY",
    )
    walks = materialize(walks, "walks")
    steps = walks.selectExpr("*", "posexplode(kmers) AS (step, kmer)")
    steps = steps.selectExpr(*WALK_KEY, "step", "kmer", "get(kmers, step + 1) AS next")

    paths = Lookup.computed(compact_paths(_find_repeated_edges(steps)), "kmer")
    traversals = with_columns(
        paths.attach_sparse(steps, "inner"), stop=f"step + n_edges + {window - 1}"
    )
    verified_spans = aggregate(
        _verified(traversals, walks), ROW_KEY, found="collect_set(struct(start, end))"
    )
    return with_columns(verified_spans, found=spans.merge_spans("found")).select(
        *ROW_KEY, "found.*"
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``kmer`` and ``n_edges`` of each maximal non-branching repeated path.

    An edge merges with its successor if both are traversed by exactly the same walks. The minimum
    address therefore belongs to the same walk along the whole path, so the difference between the
    endpoint addresses gives the length without iteration, however long the path is.
    """
    successors = edges.selectExpr(
        f"coalesce(next, {NO_NEIGHBOUR_SQL}) AS kmer",
        "n_walks",
        "origin AS exit_origin",
        "address AS exit_address",
    )
    joined = shuffle_join(edges.drop("next"), successors, ["kmer", "n_walks"], "full")
    endpoints = joined.filter("address IS NULL OR exit_address IS NULL").selectExpr(
        "kmer",
        "address IS NULL AS is_last",
        "coalesce(origin, exit_origin) AS origin",
        "coalesce(address, exit_address) AS address",
    )
    last_address_sql = (
        "lead(address) OVER (PARTITION BY origin ORDER BY address, is_last)"
    )
    with_lengths = with_columns(endpoints, n_edges=f"{last_address_sql} - address + 1")
    return with_lengths.filter("NOT is_last").selectExpr("kmer", "CAST(n_edges AS INT)")


def _find_candidate_windows(rows: DataFrame, window: int) -> DataFrame:
    """Return, per ``ROW_KEY``, the ranges of windows whose minimizer is also selected elsewhere."""
    runs = map_texts(
        rows,
        partial(_compute_minimizer_runs, window),
        f"{ROW_KEY_SCHEMA}, minimizer BIGINT, start INT, n_windows INT",
    )
    runs = materialize(runs, "minimizers")
    bounds = aggregate(
        _keep_duplicate_keys(runs, "minimizer"),
        ROW_KEY,
        starts="collect_set(start)",
        ends="collect_set(start + n_windows)",
    )
    return with_columns(
        bounds,
        starts="sort_array(array_except(starts, ends))",
        ends="sort_array(array_except(ends, starts))",
    )


def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return the k-mers that occur more than once, with ``next`` set if the successor is unique.

    An address is a word position plus ``origin``, a base offset hashed from the document's key.
    """
    with_origin = with_columns(
        steps, origin=f"shiftright(xxhash64({', '.join(ROW_KEY)}), 1)"
    )
    edges = aggregate(
        with_columns(with_origin, next=f"coalesce(next, {NO_NEIGHBOUR_SQL})"),
        ["kmer"],
        n_walks="count(*)",
        next="IF(min(next) = max(next), min(next), NULL)",
        origin="min(origin)",
        address="min(origin + first + step)",
    )
    return materialize(edges.filter("n_walks > 1"), "repeated-edges")


def _verified(traversals: DataFrame, walks: DataFrame) -> DataFrame:
    """Return the spans whose source text has the same 128-bit digest as another span."""
    candidates = aggregate(
        traversals, WALK_KEY, found="collect_set(struct(step, stop))"
    )
    candidates = candidates.selectExpr(
        *WALK_KEY, "found.step AS starts", "found.stop AS ends"
    )
    digests = map_texts(
        shuffle_join(walks.drop("kmers"), candidates, WALK_KEY, "inner"),
        _compute_digests,
        f"{ROW_KEY_SCHEMA}, start INT, end INT, high BIGINT, low BIGINT",
    )
    return _keep_duplicate_keys(materialize(digests, "span-digests"), "high", "low")


def _keep_duplicate_keys(materialized: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    counts = aggregate(materialized, keys, n_rows="count(*)")
    duplicate_keys = Lookup.computed(counts.filter("n_rows > 1").drop("n_rows"), *keys)
    return duplicate_keys.attach_sparse(materialized, "semi")


def _compute_minimizer_runs(window: int, batch: pa.RecordBatch) -> dict:
    word_hashes = WordHashes.of(map(bytes.split, to_utf8_list(batch["text"])))
    # Shorter n-grams give fewer runs to count; longer ones give fewer false positives.
    runs = word_hashes.minimizers(window, gram=(window + 1) // 2)
    row_idx, starts = word_hashes.locate(runs.first_windows)
    run_columns = {
        "minimizer": runs.hashes,
        "start": starts,
        "n_windows": runs.n_windows,
    }
    return _take_row_keys(batch, row_idx) | run_columns


def _build_kmer_walks(window: int, batch: pa.RecordBatch) -> dict:
    """Return each candidate range's k-mers and text, so verification need not shuffle the corpus."""
    texts = [text.split() for text in to_utf8_list(batch["text"])]
    word_hashes, (row_idx, starts, ends) = WordHashes.of(texts), _flatten_spans(batch)
    walk_idx, steps = ragged_indices(ends - starts)
    kmers = word_hashes.grams(window)[
        (word_hashes.offsets[row_idx] + starts)[walk_idx] + steps
    ].view(np.int64)
    return _take_row_keys(batch, row_idx) | {
        "first": starts,
        "kmers": to_list_column(kmers, sizes_to_offsets(ends - starts)),
        "text": list(_extract_passages(texts, row_idx, starts, ends + window - 1)),
    }


def _extract_passages(
    texts: list[list[bytes]], *columns: np.ndarray
) -> Iterator[bytes]:
    for row, start, end in zip(*map(np.ndarray.tolist, columns), strict=True):
        yield b" ".join(texts[row][start:end])


def _compute_digests(batch: pa.RecordBatch) -> dict:
    texts = [text.split() for text in to_utf8_list(batch["text"])]
    row_idx, starts, ends = _flatten_spans(batch)
    passages = _extract_passages(texts, row_idx, starts, ends)
    high, low = (
        np.frombuffer(b"".join(map(xxh3_128_digest, passages)), np.int64)
        .reshape(-1, 2)
        .T
    )
    walk_starts = batch["first"].to_numpy()[row_idx]
    span_columns = {"start": walk_starts + starts, "end": walk_starts + ends}
    return _take_row_keys(batch, row_idx) | span_columns | {"high": high, "low": low}


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_idx = ragged_indices(batch["starts"].value_lengths().to_numpy())[0]
    return (
        row_idx,
        batch["starts"].flatten().to_numpy(),
        batch["ends"].flatten().to_numpy(),
    )


def _take_row_keys(batch: pa.RecordBatch, row_idx: np.ndarray) -> dict:
    return {name: batch[name].take(row_idx) for name in ROW_KEY}

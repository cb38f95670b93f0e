"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

``split_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns pieces to sequences,
and ``assemble_sequences`` builds the padded sequences. A document that fits in one context window
is never split.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.errors import InputError
from shelfcast.frames import aggregate, with_columns
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.tokenizing import Vocabulary
from shelfcast.llm.workers import (
    to_binary_column,
    map_texts,
    sizes_to_offsets,
    ragged_indices,
    prepare_workers,
)
from shelfcast.sinks.scratch import materialize

WINDOW = 4096

# Buckets are packed independently, and each leaves about half a window unfilled.
WINDOWS_PER_BUCKET = 4096

LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
]

PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW
) -> DataFrame:
    """Tokenize each document and split it into full windows plus a remainder.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). Every row produces pieces, even if its id
    is null or duplicated. An empty or null text produces one piece containing only the end token.
    """
    return map_texts(
        select_texts(docs), partial(_split_batch, vocabulary, window), PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, windows_per_lot: int = WINDOWS_PER_BUCKET
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. ``length`` must be from 1 to ``window``.

    Pieces are hashed into buckets of about ``windows_per_lot`` windows, which bounds task memory
    regardless of skew. Within a bucket, pieces are placed longest first, each into the best-fitting
    open window. Ties are broken by ``doc_id`` and ``start``. Sequence ids may have gaps.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    n_tokens, n_invalid = aggregate(
        materialized_df,
        [],
        n_tokens="coalesce(sum(length), 0)",
        n_misfits=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {window})",
    ).first()
    if n_invalid:
        raise InputError(f"{n_invalid} pieces do not have from 1 to {window} tokens")
    n_buckets = max(1, math.ceil(n_tokens / (window * windows_per_lot)))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(LONGEST_FIRST)
        window_ids, offsets = pack_best_fit(bucket["length"].to_pylist(), window)
        sequence_ids = bucket["sequence_id"].to_numpy() + n_buckets * np.array(
            window_ids
        )
        packed = bucket.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    prepare_workers(pieces.sparkSession)
    # A bucket's key is its first sequence id. Hash the file row index to spread duplicate rows.
    bucket_expr = f"pmod(xxhash64(doc_id, start, _metadata.row_index), {n_buckets})"
    bucketed_df = with_columns(materialized_df, sequence_id=bucket_expr)
    return bucketed_df.groupBy("sequence_id").applyInArrow(
        pack_bucket, with_columns(bucketed_df, offset="0L").schema
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens``, ``n_padding`` and ``pieces``.

    A sequence is padded to ``window`` tokens unless its length is already a power of two.
    """
    piece_expr = "struct(offset, length, doc_id, start)"
    sequences = aggregate(
        packed_df,
        ["sequence_id"],
        n_tokens="sum(length)",
        pieces=f"array_sort(collect_list({piece_expr}))",
        ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
    )
    padding_df = with_columns(
        sequences, n_padding=f"IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)"
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return with_columns(
        padding_df,
        ids=f"rpad(ids, CAST(4 * (n_tokens + n_padding) AS INT), X'{pad_hex}')",
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Apply best-fit bin packing to ``lengths`` in order and return the window ids and offsets."""
    open_windows, n_windows = OpenWindows(window), 0
    window_ids, offsets = [], []
    for length in lengths:
        if best_fit := open_windows.take_tightest(length):
            window_id, capacity = best_fit
        else:
            window_id = n_windows
            capacity = window
            n_windows = n_windows + 1
        window_ids.append(window_id)
        offsets.append(window - capacity)
        if capacity > length:
            open_windows.put(window_id, capacity - length)
    return window_ids, offsets


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity with a range-maximum segment tree."""

    def __init__(self, window: int) -> None:
        self._n_leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._n_leaves)]

    def put(self, window: int, capacity: int) -> None:
        self._with_room[capacity].append(window)
        self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the window that best fits ``length``. Return its id and remaining capacity, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._n_leaves
        window_id = self._with_room[capacity].pop()
        self._update(capacity)
        return window_id, capacity

    def _update(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def _split_batch(vocabulary: Vocabulary, window: int, batch: pa.RecordBatch) -> dict:
    token_ids, offsets = vocabulary.encode(batch["text"])
    doc_tokens = np.diff(offsets)
    doc_indices, piece_indices = ragged_indices(-(-doc_tokens // window))
    lengths = np.minimum(window, doc_tokens[doc_indices] - piece_indices * window)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": piece_indices * window,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": to_binary_column(token_ids, sizes_to_offsets(lengths)),
    }

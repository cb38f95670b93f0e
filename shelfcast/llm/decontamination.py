"""Detect benchmark passages in training text using winnowing (Schleimer et al., 2003).

In each window of words, the n-gram with the minimum hash is selected as a fingerprint. Identical
windows select the same n-gram, so every shared passage at least one window long shares a
fingerprint. Documents and benchmark items are joined on fingerprint, and each match is extended
word by word in both directions. The extension compares the actual words, so a hash collision
cannot cause a false positive.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfcast.frames import aggregate, with_columns
from shelfcast.llm import spans
from shelfcast.llm.corpus import ROW_KEY, wrap_with_row_key, unwrap_rows
from shelfcast.llm.word_hashes import WordHashes
from shelfcast.llm.workers import map_texts, to_utf8_list
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.scratch import materialize

WINDOW = 10

# Lower-cases A-Z and maps every non-alphanumeric ASCII character to a space.
NORMALISATION_TABLE = bytes(
    (
        code
        if code > 127 or chr(code) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for code in range(256)
).lower()

# A bit filter of the benchmark fingerprints drops nearly all non-matching ones before the join. It
# is capped at 16 MiB; its false positive rate rises as it saturates.
FILTER_BITS_PER_FINGERPRINT = 1024
MAX_FILTER_BITS = 1 << 27

# ``before`` holds the words preceding the n-gram, reversed; ``onward`` starts with the n-gram.
ANCHORS_SCHEMA = """anchors ARRAY<STRUCT<
    window INT, fingerprint BIGINT, position INT, before STRING, onward STRING>>"""


@dataclass(frozen=True)
class Overlap:
    """The overlap between a set of documents and a benchmark."""

    documents: DataFrame
    """One row per input row, with ``ROW_KEY``, ``doc_id`` and ``n_words``."""

    passages: DataFrame
    """``ROW_KEY``, ``item_id`` and the matched word span [``start``, ``end``). Spans may overlap."""


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> Overlap:
    """Find every occurrence of ``window`` consecutive words of an item (``item_id``, ``text``).

    Shorter items must match in full, and items with no words never match. A word is a run of
    letters, digits and non-ASCII characters, with A-Z lower-cased.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING)", "coalesce(text, '') AS text"
    )
    items = map_texts(
        items,
        partial(_extract_item_anchors, window),
        f"item_id STRING, {ANCHORS_SCHEMA}",
    )
    items = items.selectExpr("item_id", "inline(anchors)").selectExpr(
        "window",
        "fingerprint",
        "item_id",
        "before AS item_before",
        "onward AS item_onward",
    )
    item_lookup = Lookup.computed(items.distinct(), "window", "fingerprint")

    windows = [
        row.window for row in item_lookup.table.select("window").distinct().collect()
    ]
    doc_anchors = map_texts(
        wrap_with_row_key(docs).drop("row"),
        partial(
            _extract_document_anchors, windows, _broadcast_bit_filter(item_lookup.table)
        ),
        f"id_key BIGINT, text_key BIGINT, doc_id BIGINT, n_words BIGINT, {ANCHORS_SCHEMA}",
    )
    doc_anchors = materialize(doc_anchors, "anchors")

    matches = item_lookup.attach(
        doc_anchors.selectExpr(*ROW_KEY, "inline(anchors)"), "inner"
    )
    extended = with_columns(
        matches,
        start=f"position - {_common_prefix_length('before', 'item_before')}",
        end=f"position + {_common_prefix_length('onward', 'item_onward')}",
    )
    passages = extended.filter("end - start >= window").select(
        *ROW_KEY, "item_id", "start", "end"
    )
    return Overlap(doc_anchors.drop("anchors"), passages)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and the matched spans for each row.

    The spans are disjoint and run from ``starts`` (inclusive) to ``ends`` (exclusive). ``item_ids``
    are distinct and sorted as strings; an item with a null id counts towards the matches but is not
    listed. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    overlap = find_overlap(docs, benchmark, window)
    matches = aggregate(
        overlap.passages,
        ROW_KEY,
        item_ids="collect_set(item_id)",
        hit="collect_set(struct(start, end))",
    )
    matches = with_columns(matches, hit=spans.merge_spans("hit")).select(
        *ROW_KEY, "item_ids", "hit.*"
    )
    joined = Lookup.computed(matches, *ROW_KEY).attach(overlap.documents, skewed=False)
    return joined.selectExpr(
        "doc_id",
        "n_words",
        f"{spans.total_length('starts', 'ends')} AS n_hit",
        "coalesce(sort_array(item_ids), array()) AS item_ids",
        "coalesce(starts, array()) AS starts",
        "coalesce(ends, array()) AS ends",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the rows for which ``find_overlap`` finds no match."""
    matched_keys = (
        find_overlap(docs, benchmark, window).passages.select(*ROW_KEY).distinct()
    )
    return unwrap_rows(
        Lookup.computed(matched_keys, *ROW_KEY).attach_sparse(
            wrap_with_row_key(docs), "anti", skewed=False
        )
    )


def _common_prefix_length(first: str, second: str) -> str:
    """Return SQL for the common prefix length, in words, of two space-separated strings."""
    word_matches = f"zip_with(split({first}, ' '), split({second}, ' '), (a, b) -> a <=> b AND a != '')"
    return (
        f"CAST(array_position(array_append({word_matches}, false), false) - 1 AS INT)"
    )


def _broadcast_bit_filter(anchors: DataFrame) -> Broadcast:
    target_bits = max(anchors.count(), 1) * FILTER_BITS_PER_FINGERPRINT
    n_bits = min(1 << target_bits.bit_length(), MAX_FILTER_BITS)
    bits = anchors.selectExpr(f"CAST(fingerprint & {n_bits - 1} AS INT) AS bit")
    filter_words = aggregate(
        with_columns(bits, word="bit DIV 64"),
        ["word"],
        bits="bit_or(shiftleft(1L, bit))",
    )
    filter_words = filter_words.toArrow()
    bit_filter = np.zeros(n_bits // 64, np.int64)
    bit_filter[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return anchors.sparkSession.sparkContext.broadcast(bit_filter)


def _extract_item_anchors(window: int, batch: pa.RecordBatch) -> dict:
    texts = _split_normalised_words(batch)
    anchors: list[list[tuple]] = [[] for _ in texts]
    window_sizes = np.array([min(len(words), window) for words in texts])
    for window_size in np.unique(window_sizes[window_sizes > 0]).tolist():
        row_indices = np.flatnonzero(window_sizes == window_size)
        subset = [texts[row] for row in row_indices]
        for text_index, anchor in _generate_anchors(
            subset, WordHashes.of(subset), window_size
        ):
            anchors[row_indices[text_index]].append(anchor)
    return {"item_id": batch["item_id"], "anchors": anchors}


def _extract_document_anchors(
    windows: list[int], bit_filter: Broadcast, batch: pa.RecordBatch
) -> dict:
    texts = _split_normalised_words(batch)
    hashes = WordHashes.of(texts)
    anchors: list[list[tuple]] = [[] for _ in texts]
    for window in windows:
        for text_index, anchor in _generate_anchors(
            texts, hashes, window, bit_filter.value
        ):
            anchors[text_index].append(anchor)
    key_columns = {name: batch[name] for name in (*ROW_KEY, "doc_id")}
    return key_columns | {"n_words": np.diff(hashes.offsets), "anchors": anchors}


def _split_normalised_words(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [
        text.translate(NORMALISATION_TABLE).split()
        for text in to_utf8_list(batch["text"])
    ]


def _generate_anchors(
    texts: list[list[bytes]],
    hashes: WordHashes,
    window: int,
    bit_filter: np.ndarray | None = None,
) -> Iterator[tuple[int, tuple]]:
    """Yield each winnowed fingerprint with the words of all windows that can contain its n-gram."""
    gram_size = window // 2 + 1
    _, _, positions, fingerprints = hashes.minimizers(window, gram_size)
    if bit_filter is not None:
        filter_words = bit_filter[(fingerprints >> 6) & (len(bit_filter) - 1)]
        may_match = (filter_words >> (fingerprints & 63)) & 1 == 1
        positions = positions[may_match]
        fingerprints = fingerprints[may_match]
    row_indices, offsets = hashes.locate(positions)
    for row, offset, fingerprint in zip(
        row_indices.tolist(), offsets.tolist(), fingerprints.tolist()
    ):
        before = texts[row][max(offset - window + gram_size, 0) : offset]
        onward = texts[row][offset : offset + window]
        yield row, (
            window,
            fingerprint,
            offset,
            b" ".join(before[::-1]),
            b" ".join(onward),
        )

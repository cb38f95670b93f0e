"""Detect near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from shelfcast.frames import aggregate, with_columns
from shelfcast.llm.components import connected_components, relabel
from shelfcast.llm.corpus import (
    ROW_KEY,
    wrap_with_row_key,
    unwrap_rows,
    materialize_narrow,
)
from shelfcast.llm.hamming_links import find_hamming_links
from shelfcast.llm.pigeonhole import N_BITS, unpack_bits
from shelfcast.llm.workers import map_texts, to_utf8_list
from shelfcast.operators.lookup import Lookup
from shelfcast.sinks.scratch import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4

# Matches the seed of Spark's built-in xxhash64.
SEED = 42

# Capped so the uint16 bit counters cannot overflow.
MAX_SHINGLES_PER_BATCH = 65_535


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return ``ROW_KEY``, ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` per row.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is
    the minimum ``doc_id`` in the row's connected component, and is null only if all its ids are
    null. Texts with no words have fingerprint 0 and are linked like any other. Identical rows count
    as duplicates.
    """
    members, groups = _assign_groups(docs, shingle_words, max_bits)
    return groups.attach(members).selectExpr(
        *ROW_KEY,
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group_size, 1L) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep exactly one row, with the minimum ``doc_id``, per group of ``near_duplicate_groups``."""
    members, groups = _assign_groups(docs, shingle_words, max_bits)
    keep_flags = aggregate(
        groups.attach(members, "inner"),
        ROW_KEY,
        is_keeper="any(id_key = keeper_id AND text_key = keeper_text)",
        n_rows="count(*)",
    )
    duplicate_lookup = Lookup.computed(
        keep_flags.filter("NOT is_keeper OR n_rows > 1").drop("n_rows"), *ROW_KEY
    )
    flagged = duplicate_lookup.attach_sparse(wrap_with_row_key(docs), skewed=False)
    deduplicated = flagged.filter("is_keeper IS NULL")
    if not duplicate_lookup.table.filter("is_keeper").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("is_keeper").dropDuplicates(list(ROW_KEY))
        )
    return unwrap_rows(deduplicated)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its shingle hashes.

    Only A-Z are lower-cased. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words, strict=False)), repeat(SEED)
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, MAX_SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    bits = np.packbits(2 * bit_counts > n_shingles, bitorder="little")
    return int.from_bytes(bits, "little", signed=True)


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> tuple[DataFrame, Lookup]:
    """Return all rows with their ``group``, and a lookup of the groups with more than one row."""
    fingerprints = map_texts(
        wrap_with_row_key(docs).drop("row"),
        partial(_compute_fingerprints, shingle_words),
        "id_key BIGINT, text_key BIGINT, doc_id BIGINT, fingerprint BIGINT",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = fingerprints.select("fingerprint").distinct()
    distinct = materialize_narrow(
        distinct, "distinct-fingerprints", fingerprints.count()
    )
    components = connected_components(find_hamming_links(distinct, max_bits))

    members = relabel(
        with_columns(fingerprints, group="fingerprint"), "group", components
    )
    groups = aggregate(
        members,
        ["group"],
        component_id="min(doc_id)",
        group_size="count(*)",
        keeper_id="min(id_key)",
        keeper_text="min(struct(id_key, text_key)).text_key",
    )
    return members, Lookup.computed(groups.filter("group_size > 1"), "group")


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> dict:
    fingerprints = [
        simhash(text, shingle_words) for text in to_utf8_list(batch["text"])
    ]
    return {name: batch[name] for name in (*ROW_KEY, "doc_id")} | {
        "fingerprint": fingerprints
    }

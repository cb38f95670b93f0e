"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A store is a directory of two Parquet tables, so it works on any file system and task retries
leave no partial output:

* ``segments``: runs of complete documents, with their ids, lengths and ``pfor`` blocks.
  Each shard is one file, and the files are ordered by ``doc_id``.
* ``shards``: the start offset of each shard in the stream.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.frames import aggregate, with_columns, create_literal_table
from shelfcast.llm import pfor
from shelfcast.llm.corpus import select_texts
from shelfcast.llm.tokenizing import Vocabulary
from shelfcast.llm.workers import (
    to_binary_column,
    map_batches,
    sizes_to_offsets,
    slice_by_size,
    text_batches,
)
from shelfcast.operators.lookup import Lookup

SEGMENT_TOKENS = 65_536

SEGMENTS_SCHEMA = """shard INT, start_in_shard BIGINT, n_tokens BIGINT,
    doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, blocks BINARY"""
SHARDS_SCHEMA = "shard INT, shard_start BIGINT"

# The blocks are already compressed. Small row groups bound reader memory and enable data skipping.
SEGMENT_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def write_token_blocks(
    docs: DataFrame, path: str, vocabulary: Vocabulary, percentile: float = 90
) -> None:
    """Tokenize all texts and write the token ids to a new store at ``path``, sorted by ``doc_id``.

    Every row is written, including duplicates. An empty or null text yields only the
    end-of-document token. Null ``doc_id`` values sort last, and ties are broken by a hash of the
    text. The write is atomic, and raises ``InputError`` if ``path`` already exists.
    """
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(_encode_shard, vocabulary, percentile)
    segments = map_batches(
        with_columns(sorted_docs, shard="spark_partition_id()"), encode, SEGMENTS_SCHEMA
    )

    def write_tables(store: Location) -> None:
        segments.write.options(**SEGMENT_FILE_OPTIONS).parquet(str(store / "segments"))
        _compute_shard_offsets(store).coalesce(1).write.parquet(str(store / "shards"))

    if not Location(docs.sparkSession, path).publish(write_tables):
        raise InputError(f"{path} exists already")


def read_token_blocks(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents that overlap the range ``[start, stop)`` of a store's token stream.

    Returns ``doc_id``, ``start`` (the document's stream offset), ``n_tokens`` and ``ids`` (packed
    as little-endian uint32). Only the blocks containing those documents are decoded.
    """
    shards = Lookup.stored(
        spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards"), "shard"
    )
    segments = shards.attach(
        spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments"), skewed=False
    )
    overlapping = with_columns(segments, start="shard_start + start_in_shard").filter(
        f"start < {stop}L AND start + n_tokens > {start}L"
    )
    decode = partial(_decode_segments, start, stop)
    return map_batches(
        overlapping, decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _encode_shard(
    vocabulary: Vocabulary, percentile: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    tokens_written = 0
    for batch in text_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"])
        lengths = np.diff(offsets)
        for row_slice in slice_by_size(lengths, SEGMENT_TOKENS):
            segment = ids[offsets[row_slice.start] : offsets[row_slice.stop]]
            yield {
                "shard": batch["shard"][:1],
                "start_in_shard": [tokens_written],
                "n_tokens": [len(segment)],
                "doc_ids": [batch["doc_id"][row_slice].to_pylist()],
                "doc_lengths": [lengths[row_slice]],
                "blocks": [pfor.encode(segment, percentile)],
            }
            tokens_written += len(segment)


def _compute_shard_offsets(store: Location) -> DataFrame:
    """Compute the start offset of each shard in the token stream.

    This collects only one count per file, and the driver already holds the list of those files.
    """
    segments = store.spark.read.schema(SEGMENTS_SCHEMA).parquet(str(store / "segments"))
    sizes = dict(
        sorted(aggregate(segments, ["shard"], n_tokens="sum(n_tokens)").collect())
    )
    starts = accumulate(sizes.values(), initial=0)
    return create_literal_table(
        store.spark, zip(sizes, starts, strict=False), SHARDS_SCHEMA
    )


def _decode_segments(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        offsets = sizes_to_offsets(segment["doc_lengths"])
        start_doc = np.searchsorted(segment["start"] + offsets[1:], start, "right")
        stop_doc = max(
            start_doc, np.searchsorted(segment["start"] + offsets[:-1], stop)
        )
        offsets = offsets[start_doc : stop_doc + 1]
        ids = pfor.decode(segment["blocks"], offsets[0], offsets[-1])
        yield {
            "doc_id": segment["doc_ids"][start_doc:stop_doc],
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_column(ids, offsets - offsets[0]),
        }

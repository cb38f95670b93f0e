"""Every token belongs to exactly one piece, and sequences are filled by best-fit bin packing."""

import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.errors import InputError
from shelfcast.frames import create_literal_table
from shelfcast.llm import queries
from shelfcast.llm.packing import (
    PIECES_SCHEMA,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from tests.llm.corpora import read_pairs


def sequence_lengths(packed_df):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    sorted_pieces = packed_df.orderBy("sequence_id", "offset").collect()
    lengths = []
    for _, pieces in groupby(sorted_pieces, lambda piece: piece.sequence_id):
        lengths.append(0)
        for piece in pieces:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    return lengths


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_selects_fullest_bin_with_enough_space(case):
    window, lengths = case
    bin_loads = Counter()
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, window), strict=True
    ):
        best_fit_load = max(
            (n for n in bin_loads.values() if n + length <= window), default=0
        )
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


def test_packing_preserves_all_tokens_with_little_padding(spark, corpus):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = Counter()
    for doc_id, text in read_pairs(corpus, "documents"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1

    packed_df = queries.packed_pieces(spark, corpus)
    assert Counter(tuple(row[:5]) for row in packed_df.collect()) == expected
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 + 2


def test_duplicate_rows_are_distributed_across_packing_groups(spark):
    pieces_df = spark.range(3000).selectExpr(
        "7L AS doc_id", "0L AS start", "4L AS length", "1 AS offset"
    )
    packed_df = pack_pieces(pieces_df, window=16, windows_per_lot=75)
    assert sum(sequence_lengths(packed_df)) == 12_000
    group_counts = packed_df.groupBy(packed_df.sequence_id % 10).count().collect()
    assert (
        len(group_counts) == 10 and max(n_pieces for _, n_pieces in group_counts) < 600
    )


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(InputError, match="from 1 to 8"):
        pack_pieces(
            spark.range(1).selectExpr("id AS doc_id", "id AS start", "9L AS length"), 8
        )


@pytest.mark.parametrize(("last", "padding"), [([8, 9], []), ([7, 8, 9], [99] * 5)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, last, padding):
    docs = [[1] * 7, [2], last]
    rows = [
        (i, 0, len(ids), len(ids), np.array(ids, "<u4").tobytes())
        for i, ids in enumerate(docs)
    ]
    packed_df = pack_pieces(create_literal_table(spark, rows, PIECES_SCHEMA), window=8)
    sequences = sorted(assemble_sequences(packed_df, window=8, pad_id=99).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [1] * 7 + [2],
        last + padding,
    ]

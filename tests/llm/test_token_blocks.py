"""Token IDs match whole-text encoding and round-trip losslessly through the file format."""

import json
import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.errors import InputError
from shelfcast.llm import pfor, queries
from shelfcast.llm.token_blocks import read_token_blocks, write_token_blocks
from shelfcast.llm.tokenizing import PieceEncoder, Vocabulary
from tests.llm.corpora import make_docs_df, generate_text, read_pairs

FRAGMENTS = [
    *" \n\t\r.,!?;:'sé×ß1İΣ日。\x00\x1c\x7f\x85\xa0́ 　",
    "'ll",
    "<|endoftext|>",
]


@cache
def definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_piece_encoding_matches_whole_text_encoding(name):
    encoder = PieceEncoder(definition(name), 50)
    tokenizer = Tokenizer.from_str(definition(name))

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check_encoding()


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    modified_config = json.loads(definition("byte_bpe_50k.json"))
    modified_config["pre_tokenizer"]["add_prefix_space"] = True
    modified_config = json.dumps(modified_config)
    assert_same_ids(
        PieceEncoder(modified_config),
        Tokenizer.from_str(modified_config),
        ["a, b.\nc", "", "d"],
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(1000, 1020), max_size=400),
    st.floats(1, 100),
    st.integers(0, 400),
    st.integers(0, 400),
)
def test_pfor_round_trips_arbitrary_values_and_slices(values, percentile, start, stop):
    values = values * 3
    encoded = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(encoded).tolist() == values
    assert pfor.decode(encoded, start, stop).tolist() == values[start:stop]


def test_outliers_do_not_increase_block_bit_width():
    values = 40_000 + np.arange(128 * 100, dtype=np.uint32) % 16
    values[::32] = 2**31
    assert (
        len(pfor.encode(values))
        < len(values)
        < len(pfor.encode(values, percentile=100)) / 3
    )


def test_decode_rejects_non_pfor_bytes():
    with pytest.raises(ValueError, match="not patched"):
        pfor.decode(bytes(40))


def test_store_contains_every_document_in_order(spark, corpus):
    tokenizer = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in read_pairs(corpus, "documents"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))))

    rows = queries.token_blocks(spark, corpus).orderBy("start").collect()
    actual = [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_range_read_returns_only_overlapping_documents(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = make_docs_df(spark, [(-i, generate_text(i, 30)) for i in range(60)])
    store_path = str(tmp_path / "store")
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", end_id=2)
    write_token_blocks(docs_df, store_path, vocabulary)
    all_rows = sorted(read_token_blocks(spark, store_path).collect())
    assert [row.start for row in all_rows[1:]] == [
        row.start + row.n_tokens for row in all_rows[:-1]
    ]
    range_df = read_token_blocks(
        spark, store_path, all_rows[10].start - 1, all_rows[30].start
    )
    assert sorted(range_df.collect()) == all_rows[9:30]
    with pytest.raises(InputError, match="exists already"):
        write_token_blocks(docs_df, store_path, vocabulary)

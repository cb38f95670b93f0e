"""Test that decontamination detects every shared n-gram and ignores shorter overlaps."""

import random

import pytest

from shelfcast.frames import create_literal_table
from shelfcast.llm import decontamination, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows,
    make_docs_df,
    generate_text,
    read_pairs,
    write_corpus,
)
from tests.tables import collect_sorted_rows


def test_overlap_matches_brute_force(spark, corpus):
    docs = read_pairs(corpus, "documents")
    items = read_pairs(corpus, "benchmark")
    assert_rows(
        queries.benchmark_overlap(spark, corpus),
        brute_force.benchmark_overlap(docs, items),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_repetitive_texts_with_saturated_filter_and_no_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "-", ".\n"]) for _ in range(n_words)
        )

    docs = [(n, make_text(n)) for n in range(120)]
    items = [(n, make_text(n)) for n in range(6, 25)]
    result = queries.benchmark_overlap(
        spark, write_corpus(tmp_path, docs, benchmark=items)
    )
    assert_rows(result, brute_force.benchmark_overlap(docs, items))


def test_drops_ten_word_overlaps_and_keeps_nine_word_overlaps_at_any_offset(spark):
    item_words = generate_text(0, 30).split()
    docs = [
        (
            100 * length + start,
            f"before {' '.join(item_words[start : start + length])} after",
        )
        for length in (9, 10)
        for start in range(21)
    ]
    benchmark_df = create_literal_table(
        spark, [("x", " ".join(item_words))], "item_id STRING, text STRING"
    )
    assert (
        collect_sorted_rows(
            decontamination.drop_contaminated(make_docs_df(spark, docs), benchmark_df)
        )
        == docs[:21]
    )


def test_empty_benchmark_flags_no_documents(spark, tmp_path):
    result = queries.benchmark_overlap(spark, write_corpus(tmp_path, [(1, "a b")]))
    assert collect_sorted_rows(result) == [(1, 2, 0, 0, brute_force.sha256(""), False)]

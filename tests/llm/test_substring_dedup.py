"""Substring deduplication removes exactly the words in repeated windows, for any k-mer graph."""

import random

import pytest

from shelfcast.frames import create_literal_table
from shelfcast.llm import queries
from shelfcast.llm.substring_dedup import compact_paths, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows,
    replace_random_words,
    make_docs_df,
    generate_text,
    read_pairs,
)
from tests.tables import collect_sorted_rows


def assert_matches_brute_force(spark, docs, window):
    result_df = remove_repeated_passages(make_docs_df(spark, docs), window)
    report_df = result_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256)"
    )
    assert_rows(report_df, brute_force.repeated_passages(docs, window))


def test_result_matches_brute_force(spark, corpus):
    expected = brute_force.repeated_passages(read_pairs(corpus, "documents"))
    assert_rows(queries.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize(
    ("alphabet", "window"), [("ab", 11), ("abcdefgh", 4), (range(3000), 1)]
)
def test_handles_graphs_with_many_branches_and_cycles(spark, alphabet, window):
    rng = random.Random(window)
    texts = (rng.choices(alphabet, k=rng.randint(0, 80)) for _ in range(60))
    assert_matches_brute_force(
        spark, [(n, " ".join(map(str, text))) for n, text in enumerate(texts)], window
    )


@pytest.mark.usefixtures("as_if_huge")
def test_handles_many_near_duplicates_and_passages_at_length_threshold(spark):
    text = generate_text(0, 120)
    docs = [(n, replace_random_words(text, n, n % 3)) for n in range(150)]
    docs += [
        (200 + n, f"{generate_text(n + 1, 9)} {generate_text('short', 34)} x{n}")
        for n in range(2)
    ]
    docs += [(300 + n, f"y{n} {generate_text('enough', 35)} z{n}") for n in range(2)]
    assert_matches_brute_force(spark, docs, 35)


def test_compacted_paths_end_where_walks_merge_or_diverge(spark):
    edges_df = create_literal_table(
        spark,
        [
            (1, 2, 2, 0, 10),
            (2, 2, 3, 0, 11),
            (3, 3, 4, 0, 12),
            (4, 3, None, 0, 13),
            (5, 2, 9, 0, 14),
        ],
        "kmer BIGINT, n_walks BIGINT, next BIGINT, origin BIGINT, address BIGINT",
    )
    assert collect_sorted_rows(compact_paths(edges_df)) == [(1, 2), (3, 2), (5, 1)]

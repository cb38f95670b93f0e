"""SimHash clusters equal the connected components of all near-duplicate pairs for any search plan."""

import random
from itertools import product

import numpy as np
import pytest

from shelfcast.frames import create_literal_table
from shelfcast.llm import queries
from shelfcast.llm.components import connected_components, merge_components
from shelfcast.llm.hamming_links import find_hamming_links
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.pigeonhole import SearchPlan, allocate_radii
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows,
    replace_random_words,
    make_docs_df,
    generate_text,
    read_pairs,
)
from tests.tables import collect_sorted_rows


def make_fingerprints_df(spark, fingerprints):
    return create_literal_table(
        spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
    ).coalesce(2)


def expected_components(nodes, links):
    return set(map(frozenset, brute_force.components(nodes, links).values()))


def test_clusters_match_brute_force(spark, corpus):
    expected = brute_force.near_duplicates(read_pairs(corpus, "documents"))
    assert_rows(queries.near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize("max_bits", [0, 4, 7])
def test_hamming_links_preserve_connected_components(spark, max_bits):
    rng, fingerprints = random.Random(max_bits), set()
    for cluster_size in [400, 30, *[3] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(0, 64, 3), rng.randint(0, 5))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    pairs = brute_force.find_hamming_pairs(fingerprints, max_bits)
    links = collect_sorted_rows(
        find_hamming_links(
            make_fingerprints_df(spark, fingerprints), max_bits, block_size=16
        )
    )
    assert expected_components(fingerprints, links) == expected_components(
        fingerprints, pairs
    )
    assert len(links) <= len(pairs) / 2


def test_radii_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).exponential(size=(3, 50, 4)).cumsum(axis=2))
    valid_radii = [
        radii for radii in product(range(-1, 4), repeat=3) if sum(radii) == 4 - 3 + 1
    ]
    for query, radii in enumerate(allocate_radii(costs, max_bits=4)):
        total_costs = [
            sum(c[query, r] for c, r in zip(costs, candidate) if r >= 0)
            for candidate in valid_radii
        ]
        assert tuple(radii) == valid_radii[np.argmin(total_costs)]


def test_correlated_bits_are_grouped_in_one_part_with_minimal_radius(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    fingerprints = [
        (rng.getrandbits(64) & ~correlated_mask | correlated_mask * (n % 2)) - 2**63
        for n in range(20_000)
    ]
    plan = SearchPlan.fit(make_fingerprints_df(spark, fingerprints), max_bits=4)
    assert plan.parts[0].tolist() == list(range(0, 64, 3))
    assert plan.radii(np.array(fingerprints))[:, 0].max() <= 0


@pytest.mark.parametrize("huge", [False, True])
def test_components_handle_long_chain_star_and_incremental_links(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    chain = [(n, n + 1) for n in range(12 if huge else 300)]
    initial_links = [
        *chain,
        *((-1, -n) for n in range(1, 200)),
        (500, 501),
        (501, 500),
        (600, 601),
    ]
    new_links = [(0, 500), (700, 701), (601, 702)]
    components = merge_components(
        connected_components(
            create_literal_table(spark, initial_links, "a BIGINT, b BIGINT")
        ),
        create_literal_table(spark, new_links, "a BIGINT, b BIGINT"),
    )
    assignments = collect_sorted_rows(components.table)
    nodes = {node for link in initial_links + new_links for node in link}
    assert [node for node, _ in assignments] == sorted(nodes)
    assert len({component_id for _, component_id in assignments}) == 4
    assert expected_components(nodes, assignments) == expected_components(
        nodes, initial_links + new_links
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a = generate_text(0, 3000)
    text_b = generate_text(1, 50)
    text_c = generate_text(2, 50)
    docs = [
        (5, replace_random_words(text_a, 1)),
        (4, text_a),
        (4, text_a),
        (None, text_a.replace("ka", "KA")),
    ]
    docs += [(4, text_b), (None, text_c), (None, text_c), (8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, docs))
    assert_rows(deduplicated_df, [(4, text_a), (4, text_b), (None, text_c), (8, None)])

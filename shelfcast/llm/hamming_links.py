"""Build edges connecting all fingerprints within a Hamming distance, without listing all pairs.

Fingerprints with identical bits in one part share a bucket, and each bucket is split into blocks of
bounded size. Query blocks probe the buckets within their radius. Each task compares the joined
blocks and emits only a spanning forest of the matching pairs, so a large cluster of near-duplicates
is distributed over many tasks and produces few edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.frames import aggregate, with_columns, create_literal_table
from shelfcast.llm.corpus import materialize_narrow
from shelfcast.llm.pigeonhole import MAX_RADIUS, SearchPlan
from shelfcast.llm.workers import map_batches, ragged_indices, slice_by_size
from shelfcast.operators.lookup import Lookup

BLOCK_SIZE = 256

MAX_PAIRS_PER_BATCH = 1_000_000

BUCKET_KEY = ("part", "key")


def find_hamming_links(
    fingerprints: DataFrame, max_bits: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``max_bits`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values.
    """
    plan = SearchPlan.fit(fingerprints, max_bits)
    entries = map_batches(
        fingerprints.select("fingerprint"),
        partial(_generate_index_entries, plan),
        "fingerprint BIGINT, part INT, key BIGINT, radius INT",
    )
    entries = materialize_narrow(
        entries, "hamming-entries", plan.n_values * len(plan.parts)
    )
    bucket_sizes = aggregate(
        entries, BUCKET_KEY, n_blocks=f"ceil(count(*) / {block_size})"
    )
    hot_buckets = Lookup.short(bucket_sizes.filter("n_blocks > 1"), *BUCKET_KEY)
    entries = with_columns(
        hot_buckets.attach(entries),
        block="pmod(xxhash64(fingerprint), coalesce(n_blocks, 1))",
    )

    queries = _aggregate_blocks(entries.filter("radius >= 0"), "radius")
    queries_with_masks = _build_flip_masks(fingerprints, plan).attach(
        queries, "inner", skewed=False
    )
    probes = with_columns(
        hot_buckets.attach(with_columns(queries_with_masks, key="key ^ flip")),
        block="explode(sequence(0, coalesce(n_blocks, 1) - 1))",
    )
    # Bits set in every member of one block and in none of the other give a lower bound on distance.
    differing_bits = "(q.in_all & ~e.in_any) | (e.in_all & ~q.in_any)"
    joined = probes.alias("q").join(
        _aggregate_blocks(entries).alias("e").hint("merge"),
        F.expr(f"""q.part = e.part AND q.key = e.key AND q.block = e.block
            AND q.greatest > e.least AND bit_count({differing_bits}) <= {max_bits}"""),
    )
    block_pairs = joined.selectExpr(
        "q.members AS queries", "e.members AS entries"
    ).hint("rebalance")
    return map_batches(
        block_pairs, partial(_verify_candidates, max_bits), "a BIGINT, b BIGINT"
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each node to the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _generate_index_entries(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for part, (mask, radii) in enumerate(
            zip(plan.masks(), plan.radii(fingerprints).T, strict=True)
        ):
            parts = np.full(len(fingerprints), part)
            yield {
                "fingerprint": fingerprints,
                "part": parts,
                "key": fingerprints & mask,
                "radius": radii,
            }


def _aggregate_blocks(entries: DataFrame, *extra_keys: str) -> DataFrame:
    return aggregate(
        entries,
        [*BUCKET_KEY, "block", *extra_keys],
        members="collect_list(fingerprint)",
        least="min(fingerprint)",
        greatest="max(fingerprint)",
        in_all="bit_and(fingerprint)",
        in_any="bit_or(fingerprint)",
    )


def _build_flip_masks(fingerprints: DataFrame, plan: SearchPlan) -> Lookup:
    """Build a lookup of the bit-flip masks for each part and radius.

    The row count depends only on the part widths and is below 50,000.
    """
    rows = [
        (part, radius, flip_mask)
        for part in range(len(plan.parts))
        for radius in range(min(MAX_RADIUS, plan.max_bits) + 1)
        for flip_mask in plan.flips(part, radius)
    ]
    table = create_literal_table(
        fingerprints.sparkSession, rows, "part INT, radius INT, flip BIGINT"
    )
    return Lookup(table, ("part", "radius"), is_small=True)


def _verify_candidates(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        queries = batch["queries"]
        entries = batch["entries"]
        block_indices = ragged_indices(queries.value_lengths().to_numpy())[0]
        n_entries = entries.value_lengths().to_numpy()[block_indices]
        entry_starts = entries.offsets.to_numpy()[block_indices]
        queries = queries.flatten().to_numpy()
        entries = entries.values.to_numpy()
        for chunk in slice_by_size(n_entries, MAX_PAIRS_PER_BATCH):
            query_indices, offsets = ragged_indices(n_entries[chunk])
            a = queries[chunk][query_indices]
            b = entries[entry_starts[chunk][query_indices] + offsets]
            is_match = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits)
            yield dict(zip("ab", to_star_edges(a[is_match], b[is_match]), strict=True))

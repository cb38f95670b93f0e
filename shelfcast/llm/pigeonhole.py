"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m parts and assign each a radius of at least -1. If the radii sum to
d - m + 1, any two values within Hamming distance d are within the radius of at least one part.
Radii are chosen per query to minimise the estimated number of candidates.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.frames import aggregate
from shelfcast.llm.workers import map_batches

N_BITS = 64

MAX_RADIUS = 3

# Parts are split into slices of at most this many bits, each with an exact histogram.
HISTOGRAM_BITS = 11

# One additional key lookup costs about as much as verifying this many candidates.
PROBE_COST = 50


@dataclass(frozen=True)
class SearchPlan:
    """The bit positions of each part and the statistics used to estimate candidate counts."""

    max_bits: int
    n_values: int
    parts: list[np.ndarray]
    shares: list[list[np.ndarray]]
    """Per part and slice: ``[value, distance]`` is the fraction of all values at that distance."""

    @classmethod
    def fit(cls, values: DataFrame, max_bits: int) -> "SearchPlan":
        """Build a plan for a ``fingerprint`` column in two passes, collecting a few thousand counts."""
        moments = _sum_counts(values, _bit_moments, N_BITS * N_BITS + 1)
        n_values = int(moments[-1])
        cooccurrences = moments[:-1].reshape(N_BITS, N_BITS)
        parts = group_bits(
            _correlations(cooccurrences, n_values),
            _choose_part_count(n_values, max_bits),
        )

        slices = [bits for part in parts for bits in _split_part(part)]
        counts = _sum_counts(
            values, partial(_compute_histograms, slices), len(slices) << HISTOGRAM_BITS
        )
        histograms = iter(counts.reshape(len(slices), -1) / max(n_values, 1))
        distributions = [
            [_counts_by_distance(next(histograms)) for _ in _split_part(part)]
            for part in parts
        ]
        return cls(max_bits, n_values, parts, distributions)

    def masks(self) -> list[int]:
        return [_build_bitmask(part) for part in self.parts]

    def flips(self, part_index: int, radius: int) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` bits of a part."""
        subsets_by_size = (
            combinations(self.parts[part_index], size) for size in range(radius + 1)
        )
        return [_build_bitmask(bits) for subsets in subsets_by_size for bits in subsets]

    def radii(self, queries: np.ndarray) -> np.ndarray:
        """Return the radii with the lowest estimated cost, indexed by ``[query, part]``."""
        costs = []
        for part, distributions in zip(self.parts, self.shares, strict=True):
            distance_probs = np.eye(1, MAX_RADIUS + 1)
            for bits, distribution in zip(
                _split_part(part), distributions, strict=True
            ):
                distance_probs = _convolve(
                    distance_probs, distribution[_extract_bits(queries, bits)]
                )
            probes = [
                math.comb(len(part), distance) for distance in range(MAX_RADIUS + 1)
            ]
            costs.append(
                np.cumsum(
                    self.n_values * distance_probs + PROBE_COST * np.array(probes), 1
                )
            )
        return allocate_radii(costs, self.max_bits)


def allocate_radii(costs: list[np.ndarray], max_bits: int) -> np.ndarray:
    """Find minimum-cost radii by dynamic programming over the parts, vectorised across queries.

    ``costs[part][query, radius]`` is the cost of a non-negative radius; a radius of -1 is free.
    Each part uses radius + 1 units, and exactly ``max_bits`` + 1 units must be allocated.
    """
    n_queries, n_units = len(costs[0]), max_bits + 1
    min_costs = np.full((n_queries, n_units + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((min(cost.shape[1], n_units) + 1, *min_costs.shape), np.inf)
        options[0] = min_costs
        for units in range(1, len(options)):
            options[units, :, units:] = min_costs[:, :-units] + cost[:, [units - 1]]
        min_costs = options.min(axis=0)
        choices.append(options.argmin(axis=0))

    remaining_units = np.full(n_queries, n_units)
    radii = []
    for choice in reversed(choices):
        units = choice[np.arange(n_queries), remaining_units]
        remaining_units -= units
        radii.append(units - 1)
    return np.column_stack(radii[::-1])


def group_bits(correlations: np.ndarray, n_parts: int) -> list[np.ndarray]:
    """Greedily group the most correlated bits into parts of nearly equal size.

    This concentrates skew in a few parts, which the affected queries can then skip.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(N_BITS))
    unassigned, parts = list(range(N_BITS)), []
    for size in map(len, np.array_split(unassigned, n_parts)):
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(np.sort(part))
    return parts


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit integers into a ``[value, bit]`` matrix, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, N_BITS)


def _choose_part_count(n_values: int, max_bits: int) -> int:
    """Choose a part count targeting ``log2(n_values)`` bits per part, at two to three units each."""
    count_by_width = round(N_BITS / math.log2(max(n_values, 2)))
    return max(
        math.ceil((max_bits + 1) / 3),
        min(count_by_width, math.ceil((max_bits + 1) / 2)),
    )


def _sum_counts(values: DataFrame, count_fn: Callable, n_cells: int) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum its ``n_cells`` counts elementwise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = (count_fn(batch["fingerprint"].to_numpy()) for batch in batches)
        total = sum(counts, np.zeros(n_cells, np.int64))
        yield {"cell": np.flatnonzero(total), "n": total[total != 0]}

    partial_sums = map_batches(
        values.select("fingerprint"), sum_partition, "cell BIGINT, n BIGINT"
    )
    cells = aggregate(partial_sums, ["cell"], n="sum(n)").toArrow()
    total = np.zeros(n_cells, np.int64)
    total[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return total


def _bit_moments(values: np.ndarray) -> np.ndarray:
    bits = unpack_bits(values).astype(float)
    return np.append((bits.T @ bits).ravel(), len(values)).astype(np.int64)


def _correlations(cooccurrences: np.ndarray, n_values: int) -> np.ndarray:
    joint_probs = cooccurrences / max(n_values, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return covariances / np.outer(stddevs, stddevs)


def _compute_histograms(slices: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    counts = (
        np.bincount(_extract_bits(values, bits), minlength=1 << HISTOGRAM_BITS)
        for bits in slices
    )
    return np.concatenate(list(counts))


def _counts_by_distance(histogram: np.ndarray) -> np.ndarray:
    values = np.arange(len(histogram))
    masks_by_distance = (
        values[np.bitwise_count(values) == distance]
        for distance in range(MAX_RADIUS + 1)
    )
    return np.column_stack(
        [histogram[values[:, None] ^ masks].sum(axis=1) for masks in masks_by_distance]
    )


def _convolve(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the distribution of the sum of two independent distances, row by row."""
    joint_probs = (
        first[:, : total + 1] * second[:, total::-1] for total in range(MAX_RADIUS + 1)
    )
    return np.column_stack([probs.sum(axis=1) for probs in joint_probs])


def _split_part(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / HISTOGRAM_BITS))


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((values[:, None] >> bits) & 1) @ (1 << np.arange(len(bits)))


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    unsigned = sum(1 << int(bit) for bit in bits)
    return unsigned - (unsigned >> 63 << 64)

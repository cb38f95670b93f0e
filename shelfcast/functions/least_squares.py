"""Least squares regression from a Gram matrix.

Spark sums the pairwise products of (1, features..., label) in one pass with partial aggregation.
The remaining linear system has one row per feature, regardless of the data size.
"""

from collections.abc import Sequence

import numpy as np

# Correlation matrix eigenvalues below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-11


def product_sums(columns: Sequence[str], weight: str = "1D") -> str:
    """Build an aggregate that returns the upper triangle of the Gram matrix as a flat array."""
    terms = ["1D", *columns]
    products = (
        f"{weight} * {a} * {b}" for row, a in enumerate(terms) for b in terms[row:]
    )
    return f"array({', '.join(f'sum({product})' for product in products)})"


def solve_least_squares(
    sums: Sequence[float], ranges: Sequence[float], scaled: bool
) -> np.ndarray:
    """Return the intercept, then the coefficients, given ``product_sums`` and each column's range.

    A rank-deficient system yields the minimum-norm solution, measured on min-max scaled features
    if ``scaled`` and in the original units otherwise. A constant feature has coefficient 0.
    """
    ranges, label_range = np.asarray(ranges[:-1], dtype=float), ranges[-1]
    gram = np.zeros((len(ranges) + 2,) * 2)
    gram[np.triu_indices_from(gram)] = sums
    gram += np.triu(gram, 1).T
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)

    coefficients = np.zeros(len(ranges))
    nonconstant = np.flatnonzero((ranges > 0) & (np.diag(covariance)[:-1] > 0))
    if nonconstant.size and label_range > 0:
        stddevs = np.sqrt(np.diag(covariance)[nonconstant])
        correlation = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
            stddevs, stddevs
        )
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        eigenvectors = eigenvectors / stddevs[:, None]
        is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
        basis = eigenvectors[:, is_nonzero]
        null_basis = eigenvectors[:, ~is_nonzero]
        solution = basis @ (
            basis.T @ covariance[nonconstant, -1] / eigenvalues[is_nonzero]
        )
        scales = ranges[nonconstant] if scaled else np.ones(nonconstant.size)
        null_coefs = np.linalg.lstsq(
            null_basis * scales[:, None], solution * scales, rcond=None
        )[0]
        coefficients[nonconstant] = solution - null_basis @ null_coefs
    return np.concatenate([[means[-1] - coefficients @ means[:-1]], coefficients])

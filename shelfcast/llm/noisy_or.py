"""Noisy-OR model for multiple-instance learning: a bag is positive if any of its instances is.

An instance is positive with probability ``sigmoid(bias + sum of its feature weights)``. A bag is
positive with probability ``1 - prod(1 - p)`` over its instance probabilities ``p``.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np

from shelfcast.llm.fitting import minimise_with_adam, sigmoid, softplus

STEPS = 200
LEARNING_RATE = 0.3
INITIAL_BIAS = -8.0

# L1 penalty on the weights. In the second pass it is inversely proportional to the feature's
# squared evidence, which prunes spurious features but keeps redundant, well-supported ones.
FIRST_PENALTY = 0.5
SECOND_PENALTY_RANGE = (0.03, 0.3)
CHANCE_EVIDENCE = 4.0

# Fraction of the instances in positive bags that is masked at each step. Without dropout, a bag's
# strongest instance would explain its label and the model would learn nothing from the others.
DROPOUT = 0.5


@dataclass(frozen=True)
class Bags:
    """Sparse representation of bags. Only instances with at least one feature are stored."""

    features: np.ndarray
    instances: np.ndarray
    """The stored instance index for each entry of ``features``."""

    bags: np.ndarray
    """The bag index for each stored instance."""

    sizes: np.ndarray
    """The number of instances in each bag, including those without features."""

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the log odds of each stored instance."""
        return bias + np.bincount(
            self.instances, weights[self.features], len(self.bags)
        )

    def hazards(self, logits: np.ndarray, bias: float) -> np.ndarray:
        """Return ``-log P(no instance is positive)`` for each bag."""
        excess = np.bincount(
            self.bags, softplus(logits) - softplus(bias), len(self.sizes)
        )
        return excess + self.sizes * softplus(bias)


def fit_noisy_or(
    bags: Bags, labels: np.ndarray, initial_weights: np.ndarray, evidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to the bag ``labels`` by penalised maximum likelihood.

    ``initial_weights`` and ``evidence`` hold each feature's initial weight and log likelihood ratio.

    When dropout masks every positive instance in a bag, the bias and spurious weights grow to
    compensate, and would accumulate over a large negative bag. A second pass corrects each positive
    bag for the probability of such masking, estimated starting from the first pass's weights.
    """
    rng = np.random.default_rng(0)
    adaptive_penalties = (CHANCE_EVIDENCE / np.maximum(evidence, 1)) ** 2
    penalties = (FIRST_PENALTY, np.clip(adaptive_penalties, *SECOND_PENALTY_RANGE))
    n_featureless = bags.sizes - np.bincount(bags.bags, minlength=len(labels))

    def compute_gradient(parameters: np.ndarray, is_second_pass: bool) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        keep_mask = ~labels[bags.bags] | (rng.random(len(bags.bags)) >= DROPOUT)
        all_logits = bags.logits(weights, bias)
        logits = np.where(keep_mask, all_logits, bias)
        hazards = bags.hazards(logits, bias)
        if is_second_pass:
            n_positive = np.bincount(bags.bags, sigmoid(all_logits), len(labels))
            hazards += np.minimum(n_positive, 1) * DROPOUT**n_positive

        hazard_grad = np.where(labels, -1 / np.expm1(np.clip(hazards, 1e-12, 50)), 1)
        logit_grad = hazard_grad[bags.bags] * sigmoid(logits)
        weight_grad = np.bincount(
            bags.features, (logit_grad * keep_mask)[bags.instances], len(weights)
        )
        bias_grad = logit_grad.sum() + hazard_grad @ n_featureless * sigmoid(bias)
        return np.append(weight_grad + penalties[is_second_pass], bias_grad)

    fitted = np.append(initial_weights, INITIAL_BIAS)
    lower_bounds = np.append(np.zeros(len(initial_weights)), -np.inf)
    for is_second_pass in (False, True):
        gradient_fn = partial(compute_gradient, is_second_pass=is_second_pass)
        fitted = minimise_with_adam(
            gradient_fn, fitted, STEPS, LEARNING_RATE, lower_bounds
        )
    return fitted[:-1], float(fitted[-1])

"""Positive-unlabelled (PU) learning for a linear classifier."""

import math
from collections.abc import Callable

import numpy as np

from shelfcast.llm.fitting import minimise_with_adam, sigmoid, softplus

STEPS = 400
LEARNING_RATE = 0.05

# L2 penalty (precision of a normal prior on the weights), divided by the number of positives.
PENALTY = 3.0

# Failure probability of the confidence bound used to estimate the class prior.
BOUND_FAILURE_PROBABILITY = 0.1

# Refinement stops when the predicted gain from another pass over the unlabelled rows is below this.
MIN_IMPROVEMENT = 1e-7
MIN_DAMPING = 1e-3

# Maps logits to losses and their first and second derivatives.
LossFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Maps a loss function and weights to the ``loss_sums`` of all unlabelled rows.
LossTotalsFn = Callable[[LossFn, np.ndarray], np.ndarray]

# Maps weights, the mean unlabelled loss and its gradient to the risk and its gradient.
RiskFn = Callable[[np.ndarray, float, np.ndarray], tuple[float, np.ndarray]]


def loss_sums(loss_fn: LossFn, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count and the summed loss, gradient and Hessian as one flat array."""
    losses, derivatives, second_derivatives = loss_fn(rows @ weights)
    hessian = (rows.T * second_derivatives) @ rows
    return np.concatenate(
        [[len(rows), losses.sum()], derivatives @ rows, hessian.ravel()]
    )


def fit_selection_odds(
    positive: np.ndarray, unlabelled: np.ndarray, totals_fn: LossTotalsFn | None = None
) -> np.ndarray:
    """Fit logistic regression weights that separate positive rows from unlabelled rows.

    The weights rank rows in the same order as a positive-versus-negative classifier.
    If ``totals_fn`` is given, ``unlabelled`` is a sample used only to warm-start the fit.
    """

    def compute_risk(
        weights: np.ndarray, unlabelled_loss: float, unlabelled_grad: np.ndarray
    ) -> tuple:
        positive_loss, positive_grad = _mean_loss(_logistic_loss, positive, -weights)
        l2_grad = PENALTY * weights / len(positive)
        return (
            unlabelled_loss + positive_loss + l2_grad @ weights / 2,
            unlabelled_grad - positive_grad + l2_grad,
        )

    return _minimise(
        compute_risk, _logistic_loss, unlabelled, totals_fn, np.zeros(positive.shape[1])
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from two ascending score histograms.

    Above a threshold that no negative reaches, this equals the ratio of the unlabelled to the
    positive tail probability. The threshold with the lowest upper confidence bound is used
    (Garg et al., 2021).
    """
    n_positive = positive_counts.sum()
    n_unlabelled = unlabelled_counts.sum()
    positive_tail = np.cumsum(positive_counts[::-1]) / n_positive
    unlabelled_tail = np.cumsum(unlabelled_counts[::-1]) / n_unlabelled
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    margin = math.sqrt(math.log(4 / BOUND_FAILURE_PROBABILITY) / 2) * (
        n_positive**-0.5 + n_unlabelled**-0.5
    )
    best = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best] / positive_tail[best], 1.0))


def minimise_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
    totals_fn: LossTotalsFn | None = None,
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk with sigmoid loss (Kiryo et al., 2017).

    The loss on negatives is estimated as the unlabelled loss minus ``prior`` times the loss on
    positives. It only drops below zero through overfitting, so it is clamped at zero.
    See ``fit_selection_odds`` for ``totals_fn``.
    """

    def compute_risk(
        weights: np.ndarray, unlabelled_loss: float, unlabelled_grad: np.ndarray
    ) -> tuple:
        positive_loss, positive_grad = _mean_loss(_sigmoid_loss, positive, weights)
        l2_grad = PENALTY * weights / len(positive)
        negative_loss = max(unlabelled_loss - prior * positive_loss, 0)
        grad = l2_grad - prior * positive_grad
        if negative_loss:
            grad += unlabelled_grad - prior * positive_grad
        return prior * (1 - positive_loss) + negative_loss + l2_grad @ weights / 2, grad

    return _minimise(
        compute_risk, _sigmoid_loss, unlabelled, totals_fn, initial_weights
    )


def _minimise(
    risk_fn: RiskFn,
    loss_fn: LossFn,
    sample: np.ndarray,
    totals_fn: LossTotalsFn | None,
    initial_weights: np.ndarray,
) -> np.ndarray:
    weights = minimise_with_adam(
        lambda w: risk_fn(w, *_mean_loss(loss_fn, sample, w))[1],
        initial_weights,
        STEPS,
        LEARNING_RATE,
    )
    return (
        weights if totals_fn is None else _refine(risk_fn, loss_fn, totals_fn, weights)
    )


def _refine(
    risk_fn: RiskFn, loss_fn: LossFn, totals_fn: LossTotalsFn, weights: np.ndarray
) -> np.ndarray:
    """Minimise the risk over all unlabelled rows in a small number of passes.

    Each pass builds a second-order approximation of their loss and minimises the resulting
    surrogate risk. The step is accepted if the next pass confirms that the true risk decreased;
    otherwise the damping is increased.
    """

    def build_surrogate(
        centre: np.ndarray,
    ) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
        sums = totals_fn(loss_fn, centre)
        n_weights = len(centre)
        (loss,), grad, hessian = np.split(sums[1:] / sums[0], [1, 1 + n_weights])

        def approximate_risk(w: np.ndarray) -> tuple[float, np.ndarray]:
            grad_delta = hessian.reshape(n_weights, n_weights) @ (w - centre)
            return risk_fn(
                w, loss + (grad + grad_delta / 2) @ (w - centre), grad + grad_delta
            )

        return approximate_risk

    def compute_damped_gradient(w: np.ndarray) -> np.ndarray:
        return surrogate(w)[1] + damping * (w - weights)

    surrogate, damping = build_surrogate(weights), MIN_DAMPING
    while True:
        trial = minimise_with_adam(
            compute_damped_gradient, weights, STEPS, LEARNING_RATE
        )
        current_risk = surrogate(weights)[0]
        predicted_reduction = current_risk - surrogate(trial)[0]
        if not predicted_reduction >= MIN_IMPROVEMENT:
            return weights
        trial_surrogate = build_surrogate(trial)
        if current_risk - trial_surrogate(trial)[0] > predicted_reduction / 10:
            weights, surrogate, damping = trial, trial_surrogate, damping / 4
        else:
            damping = max(8 * damping, MIN_DAMPING)


def _mean_loss(
    loss_fn: LossFn, rows: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    losses, derivatives, _ = loss_fn(rows @ weights)
    return losses.mean(), derivatives @ rows / len(rows)


def _logistic_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(logits)
    return softplus(logits), scores, scores * (1 - scores)


def _sigmoid_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(logits)
    derivatives = scores * (1 - scores)
    return scores, derivatives, derivatives * (1 - 2 * scores)

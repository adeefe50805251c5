"""Lasso logistic regression on a small table of aggregated counts.

Rules overlap heavily, so their weights take thousands of iterations to converge. On aggregated counts an
iteration is two small matrix products, whereas on the raw examples it would be a Spark job.
"""

from typing import NamedTuple

import numpy as np

# The fit has converged when no component of the penalized loss gradient exceeds this in magnitude.
TOLERANCE = 1e-6


class LassoFit(NamedTuple):
    """A fitted model with log odds ``intercept + features @ weights``. ``has_settled`` is true if it converged."""

    intercept: float
    weights: np.ndarray
    has_settled: bool


def fit_lasso(
    features: np.ndarray,
    positive_counts: np.ndarray,
    counts: np.ndarray,
    penalty: float,
    max_steps: int,
) -> LassoFit:
    """Minimize the mean logistic loss plus ``penalty`` times the L1 norm of the weights.

    Each row of ``features`` represents ``counts`` examples, of which ``positive_counts`` have label 1. Uses
    accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with gradient-based adaptive restart
    (O'Donoghue and Candes, 2015). The intercept is not penalized, and identical features get equal weights.
    """
    sample_weights = counts / counts.sum()
    positive_rates = positive_counts / counts
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(features)), features - means])
    penalties = np.append(0, np.full(len(means), penalty))
    # The second derivative of the logistic loss is at most 1/4.
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]

    solution = lookahead = np.zeros(len(penalties))
    steps_since_restart, converged = 0, False
    for _ in range(max_steps):
        predicted = (1 + np.tanh(design @ lookahead / 2)) / 2
        unthresholded = (
            lookahead
            - step_size * (sample_weights * (predicted - positive_rates)) @ design
        )
        previous = solution
        solution = np.sign(unthresholded) * (
            np.abs(unthresholded) - step_size * penalties
        ).clip(min=0)
        if converged := bool(
            np.abs(solution - lookahead).max() <= step_size * TOLERANCE
        ):
            break
        steps_since_restart = (
            0
            if (lookahead - solution) @ (solution - previous) > 0
            else steps_since_restart + 1
        )
        lookahead = solution + steps_since_restart / (steps_since_restart + 3) * (
            solution - previous
        )
    return LassoFit(float(solution[0] - means @ solution[1:]), solution[1:], converged)

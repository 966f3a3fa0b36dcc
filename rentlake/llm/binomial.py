"""Exact binomial tail probabilities and confidence bounds."""

import math

from rentlake.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return P(X <= successes) for X ~ Binomial(trials, p)."""
    if successes < 0:
        return 0.0
    if successes >= trials or p <= 0:
        return 1.0
    if p >= 1:
        return 0.0
    if successes > trials * p:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - p)
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    term = math.exp(
        log_comb + successes * math.log(p) + (trials - successes) * math.log1p(-p)
    )
    total = 0.0
    # Terms decrease monotonically below the mean, so stop once they no longer change the sum.
    while total + term > total:
        total += term
        term *= successes * (1 - p) / ((trials - successes + 1) * p)
        successes -= 1
    return total


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success rate at confidence level `1 - alpha`."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high

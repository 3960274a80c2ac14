"""Exact binomial tail probabilities and confidence bounds, as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTIONS = 40


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)``, using Stirling's series above 20 (truncation error below 1e-12)."""
    x = n.cast("double")
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling_approx = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + correction
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling_approx)


def lower_tail(k: Column, n: Column, p: Column) -> Column:
    """Return the probability of at most ``k`` successes in ``n`` trials, for ``k / n <= p < 1``.

    Sums the terms at and below ``k``. Terms more than twelve standard deviations further out are
    negligible in double precision, so the cost is O(sqrt(k)).
    """
    log_binom_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_binom_coeff + k * F.log(p) + (n - k) * F.log1p(-p))
    start = F.greatest(k - 50 - F.ceil(12 * F.sqrt(k)), F.lit(0))
    return pmf_at_k * F.aggregate(
        F.sequence(start, k),
        F.lit(0.0),
        lambda acc, j: 1 + acc * j * (1 - p) / ((n - j + 1) * p),
    )


def upper_bound(k: Column, n: Column, alpha: Column) -> Column:
    """Return the one-sided Clopper-Pearson upper bound at confidence level ``1 - alpha``.

    ``alpha`` must be below 0.5. The bound is found by bisection and rounded up.
    """

    def bisect_step(bound: Column, step: Column) -> Column:
        midpoint = bound - (1 - k / n) / F.pow(2, step)
        return F.when(lower_tail(k, n, midpoint) <= alpha, midpoint).otherwise(bound)

    steps = F.sequence(F.lit(1), F.lit(_BISECTIONS))
    return F.when(k < n, F.aggregate(steps, F.lit(1.0), bisect_step)).otherwise(1.0)

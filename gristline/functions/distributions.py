"""Tail probabilities and quantiles, intended for test statistics that are already aggregated to a few rows."""

import bisect
import itertools
import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gristline.functions.literals import ColumnOrName

# Outcomes whose probabilities differ by less than this factor count as equally likely.
LIKELIHOOD_TOLERANCE_FACTOR = 1 + 1e-7
_TINY = 1e-300


def beta_cdf(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction (DLMF 8.17.22)."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _lower_beta_tail(1 - x, b, a)
    return _lower_beta_tail(x, a, b)


def _lower_beta_tail(x: float, a: float, b: float) -> float:
    fraction = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for step in itertools.count(1):
        m = step // 2
        factor = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = factor * x / ((a + step - 1) * (a + step))
        numerator_ratio = (1 + term / numerator_ratio) or _TINY
        denominator_ratio = 1 / ((1 + term * denominator_ratio) or _TINY)
        fraction *= numerator_ratio * denominator_ratio
        if not abs(numerator_ratio * denominator_ratio - 1) > 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)


def _beta_quantile(q: float, a: float, b: float) -> float:
    low, high = 0.0, 1.0
    while high - low > 1e-14 * high:
        mid = (low + high) / 2
        low, high = (mid, high) if beta_cdf(mid, a, b) < q else (low, mid)
    return (low + high) / 2


def _binomial_cdf(k: int, n: int, rate: float) -> float:
    return beta_cdf(1 - rate, n - k, k + 1) if 0 <= k < n else float(k >= n)


def _two_sided_binomial(k: int, n: int, rate: float) -> float:
    def log_likelihood(count: int) -> float:
        return (
            count * math.log(rate / (1 - rate))
            - math.lgamma(count + 1)
            - math.lgamma(n - count + 1)
        )

    # The PMF is monotonic on each side of the mode, so binary search finds each tail's cutoff.
    mode = min(int((n + 1) * rate), n)
    threshold = log_likelihood(k) + math.log(LIKELIHOOD_TOLERANCE_FACTOR)
    n_low = bisect.bisect_right(range(mode + 1), threshold, key=log_likelihood)
    n_high = bisect.bisect_right(range(n, mode, -1), threshold, key=log_likelihood)
    return min(
        1.0, _binomial_cdf(n_low - 1, n, rate) + _binomial_cdf(n_high - 1, n, 1 - rate)
    )


def _apply_as_udf(function: Callable[..., float], *arguments: ColumnOrName) -> Column:
    @arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [None if None in row else function(*row) for row in rows], pa.float64()
        )

    return probability(*arguments)


def normal_upper_tail(z: ColumnOrName) -> Column:
    """Return P(Z > z) for a standard normal Z."""
    return _apply_as_udf(lambda value: math.erfc(value / math.sqrt(2)) / 2, z)


def t_two_sided(t: ColumnOrName, df: ColumnOrName) -> Column:
    """Return P(|T| > |t|) under Student's t-distribution with `df` degrees of freedom."""
    return _apply_as_udf(
        lambda value, dof: beta_cdf(dof / (dof + value * value), dof / 2, 0.5), t, df
    )


def f_upper_tail(
    f: ColumnOrName, df_between: ColumnOrName, df_within: ColumnOrName
) -> Column:
    """Return P(F > f) under the F-distribution."""
    return _apply_as_udf(
        lambda x, d1, d2: beta_cdf(d2 / (d2 + d1 * x), d2 / 2, d1 / 2),
        f,
        df_between,
        df_within,
    )


def binomial_lower_tail(k: ColumnOrName, n: ColumnOrName, rate: float) -> Column:
    """Return the probability of at most k successes in n trials."""
    return _apply_as_udf(lambda count, trials: _binomial_cdf(count, trials, rate), k, n)


def binomial_two_sided(k: ColumnOrName, n: ColumnOrName, rate: float) -> Column:
    """Return the two-sided binomial p-value: the total probability of all outcomes no more likely than k."""
    return _apply_as_udf(
        lambda count, trials: _two_sided_binomial(count, trials, rate), k, n
    )


def beta_quantile(q: float, alpha: ColumnOrName, beta: ColumnOrName) -> Column:
    """Return the q-quantile of a Beta distribution."""
    return _apply_as_udf(lambda a, b: _beta_quantile(q, a, b), alpha, beta)

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gristline.functions import distributions
from tests.support import table


def binomial_pmf(k, n, rate):
    return math.comb(n, k) * rate**k * (1 - rate) ** (n - k)


@given(st.floats(0.001, 0.999), st.integers(1, 60), st.integers(1, 60))
def test_beta_cdf_matches_binomial_tail(x, a, b):
    tail = sum(binomial_pmf(k, a + b - 1, x) for k in range(a, a + b))
    assert distributions.beta_cdf(x, a, b) == pytest.approx(tail, rel=1e-10)


def test_beta_cdf_is_accurate_for_large_shape_parameters():
    mean_plus_stddev = 0.5 + 0.5 / math.sqrt(2e9)
    assert distributions.beta_cdf(mean_plus_stddev, 1e9, 1e9) == pytest.approx(
        0.841345, abs=1e-4
    )


@pytest.mark.parametrize("rate", [0.12, 0.5])
def test_two_sided_binomial_matches_exact_p_value(rate):
    cases_df = table(
        "k bigint, n bigint", [(k, n) for n in (1, 2, 24, 25) for k in range(n + 1)]
    )
    for k, n, p_value in cases_df.select(
        "*", distributions.binomial_two_sided("k", "n", rate)
    ).collect():
        pmf = [binomial_pmf(successes, n, rate) for successes in range(n + 1)]
        assert p_value == pytest.approx(
            sum(prob for prob in pmf if prob <= pmf[k] * (1 + 1e-7)), rel=1e-9
        )


def test_tails_match_closed_forms_and_propagate_nulls():
    tails_df = table("x double, one int, two int", [(3.0, 1, 2), (None, 1, 2)]).select(
        distributions.t_two_sided("x", "one"),
        distributions.f_upper_tail("x", "two", "two"),
        distributions.normal_upper_tail("x"),
        distributions.beta_quantile(0.025, "x", "one"),
    )
    non_null_row, null_row = tails_df.collect()
    assert list(non_null_row) == pytest.approx(
        [1 - 2 * math.atan(3) / math.pi, 1 / 4, 0.001349898, 0.025 ** (1 / 3)]
    )
    assert list(null_row) == [None] * 4

import math

import pytest
from pyspark.sql.functions import col

from gristline.operators import inference, metrics
from tests.support import table, collect_tuples


@pytest.fixture(scope="module")
def groups():
    values_by_group = {
        "a": [1.0, 2.0, 3.0],
        "b": [3.0, 5.0, 7.0],
        "flat": [0.1] * 7,
        "level": [0.3] * 3,
        "lone": [9.0],
        None: [1.0, 2.0],
    }
    return table(
        "g string, v double",
        [(group, v) for group, values in values_by_group.items() for v in values],
    )


def test_t_tests_require_two_observations_and_nonzero_variance(groups):
    results = {
        (t.g_a, t.g_b, t.method): (t.t, t.df)
        for t in inference.pairwise_t_tests(groups, ["v"], "g").collect()
    }
    assert len(results) == 12
    assert results["a", "b", "pooled"] == pytest.approx((-3 / math.sqrt(5 / 3), 4))
    assert results["a", "b", "welch"] == pytest.approx((-3 / math.sqrt(5 / 3), 50 / 17))
    assert (
        results["flat", "level", "pooled"]
        == results["flat", "level", "welch"]
        == (None, None)
    )


def test_anova_of_two_groups_matches_pooled_t_test(groups):
    two_groups_df = groups.filter("g IN ('a', 'b')")
    t_test = (
        inference.pairwise_t_tests(two_groups_df, ["v"], "g")
        .filter("method = 'pooled'")
        .first()
    )
    assert inference.anova(two_groups_df, ["v"], "g").first()[1:] == pytest.approx(
        (6, 2, t_test.t**2, t_test.p_value)
    )
    assert collect_tuples(
        inference.anova(groups.filter("g IN ('flat', 'level', 'lone')"), ["v"], "g")
    ) == [("v", 11, 3, None, None)]
    assert collect_tuples(inference.anova(groups.filter("g = 'a'"), ["v"], "g")) == [
        ("v", 3, 1, None, None)
    ]


def test_adjust_p_values_handles_ties_and_nulls():
    adjusted = collect_tuples(
        inference.adjust_p_values(
            table("p_value double", zip([0.01, 0.018, 0.018, 0.9, None]))
        )
    )
    assert [row[1:3] for row in adjusted[:4]] == [
        pytest.approx(p)
        for p in [(0.04, 0.024), (0.072, 0.024), (0.072, 0.024), (1, 0.9)]
    ]
    assert [row[3:] for row in adjusted[:2]] == [
        (True, True),
        (False, True),
    ] and adjusted[4] == (None,) * 5


def test_rate_inference_with_zero_successes():
    outcomes_df = table("won int", zip([0, 0, 0, None]))
    posterior = inference.rate_posterior(outcomes_df, "won").first()
    assert tuple(posterior) == pytest.approx(
        (1, 4, 0, 1 - 0.975**0.25, 1 - 0.025**0.25)
    )
    result = inference.rate_tests(outcomes_df, "won", 0.12).first()
    assert (result.p_exact, result.p_lower, result.p_normal) == pytest.approx(
        (1, 0.88**3, 1)
    )


def test_bootstrap_interval_has_zero_width_for_constant_values(groups):
    intervals_df = inference.bootstrap_means(
        groups.filter("g IN ('flat', 'lone')"), ["v"], ["g"]
    )
    assert collect_tuples(intervals_df, "lower_bound", "upper_bound") == [
        (0.1, 0.1),
        (9, 9),
    ]


@pytest.fixture(scope="module")
def answers():
    confusion_counts = {
        (0, 0): 4,
        (0, 2): 1,
        (1, 0): 1,
        (1, 1): 3,
        (1, 2): 1,
        (2, 1): 1,
        (2, 2): 1,
    }
    return table(
        "y int, p int",
        [pair for pair, count in confusion_counts.items() for _ in range(count)],
    )


def test_classification_report(answers):
    report = {
        row.label: row
        for row in metrics.classification_report(answers, "y", "p").collect()
    }
    assert [report[label].f1 for label in "012"] == pytest.approx([0.8, 2 / 3, 0.4])
    assert tuple(report["2"])[1:] == pytest.approx((1 / 3, 0.5, 0.4, 5 / 11, 0.25, 2))
    assert (
        report["micro"].recall == pytest.approx(2 / 3)
        and report["micro"].jaccard == 0.5
    )
    assert (
        report["macro"].f1 == pytest.approx(28 / 45)
        and report["weighted"].support == 12
    )


def test_class_with_zero_support_has_null_confusion_matrix_proportions():
    df = table("y string, p string", [("a", "b")])
    expected = [
        ("a", "a", 0, 0),
        ("a", "b", 1, 1),
        ("b", "a", 0, None),
        ("b", "b", 0, None),
    ]
    assert collect_tuples(metrics.confusion_matrix(df, "y", "p")) == expected
    assert collect_tuples(
        metrics.classification_report(df, "y", "p").filter("label = 'b'")
    ) == [("b", 0, 0, 0, 0, 0, 0)]


def test_roc_auc_gives_half_credit_for_ties(uncoalesced):
    scores = [
        (1, 0, 0.1),
        (1, 0, 0.5),
        (1, 1, 0.5),
        (1, 1, 0.9),
        (1, 1, None),
        (2, 1, 0.3),
    ]
    assert collect_tuples(
        metrics.roc_auc(table("g int, y int, s double", scores), "y", "s", ["g"])
    ) == [(1, 0.875), (2, None)]


def test_log_loss_is_finite_and_preserves_nulls():
    losses = collect_tuples(
        table("p double", zip([0.0, 1.0, None])), metrics.log_loss(col("p"))
    )
    assert losses == [pytest.approx((0,)), pytest.approx((15 * math.log(10),)), (None,)]


def test_regression_errors_with_and_without_weights():
    df = table("y double, p double, w int", [(1.0, 2.0, 2), (4.0, 1.0, 1)])
    repeated_df = df.selectExpr("*", "explode(sequence(1, w))")
    expected = pytest.approx(
        (3, 11 / 3, math.sqrt(11 / 3), 5 / 3, math.sqrt(32) / 3, 1 - 11 / 6)
    )
    assert tuple(metrics.regression_errors(repeated_df, "y", "p").first()) == expected
    assert (
        tuple(metrics.regression_errors(df, "y", "p", weight="w").first()) == expected
    )
    assert collect_tuples(metrics.median_abs_error(df, "y", "p")) == [(2,)]
    assert (
        metrics.regression_errors(repeated_df.filter("y = 1"), "y", "p").first().r2
        is None
    )

import datetime as dt
import math

import pytest
from pyspark.sql.functions import lit, when

from gristline.functions import arrays, dates, draws, numbers, strings
from gristline.functions.literals import literal, quoted
from tests.support import table


def evaluate(data_type, values, expr):
    return [
        result
        for (result,) in table(f"v {data_type}", zip(values)).select(expr).collect()
    ]


def check(data_type, cases, expr):
    assert dict(zip(cases, evaluate(data_type, cases, expr))) == cases


def test_only_plain_decimals_are_accepted_after_stripping_flags():
    cases = {" 007 ": 7, "29.9s": 29.9, "1,024": 1024, "+.5": 0.5, "-3.": -3, "1s2": 12}
    invalid = [
        "T",
        "NaN",
        "1e3",
        "",
        ".",
        "1.2.3",
        "5S",
        "٣",
        "4\n",
        "\t4",
        "Infinity",
        "1d",
        None,
    ]
    stripped = strings.strip_flags("v", "s,")
    check(
        "string",
        cases | dict.fromkeys(invalid),
        when(strings.is_plain_decimal(stripped), stripped.cast("double")),
    )


def test_titles_split_into_name_and_year():
    titles = [
        "\tA (1999) B (2001) ",
        "(19(1999)99)",
        "Range (1999-2001)",
        "Wide (١٩٩٩)",
        "É ",
    ]
    assert evaluate("string", titles, strings.extract_title_year("v")) == [
        1999,
        1999,
        None,
        None,
        None,
    ]
    names = ["A  B", "(1999)", "Range (1999-2001)", "Wide (١٩٩٩)", "É"]
    assert evaluate("string", titles, strings.strip_title_year("v")) == names


def test_string_helpers():
    check("string", {"": 1, "é  b\tc ": 4, None: None}, strings.word_count("v"))
    check("string", {"a||a": ["a", "", "a"], "": [""]}, strings.split_list("v"))
    check(
        "string", {" Zoë": " Zoë Lee", None: None}, strings.full_name("v", lit("Lee"))
    )
    check(
        "string",
        {"?": "other", "a": "a", None: None},
        strings.fill_from_column("v", "?", lit("other")),
    )
    check(
        "string",
        {"m": 0, "f": 1, "x": 9, None: 2},
        strings.recode("v", {"m": 0, "f": 1, None: 2}, 9),
    )


def test_birth_dates_are_validated_and_resolve_before_pivot_year():
    cases = {"2/29/00": 20, "12/31/19": 1, "01/1/20": 100, "2/29/96": 24}
    invalid = [
        "2/29/21",
        "13/1/80",
        "0/1/80",
        "1/1/1980",
        " 1/1/80",
        "1/1/80\n",
        "",
        "unknown",
        "1/1/99999",
        None,
    ]
    check(
        "string",
        cases | dict.fromkeys(invalid),
        dates.age_in_year(dates.parse_birth_date("v"), 2020),
    )


def test_timestamps_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        epoch_cases = {
            -1: dt.datetime(1969, 12, 31, 23, 59, 59, 999000),
            1541291400123: dt.datetime(2018, 11, 4, 0, 30, 0, 123000),
        }
        check("bigint", epoch_cases, dates.from_epoch_millis("v"))
        dst_gap_cases = {
            "11/4/2018 00:30": dt.datetime(2018, 11, 4, 0, 30),
            "soon": None,
        }
        check("string", dst_gap_cases, dates.parse_timestamp("v", "M/d/yyyy HH:mm"))
        check(
            "string",
            {"2019-07-07 23:59:59": dt.date(2019, 7, 1)},
            dates.week_start(dates.parse_timestamp("v")),
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekend_flag_includes_friday():
    week = [dt.date(2019, 7, day) for day in range(1, 8)]
    assert evaluate("date", week, dates.weekend_flag("v")) == [0, 0, 0, 0, 1, 1, 1]


def test_boundary_values_fall_in_documented_bins():
    check(
        "double",
        {1.0: 0, 1.5: 2, 2.0: 2, 3.0: 3, None: None},
        numbers.band("v", [1, 1, 2]),
    )
    check("double", {179.9: 0, 180.0: 1}, numbers.band("v", [180], closed="left"))
    check(
        "double",
        {4.4: "low", 4.5: "mid", 5.0: "high", None: None},
        numbers.assign_tier("v", {"high": 5, "mid": 4.5}, "low"),
    )
    check(
        "int",
        {0: 0, 20: 2, 21: 3, 70: 9, None: None},
        numbers.equal_width_bin("v", lit(0), lit(70), 10),
    )
    check("int", {3: 5}, numbers.equal_width_bin("v", lit(3), lit(3), 10))


def test_percentages_round_half_to_even_exactly():
    check(
        "bigint",
        {1: 0.0, 3: 0.02, 201: 1.0, 203: 1.02, 20000: 100.0},
        numbers.percent_of("v", lit(20000)),
    )
    check("bigint", {1332: 59.65}, numbers.percent_of("v", lit(2233)))


def test_scoring_and_scaling_helpers():
    assert evaluate("double", [-3.0, 0.0], numbers.signed_log("v")) == pytest.approx(
        [-math.log(4), 0]
    )
    check("int", {2: 7.0, None: None}, numbers.weighted_score({"v": 3}, 1))
    check("int", {-4: -1.0, 0: 0.0}, numbers.l1_normalise(["v"])[0])


def test_categorical_encoding_and_argmax():
    levels = ["a", "it's", "é\\"]
    check(
        "string",
        {"it's": [0, 1, 0], "new": [0, 0, 0], None: [0, 0, 0]},
        arrays.one_hot("v", levels),
    )
    check(
        "string",
        {"é\\": "é\\", "new": None},
        arrays.level_name(arrays.level_index("v", levels), levels),
    )
    assert evaluate(
        "array<string>", [["a", "a", "é\\"], []], arrays.multi_hot("v", levels)
    ) == [[1, 0, 1], [0, 0, 0]]
    assert evaluate(
        "array<double>", [[1.0, 3.0, 3.0], [], None], arrays.argmax("v")
    ) == [1, None, None]


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nbreak",
        "%_",
        "",
        1e-300,
        -2,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).toDF("a `b`.c").selectExpr(quoted("a `b`.c")).first()[0] == 0


@pytest.mark.parametrize("draw", [draws.uniform, draws.portable_uniform])
def test_random_draws_are_uniform_and_independent_across_seeds(spark, draw):
    samples_df = spark.range(20_000).select(
        draw("id", seed=1).alias("a"), draw("id", seed=2).alias("b")
    )
    minimum, maximum, mean, correlation = samples_df.selectExpr(
        "min(a)", "max(a)", "avg(a)", "corr(a, b)"
    ).first()
    assert (
        0 <= minimum
        and maximum < 1
        and mean == pytest.approx(0.5, abs=0.01)
        and abs(correlation) < 0.03
    )

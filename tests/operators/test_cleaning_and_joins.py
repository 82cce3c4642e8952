import pandas as pd
import pytest
from pyspark.sql import functions as F

from gristline.operators import cleaning, custom, relational
from gristline.plans.bounds import TooManyRowsError
from tests.support import get_physical_plan, table, collect_tuples


@pytest.fixture(scope="module")
def dirty():
    rows = [
        (1, "a", 1.0, None),
        (2, "a", float("nan"), None),
        (3, None, None, None),
        (4, None, 2.0, None),
    ]
    return table("n int, k string, v double, unused string", rows)


def test_normalises_column_names_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert cleaning.normalise_column_names(
        df.toDF(" Current\n FIFA rank", "venue.Name"), True
    ).columns == [
        "current_fifa_rank",
        "name",
    ]
    with pytest.raises(cleaning.InvalidInputError):
        cleaning.normalise_column_names(df.toDF("a b", "A\tB"))


def test_missing_values(dirty):
    clean_df = cleaning.drop_empty_columns(cleaning.nan_to_null(dirty))
    assert collect_tuples(
        clean_df, "n", cleaning.missing_columns(clean_df.columns)
    ) == [(1, ""), (2, "v"), (3, "k,v"), (4, "k")]


def test_detects_duplicate_keys(dirty):
    assert collect_tuples(
        cleaning.with_duplicate_flag(dirty, ["k"], "n").where("is_duplicate"), "n"
    ) == [(2,), (4,)]
    assert collect_tuples(cleaning.key_counts(dirty, ["k"])) == [(4, 2, 2)]
    cleaning.require_unique(dirty, ["n"])
    with pytest.raises(cleaning.InvalidInputError, match="2 rows repeat"):
        cleaning.require_unique(dirty, ["k"])


def test_require_columns_reports_missing_columns_and_type_mismatches(dirty):
    cleaning.require_columns(dirty, "n bigint, k string")
    with pytest.raises(
        cleaning.InvalidInputError, match="k is string instead of int; age is missing"
    ):
        cleaning.require_columns(dirty, "k int, age int")


def test_joins(dirty):
    names_df = table(
        "k string, name string", [("a", "first"), (None, "unnamed"), ("z", "idle")]
    )
    assert collect_tuples(relational.natural_join(dirty, names_df), "n") == [(1,), (2,)]
    assert (
        len(collect_tuples(relational.join_null_safe(dirty, names_df, ["k"]), "n")) == 4
    )
    assert collect_tuples(
        relational.join_aggregate(names_df, dirty, ["k"], F.sum("n"))
    ) == [("a", "first", 3)]
    with pytest.raises(ValueError):
        relational.natural_join(dirty, names_df.drop("k"))


def test_union_all_aligns_columns_by_name():
    left_df = table("a int", [(1,), (1,), (None,)])
    right_df = table("b int, a int", [(7, 1), (8, None)])
    assert collect_tuples(relational.union_all([left_df.limit(1), right_df])) == [
        (1, 7),
        (1, None),
        (None, 8),
    ]


def test_run_sql_resolves_input_tables_without_leaking_temp_views(spark, dirty):
    query = """
        WITH late AS (SELECT n FROM things WHERE n > (SELECT avg(n) FROM things))
        SELECT n, '{x}' FROM late ORDER BY n DESC;
    """
    assert list(map(tuple, custom.run_sql(spark, query, things=dirty).collect())) == [
        (4, "{x}"),
        (3, "{x}"),
    ]
    assert not spark.catalog.tableExists("things")


def test_map_rows_can_change_row_count(dirty):
    repeated_df = custom.map_rows(
        dirty.select("n"), lambda pdf: pdf.loc[pdf.index.repeat(pdf.n - 1)], "n int"
    )
    assert collect_tuples(repeated_df) == [(2,), (3,), (3,), (4,), (4,), (4,)]


def test_map_groups_splits_oversized_groups_or_raises_without_combiner(spark):
    df = spark.range(100).selectExpr("int(id < 90) AS k", "id")
    schema = "k int, n bigint, largest bigint"

    def count_rows(group):
        return pd.DataFrame({"k": group.k[:1], "n": len(group), "largest": len(group)})

    def combine(partial_counts):
        return partial_counts.groupby("k", as_index=False).agg(
            {"n": "sum", "largest": "max"}
        )

    small_group, hot_group = collect_tuples(
        custom.map_groups(df, ["k"], count_rows, schema, combine, max_rows=20)
    )
    assert small_group == (0, 10, 10) and hot_group[1] == 90 and hot_group[2] < 40
    doubled_df = custom.map_groups(
        df, ["k"], count_rows, schema, lambda pdf: pdf.assign(n=2 * pdf.n)
    )
    assert collect_tuples(doubled_df, "n") == [(20,), (180,)]
    with pytest.raises(TooManyRowsError):
        custom.map_groups(df, ["k"], count_rows, schema, max_rows=20)


def test_map_groups_batches_groups_but_applies_function_once_per_group(spark):
    key_expr = (
        f"CASE WHEN id < 25000 THEN 0 WHEN id < 25900 THEN {2**60} + id % 300 END AS k"
    )

    def count_rows(group):
        return pd.DataFrame({"n": [group.index[-1] + 1], "k": group.k[:1]})

    counts_df = custom.map_groups(
        spark.range(25_905).selectExpr(key_expr),
        ["k"],
        count_rows,
        "k bigint, n bigint",
    )
    assert collect_tuples(counts_df) == [
        (0, 25_000),
        *((2**60 + offset, 3) for offset in range(300)),
        (None, 5),
    ]
    assert "FlatMapGroupsInPandas" not in get_physical_plan(counts_df)
